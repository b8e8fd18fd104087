"""Delimited text sources and sinks: declared-schema reads, lenient reads, exports.

Raw extracts arrive as comma, tab or ``@`` separated text, sometimes without a
header, in Latin-1, with codes that carry leading zeros.  Reads therefore
take a declared schema (codes and dates as text, never inferred) and go
through the DataFrame reader, so Catalyst still prunes columns and splits the
files across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CORRUPT = "_raw_line"


def read_lenient(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",",
                 header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """All-text read that rejects lines with too many fields and pads short lines with NULL.

    Spark keeps the raw text of every line whose field count differs from
    the schema in a corrupt-record column; the fields of that text are
    counted (quoted parts removed first), so a line with a surplus field is
    rejected even when the surplus field is empty, while a short line keeps
    its fields and NULL for the missing ones.
    """
    schema = StructType([StructField(n, StringType()) for n in names] + [StructField(CORRUPT, StringType())])
    df = (spark.read.schema(schema).option("sep", sep).option("header", header).option("encoding", encoding)
          .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT).csv(path))
    unquoted = F.regexp_replace(F.col(CORRUPT), r'"([^"]|"")*"', "")
    fields = F.size(F.split(unquoted, re.escape(sep), -1))
    too_long = F.col(CORRUPT).isNotNull() & (fields > len(names))
    return df.filter(~too_long).drop(CORRUPT)


def read_chapter_folders(spark: SparkSession, root: str, chapters: Sequence[int], names: Sequence[str], sep: str = "@") -> DataFrame:
    """Latin-1 lines from the folders ``<chapter>_Capitulo`` of the wanted chapters, as ``chapter`` and text columns.

    Other folders are not read, and wanted ones may be missing.  Nothing is quoted; lines with more
    fields than names are skipped, empty fields are NULL.
    """
    wanted = "{" + ",".join(map(str, chapters)) + "}"
    lines = (spark.read.schema("line string").option("header", True).option("encoding", "ISO-8859-1").option("sep", "\u0001").option("quote", "")
             .option("maxCharsPerColumn", -1).csv(f"{root}/{wanted}_Capitulo")
             .select("line", F.regexp_extract("_metadata.file_path", r"/([0-9]+)_Capitulo/", 1).cast("int").alias("chapter")))
    fields = F.split("line", re.escape(sep), -1)
    value = lambda i: F.nullif(F.get("fields", F.lit(i)), F.lit(""))
    return (lines.select("chapter", fields.alias("fields")).where(F.size("fields") <= len(names))
            .select("chapter", *[value(i).alias(n) for i, n in enumerate(names)]))


def read_login_events(spark: SparkSession, root: str) -> DataFrame:
    """One ``login_time`` per entry of the array in every (multi-line) JSON file below the folder."""
    files = spark.read.schema("login_time array<string>").option("multiLine", True).option("recursiveFileLookup", True).json(root)
    return files.select(F.explode("login_time").alias("text")).select(F.col("text").cast("timestamp_ntz").alias("login_time"))


def read_headerless(spark: SparkSession, root: str, schema: str, wanted: Sequence[str], sep: str = "\t") -> DataFrame:
    """The wanted columns of UTF-8 files without header lines below the folder.

    ``schema`` declares the names and types of all fields by position.  Nothing
    is quoted or trimmed; empty fields, and numbers that can't be read, are NULL.
    """
    types = {field.name: (i, field.dataType) for i, field in enumerate(StructType.fromDDL(schema))}
    fields = F.split("value", re.escape(sep), -1)
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(root).select(fields.alias("fields"))
    value = lambda i: F.nullif(F.get("fields", F.lit(i)), F.lit(""))
    return lines.select(*[value(types[name][0]).try_cast(types[name][1]).alias(name) for name in wanted])
