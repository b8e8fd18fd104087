"""Documents in many small files: labelled folder trees, nested JSON bodies of metadata rows, text reports per key.

Labelled trees are read through Spark's file source; folder and file names carry
the labels and keys.  JSON bodies are opened by the tasks that hold their metadata
rows, so that the driver never lists them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PAPER_JSON_SCHEMA = "paper_id string, body_text array<struct<section: string, text: string>>"


def _local_path(c):
    """File path without a ``file:`` scheme prefix, for joining paths written differently."""
    return F.regexp_replace(c, r"^file:(//)?", "")


def read_labeled_text(spark: SparkSession, root: str, classes: dict[str, int] | None = None) -> DataFrame:
    """``<root>/<split>/<class>/<id>.txt`` files to (doc_id, split, label, text).

    Files are read whole as bytes (empty files included) and decoded as
    UTF-8, so the text is exactly the file content.
    """
    classes = classes or {"pos": 1, "neg": 0}
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.txt").load(root))
    path = F.col("path")
    pattern = r"/([^/]+)/([^/]+)/([^/]+)\.txt$"
    mapping = F.create_map(*[F.lit(x) for kv in classes.items() for x in kv])
    return files.select(
        F.regexp_extract(path, pattern, 3).cast("bigint").alias("doc_id"),
        F.regexp_extract(path, pattern, 1).alias("split"),
        F.element_at(mapping, F.regexp_extract(path, pattern, 2)).cast("int").alias("label"),
        F.decode(F.col("content"), "UTF-8").alias("text"))


def on_shared_disk(spark: SparkSession, path: str) -> str | None:
    """The path as Python opens it, if it lies in a mounted file system; None in an object store or HDFS."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    uri = named.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(named).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def write_text_partitions(lines: DataFrame, key: str, order: Sequence[str], path: str) -> None:
    """One text file per ``key`` under ``path/<key>=<value>/`` with its ``value`` lines in order, replacing what the path held.

    Spark's writer makes, checks and moves several files and folders per key.  On a
    shared disk each task writes its files directly instead, over those of an earlier attempt.
    """
    def write(keys: DataFrame) -> None:
        keys.select(key, "value").write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(key).text(path)

    folder = on_shared_disk(lines.sparkSession, path)
    if folder is None:
        write(lines.repartition(key).sortWithinPartitions(key, *order))
        return

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text in zip(batch["name"], batch["text"]):
                os.makedirs(f"{folder}/{name}", exist_ok=True)
                with open(f"{folder}/{name}/part-00000.txt", "w", encoding="utf-8", newline="") as file:
                    file.write(text)
            yield pd.DataFrame({"files": [len(batch)]})

    write(lines.limit(0))
    ordered = F.array_sort(F.collect_list(F.struct(*order, "value")))
    texts = lines.groupBy(key).agg(F.concat(F.array_join(F.transform(ordered, lambda r: r["value"]), "\n"), F.lit("\n")).alias("text"))
    texts.select(F.concat(F.lit(f"{key}="), F.col(key).cast("string")).alias("name"), "text").mapInPandas(files, "files long").agg(F.sum("files")).collect()


def file_texts(paths: pd.Series) -> pd.Series:
    """The content of each file, None where there is none."""
    def content(path: str | None) -> str | None:
        try:
            with open(path, encoding="utf-8", errors="replace") as file:
                return file.read()
        except (FileNotFoundError, TypeError):
            return None

    return paths.map(content)


def read_json_documents(spark: SparkSession, metadata: DataFrame, files: str, path_col: str = "json_path",
                        schema: str = PAPER_JSON_SCHEMA) -> DataFrame:
    """Each metadata row with its JSON body flattened: paragraph count and text joined by newlines.

    ``files`` is the folder of one-document JSON files, read with a declared
    schema.  Metadata rows whose file is absent keep 0 paragraphs and NULL text.
    """
    if on_shared_disk(spark, files) is not None:
        text = F.pandas_udf(file_texts, "string")(_local_path(F.col(path_col)))
        j = metadata.withColumn("body_text", F.from_json(text, schema)["body_text"])
    else:
        bodies = (spark.read.schema(schema).option("multiLine", "true").json(files)
                  .select(_local_path(F.col("_metadata.file_path")).alias("_p"), "body_text"))
        j = metadata.withColumn("_p", _local_path(F.col(path_col))).join(bodies, "_p", "left")
    return j.select(*[c for c in metadata.columns if c != path_col],
                    F.coalesce(F.size("body_text"), F.lit(0)).cast("int").alias("paragraphs"),
                    F.when(F.col("body_text").isNotNull(),
                           F.array_join(F.transform("body_text", lambda p: p["text"]), "\n")).alias("text"))
