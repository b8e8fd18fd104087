"""Loading the named Parquet tables of a data folder.

A data folder holds one ``<name>.parquet`` per table.  Reads go through the
DataFrame reader so that Catalyst prunes columns and pushes filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: str | None = None) -> DataFrame:
    """The table, optionally with a declared schema.

    Also makes sure the session has a checkpoint folder, because several
    jobs cut lineage with ``DataFrame.checkpoint``.
    """
    from quarry.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(folder, name))


def register_views(spark: SparkSession, folder: str, names: list[str]) -> None:
    """Register each table as a temporary view under its own name."""
    for name in names:
        read_table(spark, folder, name).createOrReplaceTempView(name)


def union_sources(tables: dict[str, DataFrame], tag: str = "source") -> DataFrame:
    """All rows of the tables with the name of each row's table in ``tag``; columns a table lacks are NULL."""
    first, *others = [df.withColumn(tag, F.lit(name)) for name, df in tables.items()]
    for df in others:
        first = first.unionByName(df, allowMissingColumns=True)
    return first
