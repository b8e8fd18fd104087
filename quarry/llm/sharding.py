"""Sharding by proportional stratified interleaving.

Rows are shuffled by a seeded hash and ranked within their source.  Sorting all
rows by that rank as a fraction of their source's size spreads every source
evenly over the whole order, so equal cuts of it all hold the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.running import hash_unit, null_safe_key, running_total
from quarry.sources.tables import read_table


def interleave(df: DataFrame, source: str, ties: list[str], shards: int = 16, seed: int = 23) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Shards differ by one row at most, and each holds its share of every source
    to within two rows.  ``ties`` name the columns that identify a row.  Rows equal in
    them are interchangeable.  NULL sources form one source.  Columns of ``df``
    named ``shard`` or ``slot`` are replaced.
    """
    shuffled = (df.drop("shard", "slot").withColumn("__source", null_safe_key(source)).withColumn("__one", F.lit(1).cast("long"))
                .withColumn("__unit", hash_unit(seed, *ties)))
    counts = (shuffled.groupBy("__source").agg(F.count("*").alias("__rows"))
              .withColumn("__total", F.sum("__rows").over(Window.partitionBy(F.lit(1)))))
    ranked = (running_total(shuffled, "__source", "__unit", "__one", "__rank", ties).join(counts, "__source")
              .withColumn("__share", (F.col("__rank") + 0.5) / F.col("__rows")).withColumn("__all", F.lit("all")))
    placed = running_total(ranked, "__all", "__share", "__one", "__place", ["__source", *ties])
    start = F.floor((F.col("shard") * F.col("__total") + F.lit(shards - 1)) / F.lit(shards))
    return (placed.withColumn("shard", F.floor(F.col("__place") * shards / F.col("__total")).cast("int"))
            .withColumn("slot", (F.col("__place") - start).cast("long"))
            .drop("__source", "__one", "__unit", "__rank", "__rows", "__share", "__all", "__place", "__total"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, sixteen shards of equal row counts."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")).checkpoint()
    return interleave(docs, "source", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
