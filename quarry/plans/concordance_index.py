"""A stored index of word pairs, so that new search tasks need not clean the corpus again.

``texts`` holds every document's cleaned tokens under a row number of its own, in
the order read.  ``pairs`` holds one row per adjacent token pair, with the row and
position where it stands, in folders by the pair's hash and sorted by pair.  A search
reads the folders of its own pairs, and the texts only of the folders with hits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import adjacent_pairs
from quarry.plans.papers import BIGRAM_CONCORDANCE_SQL, CONTEXT, cleaned_documents, task_bigram_rows
from quarry.session import work_dir
from quarry.sources.tables import read_table

FOLDERS = 64


def pair_folder(pair: str | Column) -> Column:
    return F.pmod(F.xxhash64(pair), F.lit(FOLDERS)).cast("int")


def build_index(cleaned: DataFrame, path: str) -> None:
    """Writes ``texts`` and ``pairs`` below ``path``, a new folder, from ``doc_id`` and ``tokens``.

    Repeated documents and ids stay rows of their own; documents without a pair have no hits.
    """
    spark = cleaned.sparkSession
    # The upper bits of the row number are the task's, so every task writes one file in one folder.
    numbered = cleaned.select("doc_id", "tokens", F.monotonically_increasing_id().alias("row"))
    numbered.withColumn("folder", F.pmod(F.shiftright("row", 33), F.lit(FOLDERS)).cast("int")).write.partitionBy("folder").parquet(f"{path}/texts")
    texts = spark.read.schema("doc_id long, tokens array<string>, row long, folder int").parquet(f"{path}/texts")
    # An outer explode keeps Spark from filtering by the number of pairs first, for which it would form all pairs twice.
    pairs = texts.select("row", F.posexplode_outer(adjacent_pairs("tokens")).alias("position", "bigram")).where("bigram IS NOT NULL").withColumn("folder", pair_folder("bigram"))
    # Ranges end inside a pair where it is frequent.
    (pairs.repartitionByRange("folder", "bigram", "row").sortWithinPartitions("folder", "bigram", "row", "position")
     .write.partitionBy("folder").parquet(f"{path}/pairs"))


def matching_pairs(spark: SparkSession, path: str, bigrams: DataFrame) -> DataFrame:
    """``item_id``, ``bigram``, ``row`` and ``position`` of every place where an item's bigram stands."""
    wanted = bigrams.select("item_id", "bigram").distinct().checkpoint()
    folders = [r[0] for r in wanted.select(pair_folder("bigram")).distinct().collect()]
    pairs = spark.read.schema("row long, position int, bigram string, folder int").parquet(f"{path}/pairs")
    return pairs.where(F.col("folder").isin(folders)).drop("folder").join(wanted, "bigram")


def search_index(spark: SparkSession, path: str, bigrams: DataFrame, context: int = CONTEXT) -> DataFrame:
    """Every place of the items' bigrams with the tokens around it, as the concordance of the indexed documents."""
    hits = matching_pairs(spark, path, bigrams).checkpoint()
    folders = [r[0] for r in hits.select(F.pmod(F.shiftright("row", 33), F.lit(FOLDERS)).cast("int")).distinct().collect()]
    texts = spark.read.schema("doc_id long, tokens array<string>, row long, folder int").parquet(f"{path}/texts")
    before = F.least("position", F.lit(context))
    return hits.join(texts.where(F.col("folder").isin(folders)), "row").select(
        "item_id", "doc_id", "position", "bigram",
        F.array_join(F.slice("tokens", F.col("position") - before + 1, before), " ").alias("left_context"),
        F.array_join(F.slice("tokens", F.col("position") + 3, F.lit(context)), " ").alias("right_context"))


def indexed_concordance(spark: SparkSession, tables: str) -> DataFrame:
    """The word pairs of all documents indexed, then searched for every benchmark item."""
    path = work_dir(spark, "concordance_index")
    build_index(cleaned_documents(read_table(spark, tables, "documents")), path)
    return search_index(spark, path, task_bigram_rows(read_table(spark, tables, "benchmark")))


INDEXED_CONCORDANCE_SQL = BIGRAM_CONCORDANCE_SQL
