"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key, divided by its quality weight; the
smallest keys come first (Efraimidis and Spirakis, 2006).  A source whose target
exceeds its own size is taken whole as often as it fits, and only the rest is
drawn by key up to the remaining budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.running import hash_unit, null_safe_key, running_total
from quarry.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: No source, and so no document, is taken more often than this.
MAX_EPOCHS = 3


def word_count(text: str | Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def prose_weight(text: str | Column) -> Column:
    """Quality weight from 0.1 to 1: the share of characters that are letters, marks or white space."""
    other = F.regexp_count(text, F.lit(r"[^\p{L}\p{M}\s]"))
    return F.coalesce(F.greatest(F.lit(0.1), F.lit(1.0) - other / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Per source its size, target, whole epochs and the budget left after them.

    ``sizes`` has one row per source: ``__source`` (never NULL), ``source_name``
    and ``source_size``.  Targets share the total size by weight.  None exceeds
    ``max_epochs`` times its source's size; the excess goes to the others by
    weight.  That is the level L with sum(min(weight * L, limit)) = total, found
    by ordering the sources by limit / weight.
    """
    everything = Window.partitionBy(F.lit(1))
    by_name = everything.orderBy(F.col("source_name").asc_nulls_last())
    by_ratio = everything.orderBy("__ratio", "__source")
    earlier, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("__limit").over(earlier), F.lit(0.0))) / F.sum("__weight").over(onward)
    target = F.least(F.col("__limit"), F.col("__weight") * F.col("__top"))
    return (sizes.withColumn("__weight", weight).withColumn("__limit", limit).withColumn("__ratio", F.col("__limit") / F.col("__weight"))
            .withColumn("__level", level)
            .withColumn("__top", F.first(F.when(F.col("__level") <= F.col("__ratio"), F.col("__level")), ignorenulls=True)
                        .over(by_ratio.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
            .withColumn("target", F.coalesce(target, F.col("__limit")))
            .withColumn("__epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long"))
            .withColumn("__budget", F.col("target") - F.col("__epochs") * F.col("source_size"))
            .select("__source", "source_size", "target", "__epochs", "__budget"))


def mix_sources(df: DataFrame, source: str, size: str, quality: str, ties: list[str],
                weights: tuple[float, ...] = SOURCE_WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies``: how often the mix takes each row.

    A row is drawn in the last, partial epoch if most of it lies within the
    budget, so a source misses its target by half a document at most.  ``ties``
    name the columns that identify a row; the draw depends on nothing else, so
    reruns agree.  NULL sources form one source; rows of size 0 count nothing
    and are taken as often as their place says.  An empty table gives an empty
    result.  Columns of ``df`` named like a result are replaced.
    """
    results = ("source_size", "target", "copies")
    keyed = (df.drop(*(c for c in results if c not in (source, size, quality))).withColumn("__source", null_safe_key(source))
             .withColumn("__key", -F.log1p(-hash_unit(seed, *ties)) / F.col(quality)))
    targets = source_targets(keyed.groupBy("__source").agg(F.first(source).alias("source_name"), F.sum(size).alias("source_size")),
                             weights, max_epochs)
    # Quality only shifts the logarithm of an exponential key, so slots of equal width in it hold at most 0.15 % of a source's rows.
    slot = F.coalesce(F.floor(F.log(F.col("__key")) * 256), F.lit(-1_000_000))
    placed = running_total(keyed, "__source", "__key", size, "__before", ties, slot=slot)
    drawn = (F.col("__before") + F.col(size) / 2 <= F.col("__budget")) & (F.col("__budget") > 0)
    return (placed.join(targets, "__source")
            .withColumn("copies", F.least(F.col("__epochs") + F.when(drawn, 1).otherwise(0), F.lit(max_epochs)).cast("int"))
            .drop("__source", "__key", "__before", "__epochs", "__budget"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    docs = read_table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), prose_weight("text").alias("quality"),
                        F.xxhash64("text").alias("text_hash")).checkpoint()
    mixed = mix_sources(sized, "source", "size", "quality", ["doc_id", "text_hash"])
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
