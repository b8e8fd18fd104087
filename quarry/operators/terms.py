"""Counts of each document's terms, in long form ``(key, term, n)``.

A document's terms are counted inside its row, so a task holds one document at
a time however many it reads, and nothing is shuffled.  Only where several rows
share a key are their counts added up by a grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def each_term(docs: DataFrame, terms: str | Column = "tokens", key: str = "doc_id") -> DataFrame:
    """``(key, term)`` for every element of ``terms``.

    An outer explode keeps Spark from filtering by the number of terms first, for which it would clean every text twice.
    """
    return docs.select(key, F.explode_outer(terms).alias("term")).where("term IS NOT NULL")


def counts_within_rows(docs: DataFrame, key: str, terms: str | Column) -> DataFrame:
    """``(key, term, n)`` for every different term of each row's array ``terms``.

    Sorting brings equal terms together; a term's count is the distance from where the term before it ends to its own end.
    """
    ordered = docs.select(key, F.sort_array(terms).alias("terms"))
    ends = F.transform("terms", lambda term, i: F.when(~term.eqNullSafe(F.get("terms", i + 1)), i + 1))
    counts = F.transform("ends", lambda end, i: F.struct(F.get("terms", end - 1).alias("term"),
                                                         (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("bigint").alias("n")))
    return (each_term(ordered.withColumn("ends", F.array_compact(ends)), counts, key)
            .select(key, "term.term", "term.n").where("term IS NOT NULL"))


def count_terms(docs: DataFrame, key: str, terms: str | Column) -> DataFrame:
    """``(key, term, n)`` for every different term of each key, over all rows that have the key."""
    shared = docs.groupBy(key).count().where("count > 1").select(F.col(key).alias("shared_key"))
    if shared.isEmpty():
        return counts_within_rows(docs, key, terms)
    same = F.col(key).eqNullSafe(F.col("shared_key"))
    added = counts_within_rows(docs.join(shared, same, "left_semi"), key, terms).groupBy(key, "term").agg(F.sum("n").alias("n"))
    return counts_within_rows(docs.join(shared, same, "left_anti"), key, terms).unionByName(added)
