"""TF-IDF over a long (document, term) table, with a fitted vocabulary.

Terms are counted inside each document's row; document frequencies and total
counts are one grouped aggregate per term.  The vocabulary keeps the
``max_features`` most frequent terms (ties by term text), so its size is
bounded by that parameter, never by the corpus, and every task gets a copy.
Weights are ``tf * (ln((1 + n) / (1 + df)) + 1)``, L2-normalised per document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.text import unigrams_and_bigrams, word_tokens
from quarry.operators.terms import count_terms

MAX_FEATURES = 300_000


def term_counts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, term, tf)`` for word unigrams and bigrams of each document."""
    return count_terms(docs, key, unigrams_and_bigrams(word_tokens(text))).withColumnRenamed("n", "tf")


@dataclass
class TfidfModel:
    idf: DataFrame  # (term, idf)

    def transform(self, docs: DataFrame, key: str, text: str) -> DataFrame:
        """``(key, term, weight)`` for vocabulary terms, L2-normalised per document; documents without a key have none."""
        tf = term_counts(docs.where(F.col(key).isNotNull()), key, text).join(F.broadcast(self.idf), "term")
        raw = tf.select(key, "term", (F.col("tf") * F.col("idf")).alias("w"))
        norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy(key)))
        return raw.select(key, "term", (F.col("w") / norm).alias("weight")).filter(F.col("weight") > 0)

    def save(self, path: str) -> None:
        self.idf.write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark, path: str) -> "TfidfModel":
        return TfidfModel(spark.read.parquet(path))


def fit_tfidf(docs: DataFrame, key: str, text: str, max_features: int = MAX_FEATURES) -> TfidfModel:
    """Vocabulary of the most frequent terms and their smoothed IDF."""
    n = docs.select(key).distinct().count()
    tf = term_counts(docs, key, text)
    stats = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    vocab = stats.orderBy(F.col("total").desc(), F.col("term").asc()).limit(max_features)
    idf = vocab.select("term", (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + 1.0).alias("idf"))
    return TfidfModel(idf)
