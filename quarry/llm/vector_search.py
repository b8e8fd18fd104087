"""Nearest vectors by inner product with a hash-prefix forest.

Every tree of the forest (Bawa, Condie and Ganesan, 2005) names each vector by
a string of random hyperplane signs and keeps the strings sorted, so all
vectors that share a prefix lie side by side.  A query descends every tree to its
longest matching prefix, then all trees ascend together, one sign at a
time, until they hold enough candidates, which are scored exactly.

The vectors are cut into blocks of bounded size, each with its own forest.
Every query visits every block, and the best of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

BLOCK_ROWS = 8_192
QUERY_BLOCK_ROWS = 4_096
TREES = 32
SIGNS = 32
#: Candidates that the trees of a block gather per query, counted once per tree, as a multiple of the block's vectors.
GATHERED = 1.5


class PrefixForest:
    """Sorted sign strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, signs: int = SIGNS, seed: int = 7):
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * signs))
        self.trees, self.signs = trees, signs
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        bits = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, self.signs)
        return bits @ (1 << np.arange(self.signs - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int, different: int = 1) -> np.ndarray:
        """A mask of queries by vectors: all that share the longest prefix length at which the trees hold ``wanted`` together.

        Trees may all hold the same few vectors.  Queries with fewer than
        ``different`` ones ascend further, up to the roots, where all are held.
        """
        strings = self.strings(queries)
        low, high = np.zeros((2, len(queries), self.trees), np.int64)
        ascending = np.ones(len(queries), bool)
        for free in range(self.signs + 1):  # signs given up so far
            first = strings[ascending] >> free << free
            for tree in range(self.trees):
                low[ascending, tree] = np.searchsorted(self.sorted[:, tree], first[:, tree])
                high[ascending, tree] = np.searchsorted(self.sorted[:, tree], first[:, tree] + (1 << free))
            ascending &= (high - low).sum(axis=1) < wanted
            if not ascending.any():
                break
        mask = np.zeros((len(queries), len(self.order)), bool)
        for tree in range(self.trees):
            order = self.order[:, tree]
            for row, (a, b) in enumerate(zip(low[:, tree], high[:, tree])):
                mask[row, order[a:b]] = True
        short = mask.sum(axis=1) < min(different, len(self.order))
        if short.any():
            mask[short] = self.candidates(queries[short], 2 * wanted, different)
        return mask


def block_nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of one block for every query, exact scores, ties to the smaller id."""
    forest, found = PrefixForest(vectors), []
    wanted = max(int(GATHERED * len(ids)), 4 * k)
    for at in range(0, len(queries), 512):
        mask = forest.candidates(queries[at:at + 512], wanted, 4 * k) & (query_ids[at:at + 512, None] != ids)
        rough = np.where(mask, queries[at:at + 512] @ vectors.T, -np.inf)
        kth = np.partition(rough, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
        # The matrix product rounds by position; what may be among the best is scored again, alike for equal vectors.
        rows, columns = np.nonzero(mask & (rough >= (kth - 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(kth), kth, 1))))[:, None]))
        scores = (queries[at + rows] * vectors[columns]).sum(axis=1)
        order = np.lexsort((ids[columns], -scores, rows))
        rank = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order = order[rank < k]
        found.append(pd.DataFrame({"query_id": query_ids[at + rows[order]], "vec_id": ids[columns[order]], "score": scores[order]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` for the ``k`` nearest found of each query.

    Both tables have ``vec_id`` and ``embedding``; a vector is no candidate for
    the query of its own id.  Rows with a NULL id or vector, a zero vector, or
    a NULL or non-finite component take no part.  The length that
    most queries have counts; vectors of another take no part either.
    """
    usable = ("embedding IS NOT NULL AND vec_id IS NOT NULL AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
              " AND exists(embedding, x -> x <> 0)")
    queries, vectors = (df.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(usable) for df in (queries, vectors))
    result = "query_id long, vec_id long, score double"
    width = queries.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if width is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    queries, vectors = (df.where(F.size("embedding") == width[0]) for df in (queries, vectors))
    query_blocks, blocks = (max(1, -(-df.count() // rows)) for df, rows in ((queries, QUERY_BLOCK_ROWS), (vectors, BLOCK_ROWS)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.withColumn("qb", deal(query_blocks)).withColumn("vb", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = vectors.withColumn("vb", deal(blocks)).withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return block_nearest(asked.vec_id.to_numpy(), np.stack(asked.embedding), held.vec_id.to_numpy(), np.stack(held.embedding), k)

    found = left.groupBy("qb", "vb").cogroup(right.groupBy("qb", "vb")).applyInPandas(search, result)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, 20)
