"""Ranked lexical search with a document FP-tree.

Documents keep only the terms that some item asks for, the most frequent first.
Sorted by these vectors, documents that begin alike lie side by side and share a path of
a prefix tree.  Every subtree knows the greatest frequency of each term and the
smallest length factor in it, so it can tell the best score that any of its
documents may reach.  Each item walks the tree depth first, best subtree first, and leaves
out the subtrees that cannot reach the documents found so far.

Each task builds its trees over a bounded number of documents and keeps the best
of them per item; only these are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Items that share their trees; more are searched in further passes.
ITEMS_AT_ONCE = 1_000
#: Documents times terms that one tree holds.
TREE_CELLS = 1 << 23
#: Documents scored together at the end of a path.
LEAF_DOCUMENTS = 32
#: ASCII letters in lower case and digits; all other ASCII characters part terms.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and any other characters beyond ASCII."""
    return (text or b"").translate(FOLDED).split()


def partial_scores(tf: np.ndarray, m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score per row from its term frequencies (a column per weight) and its length factor, in whole numbers."""
    return (1_000_000_000 * tf // np.maximum(1000 * tf + 12 * m[:, None], 1)) @ weights


class DocumentTree:
    """A prefix tree over documents given by frequency-ordered term vectors.

    ``starts`` cuts ``terms`` (ascending within a document) and ``tf`` into documents.
    A node is a range of the sorted documents; small neighbours below one node are kept together.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, tf: np.ndarray, width: int):
        keys = [terms[a:b].astype(">u4").tobytes() for a, b in zip(starts[:-1], starts[1:])]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)
        dense = np.zeros((len(ids), width), np.int64)
        dense[np.repeat(np.arange(len(ids)), np.diff(starts)), terms] = tf
        self.ids, self.m, self.tf = ids[order], m[order], dense[order]
        shared = np.zeros(len(ids), np.int64)  # terms at the front that a document shares with the one before
        for i in range(1, len(order)):
            a, b = (terms[starts[j]:starts[j + 1]] for j in order[i - 1:i + 1])
            apart = np.flatnonzero(a[:len(b)] != b[:len(a)])
            shared[i] = apart[0] if apart.size else min(len(a), len(b))
        self.ranges, self.children = [(0, len(ids))], [[]]
        waiting = [0]
        while waiting:
            node = waiting.pop()
            low, high = self.ranges[node]
            if high - low <= LEAF_DOCUMENTS:
                continue
            inner = shared[low + 1:high]
            cuts = [low, *(low + 1 + np.flatnonzero(inner == inner.min())), high]
            begin = low
            for at, after in zip(cuts[1:], cuts[2:] + [None]):
                if after is None or after - begin > LEAF_DOCUMENTS:
                    self.children[node].append(len(self.ranges))
                    if (begin, at) != (low, high):
                        waiting.append(len(self.ranges))
                    self.ranges.append((begin, at))
                    self.children.append([])
                    begin = at
        self.most = np.zeros((len(self.ranges), width), np.int64)
        self.least = np.zeros(len(self.ranges), np.int64)
        for node in range(len(self.ranges) - 1, -1, -1):  # children have greater numbers
            below, (low, high) = self.children[node], self.ranges[node]
            self.most[node] = self.most[below].max(axis=0) if below else self.tf[low:high].max(axis=0)
            self.least[node] = self.least[below].min() if below else self.m[low:high].min()

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best of ``best`` and this tree, highest first, ties by id."""
        reach = partial_scores(self.most[:, terms], self.least, weights)
        ids, scores = best
        waiting = [0]
        while waiting:
            node = waiting.pop()
            if reach[node] < (scores[-1] if len(scores) == k else 1):
                continue
            if self.children[node]:
                waiting += sorted(self.children[node], key=reach.__getitem__)
                continue
            low, high = self.ranges[node]
            found = partial_scores(self.tf[low:high, terms], self.m[low:high], weights)
            ids, scores = (np.concatenate(x) for x in ((ids, self.ids[low:high][found > 0]), (scores, found[found > 0])))
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids, scores


def restricted_vectors(docs: DataFrame, doc_id: str, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``n`` (all its terms), and ``terms`` with ``tf`` for those in the vocabulary; documents without terms are left out."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, sizes, terms, tf = [], [], [], []
            for held in batch.column(1):
                words = terms_of(held.as_py())
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int32, len(words))
                values, counts = np.unique(known[known >= 0], return_counts=True)
                lengths.append(len(words))
                sizes.append(len(values))
                terms.append(values)
                tf.append(counts)
            ends = pa.array(np.r_[0, np.cumsum(sizes)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x or [np.zeros(0)]).astype(np.int32))) for x in (terms, tf)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n", "terms", "tf"])

    return (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(read, "doc_id long, n long, terms array<int>, tf array<int>").where("n > 0"))


def document_frequencies(vectors: DataFrame) -> dict[int, int]:
    """Documents that hold each term, counted per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(batch.column(0).flatten().to_numpy(), minlength=len(held))
            more[:len(held)] += held
            held = more
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(held[seen], pa.int64())], ["term", "df"])

    rows = vectors.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect()
    return {r.term: r.df for r in rows}


def search_items(docs: DataFrame, doc_id: str, text: str, items: list[tuple[int, str | None]], k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: each task's best documents for every item."""
    asked = {item: Counter(terms_of((words or "").encode())) for item, words in items}
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*asked.values())))}
    vectors = restricted_vectors(docs, doc_id, text, vocabulary).checkpoint()
    total, length = vectors.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    df = document_frequencies(vectors)
    # The most frequent term has number 0; terms that no document holds, or whose weight is 0, score nothing.
    weight = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in df.items()}
    place = {t: i for i, t in enumerate(sorted((t for t in df if weight[t] > 0), key=lambda t: (-df[t], t)))}
    renumbered = np.full(len(vocabulary), -1, np.int64)
    renumbered[list(place)] = list(place.values())
    queries = []
    for item, counts in asked.items():
        held = [(place[t], n * weight[t]) for term, n in counts.items() if (t := vocabulary[term]) in place]
        if held:
            queries.append((item, *np.array(held, np.int64).T))
    at_once = max(LEAF_DOCUMENTS, TREE_CELLS // max(1, len(place)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item, *_ in queries}
        for whole in batches:
            for at in range(0, whole.num_rows, at_once):
                batch = whole.slice(at, at_once)
                terms, tf = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
                rows = np.repeat(np.arange(batch.num_rows), batch.column(2).value_lengths().to_numpy())
                terms = renumbered[terms]
                order = np.lexsort((terms, rows))
                order = order[terms[order] >= 0]
                starts = np.r_[0, np.cumsum(np.bincount(rows[order], minlength=batch.num_rows))]
                m = 75 + 25 * batch.column(1).to_numpy() * total // length
                tree = DocumentTree(batch.column(0).to_numpy(), m, starts, terms[order], tf[order], len(place))
                for item, wanted, weights in queries:
                    best[item] = tree.search(wanted, weights, best[item], k)
        found = [(np.full(len(ids), item), ids, scores) for item, (ids, scores) in best.items()]
        columns = [np.concatenate(x).astype(np.int64) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item_id", "doc_id", "score"])

    return vectors.where("doc_id IS NOT NULL").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents.

    ``items`` (``item_id``, ``text``) is a set of questions that the driver reads
    ``ITEMS_AT_ONCE`` at a time; ids are distinct.  Only documents with a score
    above 0 count; equal scores go by ascending id.  NULL and empty texts, on either side, match nothing.  Documents without an id count in the
    statistics, but are not returned.
    """
    found = None
    asked = items.where("item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text").orderBy("item_id").toLocalIterator()
    block: list[tuple[int, str | None]] = []
    for row in chain(asked, [None]):
        if row is not None:
            block.append((row.item_id, row.text))
        if block and (row is None or len(block) == ITEMS_AT_ONCE):
            part = search_items(docs, doc_id, text, block, k)
            found, block = part if found is None else found.unionByName(part), []
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match every benchmark item best."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 20)
