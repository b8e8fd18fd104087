"""Joining documents by the Jaccard similarity of their n-grams, as a blocked sparse matrix product.

Documents are the rows and n-grams the columns of an incidence matrix; its product
with itself holds the overlap of every two documents.  Only blocks of rows that can
link are multiplied.  Two linked sets differ in few n-grams: with the n-grams
dealt by their hash into more ranges than that, the sets agree in a whole range.
Documents that share a range's content therefore form a group, and a group that
is too large for one task is cut into parts by size, of which every two meet that can hold a link.
Within a block, overlaps are summed column by column until no document
can reach the bound that the sizes set.

Documents with the same set count as one row.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.session import work_dir
from quarry.sources.tables import read_table

#: N-grams of a block, each row counted as ``ROW_WEIGHT`` more.
BLOCK_WEIGHT, ROW_WEIGHT = 1 << 18, 64
#: Columns summed before the bounds are looked at again.
COLUMNS_AT_ONCE = 512
#: Up to so many documents of groups, their 8-byte keys go to every task, so that only their texts are shuffled.
SENT_KEYS = 1 << 21
#: Words whose hash is remembered before all are forgotten.
REMEMBERED = 500_000


class WordHashes(dict):
    """The 64-bit hash of every word seen."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def scattered(x: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers that leaves no pattern."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def ngram_set(text: bytes | None, size: int, hashes: WordHashes) -> np.ndarray:
    """The distinct n-gram hashes in order; A-Z are lower-cased, words part at ASCII white space, fewer words make one n-gram."""
    if len(hashes) > REMEMBERED:
        hashes.clear()
    words = (text or b"").lower().split()
    held = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    mixed = np.full(len(words) - size + 1 if words else 0, size, np.uint64)
    for at in range(size):
        mixed = scattered(mixed + held[at:at + len(mixed)])
    return np.unique(mixed)


class SizeClasses:
    """Classes of set sizes: linked sets lie in the same class or in neighbours."""

    def __init__(self, percent: int):
        self.percent, self.begins = percent, [1]
        while self.begins[-1] < 1 << 40:
            self.begins.append(max(self.begins[-1] + 1, -(-self.begins[-1] * max(125 * percent, 10_000) // (100 * percent))))

    def of(self, size: int) -> int:
        return bisect_right(self.begins, size) - 1

    def differences(self, number: int) -> int:
        """N-grams that only one of two linked sets holds, at most, if neither is larger than this class allows."""
        return (100 - self.percent) * 2 * (self.begins[number + 1] - 1) // (100 + self.percent)

    def signatures(self, held: np.ndarray) -> np.ndarray:
        """Numbers of which two linked sets share at least one: contents of hash ranges.

        There are more ranges than differences, and more still by ``spare``, so that
        a set with no more than ``spare`` empty ranges agrees with any linked
        one in a range that is not empty.  A set with more of them is dealt
        again in another way, also by its partner if that has the same trouble.
        """
        own, found = self.of(len(held)), []
        upper = 100 * len(held) >= self.percent * self.begins[own + 1]
        for number in range(own, own + 1 + upper):
            differences = self.differences(number)
            spare = 1 + differences // 100
            ranges = differences + 1 + spare
            for deal in range(64 if differences else 0):
                dealt = held if not deal else np.sort(scattered(held + np.uint64(deal)))
                place = (dealt >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
                found.append(scattered(np.add.reduceat(dealt, starts) + scattered(place[starts] + np.uint64((number << 6 | deal) << 40))))
                if ranges - len(starts) <= spare:
                    break
        return np.concatenate(found) if found else held[:0]


def linked_rows(rows: list[np.ndarray], side: np.ndarray, copies: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row the smallest row it is connected to, and how many documents it links with.

    Rows meet only if their ``side`` differs, or all of them if there is one side.
    """
    sizes, count = np.array([len(r) for r in rows]), len(rows)
    _, columns = np.unique(np.concatenate(rows), return_inverse=True)
    holders = np.repeat(np.arange(count), sizes)[np.argsort(columns, kind="stable")]
    begins = np.r_[0, np.cumsum(np.bincount(columns))]
    own = np.split(columns, np.cumsum(sizes)[:-1])
    root, links, both = np.arange(count), np.zeros(count, np.int64), side.min() != side.max()
    for row in range(count):
        met = side != side[row] if both else np.arange(count) != row
        met &= np.arange(count) > row
        overlap = np.zeros(count, np.int64)
        for at in range(0, sizes[row], COLUMNS_AT_ONCE):
            wanted = own[row][at:at + COLUMNS_AT_ONCE]
            lengths = begins[wanted + 1] - begins[wanted]
            places = np.repeat(begins[wanted] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
            overlap += np.bincount(holders[places], minlength=count)
            left = max(0, sizes[row] - at - COLUMNS_AT_ONCE)
            met &= (overlap + left) * (100 + percent) >= percent * (sizes[row] + sizes)
            if not met.any():
                break
        near = np.flatnonzero(met)
        if near.size:
            links[row] += copies[near].sum()
            links[near] += copies[row]
            joined = np.unique(root[np.r_[row, near]])
            root[np.isin(root, joined)] = joined[0]
    return root, links


def read_sets(docs: DataFrame, size: int, classes: SizeClasses) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n`` n-grams, ``class``, ``digest`` of the set and its ``signatures``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [ngram_set(text.as_py(), size, hashes) for text in batch.column(2)]
            signed = [classes.signatures(s) if len(s) else s for s in sets]
            ends = np.r_[0, np.cumsum([len(s) for s in signed])]
            digests = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64)
            flat = np.concatenate(signed or [np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(s) for s in sets], pa.int64()), pa.array([classes.of(len(s)) for s in sets], pa.int32()),
                 pa.array(digests.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                ["doc_id", "text_hash", "n", "class", "digest", "signatures"])

    return docs.mapInArrow(read, "doc_id long, text_hash long, n long, class int, digest long, signatures array<long>")


def row_blocks(rows: DataFrame) -> DataFrame:
    """The blocks of every set in a group: ``digest``, ``blocks`` and the ``part`` it stands for in them.

    ``rows`` has ``root`` (the group), ``digest``, ``n`` and ``class``.  Groups that fit one block share blocks.
    """
    weight = F.sum(F.col("n") + ROW_WEIGHT)
    parts = rows.groupBy("root", "class").agg(weight.alias("weight")).withColumn("parts", F.ceil(F.col("weight") / BLOCK_WEIGHT).cast("int"))
    groups = parts.groupBy("root").agg(F.sum("weight").alias("total"), F.map_from_entries(F.collect_list(F.struct("class", "parts"))).alias("parts")).checkpoint()
    small = F.col("total") <= BLOCK_WEIGHT
    shared = -(-(groups.where(small).agg(F.sum("total")).first()[0] or 0) * 2 // BLOCK_WEIGHT)
    pairs = F.expr("flatten(transform(array(class - 1, class, class + 1), c -> if(coalesce(parts[c], 0) = 0, array(), transform(sequence(0, parts[c] - 1),"
                   " p -> if((c, p) < (class, part), struct(root, c AS c1, p AS p1, class AS c2, part AS p2),"
                   " struct(root, class AS c1, part AS p1, c AS c2, p AS p2))))))")
    together = F.expr(f"array(struct(pmod(xxhash64(root), {max(shared, 1)}) AS root, -1 AS c1, 0 AS p1, -1 AS c2, 0 AS p2))")
    placed = rows.join(groups, "root").withColumn("part", F.expr("CAST(pmod(xxhash64(digest, 1), parts[class]) AS int)"))
    return placed.select("digest", F.when(small, together).otherwise(pairs).alias("blocks"),
                         F.when(small, F.lit(0)).otherwise(F.col("class") * 1_000_000 + F.col("part")).alias("side"))


def join_similar(df: DataFrame, doc_id: str, text: str, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_ngrams``, ``component_id`` and ``links``, one row per row of ``df``.

    Two documents link if their sets of ``size``-word n-grams share at least ``percent``
    of what either holds.  ``component_id`` is the smallest id reachable by links, and
    ``links`` counts the other documents linked directly.  Texts without words, and NULL,
    link with nothing.  NULL ids are returned and name a component only if it has no other id.  Other columns are not read.
    """
    classes = SizeClasses(percent)
    docs = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).cast("binary").alias("text"))
    rows = read_sets(docs, size, classes).checkpoint()
    # One row per distinct set, so that copies of a text add nothing below.
    sets = rows.where("n > 0").groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash")).alias("holder"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
                                                     F.first("n").alias("n"), F.first("class").alias("class"), F.first("signatures").alias("signatures")).checkpoint()
    # Sorted by signature, the rows of one stream by: each needs only the first set that has it.
    first = F.first("digest").over(Window.partitionBy("signature").orderBy("digest"))
    groups = connected_components(sets.select("digest", F.explode("signatures").alias("signature")).select(F.col("digest").alias("a"), first.alias("b")).where("a > b"))
    sets = sets.drop("signatures")
    grouped = groups.withColumnRenamed("node", "digest").join(sets, "digest").checkpoint()
    # As a written table its size is known, so the texts are shuffled only if it is too large to send around.
    folder = work_dir(df.sparkSession, "ngram-blocks")
    grouped.join(row_blocks(grouped), "digest").select("digest", "copies", "blocks", "side", "holder.*").write.parquet(folder)
    routes = df.sparkSession.read.parquet(folder).withColumnsRenamed({"doc_id": "__id", "text_hash": "__hash"})
    if routes.count() <= SENT_KEYS:
        sought = routes.select(F.xxhash64("__id", "__hash").alias("__key"))
        docs = docs.join(F.broadcast(sought), F.xxhash64("doc_id", "text_hash") == F.col("__key"), "left_semi")
    held = (docs.join(routes, (F.col("text_hash") == F.col("__hash")) & F.col("doc_id").eqNullSafe(F.col("__id")))
            .select("digest", "copies", "side", "text", F.explode("blocks").alias("block")))

    def multiply(block: pa.Table) -> pa.Table:
        digests, first = np.unique(block["digest"].to_numpy(), return_index=True)  # a repeated row comes more than once
        hashes = WordHashes()
        texts = block["text"]
        root, links = linked_rows([ngram_set(texts[i].as_py(), size, hashes) for i in first.tolist()], block["side"].to_numpy()[first],
                                  block["copies"].to_numpy()[first], percent)
        kept = np.flatnonzero(links)
        return pa.table({"a": digests[kept], "b": digests[root[kept]], "links": links[kept]})

    found = held.groupBy("block").applyInArrow(multiply, "a long, b long, links long").checkpoint()
    near = connected_components(found.select("a", "b")).withColumnRenamed("node", "digest")
    counted = found.groupBy(F.col("a").alias("digest")).agg(F.sum("links").alias("near"))
    rooted = sets.join(near, "digest", "left").join(counted, "digest", "left").withColumn("root", F.coalesce("root", "digest"))
    named = (rooted.join(rooted.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
             .select("digest", "component_id", (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links")))
    alone = F.col("n") == 0
    return (rows.drop("signatures").join(named, "digest", "left")
            .select("doc_id", F.col("n").alias("n_ngrams"), F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
                    F.when(alone, F.lit(0)).otherwise(F.col("links")).cast("long").alias("links")))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose sets of three-word shingles agree to nine tenths, as components."""
    return join_similar(read_table(spark, folder, "documents"), "doc_id", "text", 3, 90).withColumnRenamed("n_ngrams", "n_shingles")
