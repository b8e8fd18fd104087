"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints of 64 bits that differ in at most three are cut into two halves:
one half then differs by at most one bit.  Each half is indexed under its 32
variants with one bit cleared, so such a pair shares a variant.  Variants are
matched by equality and the whole fingerprints verified.  Members of a
variant are joined by a chain of links, not by all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.sources.tables import read_table

HASH_SEED = 42
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
SHINGLES_AT_ONCE = 1 << 16
#: Up to so many members, a variant's pairs are compared directly.
SMALL_GROUP = 8


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned fingerprint: a bit is set if it is set in over half the shingle hashes.

    A-Z are lower-cased and words split at ASCII white space.  Fewer words than a shingle
    has make one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(words, lambda end, word: end + 1 + len(word), initial=-1))
    size = min(shingle_words, len(words))
    total, counts = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, SHINGLES_AT_ONCE):
        upto = min(total, at + SHINGLES_AT_ONCE)
        hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i + 1:j], HASH_SEED) for i, j in zip(ends[at:upto], ends[at + size:upto + size])),
                             "<u8", upto - at)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprint(df: DataFrame, text: str, shingle_words: int = 3) -> DataFrame:
    """Adds ``fingerprint`` as a signed 64-bit number; NULL texts have 0."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((simhash(t, shingle_words) for t in texts), np.uint64, len(texts)).view(np.int64))

    return df.withColumn("fingerprint", fingerprints(text))


def chained(members: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among the members, fewer than there are members."""
    links, rest = [], members
    while rest.size > 1:
        reached, rest = [rest[:1]], rest[1:]
        while reached and rest.size:
            for one in reached.pop():
                near = np.bitwise_count(rest ^ one) <= max_bits
                if near.any():
                    links.append((np.full(int(near.sum()), one), rest[near]))
                    reached.append(rest[near])
                    rest = rest[~near]
    return links


def group_links(keys: np.ndarray, members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Verified links among the members of each key; keys come sorted."""
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sizes = np.diff(np.r_[starts, keys.size])
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    found = []
    for apart in range(1, min(SMALL_GROUP, int(sizes.max()))):
        near = (keys[apart:] == keys[:-apart]) & small[apart:] & (np.bitwise_count(members[apart:] ^ members[:-apart]) <= max_bits)
        found.append((members[apart:][near], members[:-apart][near]))
    for at in np.flatnonzero(sizes > SMALL_GROUP):
        found += chained(members[starts[at]:starts[at] + sizes[at]], max_bits)
    return tuple(np.concatenate([f[side] for f in found] or [members[:0]]) for side in (0, 1))


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` (3 at most) of each other.

    ``fingerprints`` has distinct values in ``fingerprint``.  A task streams the
    variants in order and holds one variant's fingerprints at a time, 8 bytes
    each; copies of a text share a fingerprint and add nothing.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find fingerprints that differ by at most 3 bits")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def out() -> pa.RecordBatch:
            a, b = group_links(*(np.concatenate(x) for x in zip(*held)), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            keys, members = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or keys[0] != held[-1][0][-1]):
                held.append((keys[:cut], members[:cut]))
                yield out()
                held = []
            elif cut:
                held = [(keys[:cut], members[:cut])]
                yield out()
                held = []
            held.append((keys[cut:], members[cut:]))
        if held:
            yield out()

    half = "if(v < 32, shiftrightunsigned(fingerprint, 32), fingerprint & 4294967295L)"
    variants = (fingerprints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("v"))
                .selectExpr(f"shiftleft(CAST(v AS BIGINT), 32) | ({half} & ~shiftleft(1L, v % 32)) AS variant", "fingerprint"))
    return variants.repartition("variant").sortWithinPartitions("variant").mapInArrow(linked, "a long, b long").distinct()


def near_duplicates(df: DataFrame, doc_id: str, text: str, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed) and ``component_id``, the smallest id reachable over near fingerprints.

    Texts without words all have fingerprint 0 and are linked like any other.
    NULL ids are returned; they never name a component unless it has no other id.
    """
    printed = with_fingerprint(df.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words).drop("text").checkpoint()
    classes = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(classes.select("fingerprint"), max_bits))
    rooted = classes.join(roots, classes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    components = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(components, "root").select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
