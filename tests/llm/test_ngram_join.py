"""The n-gram join against all pairs of small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import ngram_join
from quarry.llm.ngram_join import SizeClasses, join_similar, linked_rows, similar_documents


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain(docs: list[tuple], size: int, percent: int) -> list[tuple]:
    """Rows of id, set size, smallest id reachable and number of links, by comparing every two documents."""
    sets = [shingles(t, size) for _, t in docs]
    near = [[j for j, b in enumerate(sets) if i != j and a and 100 * len(a & b) >= percent * len(a | b)] for i, a in enumerate(sets)]
    rows, component = [], [None] * len(docs)
    for i in range(len(docs)):
        if component[i] is None:
            reached, waiting = {i}, [i]
            while waiting:
                new = set(near[waiting.pop()]) - reached
                reached |= new
                waiting += new
            ids = [docs[j][0] for j in reached if docs[j][0] is not None]
            for j in reached:
                component[j] = (min(ids) if ids else None,)
        rows.append((docs[i][0], len(sets[i]), component[i][0], len(near[i])))
    return rows


def copies(rng: random.Random, groups: int, most: int) -> list[str]:
    """Made-up texts of 1 to 120 words, each with copies in which some words are replaced, added or left out."""
    texts = []
    for _ in range(groups):
        base = [f"w{rng.randrange(2000)}" for _ in range(rng.choice([1, 2, 3, 8, 11, 12, 20, 21, 30, 60, 120]))]
        for _ in range(rng.randrange(1, most)):
            words = list(base)
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(words) + 1)
                words[at:at + rng.randrange(2)] = [f"w{rng.randrange(2000)}"] * rng.randrange(2)
            texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("size, percent, block", [(3, 90, 1 << 18), (3, 90, 3000), (5, 80, 3000), (1, 50, 1 << 18)])
def test_components_and_links_equal_all_pairs(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(ngram_join, "BLOCK_WEIGHT", block)
    monkeypatch.setattr(ngram_join, "SENT_KEYS", 0 if size == 5 else 1 << 21)
    rng = random.Random(size + percent)
    docs = list(enumerate(copies(rng, 60, 12) + copies(rng, 2, 120)))
    docs += [(9000, None), (9001, " \n"), (9002, ""), (None, docs[7][1]), (None, "alone without id"), (9003, docs[7][1]), (9003, docs[7][1]), (9004, "Long " * 40_000)]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, links int")
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(map(tuple, join_similar(df, "doc_id", "text", size, percent).collect()), key=key) == sorted(plain(docs, size, percent), key=key)
    assert join_similar(df.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90, 97])
def test_linked_sets_share_a_signature(percent):
    rng, classes, tried = np.random.default_rng(percent), SizeClasses(percent), 0
    for _ in range(4000):
        held = np.unique(rng.integers(0, 1 << 63, rng.integers(1, 400)).astype(np.uint64))
        most = (100 - percent) * 2 * len(held) // (100 + percent)
        gone = rng.integers(0, most + 1)
        other = np.unique(np.r_[rng.permutation(held)[gone:], rng.integers(0, 1 << 63, max(0, most - gone)).astype(np.uint64)])
        both = len(np.intersect1d(held, other))
        if 100 * both >= percent * (len(held) + len(other) - both) and both < max(len(held), len(other)):
            tried += 1
            assert abs(classes.of(len(held)) - classes.of(len(other))) <= 1
            assert np.intersect1d(classes.signatures(held), classes.signatures(other)).size
    assert tried > 500


def test_sides_meet_only_each_other():
    row = np.arange(50, dtype=np.uint64)
    root, links = linked_rows([row, row, row, row + np.uint64(99)], np.array([0, 0, 1, 1]), np.array([1, 2, 4, 8]), 90)
    assert root.tolist() == [0, 0, 0, 3] and links.tolist() == [4, 4, 3, 0]


def test_documents_equal_all_pairs(spark, small_tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(map(tuple, similar_documents(spark, small_tables).collect())) == sorted(plain(docs, 3, 90))
