"""Ranked search against a plain loop over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import ranked_search
from quarry.llm.ranked_search import DocumentTree, benchmark_matches, partial_scores, rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    count, length = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        asked, scored = TERM.findall((text or "").translate(LOWER)), []
        for i, c in held:
            m = 75 + 25 * sum(c.values()) * count // length
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in asked if c[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        rows += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return rows


def found(df) -> list[tuple]:
    return [tuple(r) for r in df.orderBy("item_id", "rank").collect()]


@pytest.mark.parametrize("items_at_once", [1000, 4])
def test_ranks_equal_a_plain_search(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(ranked_search, "ITEMS_AT_ONCE", items_at_once)
    rng = random.Random(8)
    words = [f"w{i}" for i in range(40)] + ["É", "中", "x-Y", "don't", "\x1c", "A1"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.15)), len(words) - 1)] for _ in range(n))
    docs = [(i, text(rng.randrange(1, 60))) for i in range(700)]
    docs += [(1000 + i, docs[5][1]) for i in range(40)] + [(2000, None), (2001, ""), (2002, " .,"), (2003, "w1 W2 " * 30_000), (None, "w1 w2 w3")]
    items = [(i, text(12)) for i in range(8)] + [(20, None), (21, ""), (22, "nowhere"), (23, "w3 w3 W3"), (24, docs[5][1])]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert found(rank_documents(df, asked, 20)) == plain(docs, items, 20)
    assert rank_documents(df.limit(0), asked).count() == 0 and rank_documents(df, asked.limit(0)).count() == 0


def test_subtrees_bound_their_documents():
    rng = np.random.default_rng(2)
    sets = [np.flatnonzero(rng.random(30) < rng.random() * 0.6) for _ in range(1500)] + [np.arange(30)] * 100
    starts = np.r_[0, np.cumsum([len(s) for s in sets])]
    tf, m, weights = rng.integers(1, 9, starts[-1]), rng.integers(75, 300, len(sets)), rng.integers(1, 5000, 30)
    tree = DocumentTree(np.arange(len(sets)), m, starts, np.concatenate(sets), tf, 30)
    scores, reach = partial_scores(tree.tf, tree.m, weights), partial_scores(tree.most, tree.least, weights)
    for (low, high), bound, below in zip(tree.ranges, reach, tree.children):
        assert scores[low:high].max() <= bound
        assert not below or [tree.ranges[b][0] for b in below] + [high] == [low] + [tree.ranges[b][1] for b in below]
    none = np.zeros(0, np.int64)
    ids, best = tree.search(np.arange(30), weights, (none, none), 20)
    order = np.lexsort((tree.ids, -scores))[:20]
    assert ids.tolist() == tree.ids[order].tolist() and best.tolist() == scores[order].tolist()


def test_benchmark_items_find_documents(spark, small_tables):
    read = lambda name: [tuple(r) for r in spark.read.parquet(f"{small_tables}/{name}.parquet").select(*(["doc_id", "text"] if name == "documents" else ["item_id", "text"])).collect()]
    assert found(benchmark_matches(spark, small_tables)) == plain(read("documents"), read("benchmark"), 20)
