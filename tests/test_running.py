"""Running sums, vector search, the passage index and the concordance on small made-up rows, against plain Python."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.running import running_sums
from quarry.plans import retrieval
from quarry.session import work_dir


@pytest.mark.parametrize("descending", [False, True])
def test_running_sums_span_ranges(spark, descending):
    rows = [("hot", i * 7 % 1000 / 10, i % 5) for i in range(1000)] + [(None, float(i), 1) for i in range(3)] + [("one", 4.0, 9), ("one", None, 2)]
    got = running_sums(spark.createDataFrame(rows, "g string, v double, n long"), ["g"], "v", ["n"], descending).collect()
    groups = defaultdict(list)
    for g, v, n in rows:
        groups[g].append((v, n))
    assert len(got) == len(rows)
    for r in got:
        # NULL comes first in ascending order and last in descending order.
        place = {v: (v is not None, v or 0.0) for v, _ in groups[r.g]}
        upto = [n for v, n in groups[r.g] if (place[v] >= place[r.v] if descending else place[v] <= place[r.v])]
        assert (r.upto_n, r.all_n) == (sum(upto), sum(n for _, n in groups[r.g]))


def test_nearest_vectors_over_blocks_and_slices(spark):
    vectors = np.random.default_rng(3).integers(-2, 3, (2500, 3)).astype(float)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0, 0.0, 0.0])], "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in retrieval.knn_cosine(df, k=4, block_size=900).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.similarity))
    taken = np.flatnonzero(np.abs(vectors).sum(axis=1))
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    assert sorted(got) == taken.tolist()
    for q in taken[::97]:
        best = np.sort((unit[taken[taken != q]] @ unit[q]))[::-1][:4]
        assert np.allclose([s for _, s in got[q]], best) and q not in [v for v, _ in got[q]]


def test_index_sync_writes_only_what_differs(spark):
    index = retrieval.PassageIndex(spark, work_dir(spark, "index-test"))

    def synced(*rows):
        found = index.sync(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
        return {r.id: r.status for r in found.collect()}

    assert synced((1, "one"), (2, "two"), (3, None)) == {1: "new", 2: "new", 3: "new"}
    assert synced((1, "one"), (2, "second"), (4, "four")) == {1: "unchanged", 2: "changed", 4: "new"}
    written = spark.read.parquet(f"{index.root}/v=2")
    assert {(r.id, r.status) for r in written.collect()} == {(2, "changed"), (3, "removed"), (4, "new")}
    assert synced((1, "one"), (2, "second"), (3, "back"), (4, "four")) == {1: "unchanged", 2: "unchanged", 3: "new", 4: "unchanged"}
    assert index.current().where("embedding IS NULL").count() == 0


def test_merged_versions_give_the_same_answers(spark):
    """Made-up passages that come, change and go over nine versions; every third is merged into a snapshot."""
    index = retrieval.PassageIndex(spark, work_dir(spark, "index-test"), buckets=3, merge_after=2)
    states = []
    for step in range(9):
        rows = {i: f"text {i} {(step + i) // 4}" for i in range(20) if (i + step) % 5}
        found = index.sync(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), "doc_id", "text")
        hashes = {r.id: r.content_hash for r in found.collect()}
        assert set(hashes) == set(rows) and len(index.layers()) <= 2
        states.append(hashes)
    for version, hashes in enumerate(states, 1):
        assert {r.id: r.content_hash for r in index.current(version).collect()} == hashes
    plan = index.current().select("id", "content_hash")._jdf.queryExecution().executedPlan().toString()
    assert "embedding" not in plan
    assert {r.id: r.content_hash for r in index.lookup([3, 4, 99]).collect()} == {i: h for i, h in states[-1].items() if i in (3, 4)}


def test_inverted_lists_find_most_neighbours(spark, tables):
    lists = retrieval.InvertedLists(spark, work_dir(spark, "lists-test"))
    vectors = retrieval.build_index(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id", "text").checkpoint()
    filed = lists.build(vectors, "id", "embedding")
    asked = spark.read.parquet(f"{tables}/benchmark.parquet").select((-1 - retrieval.F.col("item_id")).alias("id"), "text")
    asked = retrieval.embed_text(asked, "text").checkpoint()
    pairs = lambda df: {(r.query_id, r.vec_id) for r in df.collect()}
    exact = pairs(retrieval.knn_between(asked, vectors, "id", "embedding"))
    count = filed.select("list").distinct().count()
    found = pairs(lists.search(asked, "id", "embedding"))
    print("lists", count, "recall", len(exact & found) / len(exact))
    assert len(exact & found) >= 0.9 * len(exact) and count > 16
    assert pairs(lists.search(asked, "id", "embedding", probes=count)) == exact


def test_first_rows_by_hash(spark):
    rows = spark.range(1_000).withColumn("v", F.col("id") * 2)
    wanted = rows.orderBy(F.xxhash64("id"), "id").collect()[:70]
    assert retrieval.first_by_hash(rows, 70).collect() == wanted
    assert retrieval.first_by_hash(rows.limit(0), 70).collect() == []
