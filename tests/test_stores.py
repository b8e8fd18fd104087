"""Store revenue and clustering jobs against DuckDB statements and hand-worked cases."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from quarry.operators import clustering
from quarry.plans import stores
from tests.oracle import assert_matches


def test_store_quarter_revenue(spark, tables):
    assert_matches(stores.store_quarter_revenue(spark, tables), stores.STORE_QUARTER_REVENUE_SQL, tables)


def test_feature_matrix(spark, tables):
    assert_matches(stores.store_feature_matrix(spark, tables), stores.STORE_FEATURE_MATRIX_SQL, tables)


def test_pair_distances(spark, tables):
    assert_matches(stores.store_pair_distances(spark, tables), stores.STORE_PAIR_DISTANCES_SQL, tables)


def test_revenue_json_export(spark, tables, tmp_path):
    out = stores.revenue_json_export(spark, tables, out_dir=str(tmp_path / "json"), max_records=50)
    assert_matches(out, stores.REVENUE_JSON_EXPORT_SQL, tables)


def _naive_ward(points):
    clusters = {i: (1, np.array(p, dtype=float)) for i, p in enumerate(points)}
    heights = []
    nxt = len(points)
    while len(clusters) > 1:
        best = None
        keys = sorted(clusters)
        for i in range(len(keys)):
            for j in range(i + 1, len(keys)):
                a, ca = clusters[keys[i]]
                b, cb = clusters[keys[j]]
                d = math.sqrt(2 * a * b / (a + b)) * np.linalg.norm(ca - cb)
                if best is None or d < best[0]:
                    best = (d, keys[i], keys[j])
        d, i, j = best
        a, ca = clusters.pop(i)
        b, cb = clusters.pop(j)
        clusters[nxt] = (a + b, (a * ca + b * cb) / (a + b))
        nxt += 1
        heights.append(d)
    return heights


def test_ward_small_case(spark):
    leaves = spark.createDataFrame([(0, [0.0]), (1, [1.0]), (2, [5.0])], "leaf long, vec array<double>")
    rows = clustering.ward_merges(leaves).orderBy("step").collect()
    assert [(r.left, r.right, r.size) for r in rows] == [(0, 1, 2), (2, 3, 3)]
    assert math.isclose(rows[1].height, 5.196152, rel_tol=1e-6)


def test_ward_matches_naive(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(40, 3)).round(3)
    leaves = spark.createDataFrame([(i, [float(x) for x in p]) for i, p in enumerate(pts)], "leaf long, vec array<double>")
    merges = clustering.ward_merges(leaves).orderBy("step").collect()
    got = [r.height for r in merges]
    assert np.allclose(sorted(got), sorted(_naive_ward(pts)))
    assert all(got[i] <= got[i + 1] + 1e-12 for i in range(len(got) - 1))
    sizes = {i: 1 for i in range(40)}
    for r in merges:
        sizes[40 + r.step] = sizes[r.left] + sizes[r.right]
        assert r.size == sizes[40 + r.step]


def test_cut_and_elbow(spark):
    leaves = spark.createDataFrame([(0, [0.0]), (1, [1.0]), (2, [5.0]), (3, [5.5])], "leaf long, vec array<double>")
    merges = clustering.ward_merges(leaves).checkpoint()
    cut = {r.leaf: r.cluster for r in clustering.cut_tree(merges, 4, k=2).collect()}
    assert cut[0] == cut[1] and cut[2] == cut[3] and cut[0] != cut[2]
    el = clustering.elbow(merges).collect()[0]
    assert el.k == 2


def test_clusters_partition_and_profiles(spark, small_tables):
    tables = small_tables
    cl = stores.store_clusters(spark, tables)
    n = cl.count()
    assert cl.select("store_id").distinct().count() == n
    assert cl.agg(F.countDistinct("cluster")).collect()[0][0] == min(12, n)
    prof = stores.store_cluster_profiles(spark, tables)
    assert prof.agg(F.countDistinct("cluster")).collect()[0][0] == min(12, n)
    coph = stores.store_cophenetic_correlation(spark, tables).collect()[0]
    assert coph.pairs == n * (n - 1) // 2 and 0 < coph.correlation <= 1
