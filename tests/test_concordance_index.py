"""The stored word-pair index: same answers as the concordance, from its own folders only."""

from __future__ import annotations

from quarry.plans import concordance_index
from tests.oracle import assert_matches


def test_index_matches_sql(spark, small_tables):
    assert_matches(concordance_index.indexed_concordance(spark, small_tables), concordance_index.INDEXED_CONCORDANCE_SQL, small_tables)


def test_search_reads_its_own_folders(spark, tmp_path):
    docs = spark.createDataFrame([(i, [f"w{i}", f"w{i + 1}"]) for i in range(300)], "doc_id long, tokens array<string>")
    path = f"{tmp_path}/index"
    concordance_index.build_index(docs, path)
    plan = concordance_index.matching_pairs(spark, path, spark.createDataFrame([(1, "w5 w6")], "item_id long, bigram string"))
    assert "PartitionFilters: [isnotnull(folder" in (text := plan._jdf.queryExecution().toString()) or "PartitionFilters: [(folder" in text
    assert [tuple(r) for r in plan.select("item_id", "position").collect()] == [(1, 0)]


def test_index_of_no_documents(spark, tmp_path):
    path = f"{tmp_path}/index"
    concordance_index.build_index(spark.createDataFrame([], "doc_id long, tokens array<string>"), path)
    assert concordance_index.search_index(spark, path, spark.createDataFrame([(1, "a b")], "item_id long, bigram string")).count() == 0
