"""The corpus pipeline: every stage's decisions take effect, odd rows pass, columns stay."""

from __future__ import annotations

import corpus_pipeline


def test_stages_hand_on_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    columns = docs.columns
    rows = docs.unionByName(docs.limit(3)).unionByName(docs.limit(1).selectExpr("NULL AS doc_id", "NULL AS text", "lang", "NULL AS source", "n_chars")).checkpoint()
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        rows = stage(spark, rows, small_tables).checkpoint()
        counts.append(rows.count())
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert rows.columns == columns
        if stage is corpus_pipeline.keep_one_of_each:
            assert rows.count() == rows.select("doc_id").distinct().count()
    assert docs.count() + 4 >= counts[0] == counts[1] > counts[2] > 0
    assert rows.where("n_tokens > 0 AND decoded <> ''").count() > 0


def test_run_on_tables_and_empty_table(spark, small_tables):
    assert corpus_pipeline.run(spark, small_tables).count() > 0
    empty = spark.read.parquet(f"{small_tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, small_tables).count() == 0


def test_unrelated_texts_stay_whatever_their_ids(spark):
    """Made-up texts: some without an id, some under one id, and near copies."""
    text = lambda name: " ".join(f"{name}{i}" for i in range(80))
    rows = [(None, text("a")), (None, text("b")), (1, text("c")), (1, text("d")), (1, text("d")), (3, text("e")), (2, text("e")), (None, text("e"))]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", None), ("b", None), ("c", 1), ("d", 1), ("e", 2)]
