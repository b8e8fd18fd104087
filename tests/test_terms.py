"""Counting terms per document, and weighting them."""

import math

import pytest

from quarry.operators.terms import count_terms
from quarry.operators.tfidf import TfidfModel, fit_tfidf


def test_terms_are_counted_over_all_rows_of_a_key(spark):
    docs = [(1, ["b", "a", "b"]), (2, ["a"]), (2, ["c", "a"]), (None, ["a"]), (None, ["a", "b"]), (3, []), (4, None), (5, ["", "é", None, ""])]
    found = count_terms(spark.createDataFrame(docs, "id long, terms array<string>"), "id", "terms").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, "a", 1), (1, "b", 2), (2, "a", 2), (2, "c", 1), (None, "a", 2), (None, "b", 1), (5, "", 2), (5, "é", 1)], key=str)


def test_terms_of_single_rows_are_counted_without_a_grouping(spark):
    docs = spark.createDataFrame([(1, ["b", "a", "b"]), (2, ["a"]), (None, ["a"])], "id long, terms array<string>")
    counts = count_terms(docs, "id", "terms")
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
    assert sorted(map(tuple, counts.collect()), key=str) == [(1, "a", 1), (1, "b", 2), (2, "a", 1), (None, "a", 1)]


def test_weights_are_shuffled_once(spark):
    docs = spark.createDataFrame([(1, "red wine"), (2, "red")], "id long, text string")
    idf = spark.createDataFrame([("red", 1.0), ("red wine", 2.0)], "term string, idf double")
    plan = TfidfModel(idf).transform(docs, "id", "text")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1


def test_weights_of_repeated_missing_and_empty_documents(spark):
    docs = spark.createDataFrame([(1, "red wine"), (1, "red"), (2, "red"), (3, ""), (4, None), (None, "red")], "id long, text string")
    found = {(r.id, r.term): r.weight for r in fit_tfidf(docs, "id", "text").transform(docs, "id", "text").collect()}
    # Five different keys: the missing one counts in the vocabulary but has no weights.
    red, rare = 2 * (math.log(6 / 4) + 1), math.log(6 / 2) + 1
    norm = math.sqrt(red ** 2 + 2 * rare ** 2)
    assert found == pytest.approx({(1, "red"): red / norm, (1, "wine"): rare / norm, (1, "red wine"): rare / norm, (2, "red"): 1.0})
