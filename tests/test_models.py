"""The model jobs: quality on held-out rows, laws of their outputs, and a worked logistic case."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from quarry.plans import repeat_purchase, rider_models


def test_leaf_rules_split_the_training_riders(spark, tables):
    leaves = rider_models.rider_tree_leaf_segments(spark, tables).collect()
    rows = rider_models.model_rows(spark.read.parquet(f"{tables}/riders.parquet")).where("split = 'train'")
    assert 1 < len(leaves) <= 32 and sum(x.rows for x in leaves) == rows.count()
    for leaf in leaves:
        assert rows.where(leaf.rule).agg(F.count("*"), F.sum("label")).first() == (leaf.rows, leaf.active_rows)


def test_folds_and_cities(spark, tables):
    folds = {r.fold: r for r in rider_models.rider_tree_cross_validation(spark, tables).collect()}
    assert set(folds) == set(range(11)) and folds[0].rows == sum(folds[i].rows for i in range(1, 11))
    assert math.isclose(folds[0].accuracy, sum(folds[i].accuracy for i in range(1, 11)) / 10)
    assert all(r.auc >= 0.65 for r in rider_models.rider_trees_by_city(spark, tables).collect())


def test_logit_of_two_groups(spark):
    """One 0/1 column alone: the coefficient is the log odds of its rows, the variance 1/successes + 1/failures."""
    rows = spark.createDataFrame([(1, 1.0, 0.0)] * 30 + [(0, 1.0, 0.0)] * 10 + [(1, 0.0, 0.0)] * 5 + [(0, 0.0, 0.0)] * 9, "label int, x double, flat double")
    x, flat = repeat_purchase.logit_summary(rows, ["x", "flat"])
    assert math.isclose(x[1], math.log(3), rel_tol=1e-6) and math.isclose(x[2], math.sqrt(1 / 30 + 1 / 10), rel_tol=1e-6)
    assert math.isclose(x[4], math.erfc(x[3] / math.sqrt(2))) and flat == ("flat", *[None] * 6)


def test_boosting_takes_the_setting_that_ranks_better(spark, large_tables):
    rows, names = repeat_purchase.model_rows(spark.read.parquet(f"{large_tables}/order_lines.parquet"))
    found = repeat_purchase.boosted_settings(rows, names)
    model, chosen_by, test = max(found.values(), key=lambda x: x[1])
    assert set(found) == {"deep", "small"} and chosen_by == max(x[1] for x in found.values())
    assert rows.where("split = 'test'").count() >= 2000 and test >= 0.55
    assert [x[0].stages[-1].getNumTrees for x in found.values()] <= [200, 5]
