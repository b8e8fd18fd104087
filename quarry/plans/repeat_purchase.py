"""Will a new customer order again: tree ensembles and a logistic regression on the first order."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import seeded_unit
from quarry.operators import trees
from quarry.operators.evaluation import roc_curve
from quarry.plans.orders import first_order_table
from quarry.session import work_dir
from quarry.sources.tables import read_table

TEST_SHARE, SPLIT_SEED, KEPT_FEATURES = 0.2, 42, 20
KEYS = ["customer_id", "order_date"]
#: Trees at most, depth and learning rate of the two ways to boost.
BOOST_SETTINGS = {"deep": (200, 30, 0.5), "small": (5, 3, 0.01)}
BOOST_SAMPLE = 0.5
#: Parts of the training customers that end the boosting, and that choose between the settings.
STOP_SHARE, CHOICE_SHARE = 0.15, 0.25


def model_rows(lines: DataFrame) -> tuple[DataFrame, list[str]]:
    """First orders with one revenue column per category, the label and the split, and the names of the inputs."""
    first = first_order_table(lines).checkpoint()
    levels = [r[0] for r in first.select(F.explode(F.map_keys("category_revenue"))).distinct().orderBy("col").collect()]
    numbers = [f.name for f in first.schema if f.dataType.typeName() in ("integer", "long", "double", "boolean", "short") and f.name != "retained"]
    columns = [F.col(c).cast("double").alias(c) for c in numbers]
    columns += [F.coalesce(F.try_element_at("category_revenue", F.lit(level)), F.lit(0.0)).alias(f"revenue_{i}") for i, level in enumerate(levels)]
    names = numbers + [f"revenue_{i}" for i in range(len(levels))]
    split = F.when(seeded_unit(SPLIT_SEED, "customer_id") < TEST_SHARE, "test").otherwise("train")
    rows = first.select(*KEYS, F.col("retained").alias("label"), split.alias("split"), *columns).fillna(0.0, names).checkpoint()
    return rows, names


def readable(rows: DataFrame, lines: DataFrame, names: list[str]) -> dict[str, str]:
    """Category columns by the category's own name."""
    levels = [r[0] for r in lines.select(F.coalesce("category_name", F.lit("unknown")).alias("c"), "order_sequence", "revenue")
              .where("order_sequence < 2 AND revenue >= 0").select("c").distinct().orderBy("c").collect()]
    return {n: f"revenue {levels[int(n[8:])]}" if n.startswith("revenue_") else n for n in names}


def _labelled(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = trees.score(model, rows.where("split = 'test'"))
    return scored.select(*KEYS, "label", (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def _predicted(spark: SparkSession, tables: str, classifier, folder: str) -> DataFrame:
    rows, names = model_rows(read_table(spark, tables, "order_lines"))
    model = trees.fit(classifier, rows.where("split = 'train'"), names)
    out = work_dir(spark, folder)
    model.write().save(f"{out}/model")
    spark.createDataFrame(trees.importances(model, names), "feature string, importance double").write.parquet(f"{out}/importances")
    return _labelled(model, rows)


def repeat_purchase_forest(spark: SparkSession, tables: str) -> DataFrame:
    return _predicted(spark, tables, trees.random_forest(100, 5), "repeat_forest")


def boosted_settings(rows: DataFrame, names: list[str]) -> dict[str, tuple[PipelineModel, float | None, float | None]]:
    """Per setting its model, its area on training customers kept out of the fitting, and its area on the test customers.

    Boosting ends before the last tree when one more no longer lowers the error on a
    further part of the training customers.  An area is NULL where only one label occurs.
    """
    part = seeded_unit(SPLIT_SEED + 1, "customer_id")
    train = rows.where("split = 'train'").withColumn("stop", part < STOP_SHARE)
    choice = part >= 1 - CHOICE_SHARE
    found = {}
    for setting, (count, depth, rate) in BOOST_SETTINGS.items():
        boosting = trees.boosted_trees(count, depth, rate, BOOST_SAMPLE).setParams(validationIndicatorCol="stop", validationTol=0.0)
        model = trees.fit(boosting, train.where(~choice), names)
        found[setting] = (model, *(roc_curve(trees.score(model, part_rows), "label", "probability").agg(F.first("auc", ignorenulls=True)).first()[0]
                                   for part_rows in (train.where(choice), rows.where("split = 'test'"))))
    return found


def repeat_purchase_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Test customers scored by the better setting; the areas of both are written beside the model."""
    rows, names = model_rows(read_table(spark, tables, "order_lines"))
    found = boosted_settings(rows, names)
    best = max(found, key=lambda setting: found[setting][1] or 0.0)
    out = work_dir(spark, "repeat_boosting")
    found[best][0].write().save(f"{out}/model")
    spark.createDataFrame([(setting, chosen_by, test, setting == best) for setting, (_, chosen_by, test) in found.items()],
                          "setting string, choice_auc double, test_auc double, used boolean").write.parquet(f"{out}/areas")
    return _labelled(found[best][0], rows)


def repeat_purchase_bagging(spark: SparkSession, tables: str) -> DataFrame:
    return _predicted(spark, tables, trees.bagged_trees(200, 5), "repeat_bagging")


def repeat_purchase_importance_refit(spark: SparkSession, tables: str) -> DataFrame:
    """Every input's importance and rank, and the test area of a forest on the best inputs alone."""
    lines = read_table(spark, tables, "order_lines")
    rows, names = model_rows(lines)
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    found = trees.importances(trees.fit(trees.random_forest(100, 5), train, names), names)
    ranked = sorted(((round(value, 5), name) for name, value in found), key=lambda x: (-x[0], x[1]))
    kept = [name for _, name in ranked[:KEPT_FEATURES]]
    scored = trees.score(trees.fit(trees.random_forest(100, 5), train, kept), test)
    auc = roc_curve(scored, "label", "probability").agg(F.first("auc", ignorenulls=True)).first()[0]
    named = readable(rows, lines, names)
    return spark.createDataFrame([(named[name], value, i + 1, int(i < KEPT_FEATURES), auc) for i, (value, name) in enumerate(ranked)],
                                 "feature string, importance double, rank int, kept int, refit_auc double")


def logistic_sums(rows: DataFrame, names: list[str], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient and observed information of the log-likelihood, summed by Spark in one pass."""
    z = sum((F.col(n) * float(w) for n, w in zip(names, weights)), F.lit(0.0))
    p = 1 / (1 + F.exp(-z))
    weighed = rows.select("label", *names, p.alias("__p"))
    pairs = [(i, j) for i in range(len(names)) for j in range(i, len(names))]
    sums = weighed.agg(*[F.sum(F.col(n) * (F.col("label") - F.col("__p"))) for n in names],
                       *[F.sum(F.col(names[i]) * F.col(names[j]) * F.col("__p") * (1 - F.col("__p"))) for i, j in pairs]).first()
    information = np.zeros((len(names), len(names)))
    for (i, j), value in zip(pairs, sums[len(names):]):
        information[i, j] = information[j, i] = value or 0.0
    return np.array([v or 0.0 for v in sums[:len(names)]]), information


def logit_summary(rows: DataFrame, names: list[str], steps: int = 40) -> list[tuple]:
    """Maximum-likelihood logistic regression without intercept: coefficient, error, z, p and interval per column.

    Newton's method; each step is one aggregate.  Columns are scaled by their root mean
    square while fitting.  Columns that never vary have no statistics.
    """
    spread = rows.agg(*[F.stddev_pop(n) for n in names], *[F.sqrt(F.avg(F.col(n) * F.col(n))) for n in names]).first()
    scale = {n: s for n, d, s in zip(names, spread, spread[len(names):]) if d}
    used = list(scale)
    scaled = rows.select("label", *[(F.col(n) / scale[n]).alias(n) for n in used]).checkpoint()
    weights = np.zeros(len(used))
    for _ in range(steps if used else 0):
        gradient, information = logistic_sums(scaled, used, weights)
        change = np.linalg.lstsq(information, gradient, rcond=None)[0]
        weights = weights + change
        if np.abs(change).max() < 1e-10:
            break
    errors = np.sqrt(np.diag(np.linalg.pinv(logistic_sums(scaled, used, weights)[1]))) if used else []
    found = {n: (w / scale[n], e / scale[n]) for n, w, e in zip(used, weights, errors)}
    lines = []
    for n in names:
        if n not in found:
            lines.append((n, *[None] * 6))
            continue
        w, e = map(float, found[n])
        lines.append((n, w, e, w / e, math.erfc(abs(w / e) / math.sqrt(2)), w - 1.959964 * e, w + 1.959964 * e))
    return lines


def repeat_purchase_logit(spark: SparkSession, tables: str) -> DataFrame:
    """Coefficients of the first order's totals, calendar flags and categories bought."""
    first = first_order_table(read_table(spark, tables, "order_lines")).checkpoint()
    levels = [r[0] for r in first.select(F.explode(F.map_keys("category_revenue"))).distinct().orderBy("col").collect()]
    bought = [(F.coalesce(F.try_element_at("category_revenue", F.lit(level)), F.lit(0.0)) > 0).cast("double").alias(f"category_{i}") for i, level in enumerate(levels)]
    plain = ["total_revenue", "total_units", "lines", "weekend", "holiday"]
    rows = first.select(F.col("retained").alias("label"), *[F.col(c).cast("double").alias(c) for c in plain], *bought)
    lines = logit_summary(rows, [*plain, *(f"category_{i}" for i in range(len(levels)))])
    named = [(levels[int(n[9:])] if n.startswith("category_") else n, *rest) for n, *rest in lines]
    return spark.createDataFrame(named, "feature string, coefficient double, std_error double, z double, p_value double, ci_low double, ci_high double")
