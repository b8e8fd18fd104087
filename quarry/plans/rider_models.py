"""Who is still riding: decision trees on the rider features, their rules and their quality.

The tree's inputs include the tenure, which is derived from the last trip like the
label itself; read the scores as a description, not as a forecast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import seeded_hash, seeded_unit
from quarry.operators import trees
from quarry.operators.evaluation import confusion_matrix, roc_curve
from quarry.plans.riders import CITY_LEVELS, PHONE_LEVELS, rider_feature_table, unique_riders
from quarry.session import work_dir
from quarry.sources.tables import read_table

MEASURES = ["avg_dist", "weekday_pct", "avg_rating_by_driver", "avg_rating_of_driver", "surge_pct", "avg_surge", "trips_in_first_30_days"]
FEATURES = ["premium", "tenure", *CITY_LEVELS, *PHONE_LEVELS, *MEASURES]
TEST_SHARE, SPLIT_SEED, FOLD_SEED, FOLDS = 0.3, 42, 33, 10


def model_rows(riders: DataFrame) -> DataFrame:
    """Complete rows of the label ``active``, the tree's inputs, the city and the seeded split."""
    raw = unique_riders(riders).select("rider_id", F.col("city").alias("city_name"), *[F.col(c).cast("double").alias(c) for c in MEASURES])
    features = rider_feature_table(riders).select("rider_id", "active", "premium", "tenure", *CITY_LEVELS, *PHONE_LEVELS)
    split = F.when(seeded_unit(SPLIT_SEED, "rider_id") < TEST_SHARE, "test").otherwise("train")
    return features.join(raw, "rider_id").dropna(subset=FEATURES).withColumn("label", F.col("active")).withColumn("split", split).checkpoint()


def _scored(spark: SparkSession, tables: str):
    rows = model_rows(read_table(spark, tables, "riders"))
    model = trees.fit(trees.decision_tree(), rows.where("split = 'train'"), FEATURES)
    scored = trees.score(model, rows.where("split = 'test'")).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    return rows, model, scored


def rider_retention_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Test riders with their scores; the model and its confusion matrix are written beside each other."""
    _, model, scored = _scored(spark, tables)
    folder = work_dir(spark, "rider_tree")
    model.write().save(f"{folder}/model")
    confusion_matrix(scored, "label", "prediction").write.parquet(f"{folder}/confusion_matrix")
    return scored.select("rider_id", "split", "label", "prediction", "probability")


def rider_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    return roc_curve(_scored(spark, tables)[2], "label", "probability")


def rider_trees_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """One tree per city; the city list is short and known from the ride app's markets."""
    rows = model_rows(read_table(spark, tables, "riders"))
    features = [f for f in FEATURES if f not in CITY_LEVELS]
    found = None
    for (city,) in rows.select("city_name").distinct().orderBy("city_name").collect():
        own = rows.where(F.col("city_name") == city)
        model = trees.fit(trees.decision_tree(), own.where("split = 'train'"), features)
        scored = trees.score(model, own.where("split = 'test'")).checkpoint()
        auc = roc_curve(scored, "label", "probability").agg(F.first("auc", ignorenulls=True)).first()[0]
        line = own.agg(F.lit(city).alias("city"), F.count_if(F.col("split") == "train").alias("train_rows"),
                       F.count_if(F.col("split") == "test").alias("test_rows"))
        right = scored.agg(F.avg(((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double"))).first()[0]
        line = line.withColumns({"accuracy": F.lit(right).cast("double"), "auc": F.lit(auc).cast("double")})
        found = line if found is None else found.unionByName(line)
    return found


def rider_tree_leaf_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Every leaf of the retention tree as a rule with the training riders it holds."""
    rows, model, _ = _scored(spark, tables)
    rules = trees.leaf_rules(model, FEATURES)
    counted = (rows.where("split = 'train'").groupBy(trees.leaf_number(rules).cast("int").alias("leaf"))
               .agg(F.count("*").alias("rows"), F.sum("label").cast("long").alias("active_rows")))
    named = F.element_at(F.array(*map(F.lit, rules)), F.col("leaf") + 1)
    return counted.select("leaf", named.alias("rule"), "rows", "active_rows", (F.col("rows") - F.col("active_rows")).alias("inactive_rows"),
                          (F.col("active_rows") / F.col("rows")).alias("active_share"))


def rider_tree_cross_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Accuracy per fold, and over all folds (fold 0) with a band of two standard deviations."""
    rows = model_rows(read_table(spark, tables, "riders")).withColumn("fold", (F.pmod(seeded_hash(FOLD_SEED, "rider_id"), F.lit(FOLDS)) + 1).cast("int"))
    scored = None
    for fold in range(1, FOLDS + 1):
        model = trees.fit(trees.decision_tree(), rows.where(F.col("fold") != fold), FEATURES)
        part = trees.score(model, rows.where(F.col("fold") == fold)).select("fold", "label", "probability")
        scored = part if scored is None else scored.unionByName(part)
    right = ((F.col("probability") > 0.5).cast("int") == F.col("label")).cast("double")
    folds = scored.groupBy("fold").agg(F.count("*").alias("rows"), F.avg(right).alias("accuracy")).checkpoint()
    overall = folds.agg(F.lit(0).alias("fold"), F.sum("rows").alias("rows"), F.avg("accuracy").alias("accuracy"),
                        (2 * F.stddev_pop("accuracy")).alias("band"))
    return folds.withColumn("band", F.lit(None).cast("double")).unionByName(overall)
