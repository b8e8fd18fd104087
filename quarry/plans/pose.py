"""Body-pose tracks: frame gap filling, missing-value counts and regression imputation.

A clip is a sequence of frames with 18 joints each.  Gap filling generates
every frame between a clip's first and last (``sequence`` + left join), turns
exact zeros into NULL and attaches the previous frame's values with a
``lag`` window partitioned by (clip, joint), so each window holds one clip's
frames of one joint.  Imputation models are fitted on sums aggregated over
all clips (a few numbers per model), solved on the driver, and applied as
column expressions; every step of the chain is checkpointed so lineage stays
short.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import clamp
from quarry.sources.tables import read_table

JOINTS = 18
NECK, R_SHOULDER, R_ELBOW, L_SHOULDER = 1, 2, 3, 5


def _zero_null(c: Column) -> Column:
    return F.when(c != 0, c)


def gap_filled(frames: DataFrame) -> DataFrame:
    """One row per (clip, frame, joint) over each clip's full frame range, zeros as NULL, with lags."""
    bounds = frames.groupBy("clip_id").agg(F.min("frame").alias("lo"), F.max("frame").alias("hi"))
    grid = bounds.select("clip_id", F.explode(F.sequence("lo", "hi")).alias("frame"))
    full = grid.join(frames.select("clip_id", "frame", "xs", "ys", "cs"), ["clip_id", "frame"], "left")
    joints = full.select("clip_id", F.col("frame").cast("int"),
                         F.when(F.col("xs").isNull(), 1).otherwise(0).cast("int").alias("filled"),
                         F.posexplode(F.arrays_zip(
                             F.coalesce("xs", F.array_repeat(F.lit(None).cast("double"), JOINTS)).alias("x"),
                             F.coalesce("ys", F.array_repeat(F.lit(None).cast("double"), JOINTS)).alias("y"),
                             F.coalesce("cs", F.array_repeat(F.lit(None).cast("double"), JOINTS)).alias("c"))).alias("joint", "v"))
    w = Window.partitionBy("clip_id", "joint").orderBy("frame")
    out = joints.select("clip_id", "frame", F.col("joint").cast("int"), "filled",
                        _zero_null(F.col("v.x").cast("double")).alias("x"), _zero_null(F.col("v.y").cast("double")).alias("y"),
                        _zero_null(F.col("v.c").cast("double")).alias("c"))
    return out.withColumn("x_1", F.lag("x").over(w)).withColumn("y_1", F.lag("y").over(w))


def missing_counts(filled: DataFrame) -> DataFrame:
    per = filled.groupBy("joint").agg(F.count(F.lit(1)).alias("rows"),
                                      *[F.count_if(F.col(a).isNull()).alias(a) for a in ("x", "y", "c")])
    long = per.select(F.col("joint").cast("int"), "rows", F.explode(F.array(
        *[F.struct(F.lit(a).alias("axis"), F.col(a).alias("missing")) for a in ("x", "y", "c")])).alias("s"))
    by_axis = long.select("joint", "s.axis", F.col("s.missing").cast("bigint").alias("missing"),
                          F.col("rows").cast("bigint").alias("rows"))
    total = by_axis.agg(F.lit(-1).alias("joint"), F.lit("all").alias("axis"), F.sum("missing").cast("bigint").alias("missing"),
                        F.sum("rows").cast("bigint").alias("rows"))
    return by_axis.unionByName(total)


def ar1_coefficient(df: DataFrame, value: str, lag: str) -> float | None:
    """Pooled no-intercept AR(1) slope over rows where both values are present."""
    ok = F.col(value).isNotNull() & F.col(lag).isNotNull()
    row = df.agg(F.sum(F.when(ok, F.col(value) * F.col(lag))).alias("num"),
                 F.sum(F.when(ok, F.col(lag) * F.col(lag))).alias("den")).collect()[0]
    return row["num"] / row["den"] if row["den"] else None


def ar1_fill(value: str, lag: str, beta: float | None) -> Column:
    """The value, else beta times the (original) previous value, one step only."""
    return F.coalesce(F.col(value), F.lit(beta).cast("double") * F.col(lag))


def ols_no_intercept(df: DataFrame, target: str, predictors: list[str]) -> tuple[list[float] | None, float | None]:
    """Coefficients and uncentred R² of a no-intercept least-squares fit on complete rows.

    Only the k x k cross-product sums are aggregated and collected.
    """
    cols = [target, *predictors]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull()
    k = len(predictors)
    aggs = [F.sum(F.when(ok, F.col(predictors[i]) * F.col(predictors[j]))).alias(f"xx{i}_{j}") for i in range(k) for j in range(k)]
    aggs += [F.sum(F.when(ok, F.col(predictors[i]) * F.col(target))).alias(f"xy{i}") for i in range(k)]
    aggs += [F.sum(F.when(ok, F.col(target) * F.col(target))).alias("yy")]
    r = df.agg(*aggs).collect()[0]
    xx = np.array([[r[f"xx{i}_{j}"] or 0.0 for j in range(k)] for i in range(k)])
    xy = np.array([r[f"xy{i}"] or 0.0 for i in range(k)])
    yy = r["yy"] or 0.0
    if np.linalg.matrix_rank(xx) < k:
        return None, None
    b = np.linalg.solve(xx, xy)
    rss = yy - 2 * b @ xy + b @ xx @ b
    return [float(v) for v in b], (float(1 - rss / yy) if yy else None)


def regression_fill(target: str, predictors: list[str], b: list[float] | None) -> Column:
    if b is None:
        return F.col(target)
    fitted = sum((F.lit(bi) * F.col(p) for bi, p in zip(b, predictors)), F.lit(0.0))
    return F.coalesce(F.col(target), fitted)


def joint_rows(filled: DataFrame, joint: int) -> DataFrame:
    return filled.filter(F.col("joint") == joint).select("clip_id", "frame", "x", "y", "x_1", "y_1")


def ar1_impute(filled: DataFrame, joint: int = NECK) -> DataFrame:
    j = joint_rows(filled, joint)
    bx, by = ar1_coefficient(j, "x", "x_1"), ar1_coefficient(j, "y", "y_1")
    return j.select("clip_id", "frame", ar1_fill("x", "x_1", bx).alias("x_filled"), ar1_fill("y", "y_1", by).alias("y_filled"),
                    F.lit(bx).cast("double").alias("beta_x"), F.lit(by).cast("double").alias("beta_y"))


def regression_impute(filled: DataFrame, joint: int = NECK) -> DataFrame:
    j = joint_rows(filled, joint)
    preds = ["x_1", "y", "y_1"]
    b, r2 = ols_no_intercept(j, "x", preds)
    value = regression_fill("x", preds, b)
    bs = b or [None, None, None]
    return j.select("clip_id", "frame", value.alias("value"),
                    F.when(F.col("x").isNull() & value.isNotNull(), 1).otherwise(0).cast("int").alias("imputed"),
                    *[F.lit(v).cast("double").alias(f"b{i + 1}") for i, v in enumerate(bs)],
                    F.lit(r2).cast("double").alias("r2"))


def _relag(df: DataFrame, cols: list[str]) -> DataFrame:
    w = Window.partitionBy("clip_id").orderBy("frame")
    for c in cols:
        df = df.withColumn(f"{c}_1", F.lag(c).over(w))
    return df


def imputation_chain(filled: DataFrame) -> DataFrame:
    """Neck, shoulders and right elbow imputed in order, each step fitted on the previous result.

    Neck: AR(1) then regression on its own lag and the other axis (and its
    lag), clamped to [0, 1] and re-lagged.  Shoulders: AR(1), then
    regression on their own lag and the neck; the right shoulder is
    clamped.  Right elbow x: AR(1).  Returns one row per (clip, frame,
    joint) of those joints with the final x and y and how many values each
    step filled is visible from the NULL counts before and after.
    """
    names = {NECK: "n", R_SHOULDER: "rs", L_SHOULDER: "ls", R_ELBOW: "re"}
    wide = None
    for joint, p in names.items():
        j = joint_rows(filled, joint).select("clip_id", "frame", *[F.col(c).alias(f"{p}{c}") for c in ("x", "y", "x_1", "y_1")])
        wide = j if wide is None else wide.join(j, ["clip_id", "frame"], "full")
    wide = wide.checkpoint()

    def ar1_step(df, p, axes):
        for a in axes:
            beta = ar1_coefficient(df, f"{p}{a}", f"{p}{a}_1")
            df = df.withColumn(f"{p}{a}", ar1_fill(f"{p}{a}", f"{p}{a}_1", beta))
        return df.checkpoint()

    def reg_step(df, p, preds_of, clamp_after):
        for a, preds in preds_of.items():
            b, _ = ols_no_intercept(df, f"{p}{a}", preds)
            df = df.withColumn(f"{p}{a}", regression_fill(f"{p}{a}", preds, b))
            if clamp_after:
                df = df.withColumn(f"{p}{a}", clamp(f"{p}{a}"))
        return df.checkpoint()

    wide = ar1_step(wide, "n", ["x", "y"])
    wide = reg_step(wide, "n", {"x": ["nx_1", "ny", "ny_1"], "y": ["ny_1", "nx", "nx_1"]}, clamp_after=True)
    wide = _relag(wide, ["nx", "ny"]).checkpoint()
    for p, clamp_after in (("rs", True), ("ls", False)):
        wide = ar1_step(wide, p, ["x", "y"])
        wide = reg_step(wide, p, {"x": [f"{p}x_1", "nx", "nx_1"], "y": [f"{p}y_1", "ny", "ny_1"]}, clamp_after)
        wide = _relag(wide, [f"{p}x", f"{p}y"]).checkpoint()
    wide = ar1_step(wide, "re", ["x"])
    return wide.select("clip_id", "frame", F.explode(F.array(
        *[F.struct(F.lit(j).alias("joint"), F.col(f"{p}x").alias("x"), F.col(f"{p}y").alias("y")) for j, p in names.items()]
    )).alias("s")).select("clip_id", F.col("frame").cast("int"), F.col("s.joint").cast("int").alias("joint"), "s.x", "s.y")


# ---- queries over a tables folder -------------------------------------------------


def _filled(spark: SparkSession, tables: str) -> DataFrame:
    return gap_filled(read_table(spark, tables, "pose_frames"))


def pose_missing_counts(spark: SparkSession, tables: str) -> DataFrame:
    return missing_counts(_filled(spark, tables))


def pose_ar1_impute(spark: SparkSession, tables: str, joint: int = NECK) -> DataFrame:
    return ar1_impute(_filled(spark, tables).checkpoint(), joint)


def pose_regression_impute(spark: SparkSession, tables: str, joint: int = NECK) -> DataFrame:
    return regression_impute(_filled(spark, tables).checkpoint(), joint)


def pose_imputation(spark: SparkSession, tables: str) -> DataFrame:
    return imputation_chain(_filled(spark, tables).checkpoint())


# ---- the same results as DuckDB statements ---------------------------------------

_FILLED_SQL = """
WITH b AS (SELECT clip_id, min(frame) AS lo, max(frame) AS hi FROM pose_frames GROUP BY 1),
g AS (SELECT clip_id, unnest(range(lo, hi + 1))::INT AS frame FROM b),
f AS (SELECT g.clip_id, g.frame, p.xs, p.ys, p.cs FROM g LEFT JOIN pose_frames p USING (clip_id, frame)),
j AS (
  SELECT clip_id, frame, (xs IS NULL)::INT AS filled, k - 1 AS joint,
         nullif(xs[k], 0)::DOUBLE AS x, nullif(ys[k], 0)::DOUBLE AS y, nullif(cs[k], 0)::DOUBLE AS c
  FROM f CROSS JOIN range(1, 19) r(k)
), filled AS (
  SELECT clip_id, frame, joint::INT AS joint, filled, x, y, c,
         lag(x) OVER (PARTITION BY clip_id, joint ORDER BY frame) AS x_1,
         lag(y) OVER (PARTITION BY clip_id, joint ORDER BY frame) AS y_1
  FROM j
)
"""

POSE_GAP_FILL_SQL = _FILLED_SQL + "SELECT * FROM filled"

POSE_MISSING_COUNTS_SQL = _FILLED_SQL + """
, per AS (
  SELECT joint, 'x' AS axis, count(*) FILTER (WHERE x IS NULL) AS missing, count(*) AS rows FROM filled GROUP BY joint
  UNION ALL SELECT joint, 'y', count(*) FILTER (WHERE y IS NULL), count(*) FROM filled GROUP BY joint
  UNION ALL SELECT joint, 'c', count(*) FILTER (WHERE c IS NULL), count(*) FROM filled GROUP BY joint
)
SELECT joint::INT AS joint, axis, missing::BIGINT AS missing, rows::BIGINT AS rows FROM per
UNION ALL SELECT -1, 'all', sum(missing)::BIGINT, sum(rows)::BIGINT FROM per
"""

POSE_AR1_IMPUTE_SQL = _FILLED_SQL + """
, n AS (SELECT * FROM filled WHERE joint = 1),
beta AS (
  SELECT sum(x * x_1) FILTER (WHERE x IS NOT NULL AND x_1 IS NOT NULL)
         / sum(x_1 * x_1) FILTER (WHERE x IS NOT NULL AND x_1 IS NOT NULL) AS b_x,
         sum(y * y_1) FILTER (WHERE y IS NOT NULL AND y_1 IS NOT NULL)
         / sum(y_1 * y_1) FILTER (WHERE y IS NOT NULL AND y_1 IS NOT NULL) AS b_y
  FROM n
)
SELECT clip_id, frame, coalesce(x, b_x * x_1) AS x_filled, coalesce(y, b_y * y_1) AS y_filled, b_x AS beta_x, b_y AS beta_y
FROM n, beta
"""
