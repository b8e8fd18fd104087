"""Login demand: 15-minute counts, seasonal box statistics, ACF and PACF.

Logins are counted into 15-minute intervals aligned to midnight.  The count
table has one row per non-empty interval, so its size is bounded by the time
span covered (96 rows a day), not by the number of logins; the serial-order
steps (positions in time order, lagged products) run on that small table.

Autocorrelation uses positions among non-empty intervals, so lags are
positions rather than clock time.  The PACF needs, for every lag order k, a
least-squares fit on the previous k values: the cross-product sums those fits
need (at most 26 x 26 numbers per order) are aggregated in Spark and only
those sums reach the driver, where the small normal equations are solved.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.stats import box_stats
from quarry.sources.tables import read_table

LOGIN_SCHEMA = "login_time timestamp_ntz, received_at timestamp_ntz"
BUCKET = "15 minutes"
MAX_LAG = 24


def read_logins(spark: SparkSession, tables: str) -> DataFrame:
    """Login events with a declared timestamp schema (no inference)."""
    return read_table(spark, tables, "app_logins", LOGIN_SCHEMA)


def bucket_counts(events: DataFrame, ts: str = "login_time", width: str = BUCKET) -> DataFrame:
    """Events per interval of ``width``; intervals without events are absent."""
    return (events.groupBy(F.window(ts, width).start.alias("bucket_start"))
            .agg(F.count(F.lit(1)).alias("logins")))


def seasonal_profile(counts: DataFrame) -> DataFrame:
    """Box statistics of interval counts by month, weekday, hour and two pairings."""
    t = F.col("bucket_start")
    month, wd, hour = F.month(t).cast("string"), F.weekday(t).cast("string"), F.hour(t).cast("string")
    groupings = {
        "month": month, "weekday": wd, "hour": hour,
        "month_weekday": F.concat(month, F.lit("_"), wd),
        "weekday_hour": F.concat(wd, F.lit("_"), hour),
    }
    long = counts.select(F.explode(F.array(*[F.struct(F.lit(k).alias("grouping"), v.alias("group_key"))
                                             for k, v in groupings.items()])).alias("g"), "logins").select("g.*", "logins")
    return box_stats(long, ["grouping", "group_key"], "logins", with_mean=True)


def weekly_forecast(counts: DataFrame, weeks: int = 4, reach: int = 2) -> DataFrame:
    """Counts and forecasts for the last seven dates with logins and the seven after them, one row per 15 minutes.

    An interval is expected to have the mean count of the same time in the
    ``weeks`` weeks before, taken over ``reach`` intervals on either side.  The
    last known week is forecast from what came before it, which shows how far to trust the next.
    """
    width = F.expr("interval 15 minutes")
    span = counts.agg(F.date_trunc("day", F.min("bucket_start")).cast("timestamp_ntz").alias("first"),
                      F.date_trunc("day", F.max("bucket_start")).cast("timestamp_ntz").alias("last")).where("last IS NOT NULL")
    grid = span.select("*", F.explode(F.expr("sequence(last - interval 6 days, last + interval 8 days - interval 15 minutes, interval 15 minutes)")).alias("bucket_start"))
    future = F.col("bucket_start") >= F.col("last") + F.expr("interval 1 day")
    grid = grid.withColumn("future", future).withColumn("known_to", F.expr("if(future, last + interval 1 day, last - interval 6 days)"))
    sources = grid.select("bucket_start", "first", "known_to", F.explode(F.sequence(F.lit(1), F.lit(weeks))).alias("week"))
    sources = sources.select("*", F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("step"))
    earlier = F.col("bucket_start") - F.expr("interval 7 days") * F.col("week") + width * F.col("step")
    sources = sources.withColumn("source", earlier).where((F.col("source") >= F.col("first")) & (F.col("source") < F.col("known_to")))
    past = sources.join(counts.select(F.col("bucket_start").alias("source"), "logins"), "source", "left")
    expected = past.groupBy("bucket_start").agg(F.avg(F.coalesce("logins", F.lit(0))).alias("forecast"))
    return (grid.join(counts, "bucket_start", "left").join(expected, "bucket_start", "left")
            .select("bucket_start", F.when(~F.col("future"), F.coalesce("logins", F.lit(0))).alias("logins"), F.coalesce("forecast", F.lit(0.0)).alias("forecast")))


def positioned(counts: DataFrame) -> DataFrame:
    """Adds 1-based ``pos`` in time order.

    The window has no partition key, so it runs in one task; the input is the
    interval table (one row per 15 minutes of the covered span), which does
    not grow with the number of events.
    """
    return counts.withColumn("pos", F.row_number().over(Window.orderBy("bucket_start")).cast("long"))


def lag_products(series: DataFrame, nlags: int) -> DataFrame:
    """``(lag, product)``: the sum of x_t * x_{t+lag} for lags 0..nlags from ``(pos, x)``; lags >= n are absent."""
    ahead = series.select("x", "pos", F.explode(F.sequence(F.lit(0), F.lit(nlags))).alias("lag")).withColumn("pos", F.col("pos") + F.col("lag"))
    return (ahead.join(series.select("pos", F.col("x").alias("later")), "pos")
            .groupBy("lag").agg(F.sum(F.col("x") * F.col("later")).alias("product")))


def acf(series: DataFrame, value: str = "logins", nlags: int = MAX_LAG) -> DataFrame:
    """Autocorrelation for lags 0..nlags from ``(pos, value)``; lags >= n are absent."""
    s = series.select("pos", F.col(value).cast("double").alias("x"))
    stats = s.agg(F.avg("x").alias("m"), F.count(F.lit(1)).alias("n"), F.var_pop("x").alias("v"))
    centred = s.crossJoin(F.broadcast(stats)).select("pos", (F.col("x") - F.col("m")).alias("x"))
    return lag_products(centred, nlags).crossJoin(F.broadcast(stats)).select(
        F.col("lag").cast("int"), (F.col("product") / (F.col("n") * F.col("v"))).alias("acf"),
        (F.lit(1.96) / F.sqrt(F.col("n").cast("double"))).alias("band"))


def lag_gram_sums(series: DataFrame, value: str = "logins", nlags: int = MAX_LAG) -> tuple[np.ndarray, int]:
    """Cross-product sums of (1, x_t, x_{t-1}, ..., x_{t-nlags}) per first usable order.

    Row t can serve every fit of order k <= t - 1, so rows are grouped by
    g = min(t - 1, nlags) and the fit of order k sums the groups g >= k.
    Returns an array ``G[g, i, j]`` and n.  Groups below ``nlags`` are single
    rows.  The sums of the last one are the products per lag over the whole
    series, less what its first and last ``nlags`` values add to them.
    """
    s = series.select("pos", F.col(value).cast("double").alias("x"))
    n, total = s.agg(F.count(F.lit(1)), F.coalesce(F.sum("x"), F.lit(0.0))).first()
    gram = np.zeros((nlags + 1, nlags + 2, nlags + 2))
    x = {r.pos: r.x for r in s.where((F.col("pos") <= nlags) | (F.col("pos") > n - nlags)).collect()}
    for t in range(1, min(n, nlags) + 1):
        row = np.array([1.0, *(x.get(t - j, 0.0) if t > j else 0.0 for j in range(nlags + 1))])
        gram[t - 1] = np.outer(row, row)
    if n > nlags:
        products = {r.lag: r["product"] for r in lag_products(s, nlags).collect()}
        gram[nlags, 0, 0] = n - nlags
        for i in range(nlags + 1):
            outside = [*range(1, nlags - i + 1), *range(n - i + 1, n + 1)]
            gram[nlags, 0, i + 1] = gram[nlags, i + 1, 0] = total - sum(x[t] for t in outside)
            for j in range(i, nlags + 1):
                # x_{t-i} * x_{t-j} is the product at lag j - i that ends at t - i.
                ends = [t for t in outside if t > j - i]
                gram[nlags, i + 1, j + 1] = gram[nlags, j + 1, i + 1] = products[j - i] - sum(x[t] * x[t - (j - i)] for t in ends)
    return gram, n


def pacf_values(gram: np.ndarray, n: int, nlags: int = MAX_LAG) -> list[tuple[int, float | None]]:
    """Last coefficient of the OLS fit of order k, from the grouped sums; NULL when singular."""
    out: list[tuple[int, float | None]] = [(0, 1.0)] if n > 0 else []
    for k in range(1, nlags + 1):
        g = gram[k:].sum(axis=0)
        rows = g[0, 0]
        idx = [0] + list(range(2, k + 2))  # constant and lags 1..k
        xtx = g[np.ix_(idx, idx)]
        xty = g[idx, 1]
        if rows < k + 1:
            out.append((k, None))
            continue
        try:
            if np.linalg.matrix_rank(xtx) < len(idx):
                raise np.linalg.LinAlgError("singular")
            beta = np.linalg.solve(xtx, xty)
            out.append((k, float(beta[-1])))
        except np.linalg.LinAlgError:
            out.append((k, None))
    return out


# ---- queries over a tables folder -------------------------------------------------


def login_bucket_counts(spark: SparkSession, tables: str) -> DataFrame:
    return bucket_counts(read_logins(spark, tables))


def login_seasonal_profile(spark: SparkSession, tables: str) -> DataFrame:
    return seasonal_profile(bucket_counts(read_logins(spark, tables)))


def login_demand_forecast(spark: SparkSession, tables: str) -> DataFrame:
    """Expected logins of the coming week, for planning capacity, beside a forecast of the week just past."""
    return weekly_forecast(bucket_counts(read_logins(spark, tables)).checkpoint())


def login_acf(spark: SparkSession, tables: str, nlags: int = MAX_LAG) -> DataFrame:
    return acf(positioned(bucket_counts(read_logins(spark, tables))), nlags=nlags)


def login_pacf(spark: SparkSession, tables: str, nlags: int = MAX_LAG) -> DataFrame:
    series = positioned(bucket_counts(read_logins(spark, tables))).checkpoint()
    gram, n = lag_gram_sums(series, nlags=nlags)
    band = 1.96 / math.sqrt(n) if n else None
    rows = [(k, v, band) for k, v in pacf_values(gram, n, nlags) if k < n]
    return spark.createDataFrame(rows, "lag int, pacf double, band double")


# ---- the same results as DuckDB statements ---------------------------------------

LOGIN_BUCKET_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, login_time) AS bucket_start, count(*) AS logins
FROM app_logins GROUP BY 1
"""

LOGIN_SEASONAL_PROFILE_SQL = """
WITH c AS (SELECT time_bucket(INTERVAL 15 MINUTE, login_time) AS t, count(*)::DOUBLE AS v FROM app_logins GROUP BY 1),
g AS (
  SELECT 'month' AS grouping, month(t)::VARCHAR AS group_key, v FROM c
  UNION ALL SELECT 'weekday', (isodow(t) - 1)::VARCHAR, v FROM c
  UNION ALL SELECT 'hour', hour(t)::VARCHAR, v FROM c
  UNION ALL SELECT 'month_weekday', month(t)::VARCHAR || '_' || (isodow(t) - 1)::VARCHAR, v FROM c
  UNION ALL SELECT 'weekday_hour', (isodow(t) - 1)::VARCHAR || '_' || hour(t)::VARCHAR, v FROM c
), q AS (
  SELECT grouping, group_key, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3, avg(v) AS mean FROM g GROUP BY ALL
)
SELECT q.grouping, q.group_key, n::BIGINT AS n, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers, mean
FROM q JOIN g USING (grouping, group_key)
GROUP BY q.grouping, q.group_key, n, q1, median, q3, mean
"""

LOGIN_ACF_SQL = """
WITH c AS (SELECT time_bucket(INTERVAL 15 MINUTE, login_time) AS t, count(*)::DOUBLE AS v FROM app_logins GROUP BY 1),
p AS (SELECT row_number() OVER (ORDER BY t) AS pos, v FROM c),
s AS (SELECT avg(v) AS m, count(*) AS n FROM p),
d AS (SELECT pos, v - m AS d, n FROM p, s),
den AS (SELECT sum(d * d) AS den FROM d)
SELECT k::INT AS lag, sum(a.d * b.d) / any_value(den) AS acf, 1.96 / sqrt(any_value(a.n)) AS band
FROM d a CROSS JOIN range(0, 25) r(k) JOIN d b ON b.pos = a.pos + k, den
GROUP BY k
"""
