"""Repeat purchase: first-order features, calendar flags and an attribute profile.

Order lines are de-duplicated (exact copies count once), then the first
order's lines (sequence below 2, no refunds) are rolled up per customer and
order date.  Category revenue and product units are kept as maps, so the
width of the table does not depend on how many categories or products exist;
models expand the maps to a bounded, caller-chosen list of levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.calendar import calendar_columns
from quarry.sources.tables import read_table


def first_order_table(lines: DataFrame) -> DataFrame:
    """One row per (customer, first-order date) with totals, maps, calendar and label."""
    uniq = lines.distinct()
    retained = (uniq.groupBy("customer_id")
                .agg(F.when(F.max("order_sequence") >= 2, 1).otherwise(0).cast("int").alias("retained")))
    first = uniq.filter((F.col("order_sequence") < 2) & (F.col("revenue") >= 0))
    keys = ["customer_id", "order_date"]
    totals = first.groupBy(*keys).agg(F.sum("revenue").alias("total_revenue"),
                                      F.sum("units").cast("bigint").alias("total_units"),
                                      F.count(F.lit(1)).alias("lines"))
    cat = (first.groupBy(*keys, F.coalesce("category_name", F.lit("unknown")).alias("k"))
           .agg(F.sum("revenue").alias("v"))
           .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("category_revenue")))
    prod = (first.groupBy(*keys, F.col("product_name").alias("k"))
            .agg(F.sum("units").cast("bigint").alias("v"))
            .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "v"))).alias("product_units")))
    out = totals.join(cat, keys).join(prod, keys).join(retained, "customer_id")
    return out.select("customer_id", "order_date", "total_revenue", "total_units",
                      F.col("lines").cast("bigint"), "category_revenue", "product_units",
                      *calendar_columns("order_date"), "retained")


def attribute_profile(lines: DataFrame, columns: list[str], customer: str = "customer_id") -> DataFrame:
    """Rows and distinct customers per (column, value), values as text."""
    long = lines.select(customer, F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                               F.col(c).cast("string").alias("value"))
                                                      for c in columns])).alias("s")).select(customer, "s.*")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.countDistinct(customer).alias("customers"))


def cohort_months(lines: DataFrame) -> DataFrame:
    """Per month of first order and every month since: how many of its customers ordered, and what they spent.

    Lines are summed per customer and month first; what follows grows with
    customers and months, not with lines.
    """
    month = F.trunc("order_date", "month").alias("month")
    spent = lines.distinct().groupBy("customer_id", month).agg(F.sum("revenue").alias("revenue"))
    spent = spent.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    active = spent.groupBy("cohort_month", "month").agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue")).checkpoint()
    sizes = active.where("month = cohort_month").select("cohort_month", F.col("active").alias("customers"))
    last = F.lit(active.agg(F.max("month")).first()[0]).cast("date")
    months = sizes.select("cohort_month", "customers", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))).alias("month"))
    held = F.coalesce("active", F.lit(0))
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "customers", held.alias("active"),
        (held / F.col("customers")).alias("retention"), F.round(F.coalesce("revenue", F.lit(0.0)), 2).alias("revenue"))


# ---- queries over a tables folder -------------------------------------------------


def first_order_features(spark: SparkSession, tables: str) -> DataFrame:
    return first_order_table(read_table(spark, tables, "order_lines"))


def order_calendar_flags(spark: SparkSession, tables: str) -> DataFrame:
    dates = read_table(spark, tables, "order_lines").select("order_date").distinct()
    return dates.select("order_date", *calendar_columns("order_date"))


def order_lines_profile(spark: SparkSession, tables: str) -> DataFrame:
    return attribute_profile(read_table(spark, tables, "order_lines"),
                             ["category_name", "product_name", "order_sequence"])


def customer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Whether the customers won in a month come back, for judging campaigns by the customers they brought."""
    return cohort_months(read_table(spark, tables, "order_lines"))


# ---- the same results as DuckDB statements ---------------------------------------

_CAL = """
  month(d)::INT AS month, weekofyear(d)::INT AS week, (isodow(d) - 1)::INT AS weekday,
  (isodow(d) >= 6)::INT AS weekend,
  (   ((month(d), day(d)) IN ((1, 1), (7, 4), (11, 11), (12, 25)) AND isodow(d) <= 5)
   OR (isodow(d) = 5 AND (month(d + 1), day(d + 1)) IN ((1, 1), (7, 4), (11, 11), (12, 25)))
   OR (isodow(d) = 1 AND (month(d - 1), day(d - 1)) IN ((1, 1), (7, 4), (11, 11), (12, 25)))
   OR (isodow(d) = 1 AND month(d) IN (1, 2) AND day(d) BETWEEN 15 AND 21)
   OR (isodow(d) = 1 AND month(d) = 5 AND day(d) >= 25)
   OR (isodow(d) = 1 AND month(d) = 9 AND day(d) <= 7)
   OR (isodow(d) = 1 AND month(d) = 10 AND day(d) BETWEEN 8 AND 14)
   OR (isodow(d) = 4 AND month(d) = 11 AND day(d) BETWEEN 22 AND 28))::INT AS holiday
"""

ORDER_CALENDAR_FLAGS_SQL = f"""
SELECT d AS order_date, {_CAL} FROM (SELECT DISTINCT order_date AS d FROM order_lines)
"""

FIRST_ORDER_FEATURES_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM order_lines),
ret AS (SELECT customer_id, (max(order_sequence) >= 2)::INT AS retained FROM u GROUP BY 1),
f AS (SELECT * FROM u WHERE order_sequence < 2 AND revenue >= 0),
tot AS (SELECT customer_id, order_date, sum(revenue) AS total_revenue, sum(units)::BIGINT AS total_units,
               count(*)::BIGINT AS lines FROM f GROUP BY ALL),
c1 AS (SELECT customer_id, order_date, coalesce(category_name, 'unknown') AS k, sum(revenue) AS v FROM f GROUP BY ALL),
c AS (SELECT customer_id, order_date, map_from_entries(list(struct_pack(k := k, v := v))) AS category_revenue FROM c1 GROUP BY ALL),
p1 AS (SELECT customer_id, order_date, product_name AS k, sum(units)::BIGINT AS v FROM f GROUP BY ALL),
p AS (SELECT customer_id, order_date, map_from_entries(list(struct_pack(k := k, v := v))) AS product_units FROM p1 GROUP BY ALL)
SELECT tot.customer_id, tot.order_date, total_revenue, total_units, lines, category_revenue, product_units,
  {_CAL}, retained
FROM (SELECT *, order_date AS d FROM tot) tot JOIN c USING (customer_id, order_date) JOIN p USING (customer_id, order_date) JOIN ret USING (customer_id)
"""

ORDER_LINES_PROFILE_SQL = """
WITH l AS (
  SELECT 'category_name' AS column_name, category_name AS value, customer_id FROM order_lines
  UNION ALL SELECT 'product_name', product_name, customer_id FROM order_lines
  UNION ALL SELECT 'order_sequence', order_sequence::VARCHAR, customer_id FROM order_lines
)
SELECT column_name, value, count(*)::BIGINT AS rows, count(DISTINCT customer_id)::BIGINT AS customers
FROM l GROUP BY ALL
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
m AS (SELECT customer_id, date_trunc('month', order_date)::DATE AS month, revenue,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month FROM l),
c AS (SELECT cohort_month, count(DISTINCT customer_id) AS customers FROM m GROUP BY 1),
g AS (SELECT cohort_month, customers, unnest(generate_series(cohort_month, (SELECT max(month) FROM m), INTERVAL 1 MONTH))::DATE AS month FROM c)
SELECT g.cohort_month, datediff('month', g.cohort_month, g.month)::INT AS months_since, any_value(customers) AS customers,
  count(DISTINCT customer_id) AS active, count(DISTINCT customer_id) / any_value(customers) AS retention, round(coalesce(sum(revenue), 0), 2) AS revenue
FROM g LEFT JOIN m USING (cohort_month, month) GROUP BY g.cohort_month, g.month
"""
