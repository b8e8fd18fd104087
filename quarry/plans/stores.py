"""Store revenue by quarter and the store clustering built on it.

The chain is: select 2016-2017 rows of the wanted product families, keep the
top products, sum revenue per store, quarter and product; pivot to a store x
(product prefix, quarter) matrix; build a Ward tree over the stores; cut it
into clusters; profile each cluster's quarterly revenue.

Scale notes.  The sales extract is the big input.  It is scanned once per
query: rows are aggregated to (store, quarter, product) with map-side partial
aggregation before any shuffle, and the top-product ranking runs on that
aggregate (Spark reuses the exchange for both uses).  The top list is bounded
by ``top_n`` and broadcast.  A hot store only makes a larger partial
aggregate, never a large task.  Everything after the aggregate lives on the
fixed store list (thousands of rows at most).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import parse_compact_date, quarter_end, quarter_label
from quarry.operators import clustering, vectors
from quarry.plans.extracts import read_sales, typed_sales, validation_reason
from quarry.session import work_dir
from quarry.sources.tables import read_table

DEFAULT_PATTERN = "WIDGET|GEAR|BOLT"
DEFAULT_START, DEFAULT_END = "2016-01-01", "2017-12-31"


def sales_rows(sales: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
               pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Sales rows dated in [start, end] whose trimmed description matches the pattern."""
    d = parse_compact_date("TM_DIM_KY_DTE")
    return (sales.select(F.trim("STR_ID").alias("store_id"), F.col("SKU_NBR").alias("sku_nbr"),
                         F.trim("SKU_DESC").alias("sku_desc"), d.alias("sale_date"),
                         (F.col("SALES_UNITS") * F.col("SALES_NET_DLRS")).alias("net_revenue"))
            .filter(F.col("sale_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
                    & F.col("sku_desc").rlike(pattern)))


def quarter_revenue(sales: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    pattern: str = DEFAULT_PATTERN, top_n: int = 20) -> DataFrame:
    """Net revenue, selling days and revenue per day per store, quarter and top product.

    ``net_revenue`` of a row is units x net dollars; ``sales_days`` counts
    rows (repeated rows count each time).
    """
    rows = sales_rows(sales, start, end, pattern)
    agg = (rows.groupBy("store_id", quarter_label("sale_date").alias("period"),
                        quarter_end("sale_date").alias("period_end"), "sku_nbr")
           .agg(F.sum("net_revenue").alias("net_revenue"), F.count(F.lit(1)).alias("sales_days")))
    top = (agg.groupBy("sku_nbr").agg(F.sum("net_revenue").alias("total"))
           .orderBy(F.col("total").desc_nulls_last(), F.col("sku_nbr").asc()).limit(top_n).select("sku_nbr"))
    net = F.coalesce(F.col("net_revenue"), F.lit(0.0))
    return (agg.join(F.broadcast(top), "sku_nbr", "left_semi")
            .select("store_id", "period", "period_end", "sku_nbr", net.alias("net_revenue"),
                    F.col("sales_days").cast("bigint"), (net / F.col("sales_days")).alias("revenue_per_day")))


def top_product_rows(sales: DataFrame, start: str = DEFAULT_START, end: str = DEFAULT_END,
                     pattern: str = DEFAULT_PATTERN, top_n: int = 20) -> DataFrame:
    """The selected rows of the top products (detail level, for per-row features)."""
    rows = sales_rows(sales, start, end, pattern)
    top = (rows.groupBy("sku_nbr").agg(F.sum("net_revenue").alias("total"))
           .orderBy(F.col("total").desc_nulls_last(), F.col("sku_nbr").asc()).limit(top_n).select("sku_nbr"))
    return rows.join(F.broadcast(top), "sku_nbr", "left_semi")


def feature_cells(sales: DataFrame, measure: str = "sum", prefix_len: int = 5, **selection) -> DataFrame:
    """Sparse ``(store_id, feature, value)`` cells: prefix of the description + '_' + quarter."""
    rows = top_product_rows(sales, **selection).filter(F.length("sku_desc") >= prefix_len)
    feat = F.concat(F.substring("sku_desc", 1, prefix_len), F.lit("_"), quarter_label("sale_date"))
    cells = rows.groupBy("store_id", feat.alias("feature")).agg(
        F.coalesce(F.sum("net_revenue"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("rows"))
    value = F.col("total") if measure == "sum" else F.col("total") / F.col("rows")
    return cells.select("store_id", "feature", value.alias("value"))


def feature_matrix(sales: DataFrame, measure: str = "sum", **selection) -> tuple[DataFrame, list[str]]:
    """Dense store vectors ``(store_id, vec)`` and their feature names."""
    cells = feature_cells(sales, measure, **selection).checkpoint()
    levels = vectors.feature_levels(cells)
    return vectors.dense_vectors(cells, "store_id", "feature", "value", levels), levels


def assortment_gaps(sales: DataFrame, clusters: DataFrame) -> DataFrame:
    """Products that a store never sold though at least half of the other stores of its cluster did.

    ``sales`` has ``store_id``, ``sku_nbr``, ``sales_units`` and ``net_dollars``.  Each product keeps the
    list of the cluster's stores that sold it; the rest of the cluster lacks it.  Both lists
    are no longer than the store list, and since half of the stores sold what
    is reported, the result stays within twice the sold pairs.
    """
    sold = (sales.where("sales_units > 0").groupBy("store_id", "sku_nbr")
            .agg(F.sum("sales_units").alias("units"), F.sum(F.coalesce("net_dollars", F.lit(0.0))).alias("dollars")))
    offered = (sold.join(clusters, "store_id").groupBy("cluster", "sku_nbr")
               .agg(F.collect_list("store_id").alias("sellers"), F.sum("units").alias("units"), F.sum("dollars").alias("dollars")))
    members = clusters.groupBy("cluster").agg(F.collect_list("store_id").alias("members"))
    peers, selling = F.size("members") - 1, F.size("sellers")
    return (offered.join(members, "cluster").where(2 * selling >= peers)
            .select(F.explode(F.array_except("members", "sellers")).alias("store_id"), "sku_nbr", peers.cast("bigint").alias("peers"),
                    selling.cast("bigint").alias("peers_selling"), (F.col("units") / selling).alias("mean_peer_units"), (F.col("dollars") / selling).alias("mean_peer_dollars")))


# ---- queries over a tables folder -------------------------------------------------


def store_quarter_revenue(spark: SparkSession, tables: str) -> DataFrame:
    return quarter_revenue(read_table(spark, tables, "store_sku_days"))


def store_feature_matrix(spark: SparkSession, tables: str, measure: str = "sum") -> DataFrame:
    vec, levels = feature_matrix(read_table(spark, tables, "store_sku_days"), measure)
    return vectors.long_form(vec, "store_id", levels)


def _store_vectors(spark: SparkSession, tables: str) -> tuple[DataFrame, int]:
    vec, _ = feature_matrix(read_table(spark, tables, "store_sku_days"))
    leaves = clustering.number_leaves(vec, "store_id").checkpoint()
    return leaves, leaves.count()


def _pair_distances(leaves: DataFrame, n: int) -> DataFrame:
    pairs = vectors.block_pairs(leaves.select("store_id", "leaf", "vec"), "store_id", n)
    return pairs.select(F.col("a_store_id").alias("store_a"), F.col("b_store_id").alias("store_b"),
                        F.col("a_leaf").alias("leaf_a"), F.col("b_leaf").alias("leaf_b"),
                        F.sqrt(vectors.squared_distance(F.col("a_vec"), F.col("b_vec"))).alias("distance"))


def store_pair_distances(spark: SparkSession, tables: str) -> DataFrame:
    leaves, n = _store_vectors(spark, tables)
    return _pair_distances(leaves, n).select("store_a", "store_b", "distance")


def store_ward_tree(spark: SparkSession, tables: str) -> DataFrame:
    leaves, _ = _store_vectors(spark, tables)
    return clustering.ward_merges(leaves)


def clusters_of(leaves: DataFrame, merges: DataFrame, n: int, k: int = 12,
                height: float | None = None) -> DataFrame:
    cut = clustering.cut_tree(merges, n, k=k, height=height)
    return leaves.join(cut, "leaf").select("store_id", "cluster")


def store_clusters(spark: SparkSession, tables: str, k: int = 12, height: float | None = None) -> DataFrame:
    leaves, n = _store_vectors(spark, tables)
    merges = clustering.ward_merges(leaves).checkpoint()
    return clusters_of(leaves, merges, n, k, height)


def store_cluster_elbow(spark: SparkSession, tables: str) -> DataFrame:
    leaves, _ = _store_vectors(spark, tables)
    return clustering.elbow(clustering.ward_merges(leaves))


def store_cophenetic_correlation(spark: SparkSession, tables: str) -> DataFrame:
    leaves, n = _store_vectors(spark, tables)
    merges = clustering.ward_merges(leaves).checkpoint()
    pairs = clustering.cophenetic_heights(_pair_distances(leaves, n), merges, n)
    return pairs.agg(F.count(F.lit(1)).alias("pairs"), F.corr("distance", "coph").alias("correlation"))


def store_period_totals(revenue: DataFrame, stores: DataFrame) -> DataFrame:
    """Per (store, period): summed top-product revenue, 0 for periods the store lacks.

    Periods are the quarters present in the revenue table (a bounded list).
    """
    periods = [r[0] for r in revenue.select("period").distinct().orderBy("period").collect()]
    grid = stores.select("store_id", F.explode(F.array(*[F.lit(p) for p in periods]) if periods
                                               else F.array().cast("array<string>")).alias("period"))
    sums = revenue.groupBy("store_id", "period").agg(F.sum("net_revenue").alias("net_revenue"))
    return grid.join(sums, ["store_id", "period"], "left").select(
        "store_id", "period", F.coalesce("net_revenue", F.lit(0.0)).alias("net_revenue"))


def cluster_profiles(totals: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per (cluster, period): store count and list, and the distribution of store totals."""
    j = totals.join(clusters, "store_id")
    return j.groupBy("cluster", "period").agg(
        F.count(F.lit(1)).alias("stores"),
        F.array_join(F.array_sort(F.collect_list("store_id")), ",").alias("stores_list"),
        F.avg("net_revenue").alias("mean_revenue"),
        F.median("net_revenue").alias("median_revenue"),
        F.stddev_samp("net_revenue").alias("std_revenue"),
        F.max("net_revenue").alias("max_revenue"),
        F.sum("net_revenue").alias("total_revenue"),
    ).select("cluster", "period", F.col("stores").cast("bigint"), "stores_list", "mean_revenue",
             "median_revenue", "std_revenue", "max_revenue", "total_revenue")


def store_cluster_profiles(spark: SparkSession, tables: str, k: int = 12) -> DataFrame:
    sales = read_table(spark, tables, "store_sku_days")
    revenue = quarter_revenue(sales).checkpoint()
    leaves, n = _store_vectors(spark, tables)
    merges = clustering.ward_merges(leaves).checkpoint()
    clusters = clusters_of(leaves, merges, n, k).checkpoint()
    return cluster_profiles(store_period_totals(revenue, clusters), clusters)


def clustering_run(sales: DataFrame, out_dir: str, k: int = 12) -> DataFrame:
    """End-to-end store clustering with every stage written under ``out_dir``.

    Writes: quarterly revenue (Parquet), the feature matrix (delimited text,
    one row per store and feature), the merge tree, the cluster labels and
    the cluster profiles.  Each output is overwritten on a rerun.  Returns one
    row per (clustered store, period) with its cluster and revenue.
    """
    spark = sales.sparkSession
    revenue = quarter_revenue(sales)
    revenue.write.mode("overwrite").parquet(os.path.join(out_dir, "quarter_revenue"))
    revenue = spark.read.parquet(os.path.join(out_dir, "quarter_revenue"))
    vec, levels = feature_matrix(sales)
    (vectors.long_form(vec, "store_id", levels).write.mode("overwrite")
     .option("header", True).csv(os.path.join(out_dir, "feature_matrix")))
    leaves = clustering.number_leaves(vec, "store_id").checkpoint()
    n = leaves.count()
    merges = clustering.ward_merges(leaves)
    merges.write.mode("overwrite").parquet(os.path.join(out_dir, "ward_tree"))
    merges = spark.read.parquet(os.path.join(out_dir, "ward_tree"))
    clusters = clusters_of(leaves, merges, n, k)
    clusters.write.mode("overwrite").parquet(os.path.join(out_dir, "clusters"))
    clusters = spark.read.parquet(os.path.join(out_dir, "clusters"))
    totals = store_period_totals(revenue, clusters)
    cluster_profiles(totals, clusters).write.mode("overwrite").parquet(os.path.join(out_dir, "profiles"))
    return totals.join(clusters, "store_id").select("store_id", "period", "cluster", "net_revenue")


def store_cluster_context(spark: SparkSession, tables: str) -> DataFrame:
    """Per cluster its stores and the mean travel, workforce and county figures of their sites."""
    from quarry.plans.enrichment import store_enrichment

    means = {"mean_miles": "miles", "mean_drive_minutes": "drive_minutes", "mean_hourly_pay": "mean_hourly_pay",
             "mean_part_time_rate": "part_time_rate", "mean_population": "population", "mean_poverty_share": "poverty_share"}
    sites = store_enrichment(spark, tables).select("store_id", *set(means.values()), F.lit(1).alias("site"))
    return (store_clusters(spark, tables).join(sites, "store_id", "left").groupBy("cluster")
            .agg(F.count("*").alias("stores"), F.array_join(F.array_sort(F.collect_list("store_id")), ",").alias("stores_list"),
                 F.count("site").alias("sites"), *[F.avg(c).alias(n) for n, c in means.items()]))


def store_clustering_run(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or work_dir(spark, "store_clustering")
    return clustering_run(read_table(spark, tables, "store_sku_days"), out_dir)


def store_ward_tree_approx(spark: SparkSession, tables: str, micro_clusters: int = 200, seed: int = 7) -> DataFrame:
    """Ward tree over weighted k-means micro-clusters, for store sets too large for exact Ward.

    Stores are first reduced to at most ``micro_clusters`` centroids with
    MLlib k-means; Ward then merges the centroids weighted by their store
    counts.  Returns the merge rows plus each store's micro-cluster leaf
    (``store_id`` set on the leaf rows, merge columns NULL).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    vec, _ = feature_matrix(read_table(spark, tables, "store_sku_days"))
    vec = vec.withColumn("features", array_to_vector("vec")).checkpoint()
    n = vec.count()
    k = max(2, min(micro_clusters, n))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="micro").fit(vec)
    assigned = model.transform(vec).select("store_id", "micro", "vec")
    micro = (assigned.groupBy("micro").agg(F.count(F.lit(1)).alias("stores"),
                                           F.array(*[F.avg(F.col("vec")[i]) for i in range(len(model.clusterCenters()[0]))]).alias("vec"))
             .withColumn("leaf", (F.dense_rank().over(Window.orderBy("micro")) - 1).cast("long"))
             .checkpoint())
    merges = clustering.ward_merges(micro.select("leaf", "vec", "stores"), size="stores")
    leaves = assigned.join(micro.select("micro", "leaf"), "micro").select(
        F.lit(None).cast("int").alias("step"), F.col("leaf").cast("bigint").alias("left"),
        F.lit(None).cast("bigint").alias("right"), F.lit(None).cast("double").alias("height"),
        F.lit(1).cast("bigint").alias("size"), "store_id")
    return merges.withColumn("store_id", F.lit(None).cast("string")).unionByName(leaves)


def store_assortment_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Products that each store could add because similar stores sell them."""
    raw = read_sales(spark, tables)
    return assortment_gaps(typed_sales(raw.where(validation_reason(raw).isNull())), store_clusters(spark, tables).checkpoint())


def revenue_json_export(spark: SparkSession, tables: str, out_dir: str | None = None,
                        max_records: int = 100_000) -> DataFrame:
    """Write the quarter revenue rows as JSON lines, at most ``max_records`` per file; read them back."""
    out_dir = out_dir or work_dir(spark, "revenue_json")
    revenue = quarter_revenue(read_table(spark, tables, "store_sku_days"))
    (revenue.withColumn("period_end", F.date_format("period_end", "yyyy-MM-dd"))
     .write.mode("overwrite").option("maxRecordsPerFile", max_records).json(out_dir))
    schema = ("store_id string, period string, period_end string, sku_nbr string, net_revenue double, "
              "sales_days bigint, revenue_per_day double")
    return spark.read.schema(schema).json(out_dir)


# ---- the same results as DuckDB statements, one per query -----------------------

_SELECTED_SQL = """
WITH raw AS (
  SELECT trim(STR_ID) AS store_id, SKU_NBR AS sku_nbr, trim(SKU_DESC) AS sku_desc,
         CASE WHEN regexp_full_match(TM_DIM_KY_DTE, '[0-9]{8}')
              THEN try_strptime(TM_DIM_KY_DTE, '%Y%m%d')::DATE END AS d,
         SALES_UNITS * SALES_NET_DLRS AS net
  FROM store_sku_days
), sel AS (
  SELECT * FROM raw
  WHERE d BETWEEN DATE '2016-01-01' AND DATE '2017-12-31' AND regexp_matches(sku_desc, 'WIDGET|GEAR|BOLT')
), top AS (
  SELECT sku_nbr FROM sel GROUP BY sku_nbr ORDER BY sum(net) DESC NULLS LAST, sku_nbr LIMIT 20
), tsel AS (
  SELECT *, 'Q' || quarter(d) || '_' || year(d) AS period FROM sel WHERE sku_nbr IN (SELECT sku_nbr FROM top)
)
"""

STORE_QUARTER_REVENUE_SQL = _SELECTED_SQL + """
SELECT store_id, period, last_day(date_trunc('quarter', d) + INTERVAL 2 MONTH)::DATE AS period_end, sku_nbr,
       coalesce(sum(net), 0) AS net_revenue, count(*) AS sales_days,
       coalesce(sum(net), 0) / count(*) AS revenue_per_day
FROM tsel GROUP BY ALL
"""

REVENUE_JSON_EXPORT_SQL = _SELECTED_SQL + """
SELECT store_id, period, strftime(last_day(date_trunc('quarter', d) + INTERVAL 2 MONTH), '%Y-%m-%d') AS period_end,
       sku_nbr, coalesce(sum(net), 0) AS net_revenue, count(*) AS sales_days,
       coalesce(sum(net), 0) / count(*) AS revenue_per_day
FROM tsel GROUP BY ALL
"""

STORE_FEATURE_MATRIX_SQL = _SELECTED_SQL + """
, cells AS (
  SELECT store_id, substr(sku_desc, 1, 5) || '_' || period AS feature, coalesce(sum(net), 0) AS v
  FROM tsel WHERE length(sku_desc) >= 5 GROUP BY ALL
), stores AS (SELECT DISTINCT store_id FROM cells), feats AS (SELECT DISTINCT feature FROM cells)
SELECT s.store_id, f.feature, coalesce(c.v, 0) AS value
FROM stores s CROSS JOIN feats f LEFT JOIN cells c ON c.store_id = s.store_id AND c.feature = f.feature
"""

STORE_PAIR_DISTANCES_SQL = STORE_FEATURE_MATRIX_SQL.replace(
    "SELECT s.store_id, f.feature, coalesce(c.v, 0) AS value",
    ", m AS (SELECT s.store_id, f.feature, coalesce(c.v, 0) AS value") + """
)
SELECT a.store_id AS store_a, b.store_id AS store_b, sqrt(sum((a.value - b.value) * (a.value - b.value))) AS distance
FROM m a JOIN m b ON a.feature = b.feature AND a.store_id < b.store_id
GROUP BY ALL
"""
