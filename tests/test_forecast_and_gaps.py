"""Assortment gaps against plain Python, login forecasts against a constant, and files without headers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from quarry.plans.logins import bucket_counts, read_logins, weekly_forecast
from quarry.plans.stores import assortment_gaps
from quarry.session import work_dir
from quarry.sources.delimited import read_headerless
from quarry.sources.tables import union_sources


def test_gaps_equal_a_plain_search(spark):
    draw = random.Random(5)
    clusters = {f"s{i}": i % 3 for i in range(11)} | {"alone": 9}
    sales = [(draw.choice([*clusters, "outside"]), f"p{draw.randrange(6)}", draw.choice([None, -1, 0, 1, 2, 3]), draw.choice([None, 1.5, 4.0])) for _ in range(160)]
    sold = {}
    for store, sku, units, dollars in sales:
        if units and units > 0:
            u, d = sold.get((store, sku), (0, 0.0))
            sold[store, sku] = (u + units, d + (dollars or 0.0))
    expected = set()
    for store, cluster in clusters.items():
        peers = [s for s in clusters if clusters[s] == cluster and s != store]
        for sku in {k for _, k in sold}:
            having = [sold[p, sku] for p in peers if (p, sku) in sold]
            if (store, sku) not in sold and having and 2 * len(having) >= len(peers):
                expected.add((store, sku, len(peers), len(having), sum(u for u, _ in having) / len(having), sum(d for _, d in having) / len(having)))
    got = assortment_gaps(spark.createDataFrame(sales, "store_id string, sku_nbr string, sales_units long, net_dollars double"),
                          spark.createDataFrame(list(clusters.items()), "store_id string, cluster int"))
    assert expected and {tuple(r) for r in got.collect()} == expected


def test_forecast_beats_a_constant(spark, tables):
    counts = bucket_counts(read_logins(spark, tables)).checkpoint()
    rows = weekly_forecast(counts).orderBy("bucket_start").collect()
    assert len(rows) == 1_344 and all(r.forecast >= 0 for r in rows) and [r.logins is None for r in rows] == [False] * 672 + [True] * 672
    known, start = rows[:672], rows[0].bucket_start
    first, total = counts.where(F.col("bucket_start") < F.lit(start).cast("timestamp_ntz")).agg(F.min("bucket_start"), F.sum("logins")).first()
    mean = total / ((start - dt.datetime.combine(first.date(), dt.time())).days * 96)
    assert sum((r.logins - r.forecast) ** 2 for r in known) <= 0.9 * sum((r.logins - mean) ** 2 for r in known)


def test_the_known_week_is_forecast_without_itself(spark):
    week = dt.timedelta(days=7)
    start = dt.datetime(2024, 1, 1)
    rows = [(start + dt.timedelta(days=d, hours=9), 4) for d in range(21)]
    changed = [(t, 400 if t >= start + 2 * week else n) for t, n in rows]
    one, other = ({r.bucket_start: r.forecast for r in weekly_forecast(spark.createDataFrame(x, "bucket_start timestamp_ntz, logins long")).collect()} for x in (rows, changed))
    assert all(one[t] == other[t] for t in one if t < start + 3 * week) and one != other
    assert weekly_forecast(spark.createDataFrame([], "bucket_start timestamp_ntz, logins long")).count() == 0


def test_headerless_files_keep_every_character(spark):
    root = work_dir(spark, "headerless_test")
    lines = ['007\t "a\\"\t1.5\t3', "\t\t\t", "8\tb\tx\t4", "9"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(root)
    got = read_headerless(spark, root, "code string, name string, price double, units bigint", ["name", "code", "price"]).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(' "a\\"', "007", 1.5), (None, None, None), ("b", "8", None), (None, "9", None)], key=str)


def test_union_tags_rows_and_fills_columns(spark):
    a, b = spark.createDataFrame([(1, "x")], "id int, review string"), spark.createDataFrame([(2, "44")], "id int, chapter string")
    got = {(r.id, r.source, r.review, r.chapter) for r in union_sources({"curated": a, "public": b}).collect()}
    assert got == {(1, "curated", "x", None), (2, "public", None, "44")}
