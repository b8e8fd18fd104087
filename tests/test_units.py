"""Small hand-built cases: stemming, holidays, lenient reads, AUC, PACF, regression imputation."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.functions.calendar import calendar_columns
from quarry.functions.porter import stem
from quarry.plans import logins, pose, tariffs
from quarry.sources.delimited import read_lenient


def test_porter_published_examples():
    pairs = {"caresses": "caress", "ponies": "poni", "agreed": "agre", "motoring": "motor", "hopping": "hop",
             "filing": "file", "happy": "happi", "relational": "relat", "conditional": "condit",
             "vietnamization": "vietnam", "callousness": "callous", "electrical": "electr", "adjustment": "adjust",
             "homologous": "homolog", "bowdlerize": "bowdler", "controll": "control", "generalizations": "gener"}
    assert {w: stem(w) for w in pairs} == pairs


def test_holidays_and_iso_week(spark):
    days = ["2014-01-01", "2014-01-20", "2014-05-26", "2014-07-04", "2014-11-27", "2014-12-25", "2014-12-29",
            "2015-07-03", "2016-12-26", "2014-03-03"]
    df = spark.createDataFrame([(dt.date.fromisoformat(d),) for d in days], "d date")
    got = {r["d"].isoformat(): (r["holiday"], r["week"], r["weekday"]) for r in df.select("d", *calendar_columns("d")).collect()}
    assert [got[d][0] for d in days] == [1, 1, 1, 1, 1, 1, 0, 1, 1, 0]
    assert got["2014-12-29"][1:] == (1, 0)


def test_lenient_read_rejects_long_lines_and_pads_short(spark, tmp_path):
    # Made-up extract lines for the test: one good, one too long (even with an empty extra field), one short.
    path = tmp_path / "extract.csv"
    path.write_text("a,b,c\n1,2,3\n4,5,6,\n7,8\n9,10,11,12\n")
    rows = read_lenient(spark, str(path), ["a", "b", "c"]).orderBy("a").collect()
    assert [(r.a, r.b, r.c) for r in rows] == [("1", "2", "3"), ("7", "8", None)]


def test_pacf_matches_least_squares(spark):
    rng = np.random.default_rng(5)
    x = np.cumsum(rng.normal(size=300)) + 50
    series = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(x)], "pos long, logins double")
    gram, n = logins.lag_gram_sums(series, nlags=5)
    got = dict(logins.pacf_values(gram, n, nlags=5))
    for k in range(1, 6):
        rows = np.array([[1.0] + [x[t - j] for j in range(1, k + 1)] for t in range(k, len(x))])
        beta = np.linalg.lstsq(rows, x[k:], rcond=None)[0]
        assert math.isclose(got[k], beta[-1], rel_tol=1e-6, abs_tol=1e-9)


def test_no_intercept_regression(spark):
    rng = np.random.default_rng(7)
    X = rng.uniform(0.1, 1, size=(200, 3))
    y = X @ np.array([0.5, -0.2, 0.7]) + rng.normal(scale=0.01, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(X, y)], "a double, b double, c double, t double")
    b, r2 = pose.ols_no_intercept(df, "t", ["a", "b", "c"])
    assert np.allclose(b, np.linalg.lstsq(X, y, rcond=None)[0])
    assert 0.99 < r2 <= 1


def test_tariff_classifier_quality_and_routing(spark, tables):
    run = tariffs.TariffRun(spark, tables)
    m = tariffs.weighted_metrics(run.test_predictions()).collect()[0]
    assert m.accuracy >= 0.60 and m.recall == m.accuracy
    routed = tariffs.tariff_review_routing(spark, tables)
    public = run.clean().filter(F.col("source") == "public").count()
    assert routed.count() == public == routed.select("line_id").distinct().count()
    flagged = {r.label for r in tariffs.tariff_low_precision_codes(spark, tables).filter("flagged = 1").collect()}
    assert not flagged & {r.recommendation for r in routed.select("recommendation").distinct().collect()}


def test_array_file_layout(spark, tmp_path):
    """A made-up clip: frame number, then all x, all y, all confidences."""
    import numpy as np

    from quarry.sources.arrays import read_array_files

    np.save(tmp_path / "clip.npy", np.array([[7.0, *range(18), *range(100, 118), *range(200, 218)]]))
    row = read_array_files(spark, str(tmp_path)).first()
    assert (row.clip_id, row.frame, row.xs[1], row.ys[1], row.cs[17]) == ("clip", 7, 1.0, 101.0, 217.0)


def test_chapter_folders(spark, tmp_path):
    """Made-up lines: one field too many, a missing value, a quote, a Latin-1 letter and the junk chapter."""
    from quarry.sources.delimited import read_chapter_folders

    for chapter, lines in ((1, ["1@a@é\"x ", "2@a@b@c", "3@@b"]), (77, ["4@a@b"])):
        folder = tmp_path / f"{chapter}_Capitulo"
        folder.mkdir()
        (folder / "part.txt").write_bytes("\n".join(["id@code@text", *lines]).encode("latin-1"))
    rows = read_chapter_folders(spark, str(tmp_path), [1, 2], ["id", "code", "text"]).collect()
    assert sorted((r.chapter, r.id, r.code, r.text) for r in rows if r.code) == [(1, "1", "a", 'é"x ')]
    assert [(r.id, r.code, r.text) for r in rows if not r.code] == [("3", None, "b")]


def test_changed_tables_change_tariff_results(spark, small_tables, tmp_path):
    from quarry.plans import tariffs

    lines = spark.read.parquet(f"{small_tables}/tariff_lines.parquet")
    lines.write.parquet(f"{tmp_path}/tariff_lines.parquet")
    before = tariffs.tariff_lines_clean(spark, str(tmp_path)).count()
    lines.where("line_id % 2 = 0").write.mode("overwrite").parquet(f"{tmp_path}/tariff_lines.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    assert 0 < tariffs.tariff_lines_clean(spark, str(tmp_path)).count() < before
