"""Customs tariff classification: cleaning, balanced sampling, TF-IDF, a linear model, review routing.

The chain: clean lines (codes to eight digits, descriptions to word lists)
and snapshot them; cap each (source, code) group with a seeded shuffle;
collapse rare codes into 'Other'; draw a fixed number of lines per label
with replacement; fit TF-IDF and a one-pass linear hinge model on the
training draws; evaluate on the test draws; flag codes with low precision
on curated lines and route new predictions of those codes to manual review.

Scale notes.  Capping is a ``row_number() <= cap`` filter, which Spark plans
as a per-group limit before the shuffle, so a code holding a third of all
lines shuffles at most ``cap`` rows per task.  Code frequencies are an
aggregate joined back, never a window over a whole hot group.  Draws with
replacement are generated per label and joined to numbered rows by an
equi-join, so no label's rows are collected anywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.columns import normalize_tariff_code, seeded_hash, strip_ws
from quarry.functions.text import description_words
from quarry.operators.linear import HingeModel, fit_hinge
from quarry.operators.tfidf import TfidfModel, fit_tfidf
from quarry.session import work_dir
from quarry.sources.tables import read_table, union_sources

SKIPPED_CHAPTERS = ("77",)
CAP = 625
SEED = 42
LOW_FREQ, HIGH_FREQ = 5, 100
TRAIN_DRAWS = 500
ALPHA = 6e-7
MIN_PRECISION = 0.9
REVIEW_MARKER = "MANUAL REVIEW"
REQUIRED_COLUMNS = ("label", "clean_text")


# ---- cleaning and sampling ---------------------------------------------------


def clean_lines(lines: DataFrame, skip_chapters=SKIPPED_CHAPTERS) -> DataFrame:
    """Kept lines with an eight-digit code, cleaned word list and text, normalised review."""
    rows = lines.filter(~F.col("chapter").isin(*skip_chapters) | F.col("chapter").isNull()).distinct()
    words = description_words("description")
    review = F.lower(strip_ws("review"))
    out = rows.select(F.col("line_id").cast("bigint"), "source", normalize_tariff_code("tariff_code").alias("code"),
                      words.alias("words"), review.alias("review"))
    return (out.filter(F.col("code").isNotNull())
            .select("line_id", "source", "code", "words", F.array_join("words", " ").alias("clean_text"), "review"))


def cap_per_class(clean: DataFrame, cap: int = CAP, seed: int = SEED, keys=("source", "code")) -> DataFrame:
    """At most ``cap`` lines per group, in seeded-hash order (ties by line id)."""
    w = Window.partitionBy(*keys).orderBy(seeded_hash(seed, "line_id"), F.col("line_id"))
    return clean.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= cap)


def collapse_rare(capped: DataFrame, low: int = LOW_FREQ, high: int = HIGH_FREQ) -> DataFrame:
    """Label = code when frequent enough (curated lines need less), else 'Other'."""
    freq = capped.groupBy("code").agg(F.count(F.lit(1)).alias("freq"))
    j = capped.join(freq, "code")
    keep = (F.col("freq") >= low) & ((F.col("source") == "curated") | (F.col("freq") >= high))
    return j.withColumn("label", F.when(keep, F.col("code")).otherwise(F.lit("Other"))).withColumn(
        "freq", F.col("freq").cast("bigint"))


def bootstrap(labelled: DataFrame, n: int = CAP, seed: int = SEED, cap: int = CAP) -> DataFrame:
    """Exactly n draws with replacement per label from its first ``cap`` rows (curated first).

    Draw d of a label with m rows takes row 1 + (md5('<seed>:<label>:<d>') mod m).
    """
    order = Window.partitionBy("label").orderBy(F.when(F.col("source") == "curated", 0).otherwise(1),
                                                seeded_hash(seed, "line_id"), F.col("line_id"))
    numbered = labelled.withColumn("row", F.row_number().over(order)).filter(F.col("row") <= cap)
    sizes = numbered.groupBy("label").agg(F.count(F.lit(1)).alias("m"))
    draws = (sizes.select("label", "m", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("draw"))
             .withColumn("row", (F.lit(1) + F.pmod(seeded_hash(seed, "label", "draw"), F.col("m"))).cast("int")))
    picked = draws.join(numbered.select("label", "row", "line_id"), ["label", "row"])
    return picked.select("label", F.col("draw").cast("int"), "line_id",
                         F.when(F.col("draw") <= TRAIN_DRAWS, "train").otherwise("test").alias("split"))


def without_poor_descriptions(clean: DataFrame) -> DataFrame:
    """Drops every line whose cleaned text equals that of a curated line reviewed 'poor'."""
    poor = clean.filter((F.col("source") == "curated") & (F.col("review") == "poor")).select("clean_text").distinct()
    return clean.join(poor, "clean_text", "left_anti")


def training_set(clean: DataFrame) -> DataFrame:
    kept = without_poor_descriptions(clean)
    draws = bootstrap(collapse_rare(cap_per_class(kept)))
    return draws.join(kept.select("line_id", "code", "clean_text"), "line_id").select(
        "label", "draw", "line_id", "split", "code", "clean_text")


def description_register(clean: DataFrame) -> DataFrame:
    """Per cleaned description: its usual code, how many codes and lines it has, and whether reviewers marked it poor.

    Curated lines decide the code; public ones do where no curated line has the description.
    """
    lines = clean.where("clean_text <> ''")
    curated = F.col("source") == "curated"
    counted = lines.groupBy("clean_text", "code").agg(F.count_if(curated).alias("curated"), F.count_if(~curated).alias("public"),
                                                      F.max((curated & F.col("review").eqNullSafe("poor")).cast("int")).alias("poor"))
    usual = lambda c: F.min(F.struct((-F.col(c)).alias("n"), "code")).getField("code")
    return counted.groupBy("clean_text").agg(
        F.when(F.sum("curated") > 0, usual("curated")).otherwise(usual("public")).alias("code"), F.count("*").alias("codes"),
        F.sum("curated").alias("curated_lines"), F.sum("public").alias("public_lines"), F.max("poor").alias("poor"))


def register_deliveries(deliveries: dict[str, DataFrame], path: str) -> DataFrame:
    """Writes the deliveries as one table with their source, and returns the register of its descriptions."""
    combined = union_sources(deliveries)
    combined.write.mode("overwrite").parquet(path)
    return description_register(clean_lines(combined.sparkSession.read.parquet(path)))


# ---- model -------------------------------------------------------------------


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def train_classifier(train: DataFrame, alpha: float = ALPHA, seed: int = SEED) -> tuple[TfidfModel, HingeModel]:
    """TF-IDF fitted once on the training text, then the linear hinge model."""
    require_columns(train)
    draws = train.select(F.concat_ws(":", "label", "draw").alias("_draw"), "clean_text")
    docs = train.select("line_id", "clean_text").distinct()
    tfidf = fit_tfidf(draws, "_draw", "clean_text")
    tfidf = TfidfModel(tfidf.idf.checkpoint())
    feats = tfidf.transform(docs, "line_id", "clean_text")
    rows = train.select("line_id", "label", F.concat_ws(":", "label", "draw").alias("_draw"))
    model = fit_hinge(rows, "line_id", "label", feats, alpha=alpha, seed=seed, row_id="_draw")
    return tfidf, model


def predict(tfidf: TfidfModel, model: HingeModel, docs: DataFrame) -> DataFrame:
    """``(line_id, predicted)`` for each distinct line of ``docs`` (line_id, clean_text)."""
    d = docs.select("line_id", "clean_text").distinct()
    return model.predict_all(d.select("line_id"), tfidf.transform(d, "line_id", "clean_text"), "line_id")


def save_model(tfidf: TfidfModel, model: HingeModel, path: str) -> None:
    tfidf.save(os.path.join(path, "tfidf"))
    model.save(os.path.join(path, "linear"))


def load_model(spark: SparkSession, path: str) -> tuple[TfidfModel, HingeModel]:
    return TfidfModel.load(spark, os.path.join(path, "tfidf")), HingeModel.load(spark, os.path.join(path, "linear"))


def weighted_metrics(pred: DataFrame) -> DataFrame:
    """Accuracy and support-weighted precision, recall and F1 from (label, predicted)."""
    n = pred.count()
    actual = pred.groupBy(F.col("label").alias("c")).agg(F.count(F.lit(1)).alias("support"),
                                                         F.count_if(F.col("label") == F.col("predicted")).alias("right"))
    predicted = pred.groupBy(F.col("predicted").alias("c")).agg(F.count(F.lit(1)).alias("npred"))
    per = actual.join(predicted, "c", "left").select(
        "c", "support", "right",
        F.coalesce(F.try_divide(F.col("right").cast("double"), F.col("npred").cast("double")), F.lit(0.0)).alias("p"),
        (F.col("right") / F.col("support")).alias("r"))
    per = per.withColumn("f", F.when((F.col("p") + F.col("r")) > 0,
                                     2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0))
    return per.agg(
        F.lit(n).cast("bigint").alias("rows"),
        F.round(F.sum("right") / F.lit(n), 4).alias("accuracy"),
        F.round(F.sum(F.col("p") * F.col("support")) / F.lit(n), 4).alias("precision"),
        F.round(F.sum(F.col("r") * F.col("support")) / F.lit(n), 4).alias("recall"),
        F.round(F.sum(F.col("f") * F.col("support")) / F.lit(n), 4).alias("f1"))


def class_report(pred: DataFrame, min_precision: float = MIN_PRECISION) -> DataFrame:
    """Per label: right, wrong, accuracy; precision on curated lines and the low-precision flag."""
    act = pred.groupBy(F.col("label").alias("lab")).agg(
        F.count_if(F.col("label") == F.col("predicted")).alias("right"),
        F.count_if(F.col("label") != F.col("predicted")).alias("wrong"))
    cur = pred.filter(F.col("source") == "curated").groupBy(F.col("predicted").alias("lab")).agg(
        F.count(F.lit(1)).alias("predicted_curated"),
        F.count_if(F.col("label") == F.col("predicted")).alias("cur_right"))
    labels = pred.select(F.col("label").alias("lab")).union(pred.select(F.col("predicted").alias("lab"))).distinct()
    j = labels.join(act, "lab", "left").join(cur, "lab", "left")
    right, wrong = F.coalesce("right", F.lit(0)), F.coalesce("wrong", F.lit(0))
    precision = F.try_divide(F.col("cur_right").cast("double"), F.col("predicted_curated").cast("double"))
    return j.select(F.col("lab").alias("label"), right.cast("bigint").alias("right"), wrong.cast("bigint").alias("wrong"),
                    F.try_divide(right.cast("double"), (right + wrong).cast("double")).alias("accuracy"),
                    F.coalesce("predicted_curated", F.lit(0)).cast("bigint").alias("predicted_curated"),
                    precision.alias("precision"),
                    F.when(precision < min_precision, 1).otherwise(0).cast("int").alias("flagged"))


def route(pred: DataFrame, flagged: DataFrame) -> DataFrame:
    """Replaces predictions of flagged labels by the manual-review marker."""
    f = flagged.select(F.col("label").alias("predicted"), F.lit(1).alias("_f"))
    return (pred.join(F.broadcast(f), "predicted", "left")
            .select("line_id", "predicted", F.when(F.col("_f") == 1, F.lit(REVIEW_MARKER))
                    .otherwise(F.col("predicted")).alias("recommendation")))


# ---- staged runs over a tables folder ------------------------------------------


class TariffRun:
    """One run of the tariff chain: cleaned snapshot, sample sets, model and predictions, each written once and read back."""

    def __init__(self, spark: SparkSession, tables: str, root: str | None = None):
        self.spark, self.tables = spark, tables
        self.root = root or work_dir(spark, "tariff")
        self.written: set[str] = set()

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _done(self, name: str) -> bool:
        """Whether this run has written the part; the caller writes it if not."""
        done = name in self.written
        self.written.add(name)
        return done

    def clean(self) -> DataFrame:
        if not self._done("clean"):
            clean_lines(read_table(self.spark, self.tables, "tariff_lines")).write.mode("overwrite").parquet(self.path("clean"))
        return self.spark.read.parquet(self.path("clean"))

    def training(self) -> DataFrame:
        if not self._done("sets"):
            training_set(self.clean()).write.mode("overwrite").partitionBy("split").parquet(self.path("sets"))
        return self.spark.read.parquet(self.path("sets")).select("label", "draw", "line_id", "split", "code", "clean_text")

    def model(self) -> tuple[TfidfModel, HingeModel]:
        if not self._done("model"):
            train = self.training().filter(F.col("split") == "train")
            tfidf, model = train_classifier(train)
            save_model(tfidf, model, self.path("model"))
        return load_model(self.spark, self.path("model"))

    def test_predictions(self) -> DataFrame:
        if not self._done("test_predictions"):
            tfidf, model = self.model()
            test = self.training().filter(F.col("split") == "test")
            pred = predict(tfidf, model, test)
            (test.join(pred, "line_id").select("label", "draw", "line_id", "predicted")
             .write.mode("overwrite").parquet(self.path("test_predictions")))
        return self.spark.read.parquet(self.path("test_predictions"))


def tariff_lines_clean(spark: SparkSession, tables: str) -> DataFrame:
    return TariffRun(spark, tables).clean()


def tariff_cap_per_class(spark: SparkSession, tables: str) -> DataFrame:
    return cap_per_class(TariffRun(spark, tables).clean()).select("line_id", "source", "code", "position")


def tariff_collapse_rare_codes(spark: SparkSession, tables: str) -> DataFrame:
    return collapse_rare(cap_per_class(TariffRun(spark, tables).clean())).select("line_id", "source", "code", "freq", "label")


def tariff_bootstrap_per_class(spark: SparkSession, tables: str) -> DataFrame:
    return bootstrap(collapse_rare(cap_per_class(TariffRun(spark, tables).clean())))


def tariff_training_set(spark: SparkSession, tables: str) -> DataFrame:
    return TariffRun(spark, tables).training()


def tariff_tfidf(spark: SparkSession, tables: str) -> DataFrame:
    docs = TariffRun(spark, tables).clean().select("line_id", "clean_text")
    return fit_tfidf(docs, "line_id", "clean_text").transform(docs, "line_id", "clean_text")


def tariff_classifier(spark: SparkSession, tables: str) -> DataFrame:
    return TariffRun(spark, tables).test_predictions()


def tariff_weighted_metrics(spark: SparkSession, tables: str) -> DataFrame:
    return weighted_metrics(TariffRun(spark, tables).test_predictions())


def _report(run: TariffRun) -> DataFrame:
    pred = run.test_predictions().join(run.clean().select("line_id", "source"), "line_id")
    return class_report(pred)


def tariff_low_precision_codes(spark: SparkSession, tables: str) -> DataFrame:
    run = TariffRun(spark, tables)
    report = _report(run).checkpoint()
    (report.filter(F.col("flagged") == 1).select("label").coalesce(1)
     .write.mode("overwrite").option("header", True).csv(run.path("flagged_codes")))
    return report


def tariff_review_routing(spark: SparkSession, tables: str) -> DataFrame:
    run = TariffRun(spark, tables)
    tfidf, model = run.model()
    flagged = _report(run).filter(F.col("flagged") == 1).select("label")
    new = run.clean().filter(F.col("source") == "public").select("line_id", "clean_text")
    out = route(predict(tfidf, model, new), flagged)
    out.write.mode("overwrite").parquet(run.path("recommendations"))
    return spark.read.parquet(run.path("recommendations"))


# ---- the same results as DuckDB statements ---------------------------------------

_STOPS = ", ".join(f"'{w}'" for w in ["de", "da", "do", "das", "dos", "com", "para", "em", "sem", "e", "a", "o", "as",
                                       "os", "um", "uma", "no", "na", "nos", "nas", "por", "que"])

_CLEAN_SQL = rf"""
WITH l AS (SELECT DISTINCT * FROM tariff_lines WHERE chapter IS NULL OR chapter <> '77'),
c AS (
  SELECT line_id::BIGINT AS line_id, source, regexp_replace(tariff_code, '[.\s]', '', 'g') AS raw,
    list_filter(string_split_regex(trim(regexp_replace(regexp_replace(
        translate(strip_accents(lower(description)), '''’', ''), '[^\p{{L}}\p{{N}}]+', ' ', 'g'), '\p{{N}}+', '', 'g')), '\s+'),
      lambda w: length(w) >= 2 AND NOT list_contains([{_STOPS}], w)) AS words,
    lower(regexp_replace(review, '^\s+|\s+$', '', 'g')) AS review
  FROM l
), clean AS (
  SELECT line_id, source, CASE WHEN length(raw) = 7 THEN '0' || raw ELSE raw END AS code, words,
         array_to_string(words, ' ') AS clean_text, review
  FROM c WHERE regexp_full_match(raw, '[0-9]+') AND length(CASE WHEN length(raw) = 7 THEN '0' || raw ELSE raw END) = 8
)
"""

TARIFF_LINES_CLEAN_SQL = _CLEAN_SQL + "SELECT * FROM clean"

_CAP_SQL = _CLEAN_SQL + """
, capped AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY source, code
        ORDER BY ('0x' || substr(md5('42:' || line_id::VARCHAR), 1, 8))::UBIGINT, line_id)::INT AS position
    FROM clean) WHERE position <= 625
), collapsed AS (
  SELECT capped.*, f.freq::BIGINT AS freq,
    CASE WHEN f.freq >= 5 AND (source = 'curated' OR f.freq >= 100) THEN code ELSE 'Other' END AS label
  FROM capped JOIN (SELECT code, count(*) AS freq FROM capped GROUP BY code) f USING (code)
)
"""

TARIFF_CAP_PER_CLASS_SQL = _CAP_SQL + "SELECT line_id, source, code, position FROM capped"

TARIFF_COLLAPSE_RARE_CODES_SQL = _CAP_SQL + "SELECT line_id, source, code, freq, label FROM collapsed"

_BOOT_SQL = """
, numbered AS (
  SELECT * FROM (
    SELECT label, line_id, row_number() OVER (PARTITION BY label ORDER BY (source <> 'curated')::INT,
        ('0x' || substr(md5('42:' || line_id::VARCHAR), 1, 8))::UBIGINT, line_id) AS row
    FROM {src}) WHERE row <= 625
), sizes AS (SELECT label, count(*) AS m FROM numbered GROUP BY label),
draws AS (
  SELECT label, d::INT AS draw, 1 + (('0x' || substr(md5('42:' || label || ':' || d::VARCHAR), 1, 8))::UBIGINT % m) AS row
  FROM sizes CROSS JOIN range(1, 626) r(d)
), boot AS (
  SELECT draws.label, draw, line_id, CASE WHEN draw <= 500 THEN 'train' ELSE 'test' END AS split
  FROM draws JOIN numbered USING (label, row)
)
"""

TARIFF_BOOTSTRAP_PER_CLASS_SQL = _CAP_SQL + _BOOT_SQL.format(src="collapsed") + "SELECT * FROM boot"

TARIFF_TRAINING_SET_SQL = (_CLEAN_SQL.replace("), clean AS (", "), clean0 AS (") + """
, clean AS (
  SELECT * FROM clean0 WHERE clean_text NOT IN (
    SELECT clean_text FROM clean0 WHERE source = 'curated' AND review = 'poor')
)
""")

TARIFF_TRAINING_SET_SQL = TARIFF_TRAINING_SET_SQL + _CAP_SQL[len(_CLEAN_SQL):] + _BOOT_SQL.format(src="collapsed") + """
SELECT boot.label, draw, line_id, split, clean.code, clean.clean_text FROM boot JOIN clean USING (line_id)
"""

TARIFF_TFIDF_SQL = _CLEAN_SQL + r"""
, tok AS (SELECT line_id, regexp_extract_all(clean_text, '\w\w+') AS t FROM clean),
terms AS (
  SELECT line_id, unnest(t) AS term FROM tok
  UNION ALL
  SELECT line_id, t[i] || ' ' || t[i + 1] FROM tok, LATERAL range(1, len(t)) r(i)
), tf AS (SELECT line_id, term, count(*) AS tf FROM terms GROUP BY ALL),
n AS (SELECT count(DISTINCT line_id) AS n FROM clean),
vocab AS (
  SELECT term, count(*) AS df FROM tf GROUP BY term ORDER BY sum(tf) DESC, term LIMIT 300000
), w AS (
  SELECT line_id, term, tf * (ln((1 + n) / (1 + df)) + 1) AS w FROM tf JOIN vocab USING (term), n
)
SELECT line_id, term, w / sqrt(sum(w * w) OVER (PARTITION BY line_id)) AS weight FROM w
"""
