"""One-pass multiclass linear hinge model on sparse features, trained per partition.

Each label gets a binary hinge-loss scorer (one versus the rest) trained by
stochastic gradient descent with L2 regularisation in a single pass.  The
training rows are spread over partitions; every task runs the pass over its
own rows with NumPy (``mapInPandas``) and emits its sparse weights, and the
models are averaged by a grouped aggregate weighted by rows (parameter
mixing).  No row leaves its task and no label's rows gather in one place.
Within a task the labels are processed in blocks so that the dense
label x local-vocabulary block stays below ``block_cells`` numbers.

Scoring multiplies blocks of documents with blocks of labels as sparse matrices.
A task holds the weights of one block of labels, streams its documents past
them and emits the best label of the block per document; the best of all
blocks wins.  No row per document, term and label is ever made.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.columns import seeded_hash

#: Weights that a block of labels holds, documents that meet it in one task, and scores computed together.
BLOCK_WEIGHTS, DOCUMENTS_AT_ONCE, SCORED_AT_ONCE = 2_000_000, 50_000, 100_000
#: Weights that a training task hands over at once.
WEIGHTS_AT_ONCE = 200_000
WEIGHT_SCHEMA = "label string, term string, w double, n bigint"


def _sgd_partition(labels: list[str], alpha: float, block_cells: int):
    lab_index = {l: i for i, l in enumerate(labels)}
    n_labels = len(labels)
    typw = math.sqrt(1.0 / math.sqrt(alpha))
    t0 = 1.0 / (typw * alpha)

    def run(batches):
        # Of each batch only numbers are kept: the texts of all terms would take many times as much memory.
        vocab: dict[str, int] = {}
        rows = []
        for df in batches:
            for order, key, terms, weights, lab in zip(df["_order"], df["_key"], df["terms"], df["weights"], df["label"]):
                idx = np.fromiter((vocab.setdefault(t, len(vocab)) for t in terms), dtype=np.int32, count=len(terms))
                rows.append((order, key, idx, np.array(weights, dtype=np.float64), lab_index[lab]))
        if not rows:
            return
        rows.sort(key=lambda row: row[:2])
        n_vocab = max(1, len(vocab))
        terms_by_index = np.empty(n_vocab, dtype=object)
        for t, i in vocab.items():
            terms_by_index[i] = t
        block = max(1, min(n_labels, block_cells // n_vocab))
        n_rows = len(rows)
        out, held = [], 0
        for start in range(0, n_labels, block):
            stop = min(n_labels, start + block)
            W = np.zeros((stop - start, n_vocab))
            b = np.zeros(stop - start)
            scale = 1.0
            for t, (_, _, idx, vals, lab) in enumerate(rows):
                eta = 1.0 / (alpha * (t0 + t))
                y = -np.ones(stop - start)
                if start <= lab < stop:
                    y[lab - start] = 1.0
                scores = scale * (W[:, idx] @ vals) + b
                hit = (y * scores) < 1.0
                scale *= (1.0 - eta * alpha)
                if hit.any():
                    step = eta * y * hit
                    W[:, idx] += (step / scale)[:, None] * vals[None, :]
                    b += step
            W *= scale
            for j in range(stop - start):
                nz = np.nonzero(W[j])[0]
                lab = labels[start + j]
                out.append(pd.DataFrame({"label": lab, "term": terms_by_index[nz], "w": W[j, nz] * n_rows,
                                         "n": 0}))
                out.append(pd.DataFrame({"label": [lab], "term": [None], "w": [b[j] * n_rows], "n": [n_rows]}))
                held += len(nz)
                if held >= WEIGHTS_AT_ONCE:
                    yield pd.concat(out, ignore_index=True).astype({"n": "int64"})
                    out, held = [], 0
        if out:
            yield pd.concat(out, ignore_index=True).astype({"n": "int64"})

    return run


@dataclass
class HingeModel:
    weights: DataFrame  # (label, term, weight)
    bias: DataFrame     # (label, bias)

    def save(self, path: str) -> None:
        self.weights.write.mode("overwrite").parquet(path + "/weights")
        self.bias.write.mode("overwrite").parquet(path + "/bias")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "HingeModel":
        return HingeModel(spark.read.parquet(path + "/weights"), spark.read.parquet(path + "/bias"))

    def predict_all(self, keys: DataFrame, features: DataFrame, key: str) -> DataFrame:
        """``key`` and ``predicted``, the best label, for every row of ``keys``; equal scores go to the larger label text.

        ``features`` has ``key``, ``term`` and ``weight``.  A document without features has the label with the largest bias.
        """
        blocks = label_blocks(self.weights, self.bias)
        number = blocks.agg(F.max("block")).first()[0]
        if number is None:
            return keys.select(key, F.lit(None).cast("string").alias("predicted"))
        docs = features.groupBy(key).agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("values")).withColumnRenamed(key, "_key")
        held = (keys.select(key).distinct().join(docs, F.col(key).eqNullSafe(F.col("_key")), "left")
                .select(F.col(key).alias("_key"), F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
                        F.coalesce("values", F.array().cast("array<double>")).alias("values")).checkpoint())
        parts = max(1, -(-held.count() // DOCUMENTS_AT_ONCE))
        left = held.withColumn("part", F.pmod(F.hash("_key"), F.lit(parts))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(number))))
        right = blocks.withColumn("to", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        schema = f"_key {keys.schema[key].dataType.simpleString()}, score double, label string"
        best = (left.groupBy("block", "part").cogroup(right.select(F.col("block").alias("of"), "to", "label", "bias", "terms", "weights").groupBy("of", "to"))
                .applyInPandas(best_of_block, schema))
        return best.groupBy(F.col("_key").alias(key)).agg(F.max(F.struct("score", "label"))["label"].alias("predicted"))


def label_blocks(weights: DataFrame, bias: DataFrame) -> DataFrame:
    """One row per label with its ``bias``, ``terms`` and ``weights``, and its ``block``; a block holds about ``BLOCK_WEIGHTS`` weights."""
    held = weights.groupBy("label").agg(F.collect_list("term").alias("terms"), F.collect_list("weight").alias("weights"))
    rows = bias.join(held, "label", "left").select("label", "bias", F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
                                                   F.coalesce("weights", F.array().cast("array<double>")).alias("weights")).checkpoint()
    blocks = max(1, -(-(rows.agg(F.sum(F.size("terms"))).first()[0] or 0) // BLOCK_WEIGHTS))
    return rows.withColumn("block", F.pmod(F.hash("label"), F.lit(blocks)))


def best_of_block(docs: pd.DataFrame, labels: pd.DataFrame) -> pd.DataFrame:
    """The best label of one block for every document of one part, by a sparse product in slices of documents."""
    if docs.empty or labels.empty:
        return pd.DataFrame({"_key": [], "score": [], "label": []})
    labels = labels.sort_values("label", ignore_index=True)
    terms = np.concatenate(labels["terms"].to_list()).astype(object)
    codes, names = pd.factorize(terms)
    order = np.argsort(codes, kind="stable")
    owner = np.repeat(np.arange(len(labels)), labels["terms"].map(len))[order]
    weight = np.concatenate(labels["weights"].to_list())[order]
    begins = np.r_[0, np.cumsum(np.bincount(codes, minlength=len(names)))].astype(np.int64)
    place, bias, found = pd.Index(names), labels["bias"].to_numpy(), []
    step = max(1, SCORED_AT_ONCE // len(labels))
    for at in range(0, len(docs), step):
        part = docs.iloc[at:at + step]
        scores = np.tile(bias, (len(part), 1))
        rows = np.repeat(np.arange(len(part)), part["terms"].map(len))
        if rows.size and len(names):
            column = place.get_indexer(np.concatenate(part["terms"].to_list()).astype(object))
            known = column >= 0
            column, rows, value = column[known], rows[known], np.concatenate(part["values"].to_list())[known]
            lengths = begins[column + 1] - begins[column]
            met = np.repeat(begins[column] - np.r_[0, np.cumsum(lengths)[:-1]][:len(lengths)], lengths) + np.arange(lengths.sum())
            cells = np.repeat(rows, lengths) * len(labels) + owner[met]
            scores += np.bincount(cells, np.repeat(value, lengths) * weight[met], scores.size).reshape(scores.shape)
        best = len(labels) - 1 - scores[:, ::-1].argmax(axis=1)  # the last of equal scores has the larger text
        found.append(pd.DataFrame({"_key": part["_key"].to_numpy(), "score": scores[np.arange(len(part)), best], "label": labels["label"].to_numpy()[best]}))
    return pd.concat(found)


def fit_hinge(rows: DataFrame, key: str, label: str, features: DataFrame, alpha: float = 6e-7,
              seed: int = 42, row_id: str | None = None, partitions: int = 16,
              block_cells: int = 20_000_000) -> HingeModel:
    """Fit on ``rows`` (key, label) with sparse ``features`` (key, term, weight).

    A document may occur in several training rows (draws with replacement);
    ``row_id`` then names a column that tells the rows apart and sets their
    seeded visiting order.
    """
    spark = rows.sparkSession
    labels = [r[0] for r in rows.select(label).distinct().orderBy(label).collect()]
    docs = (features.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("f"))
            .select(key, F.col("f.term").alias("terms"), F.col("f.weight").alias("weights")))
    rid = F.col(row_id) if row_id else F.col(key)
    train = rows.select(key, F.col(label).alias("label"), rid.cast("string").alias("_key")).join(docs, key, "left").select(
        "_key", "label",
        F.coalesce("terms", F.array().cast("array<string>")).alias("terms"),
        F.coalesce("weights", F.array().cast("array<double>")).alias("weights"),
        seeded_hash(seed, F.col("_key")).alias("_order"))
    train = train.repartition(partitions, "_key")
    raw = train.mapInPandas(_sgd_partition(labels, alpha, block_cells), WEIGHT_SCHEMA)
    raw = raw.checkpoint()
    total = raw.filter(F.col("term").isNull()).groupBy("label").agg(F.sum("n").alias("rows"))
    weights = (raw.filter(F.col("term").isNotNull()).groupBy("label", "term").agg(F.sum("w").alias("w"))
               .join(F.broadcast(total), "label").select("label", "term", (F.col("w") / F.col("rows")).alias("weight")))
    bias = (raw.filter(F.col("term").isNull()).groupBy("label").agg((F.sum("w") / F.sum("n")).alias("bias")))
    return HingeModel(weights, bias)
