"""Scoring by blocks of labels against a plain sum of weights, and what training and scoring hold at once."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from quarry.operators import linear
from quarry.operators.linear import HingeModel


@pytest.mark.parametrize("sizes", [(2_000_000, 50_000, 1_000_000), (40, 30, 25)])
def test_blocks_choose_the_best_label(spark, monkeypatch, sizes):
    for name, size in zip(("BLOCK_WEIGHTS", "DOCUMENTS_AT_ONCE", "SCORED_AT_ONCE"), sizes):
        monkeypatch.setattr(linear, name, size)
    rng = random.Random(6)
    labels, terms = [f"l{i:02}" for i in range(23)], [f"t{i}" for i in range(40)]
    weights = {(label, term): rng.randrange(-8, 9) / 4 for label in labels[2:] for term in rng.sample(terms, 9)}
    bias = {label: rng.randrange(-4, 3) / 2 for label in labels}
    features = {(doc, term): rng.randrange(1, 9) / 8 for doc in range(200) for term in rng.sample(terms + ["unseen"], rng.randrange(1, 7))}
    model = HingeModel(spark.createDataFrame([(*k, w) for k, w in weights.items()], "label string, term string, weight double"),
                       spark.createDataFrame(list(bias.items()), "label string, bias double"))
    keys = spark.createDataFrame([(i,) for i in range(210)], "doc long")
    got = {r.doc: r.predicted for r in model.predict_all(keys, spark.createDataFrame([(*k, w) for k, w in features.items()], "doc long, term string, weight double"), "doc").collect()}
    score = lambda doc, label: bias[label] + sum(w * weights.get((label, t), 0) for (d, t), w in features.items() if d == doc)
    assert got == {doc: max((score(doc, label), label) for label in labels)[1] for doc in range(210)}


def made_up_rows(labels: int, terms: int, docs: int) -> pd.DataFrame:
    rng = np.random.default_rng(3)
    texts = [[f"t{i}" for i in rng.choice(terms, 30, replace=False)] for _ in range(docs)]
    return pd.DataFrame({"_key": np.arange(docs).astype(str), "_order": np.arange(docs), "label": [f"l{i % labels:03}" for i in range(docs)],
                         "terms": texts, "weights": [[0.18] * 30] * docs})


def test_training_hands_over_weights_in_parts(monkeypatch):
    rows, labels = made_up_rows(20, 200, 400), [f"l{i:03}" for i in range(20)]
    monkeypatch.setattr(linear, "WEIGHTS_AT_ONCE", 500)
    parts = list(linear._sgd_partition(labels, 1e-4, 2_000)(iter([rows])))
    assert len(parts) > 3 and max(map(len, parts)) < 500 + 201
    whole = pd.concat(parts)
    assert list(whole.loc[whole["term"].isna(), "label"]) == labels


def test_scoring_memory_does_not_follow_the_documents():
    docs = made_up_rows(300, 2_000, 2_000).rename(columns={"weights": "values"})
    terms, weights = [f"t{i}" for i in range(2_000)], np.random.default_rng(4).normal(size=(300, 2_000))
    labels = pd.DataFrame({"label": [f"l{i:03}" for i in range(300)], "bias": 0.0, "terms": [terms] * 300, "weights": list(weights)})
    tracemalloc.start()
    try:
        found = linear.best_of_block(docs, labels)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    print("peak MB", peak / 1e6)
    assert len(found) == 2_000 and peak < 400e6


def test_training_keeps_no_texts_of_earlier_batches():
    """Sixty batches of made-up rows take little more memory than the weights of one."""
    def batches():
        for at in range(60):
            rows = made_up_rows(5, 200, 500)
            yield rows.assign(_key=[f"{at}:{k}" for k in rows["_key"]], weights=[np.full(30, 0.18) for _ in range(len(rows))])
    labels = [f"l{i:03}" for i in range(5)]
    tracemalloc.start()
    try:
        weights = pd.concat(linear._sgd_partition(labels, 1e-4, 2_000)(batches()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    print("peak MB", peak / 1e6)
    assert weights["n"].sum() == 5 * 30_000 and peak < 40e6
