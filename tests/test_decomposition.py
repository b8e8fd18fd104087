"""Components of count matrices against NumPy's dense decomposition."""

import os
from glob import glob

import numpy as np
import pytest

from quarry.operators import decomposition
from quarry.operators.decomposition import line_components
from quarry.session import ensure_checkpoint_dir


@pytest.mark.parametrize("at_once", [20_000, 70])
def test_components_equal_the_dense_decomposition(spark, monkeypatch, at_once):
    """Made-up lines of several themes; with few lines at once the larger groups are solved in blocks."""
    monkeypatch.setattr(decomposition, "LINES_AT_ONCE", at_once)
    monkeypatch.setattr(decomposition, "BLOCK_LINES", at_once)
    rng = np.random.default_rng(5)
    words = np.array([f"t{i:02}" for i in range(60)])
    rows = []
    for group, count in ((1, 300), (2, 40), (3, 150)):
        for i in range(count):
            theme = words[i % 6 * 10:][:10]
            rows.append((group, [*rng.choice(theme, 6 + 2 * (i % 6)), *rng.choice(words, 4)] if i % 11 else []))
    rows += [(4, ["same"])] * 100
    found = line_components(spark.createDataFrame([(g, [str(t) for t in ts]) for g, ts in rows], "item long, terms array<string>"), "item", 5, 8)
    got = {(r.item, r.component): r for r in found.collect()}
    for group in (1, 2, 3):
        lines = [ts for g, ts in rows if g == group]
        dense = np.array([[ts.count(w) for w in words] for ts in lines], float)
        _, values, vectors = np.linalg.svd(dense - dense.mean(axis=0), full_matrices=False)
        for j in range(5):
            loads = vectors[j] * np.sign(vectors[j][np.abs(vectors[j]).argmax()])
            row = got[group, j + 1]
            assert np.isclose(row.singular_value, values[j], rtol=1e-8)
            assert row.top_terms == list(words[np.lexsort((words, -loads.round(9)))[:8]])
    assert len(got) == 15  # equal lines have no component


def test_rounds_leave_one_table(spark, monkeypatch):
    """Made-up lines in blocks; however many rounds they take, only the last one's table stays on disk."""
    monkeypatch.setattr(decomposition, "LINES_AT_ONCE", 20)
    monkeypatch.setattr(decomposition, "MAX_ROUNDS", 3)
    folders = f"{ensure_checkpoint_dir(spark)}/quarry-work/component_rounds-*"
    earlier = set(glob(folders))
    lines = [(1, [f"t{i % 7}", f"t{i % 5}", f"t{i % 3}"]) for i in range(60)]
    assert line_components(spark.createDataFrame(lines, "item long, terms array<string>"), "item", 2, 3).count() == 2
    (folder,) = set(glob(folders)) - earlier
    assert len(os.listdir(folder)) == 1
