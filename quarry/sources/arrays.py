"""NumPy array files as a table: one ``.npy`` matrix per clip, tagged by file name.

Each file holds a (frames x 55) matrix: the frame number, then x, y and
confidence of 18 joints.  Files are read as binary rows and decoded inside
the tasks with ``numpy.load`` (pickles refused), so files spread over the
cluster and only decoded rows leave a task.
"""

from __future__ import annotations

import io
import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

JOINTS = 18
FRAME_SCHEMA = "clip_id string, frame int, xs array<double>, ys array<double>, cs array<double>"


def _decode(batches):
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            clip = os.path.basename(path)[: -len(".npy")]
            m = np.load(io.BytesIO(content), allow_pickle=False)
            if m.ndim != 2 or m.shape[1] != 1 + 3 * JOINTS:
                raise ValueError(f"{path}: expected a (frames x {1 + 3 * JOINTS}) matrix, got {m.shape}")
            joints = m[:, 1:].reshape(len(m), 3, JOINTS)  # all x, then all y, then all confidences
            out.append(pd.DataFrame({
                "clip_id": clip, "frame": m[:, 0].astype("int32"),
                "xs": list(joints[:, 0]), "ys": list(joints[:, 1]), "cs": list(joints[:, 2])}))
        if out:
            yield pd.concat(out, ignore_index=True)


def read_array_files(spark: SparkSession, path: str) -> DataFrame:
    """``(clip_id, frame, xs, ys, cs)`` rows from a folder of ``<clip_id>.npy`` files."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.npy").load(path)
    return files.select("path", "content").mapInPandas(_decode, FRAME_SCHEMA)
