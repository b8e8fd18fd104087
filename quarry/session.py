"""Spark session settings shared by the jobs of this library.

Jobs never create their own session; callers pass one in.  ``build_session``
is a convenience for command-line runs and tests that sets the options these
jobs rely on (UTC session time zone, adaptive execution, Arrow transfer) and
gives lineage-cutting jobs a checkpoint folder when the cluster names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset.

    On a cluster ``spark.checkpoint.dir`` names a shared folder; it is used as
    is.  A session without the setting (a test on one machine) gets a fresh
    scratch folder so that ``DataFrame.checkpoint`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local") or spark.sparkContext.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="quarry-ckpt-")
        try:
            spark.conf.set("spark.checkpoint.dir", base)
        except Exception:
            pass
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint location for one run's written outputs.

    Every call names another folder, so runs never read or overwrite what
    another run or another input has written.
    """
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/quarry-work/{name}-{uuid.uuid4().hex}"
