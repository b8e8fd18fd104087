"""Quality rules judged per document and per host.

Documents fail on their own counts.  Failures are also summed by host; a host's
failure rate is shrunk towards the rate of all hosts by a beta prior fitted to
them, so that few documents cannot condemn a host.  A host with a high rate
takes its remaining documents with it.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.running import null_safe_key
from quarry.sources.tables import read_table

MIN_WORDS = 50
#: Largest share of words, in percent, that may stand in repeated three-word windows.
MAX_REPEAT_PERCENT = 50
#: Hosts whose shrunk failure rate exceeds this are rejected.
MAX_HOST_RATE = 0.6
#: Documents that the prior counts as, at least.
MIN_PRIOR = 10.0
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words that stand in a run of ``size`` words found at least twice in the text."""
    runs = list(zip(*(words[i:] for i in range(size))))
    if len(set(runs)) == len(runs):
        return 0
    counts, total, upto = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if counts[run] > 1:
            total += i + size - max(i, upto)
            upto = i + size
    return total


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines and words in repeated windows; all 0 for NULL."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words))


def with_text_counts(df: DataFrame, text: str) -> DataFrame:
    """Adds the counts and ``base_failed``: too few words, or more than half of them in repeated windows."""
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    @F.pandas_udf(", ".join(f"{n} long" for n in names))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_counts(t) for t in texts], columns=names)

    counted = df.withColumn("__counts", counts(text)).withColumns({n: F.col(f"__counts.{n}") for n in names}).drop("__counts")
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_verdicts(judged: DataFrame, host: str, failed: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """Per host: ``documents``, ``failures``, ``host_rate`` (shrunk) and ``host_failed``.

    The beta prior matches the mean and variance of the hosts' rates, each
    weighted by its documents.  Hosts that all fail alike leave no variance; the
    prior then counts as many documents as a host has on average.  It never counts
    as fewer than ``MIN_PRIOR``.
    """
    hosts = judged.groupBy(null_safe_key(host).alias("__host")).agg(F.count("*").alias("documents"), F.sum(F.col(failed).cast("long")).alias("failures"))
    rate = F.col("failures") / F.col("documents")
    seen = hosts.agg(F.sum("failures").alias("f"), F.sum("documents").alias("n"), F.count("*").alias("hosts"),
                     F.sum(rate * rate * F.col("documents")).alias("squares")).first()
    if not seen.n:
        return hosts.withColumns({"host_rate": F.lit(0.0), "host_failed": F.lit(False)})
    mean, each = seen.f / seen.n, seen.n / seen.hosts
    between = seen.squares / seen.n - mean * mean - mean * (1 - mean) / each
    strength = min(max(mean * (1 - mean) / between - 1, MIN_PRIOR), max(10 * each, MIN_PRIOR)) if between > 0 else max(each, MIN_PRIOR)
    shrunk = (F.col("failures") + mean * strength) / (F.col("documents") + strength)
    return hosts.withColumn("host_rate", shrunk).withColumn("host_failed", F.col("host_rate") > max_rate)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's counts, its own verdict and whether it is kept after its host's; the source is the host.

    Documents without a source form one host.
    """
    judged = with_text_counts(read_table(spark, folder, "documents").select("doc_id", "source", "text"), "text").drop("text").checkpoint()
    hosts = host_verdicts(judged, "source", "base_failed")
    return (judged.withColumn("__host", null_safe_key("source")).join(hosts, "__host")
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "host_rate"))
