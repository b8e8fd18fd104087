"""Agglomerative Ward clustering of a bounded list of entities, and its read-outs.

Spark reduces the data to one feature vector per entity.  The exact tree over
those vectors is one sequence of merges in which each step depends on the last, so
one task builds it with the nearest-neighbour chain (Murtagh 1983): time grows with
the square of the list, memory with the list itself, never with the
rows behind it.  A list of 10,000 stores with 160 features takes 13 MB.  For longer
lists reduce the entities to weighted centres first; ``size`` carries the weights.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MERGE_SCHEMA = "step int, left long, right long, height double, size long"


def number_leaves(vectors: DataFrame, entity: str) -> DataFrame:
    """Leaf number 0..n-1 in entity order (a sort over a bounded entity list)."""
    w = Window.orderBy(F.col(entity))
    return vectors.withColumn("leaf", (F.row_number().over(w) - 1).cast("long"))


def chain_merges(centres: np.ndarray, sizes: np.ndarray) -> list[tuple[float, int, int]]:
    """``(height, kept, gone)`` per merge; a merged cluster goes on under the number of its kept member."""
    centres, sizes = centres.astype(float).copy(), sizes.astype(float).copy()
    active, chain, merges = np.ones(len(sizes), bool), [], []
    while active.sum() > 1:
        if not chain:
            chain.append(int(np.flatnonzero(active)[0]))
        top = chain[-1]
        others = np.flatnonzero(active)
        others = others[others != top]
        apart = np.sqrt(2 * sizes[top] * sizes[others] / (sizes[top] + sizes[others]) * ((centres[others] - centres[top]) ** 2).sum(axis=1))
        nearest, height = int(others[apart.argmin()]), float(apart.min())
        if len(chain) > 1 and apart[others == chain[-2]][0] <= height:
            kept, gone = sorted((top, chain[-2]))
            merges.append((height, kept, gone))
            total = sizes[kept] + sizes[gone]
            centres[kept] = (sizes[kept] * centres[kept] + sizes[gone] * centres[gone]) / total
            sizes[kept], active[gone] = total, False
            del chain[-2:]
        else:
            chain.append(nearest)
    return merges


def numbered_merges(leaves: pd.DataFrame) -> pd.DataFrame:
    """Merges in order of height; the cluster made at step s has number n + s."""
    leaves = leaves.sort_values("leaf")
    sizes, n = leaves["size"].to_numpy(), len(leaves)
    merges = chain_merges(np.stack(leaves["vec"]), sizes) if n > 1 else []
    found, current, weight = [], list(range(n)), [int(s) for s in sizes]
    # A merge never comes before those of its members: their heights are no larger, and the sort is stable.
    for step, (height, kept, gone) in enumerate(sorted(merges, key=lambda m: m[0])):
        weight[kept] += weight[gone]
        found.append((step, min(current[kept], current[gone]), max(current[kept], current[gone]), height, weight[kept]))
        current[kept] = n + step
    out = pd.DataFrame(found, columns=["step", "left", "right", "height", "size"])
    out["height"] = out["height"].astype(float).cummax()
    return out


def ward_merges(leaves: DataFrame, vec: str = "vec", size: str | None = None) -> DataFrame:
    """Ward tree over numbered leaves ``(leaf, vec[, size])``, one row per merge.

    Leaves keep their numbers and the cluster made at step s is number n + s.
    ``size`` gives leaves a starting weight, default 1.
    """
    weight = F.col(size) if size else F.lit(1)
    rows = leaves.select("leaf", F.col(vec).alias("vec"), weight.cast("long").alias("size"))
    return rows.groupBy().applyInPandas(numbered_merges, MERGE_SCHEMA)


def leaf_ancestors(merges: DataFrame, n: int) -> DataFrame:
    """``(leaf, clusters)``: every leaf with the clusters above it, lowest first."""

    def climb(tree: pd.DataFrame) -> pd.DataFrame:
        above = {child: n + int(s) for s, a, b in zip(tree["step"], tree["left"], tree["right"]) for child in (int(a), int(b))}
        paths = []
        for leaf in range(n):
            path, node = [], leaf
            while node in above:
                node = above[node]
                path.append(node)
            paths.append(path)
        return pd.DataFrame({"leaf": range(n), "clusters": paths})

    return merges.select("step", "left", "right").groupBy().applyInPandas(climb, "leaf long, clusters array<long>")


def cut_tree(merges: DataFrame, n: int, k: int | None = 12, height: float | None = None) -> DataFrame:
    """``(leaf, cluster)`` with clusters 1..min(k, n): undo the last k-1 merges, or cut at a height."""
    anc = leaf_ancestors(merges, n).select("leaf", F.explode("clusters").alias("cluster"))
    if height is not None:
        keep = merges.filter(F.col("height") <= F.lit(height)).select((F.lit(n) + F.col("step")).alias("cluster"))
    else:
        keep = merges.filter(F.col("step") < F.lit(n - k)).select((F.lit(n) + F.col("step")).alias("cluster"))
    top = (anc.join(keep, "cluster", "left_semi").groupBy("leaf").agg(F.max("cluster").alias("grp")))
    spark = merges.sparkSession
    leaves = spark.range(n).select(F.col("id").alias("leaf"))
    groups = leaves.join(top, "leaf", "left").select("leaf", F.coalesce("grp", "leaf").alias("grp"))
    return groups.withColumn("cluster", F.dense_rank().over(Window.orderBy("grp")).cast("int")).select("leaf", "cluster")


def cophenetic_heights(pairs: DataFrame, merges: DataFrame, n: int,
                       a: str = "leaf_a", b: str = "leaf_b") -> DataFrame:
    """Adds ``coph``: the height of the first merge joining each pair's leaves."""
    arrs = leaf_ancestors(merges, n).withColumnRenamed("clusters", "anc")
    pa = arrs.select(F.col("leaf").alias(a), F.col("anc").alias("_anc_a"))
    pb = arrs.select(F.col("leaf").alias(b), F.col("anc").alias("_anc_b"))
    heights = merges.select((F.lit(n) + F.col("step")).alias("_lca"), F.col("height").alias("coph"))
    return (pairs.join(pa, a).join(pb, b)
            .withColumn("_lca", F.array_min(F.array_intersect("_anc_a", "_anc_b")))
            .join(F.broadcast(heights), "_lca")
            .drop("_anc_a", "_anc_b", "_lca"))


def elbow(merges: DataFrame, last: int = 18) -> DataFrame:
    """Second differences of the last merge heights (last first); k = argmax + 2."""
    w = Window.orderBy(F.col("step").desc())
    tail = (merges.orderBy(F.col("step").desc()).limit(last)
            .withColumn("pos", (F.row_number().over(w) - 1).cast("int"))
            .withColumn("gap", F.col("height") - 2 * F.lead("height", 1).over(w) + F.lead("height", 2).over(w))
            .filter(F.col("gap").isNotNull()))
    best = tail.orderBy(F.col("gap").desc(), F.col("pos").asc()).limit(1)
    spark = merges.sparkSession
    one = spark.range(1)
    return (one.join(best.withColumn("id", F.lit(0).cast("long")), "id", "left")
            .select((F.col("pos") + 2).cast("int").alias("k"), F.col("gap").cast("double").alias("height_gap")))
