"""Dense feature vectors and all-pairs distance computations.

A feature matrix is kept in long form ``(entity, feature, value)``.  The
feature list is a bounded set of levels (it is fixed by the caller's
parameters, e.g. top products x periods), so it may be collected and used as
a literal array; each entity then carries one ``array<double>`` vector built
by a single ``groupBy`` on the entity.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def feature_levels(cells: DataFrame, feature: str = "feature") -> list[str]:
    """Sorted distinct feature names; the caller's selection (top products by quarter) bounds them."""
    return [r[0] for r in cells.select(feature).distinct().orderBy(feature).collect()]


def dense_vectors(cells: DataFrame, entity: str, feature: str, value: str,
                  levels: list[str]) -> DataFrame:
    """``(entity, vec array<double>)`` with one slot per level, 0 where the cell is absent."""
    lv = F.array(*[F.lit(x) for x in levels]) if levels else F.array().cast("array<string>")
    return (cells.groupBy(entity)
            .agg(F.map_from_entries(F.collect_list(F.struct(F.col(feature), F.col(value).cast("double")))).alias("_m"))
            .select(entity, F.transform(lv, lambda f: F.coalesce(F.element_at(F.col("_m"), f), F.lit(0.0))).alias("vec")))


def long_form(vectors: DataFrame, entity: str, levels: list[str], feature: str = "feature",
              value: str = "value") -> DataFrame:
    """Back from vectors to ``(entity, feature, value)`` rows."""
    lv = F.array(*[F.lit(x) for x in levels])
    return (vectors.select(entity, F.arrays_zip(lv.alias("f"), F.col("vec").alias("v")).alias("_z"))
            .select(entity, F.explode("_z").alias("_c"))
            .select(entity, F.col("_c.f").alias(feature), F.col("_c.v").alias(value)))


def squared_distance(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda acc, x: acc + x)


def with_blocks(df: DataFrame, entity: str, n_entities: int, block_size: int = 256) -> tuple[DataFrame, int]:
    """Tag rows with a hash block so that all-pairs work splits into bounded tasks."""
    blocks = max(1, math.ceil(n_entities / block_size))
    return df.withColumn("_blk", F.pmod(F.hash(F.col(entity)), F.lit(blocks))), blocks


def block_pairs(df: DataFrame, entity: str, n_entities: int, block_size: int = 256) -> DataFrame:
    """Every unordered pair of distinct entities once, as ``a_*`` and ``b_*`` columns with a < b.

    Entities are hashed into blocks of about ``block_size``; block pairs
    (i <= j) form an equi-join key, so each task pairs at most two blocks
    and the work spreads over all executors instead of one cartesian task.
    The output is all pairs by definition (callers need every pair).
    """
    tagged, blocks = with_blocks(df, entity, n_entities, block_size)
    spark = df.sparkSession
    bp = (spark.range(blocks * blocks)
          .select((F.col("id") / blocks).cast("long").alias("_bi"), (F.col("id") % blocks).alias("_bj"))
          .filter(F.col("_bi") <= F.col("_bj")))
    cols = list(df.columns)
    left = tagged.select(F.col("_blk").alias("_bi"), *[F.col(c).alias("l_" + c) for c in cols])
    right = tagged.select(F.col("_blk").alias("_bj"), *[F.col(c).alias("r_" + c) for c in cols])
    joined = (left.join(F.broadcast(bp), "_bi").join(right, "_bj")
              .filter((F.col("_bi") < F.col("_bj")) | (F.col("l_" + entity) < F.col("r_" + entity))))
    first = F.col("l_" + entity) < F.col("r_" + entity)
    out = []
    for c in cols:
        out.append(F.when(first, F.col("l_" + c)).otherwise(F.col("r_" + c)).alias("a_" + c))
        out.append(F.when(first, F.col("r_" + c)).otherwise(F.col("l_" + c)).alias("b_" + c))
    return joined.select(*out)
