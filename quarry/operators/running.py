"""Running sums in order within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str], descending: bool = False) -> DataFrame:
    """Adds ``upto_<value>``, the sum up to and with this row, and ``all_<value>``, the group's sum.

    Rows have distinct ``keys`` and ``order``.  They are cut into ranges of
    about equal size, so no task sorts a whole group; sums per range give what
    comes before each.  The ranges are checkpointed, as every later step must
    see the same ones.
    """
    by = F.col(order).desc() if descending else F.col(order).asc()
    ranged = df.repartitionByRange(*[F.col(k) for k in keys], by).withColumn("_range", F.spark_partition_id()).checkpoint()
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    names = [*keys, "_range"]
    sums = ranged.groupBy(*names).agg(*[F.sum(v).alias(v) for v in values]).select(
        *[F.col(n).alias(f"_of_{n}") for n in names], *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values],
        *[F.sum(v).over(group).alias(f"all_{v}") for v in values])
    within = Window.partitionBy(*names).orderBy(by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    same = [F.col(n).eqNullSafe(F.col(f"_of_{n}")) for n in names]
    return (ranged.withColumns({f"upto_{v}": F.sum(v).over(within) for v in values}).join(sums, same)
            .select(*df.columns, *[(F.col(f"upto_{v}") + F.col(f"_before_{v}")).alias(f"upto_{v}") for v in values], *[f"all_{v}" for v in values]))
