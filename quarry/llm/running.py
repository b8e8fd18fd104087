"""Running totals within groups of any size.

A window over a whole group sorts the group in one task.  Here every group is
cut into slots by a number in [0, 1) that also gives the order; totals per slot
come from a pre-aggregated table, and only the rows of one slot are sorted
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hash_unit(seed: int, *parts: str | Column) -> Column:
    """A number in [0, 1) that depends only on the seed and the values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *parts), 11) / F.lit(float(1 << 53))


def null_safe_key(c: str | Column) -> Column:
    """Text that is equal for equal values, NULL among them, and never NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), c.cast("string")))


def running_total(df: DataFrame, group: str, order: str, value: str, result: str, ties: list[str], slots: int = 1024,
                  slot: Column | None = None) -> DataFrame:
    """Adds ``result``: the sum of ``value`` over the rows before this one in its group.

    ``group`` is never NULL, ``order`` lies in [0, 1) and is spread over it, and
    ``ties`` order the rows that share it.  Rows equal in all of these follow
    each other in any order.  A slot holds about 1/``slots`` of its group.  For
    an order with another spread, ``slot`` gives each row's slot and never falls as the order rises.
    """
    even = F.least(F.floor(F.col(order) * slots), F.lit(slots - 1))
    slotted = df.withColumn("__slot", (even if slot is None else slot).cast("int"))
    before = Window.partitionBy(group).orderBy("__slot").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (slotted.groupBy(group, "__slot").agg(F.sum(value).alias("__total"))
               .select(group, "__slot", F.coalesce(F.sum("__total").over(before), F.lit(0)).alias("__offset")))
    within = Window.partitionBy(group, "__slot").orderBy(order, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (slotted.join(offsets, [group, "__slot"])
            .withColumn(result, F.col("__offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
            .drop("__slot", "__offset"))
