"""Calendar columns: ISO week, Monday-based weekday, weekend and US federal holidays.

The holiday flag is a pure column expression (no lookup table), so it works
for any year and stays inside generated code.  Rules, as observed by US
federal offices: fixed-date holidays move to Friday when they fall on a
Saturday and to Monday when they fall on a Sunday; the others are the n-th
(or last) given weekday of their month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.columns import col_of

# Fixed-date federal holidays as (month, day): New Year's Day, Independence
# Day, Veterans Day, Christmas Day.
FIXED_HOLIDAYS = [(1, 1), (7, 4), (11, 11), (12, 25)]
# Weekday-rule federal holidays as (month, weekday with Monday = 0, first day,
# last day of the week-of-month window): Martin Luther King Jr. Day (third
# Monday of January), Washington's Birthday (third Monday of February),
# Memorial Day (last Monday of May), Labor Day (first Monday of September),
# Columbus Day (second Monday of October), Thanksgiving (fourth Thursday of
# November).
WEEKDAY_HOLIDAYS = [(1, 0, 15, 21), (2, 0, 15, 21), (5, 0, 25, 31), (9, 0, 1, 7), (10, 0, 8, 14), (11, 3, 22, 28)]


def _is_fixed(d: Column) -> Column:
    cond = F.lit(False)
    for m, day in FIXED_HOLIDAYS:
        cond = cond | ((F.month(d) == m) & (F.dayofmonth(d) == day))
    return cond


def us_federal_holiday(date: str | Column) -> Column:
    """1 when the date is an observed US federal holiday, else 0 (NULL date gives 0)."""
    d = col_of(date)
    wd = F.weekday(d)
    observed_fixed = ((_is_fixed(d) & (wd <= 4))
                      | ((wd == 4) & _is_fixed(F.date_add(d, 1)))
                      | ((wd == 0) & _is_fixed(F.date_sub(d, 1))))
    rule = F.lit(False)
    for m, weekday, lo, hi in WEEKDAY_HOLIDAYS:
        rule = rule | ((F.month(d) == m) & (wd == weekday) & F.dayofmonth(d).between(lo, hi))
    return F.when(observed_fixed | rule, 1).otherwise(0).cast("int")


def calendar_columns(date: str | Column) -> list[Column]:
    """month, ISO week, weekday (Monday 0), weekend flag and holiday flag of a date."""
    d = col_of(date)
    return [
        F.month(d).cast("int").alias("month"),
        F.weekofyear(d).cast("int").alias("week"),
        F.weekday(d).cast("int").alias("weekday"),
        F.when(F.weekday(d) >= 5, 1).otherwise(0).cast("int").alias("weekend"),
        us_federal_holiday(d).alias("holiday"),
    ]
