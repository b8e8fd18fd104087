"""Column expressions used across jobs: dates, markers, seeded hashes, codes.

Everything here returns a ``Column`` built from Spark SQL functions, so it
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column, markers: tuple[str, ...] = (".",)) -> Column:
    """NULL for empty or white-space text and for the given marker strings."""
    c = col_of(c)
    stripped = F.regexp_replace(c, r"^\s+|\s+$", "")
    cond = stripped == ""
    for m in markers:
        cond = cond | (stripped == F.lit(m))
    return F.when(c.isNull() | cond, F.lit(None).cast("string")).otherwise(c)


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def parse_compact_date(c: str | Column) -> Column:
    """``yyyyMMdd`` text to a date; anything that is not a real calendar date gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_timestamp(c, F.lit("yyyyMMdd")).cast("date"))


def parse_us_date(c: str | Column, none_markers: tuple[str, ...] = ("9/9/9999", "?", ".")) -> Column:
    """``M/d/yyyy`` text to a date; the listed markers and unparsable text give NULL."""
    c = strip_ws(c)
    bad = c.isin(*none_markers) | ~c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(~bad, F.try_to_timestamp(c, F.lit("M/d/yyyy")).cast("date"))


def parse_short_year_date(c: str | Column, century_cutoff: str = "2001-12-31") -> Column:
    """``M/d/yy`` birth dates: read as 20yy, then moved back 36,525 days from the cutoff on.

    Spark reads two-digit years into 2000-2099; a birth date on or after the
    cutoff is in the future for the data's as-of dates, so it belongs to the
    previous century.
    """
    c = strip_ws(c)
    parsed = F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$"),
                    F.try_to_timestamp(c, F.lit("M/d/yy")).cast("date"))
    return F.when(parsed >= F.lit(century_cutoff).cast("date"), F.date_sub(parsed, 36525)).otherwise(parsed)


def quarter_label(d: str | Column) -> Column:
    """``Q<q>_<yyyy>`` for a date."""
    d = col_of(d)
    return F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit("_"), F.year(d).cast("string"))


def quarter_end(d: str | Column) -> Column:
    """Last day of the date's calendar quarter."""
    d = col_of(d)
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def elapsed_units(start: str | Column, end: str | Column, unit_days: int) -> Column:
    """Whole units of ``unit_days`` days from start to end, truncated toward zero."""
    days = F.datediff(col_of(end), col_of(start))
    return (days / F.lit(unit_days)).cast("int")


def seeded_hash(seed: int | str, *parts: str | Column) -> Column:
    """First 8 hex digits of MD5('<seed>:<part>:...') as an unsigned integer (bigint).

    The value depends only on the key, never on partitioning, so splits and
    shuffles built from it are repeatable on any cluster.
    """
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), col_of(p).cast("string")]
    return F.conv(F.substring(F.md5(F.concat(*pieces)), 1, 8), 16, 10).cast("bigint")


def seeded_unit(seed: int | str, *parts: str | Column) -> Column:
    """``seeded_hash`` scaled to [0, 1)."""
    return seeded_hash(seed, *parts) / F.lit(4294967296.0)


def log_offset(c: str | Column, eps: float = 0.001) -> Column:
    """ln(x + eps); NULL stays NULL."""
    return F.log(col_of(c) + F.lit(eps))


def clamp(c: str | Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Bounds a value to [low, high]; NULL stays NULL (``greatest`` alone would not)."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(low)), F.lit(high)))


def indicator(c: str | Column, level) -> Column:
    """1 when the value equals the level, else 0 (NULL gives 0)."""
    return F.when(col_of(c) == F.lit(level), 1).otherwise(0).cast("int")


def flag_above(c: str | Column, limit: float) -> Column:
    """1 when the value is strictly above the limit, else 0."""
    return F.when(col_of(c) > F.lit(limit), 1).otherwise(0).cast("int")


def normalize_postal(c: str | Column) -> Column:
    """First five characters; NULL if they hold a capital letter; 0-prefixed when four long."""
    c = col_of(c)
    first5 = F.substring(strip_ws(c), 1, 5)
    return (F.when(c.isNull() | first5.rlike("[A-Z]"), F.lit(None).cast("string"))
            .when(F.length(first5) == 4, F.concat(F.lit("0"), first5))
            .otherwise(first5))


def normalize_tariff_code(c: str | Column, width: int = 8) -> Column:
    """Remove dots and white space; digits only; restore one lost leading zero; other lengths NULL."""
    s = F.regexp_replace(col_of(c), r"[.\s]", "")
    padded = F.when(F.length(s) == width - 1, F.concat(F.lit("0"), s)).otherwise(s)
    return F.when(s.rlike(r"^[0-9]+$") & (F.length(padded) == width), padded)
