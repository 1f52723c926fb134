"""Column expressions with semantics of their own.

Everything here is a plain ``pyspark.sql.functions`` composition, so it runs in
the JVM inside whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F




def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE (NULL stays NULL)."""
    return F.trunc(F.to_date(col(c)), "month")


def count_true(cond: Column) -> Column:
    """Number of rows where ``cond`` is true; false and NULL do not count, 0 on empty input."""
    return F.count_if(cond)


def rounded_ratio(numerator: Column, denominator: Column, precision: int, scale: int = 2) -> Column:
    """``numerator / denominator`` in exact decimal arithmetic, rounded once, halves away from zero.

    The operands are narrowed first (numerator to 26 digits, denominator to 18)
    so that Spark keeps at least 14 fractional digits in the quotient; rounding
    that quotient to ``scale`` places is then exact for any count below 10**12.
    NULL when the denominator is 0 or NULL, or the numerator is NULL.
    """
    num = numerator.cast(f"decimal(26,{scale})")
    den = denominator.cast("decimal(18,0)")
    return F.when(den != 0, F.round(num / den, scale)).cast(f"decimal({precision},{scale})")


def exact_mean(c: str | Column, precision: int = 10, scale: int = 2) -> Column:
    """Aggregate: exact mean of the non-NULL decimals, rounded once to ``scale`` places.

    Spark's ``avg`` on decimals rounds an intermediate result, so rounding it again
    can move a value across a half; sum over count keeps the arithmetic exact.
    """
    c = col(c)
    return rounded_ratio(F.sum(c), F.count(c), precision, scale)


def mean_of_parts(total: Column, count: Column, precision: int = 10, scale: int = 2) -> Column:
    """Aggregate: exact mean from pre-aggregated sums and counts of non-NULL values."""
    return rounded_ratio(F.sum(total), F.sum(count), precision, scale)


def percentage(part: Column, whole: Column, precision: int = 5) -> Column:
    """``part * 100 / whole`` rounded once to 2 places, halves away from zero; NULL when whole is 0."""
    num = part.cast("decimal(20,0)") * F.lit(Decimal("100"))
    den = whole.cast("decimal(18,0)")
    return F.when(den != 0, F.round(num.cast("decimal(24,0)") / den, 2)).cast(f"decimal({precision},2)")


def is_missing(c: str | Column) -> Column:
    """NULL or exactly the empty string (no trimming)."""
    c = col(c)
    return c.isNull() | (c == "")


def lacks(c: str | Column, fragment: str) -> Column:
    """Non-NULL value not containing ``fragment``; NULL for a NULL value."""
    return ~col(c).contains(fragment)


def trimmed_length(c: str | Column) -> Column:
    """Characters (code points) after removing trailing spaces (U+0020 only)."""
    return F.char_length(F.rtrim(col(c)))


def too_long(c: str | Column, width: int) -> Column:
    """True when the value, without trailing spaces, has more characters than ``width``.

    NULL values never are too long, so this is never NULL.
    """
    return F.coalesce(trimmed_length(c) > F.lit(width), F.lit(False))


def any_of(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, conds)


def null_count(cols: list[str]) -> Column:
    """Number of NULL columns in a row."""
    return reduce(lambda a, b: a + b, [F.col(c).isNull().cast("int") for c in cols])


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """The run instant as a TIMESTAMP column; ``None`` means now, fixed once per query.

    Text and times without a zone are read in the session's time zone.
    """
    if as_of is None:
        return F.current_timestamp()
    return F.to_timestamp(F.lit(as_of if isinstance(as_of, str) else as_of.isoformat(sep=" ")))


def as_of_wall_clock(as_of: dt.datetime | str | None) -> Column:
    """The run instant as a TIMESTAMP_NTZ column, to compare with times that have no zone."""
    if as_of is None:
        return F.localtimestamp()
    return F.lit(str(as_of)).cast("timestamp_ntz")


def asc_nulls_last(*names: str) -> list[Column]:
    return [F.asc_nulls_last(n) for n in names]
