"""Accounting-period helpers as native column expressions.

A period is the integer ``yyyyMM``. Month arithmetic goes through a month index
(``year * 12 + month - 1``) so that shifts, differences and ranges never depend on the
wall clock or the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def period_of(date: ColumnOrName) -> Column:
    """Date to the integer ``yyyyMM``."""
    d = _col(date)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def day_of(date: ColumnOrName) -> Column:
    """Date to the integer ``yyyyMMdd``."""
    d = _col(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_to_period(day: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` to ``yyyyMM``."""
    return F.floor(_col(day) / 100).cast("int")


def is_valid_period(period: ColumnOrName) -> Column:
    """True for a six-digit ``yyyyMM`` whose month lies in 1..12."""
    p = _col(period)
    return (p.isNotNull() & (p >= 100001) & (p <= 999912)
            & (F.pmod(p, F.lit(100)) >= 1) & (F.pmod(p, F.lit(100)) <= 12))


def month_index(period: ColumnOrName) -> Column:
    """``yyyyMM`` to the number of months since year 0 (``year * 12 + month - 1``)."""
    p = _col(period)
    return (F.floor(p / 100) * 12 + F.pmod(p, F.lit(100)) - 1).cast("int")


def month_index_of_date(date: ColumnOrName) -> Column:
    d = _col(date)
    return (F.year(d) * 12 + F.month(d) - 1).cast("int")


def index_to_period(index: ColumnOrName) -> Column:
    """Inverse of :func:`month_index`."""
    i = _col(index)
    return (F.floor(i / 12) * 100 + F.pmod(i, F.lit(12)) + 1).cast("int")


def period_shift(period: ColumnOrName, months: int | Column) -> Column:
    """The period ``months`` away (negative for earlier months)."""
    n = months if isinstance(months, Column) else F.lit(months)
    return index_to_period(month_index(period) + n)


def next_period(period: ColumnOrName) -> Column:
    return period_shift(period, 1)


def previous_period(period: ColumnOrName) -> Column:
    return period_shift(period, -1)


def period_diff(later: ColumnOrName, earlier_date: ColumnOrName) -> Column:
    """Signed calendar months from the date ``earlier_date`` to the period ``later``.

    Days are ignored; the result is positive when ``later`` lies in a later month.
    """
    return (month_index(later) - month_index_of_date(earlier_date)).cast("int")


def period_range(start: ColumnOrName, end: ColumnOrName, inclusive: bool = True) -> Column:
    """Array of periods from ``start`` to ``end`` (``end`` kept when ``inclusive``).

    Empty when the range is empty; Spark's ``sequence`` would count downwards instead.
    """
    s, e = month_index(start), month_index(end)
    last = e if inclusive else e - 1
    return F.when(last >= s, F.transform(F.sequence(s, last), lambda i: index_to_period(i))) \
        .otherwise(F.array().cast("array<int>"))


def period_to_date(value: ColumnOrName) -> Column:
    """Read a 4-, 6- or 8-digit integer as a year, a month or a day.

    ``yyyy`` gives 1 January, ``yyyyMM`` the first day of the month, ``yyyyMMdd`` that
    day. Any other digit count, or a month or day that does not exist, gives null.
    """
    v = _col(value)
    s = v.cast("string")
    digits = F.when(v >= 0, F.length(s))
    text = (F.when(digits == 4, F.concat(s, F.lit("0101")))
            .when(digits == 6, F.concat(s, F.lit("01")))
            .when(digits == 8, s))
    return F.try_to_date(text, "yyyyMMdd")


def date_to_epoch_ms(date: ColumnOrName, tz: str) -> Column:
    """Epoch milliseconds of the date's midnight in time zone ``tz``."""
    d = _col(date)
    midnight = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                                F.lit(0), F.lit(0), F.lit(0), F.lit(tz))
    return F.unix_millis(midnight)


def epoch_ms_to_date(ms: ColumnOrName, tz: str) -> Column:
    """The calendar date in time zone ``tz`` of an epoch-millisecond instant.

    Built from time-zone-free operations so the session time zone does not matter.
    """
    utc_wall = F.timestamp_add("MILLISECOND", _col(ms).cast("long"),
                               F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)
    return F.to_date(local_wall)
