"""Jalali (Persian) calendar arithmetic as native Spark column expressions.

Every function here returns a ``Column`` built from integer arithmetic, so the
calendar runs inside whole-stage codegen with no Python per row.

The arithmetic follows the 33-year rule.  With ``y`` a Jalali year:

* ``start(y) = 365*(y-1) + (8*y + 21) div 33`` counts the days before year ``y``;
* ``before(m) = 31*(m-1)`` for months 1-7, else ``30*(m-1) + 6``;
* a day ``(y, m, d)`` has day number ``start(y) + before(m) + d``;
* day number ``n = e + 492269`` where ``e`` is days since 1970-01-01.

Jalali ``yyyyMMdd`` keys are *not* Gregorian dates: never pass one to
``to_date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day number of 1970-01-01 minus one: Unix day e is zero-based Jalali day e + 492268.
EPOCH_OFFSET = 492268
# Days in the 33-year cycle, scaled as used by the year-from-day formula.
CYCLE_DAYS_33 = 12053
# 1970-01-01 (epoch day 0) was a Thursday, so the Saturday that starts each
# Jalali week is the day ``e`` with ``(e + 5) mod 7 == 0``.
SATURDAY_SHIFT = 5


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a, b) -> Column:
    """Integer division rounding toward negative infinity, as a long."""
    divisor = _col(b) if isinstance(b, (Column, str)) else F.lit(b)
    return F.floor(_col(a) / divisor).cast("long")


def year_start(y) -> Column:
    """Days before Jalali year ``y`` (day number of its first day, minus one)."""
    y = _col(y).cast("long")
    return F.lit(365) * (y - 1) + idiv(y * 8 + 21, 33)


def days_before_month(m) -> Column:
    """Days of the Jalali year before month ``m``."""
    m = _col(m).cast("long")
    return F.when(m <= 7, (m - 1) * 31).otherwise((m - 1) * 30 + 6)


def day_number(y, m, d) -> Column:
    """Serial day number of Jalali ``(y, m, d)``; differences count real days."""
    return year_start(y) + days_before_month(m) + _col(d).cast("long")


def is_leap_year(y) -> Column:
    """A Jalali year is leap when it has 366 days."""
    y = _col(y).cast("long")
    return (year_start(y + 1) - year_start(y)) == 366


def month_length(y, m) -> Column:
    m = _col(m).cast("long")
    return (F.when(m <= 6, F.lit(31))
            .when(m <= 11, F.lit(30))
            .otherwise(F.when(is_leap_year(y), F.lit(30)).otherwise(F.lit(29))))


def is_valid_day(y, m, d) -> Column:
    """True when ``(y, m, d)`` is a real Jalali day (year 1 or later)."""
    y, m, d = _col(y), _col(m), _col(d)
    return ((y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= month_length(y, m)))


def from_epoch_day(e) -> tuple[Column, Column, Column]:
    """Jalali ``(year, month, day)`` of ``e`` days since 1970-01-01."""
    n = _col(e).cast("long") + EPOCH_OFFSET
    y = idiv(n * 33 + 3, CYCLE_DAYS_33) + 1
    k = n - year_start(y)
    m = F.when(k < 216, idiv(k, 31) + 1).otherwise(idiv(k - 6, 30) + 1)
    d = k - days_before_month(m) + 1
    return y, m, d


def epoch_day(y, m, d) -> Column:
    """Days since 1970-01-01 of Jalali ``(y, m, d)``."""
    return day_number(y, m, d) - (EPOCH_OFFSET + 1)


def week_start_key(day) -> Column:
    """``yyyyMMdd`` key of the Saturday that starts the Jalali week of the
    ``yyyyMMdd`` key ``day``.

    The weekday is subtracted inside the Jalali date: a Saturday earlier in
    the month keeps the year and month; otherwise it falls in the previous
    month (31 days in months 1-6, 30 in 7-11), or in month 12 of the previous
    year (30 days in a leap year, else 29).  No year-from-day division is
    needed, so the expression stays small wherever the optimizer inlines it."""
    k = _col(day).cast("long")
    y, m, d = idiv(k, 10000), F.pmod(idiv(k, 100), F.lit(100)), F.pmod(k, F.lit(100))
    since_saturday = F.pmod(epoch_day(y, m, d) + SATURDAY_SHIFT, F.lit(7))
    back = d - since_saturday
    previous_month_length = F.when(m <= 7, F.lit(31)).otherwise(F.lit(30))
    december_length = F.when(is_leap_year(y - 1), F.lit(30)).otherwise(F.lit(29))
    return (F.when(back >= 1, k - since_saturday)
            .when(m > 1, y * 10000 + (m - 1) * 100 + previous_month_length + back)
            .otherwise((y - 1) * 10000 + 1200 + december_length + back)).cast("int")


def from_date(date_col) -> tuple[Column, Column, Column]:
    """Jalali ``(year, month, day)`` of a Gregorian date column."""
    return from_epoch_day(F.unix_date(_col(date_col)))


def day_key(y, m, d) -> Column:
    """Integer ``yyyyMMdd`` key."""
    return (_col(y) * 10000 + _col(m) * 100 + _col(d)).cast("int")


def month_key(y, m) -> Column:
    """Integer ``yyyyMM`` key."""
    return (_col(y) * 100 + _col(m)).cast("int")


def _key_parts(text) -> tuple[Column, Column, Column]:
    t = _col(text)
    return (F.substring(t, 1, 4).cast("long"),
            F.substring(t, 5, 2).cast("long"),
            F.substring(t, 7, 2).cast("long"))


def day_number_of_text(text) -> Column:
    """Day number of a ``yyyyMMdd`` text, or NULL unless it is exactly eight
    ASCII digits naming a real Jalali day."""
    t = _col(text)
    y, m, d = _key_parts(t)
    ok = t.rlike("^[0-9]{8}$")
    return F.when(ok & is_valid_day(y, m, d), day_number(y, m, d))


def age_days(on_text, born_text) -> Column:
    """Signed days from ``born_text`` to ``on_text`` (both ``yyyyMMdd`` text).

    NULL unless both are real Jalali days written as exactly eight digits."""
    return (day_number_of_text(on_text) - day_number_of_text(born_text)).cast("long")
