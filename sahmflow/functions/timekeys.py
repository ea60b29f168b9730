"""Minute keys and nominal durations.

A minute key is a Jalali ``yyyyMMddHHmm`` packed into a long.  Keys sort in
time order but cannot be subtracted; durations between keys are *nominal*:
field-by-field differences weighted by fixed lengths, so a "month" is always
43,800 minutes and a duration across a month end can be zero or negative.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sahmflow.functions.calendar import _col, idiv

# Nominal minutes per year, month, day and hour.
MINUTES_PER_YEAR = 525600
MINUTES_PER_MONTH = 43800
MINUTES_PER_DAY = 1440
MINUTES_PER_HOUR = 60

# Nominal seconds per year, month, day, hour and minute used by the
# round-trip report; they are kept as published, not rounded.
SECONDS_PER_YEAR = 3.154e7
SECONDS_PER_MONTH = 2.628e6
SECONDS_PER_DAY = 86399.90531424
SECONDS_PER_HOUR = 3599.996054759999879
SECONDS_PER_MINUTE = 59.999934245999995142
# Scale factors of the per-holder rate report (per minute, hour and day).
REPORT_PER_MINUTE = 60
REPORT_PER_HOUR = 3599.996054759999879
REPORT_PER_DAY = 86399.905314239993459


def minute_key(cent, yy, mm, dd, hh, mn) -> Column:
    """``(cent*100 + yy)*10^8 + mm*10^6 + dd*10^4 + hh*100 + mn`` as a long.

    Arithmetic rather than string concatenation, so a year such as 1400 gives
    the 12-digit key ``140001050930`` and keys always sort by time."""
    c = [_col(x).cast("long") for x in (cent, yy, mm, dd, hh, mn)]
    return ((c[0] * 100 + c[1]) * 100000000 + c[2] * 1000000 + c[3] * 10000
            + c[4] * 100 + c[5])


def key_fields(key) -> tuple[Column, Column, Column, Column, Column]:
    """``(year, month, day, hour, minute)`` of a minute key."""
    k = _col(key).cast("long")
    return (idiv(k, 100000000),
            F.pmod(idiv(k, 1000000), F.lit(100)),
            F.pmod(idiv(k, 10000), F.lit(100)),
            F.pmod(idiv(k, 100), F.lit(100)),
            F.pmod(k, F.lit(100)))


def day_of_key(key) -> Column:
    """Jalali ``yyyyMMdd`` day of a minute key."""
    return idiv(key, 10000)


def nominal_minutes(later, earlier) -> Column:
    """Signed nominal minutes from ``earlier`` to ``later`` (two minute keys)."""
    a = key_fields(later)
    b = key_fields(earlier)
    weights = (MINUTES_PER_YEAR, MINUTES_PER_MONTH, MINUTES_PER_DAY, MINUTES_PER_HOUR, 1)
    total = None
    for x, y, w in zip(a, b, weights):
        term = (x - y) * w
        total = term if total is None else total + term
    return total.cast("long")
