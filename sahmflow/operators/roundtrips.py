"""Closed positions from stored trade documents, and the holder rate report.

A position is closed when a holder's total bought equals total sold in one
symbol.  Each side is summarised on its own; time fields are aggregated
field by field, so the resulting "duration" is a score rather than real
elapsed time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sahmflow.functions.timekeys import (REPORT_PER_DAY, REPORT_PER_HOUR,
                                         REPORT_PER_MINUTE, SECONDS_PER_DAY,
                                         SECONDS_PER_HOUR, SECONDS_PER_MINUTE,
                                         SECONDS_PER_MONTH, SECONDS_PER_YEAR)

TIME_FIELDS = ["TEYY", "TEMM", "TEDD", "TEHH", "TEMN", "TESS"]
SUMMARY_TIME_NAMES = ["Year", "TEMM", "TEDD", "TEHH", "TEMN", "TESS"]
TRIP_FIELDS = ["Year", "Month", "Day", "Hour", "Minute", "Second"]


def _summary(docs: DataFrame, holder: str, pick) -> DataFrame:
    keys = ["TESYMB", "TESYMB_Original", f"{holder}_Original", holder]
    return docs.groupBy(*keys).agg(
        F.sum("TOTAL_PRICE").cast("double").alias("totalValue"),
        F.sum("TEPRCE").cast("double").alias("Price"),
        F.sum("TESHRS").cast("long").alias("Freq"),
        *[pick(f).cast("int").alias(n) for f, n in zip(TIME_FIELDS, SUMMARY_TIME_NAMES)])


def sell_summary(docs: DataFrame) -> DataFrame:
    """Per symbol and seller (plain and original keys): sums of value, price
    and shares, and the latest value of each time field on its own."""
    return _summary(docs, "TESAC", F.max)


def buy_summary(docs: DataFrame) -> DataFrame:
    """The same per buyer, with the earliest value of each time field."""
    return _summary(docs, "TEBAC", F.min)


def round_trips(buys: DataFrame, sells: DataFrame) -> DataFrame:
    """Buy and sell summaries of one holder and original symbol with equal
    total quantity.  Plain keys are not compared, so two plain spellings of a
    symbol give several rows.  An inner equi join on
    (original symbol, original holder, quantity)."""
    b = buys.select(
        F.col("TESYMB_Original").alias("_sym"), F.col("TEBAC_Original").alias("_code"),
        F.col("Freq").alias("_freq"), F.col("TEBAC").alias("CODE"),
        *[F.col(n).alias(f"buy{t}") for n, t in zip(SUMMARY_TIME_NAMES, TRIP_FIELDS)],
        F.col("Freq").alias("buyFreq"), F.col("totalValue").alias("buyTotalValue"))
    s = sells.select(
        F.col("TESYMB_Original").alias("_sym"), F.col("TESAC_Original").alias("_code"),
        F.col("Freq").alias("_freq"),
        *[F.col(n).alias(f"sell{t}") for n, t in zip(SUMMARY_TIME_NAMES, TRIP_FIELDS)],
        F.col("Freq").alias("sellFreq"), F.col("totalValue").alias("sellTotalValue"))
    j = b.join(s, ["_sym", "_code", "_freq"], "inner")
    return j.select(
        F.col("_sym").alias("TESYMB"), F.col("_code").alias("CODE_Original"), "CODE",
        *[f"buy{t}" for t in TRIP_FIELDS], "buyFreq", "buyTotalValue",
        *[f"sell{t}" for t in TRIP_FIELDS], "sellFreq", "sellTotalValue")


def round_trip_metrics(trips: DataFrame) -> DataFrame:
    """Adds nominal seconds held, return ratio and percent return per second.

    A zero or NULL divisor gives NULL."""
    weights = [SECONDS_PER_YEAR, SECONDS_PER_MONTH, SECONDS_PER_DAY, SECONDS_PER_HOUR,
               SECONDS_PER_MINUTE, 1.0]
    seconds = None
    for t, w in zip(TRIP_FIELDS, weights):
        term = F.abs(F.col(f"sell{t}") - F.col(f"buy{t}")).cast("double") * F.lit(w)
        seconds = term if seconds is None else seconds + term
    ratio = F.try_divide(F.col("sellTotalValue") - F.col("buyTotalValue"), F.col("buyTotalValue"))
    return (trips.withColumn("SecondPerEachTrade", seconds)
            .withColumn("returnRatio", ratio.cast("double"))
            .withColumn("returnRatioPercentPerSecond",
                        (F.try_divide(F.col("returnRatio"), F.col("SecondPerEachTrade")) * 100)
                        .cast("double")))


def rate_totals(metrics: DataFrame) -> DataFrame:
    """Per original holder code: summed percent return per second, also per
    minute, hour and day, in no particular order."""
    s = F.col("returnPercentPersecond")
    return (metrics.groupBy("CODE_Original")
            .agg(F.sum("returnRatioPercentPerSecond").cast("double").alias("returnPercentPersecond"))
            .select("CODE_Original", s,
                    (s * REPORT_PER_MINUTE).alias("returnPercentPerMinute"),
                    (s * REPORT_PER_HOUR).alias("returnPercentPerHour"),
                    (s * REPORT_PER_DAY).alias("returnPercentPerDay")))


def rate_order() -> list:
    """Rank order of the rate report: best first, NULLs last."""
    return [F.col("returnPercentPersecond").desc_nulls_last(), F.col("CODE_Original")]


def rate_report(metrics: DataFrame) -> DataFrame:
    """The rate totals, best first, NULLs last."""
    return rate_totals(metrics).orderBy(*rate_order())


# What copies of one trade agree in; ids, plain keys and birth days may differ.
SAME_TRADE = ["TECENT", "TEYY", "TEMM", "TEDD", "TEHH", "TEMN", "TESS", "TESYMB_Original", "TEBAC_Original",
              "TESAC_Original", "TESHRS", "TEPRCE", "TECNCL"]


def first_copies(docs: DataFrame) -> DataFrame:
    """Of the documents of each trade, the one with the smallest ``_id``, whole.

    An aggregate with partial results, so a trade stored very often is never
    gathered in one task."""
    first = F.min_by(F.struct(*docs.columns), "_id").alias("first")
    return docs.groupBy(*[F.col(name).alias(f"_{name}") for name in SAME_TRADE]).agg(first).select("first.*")
