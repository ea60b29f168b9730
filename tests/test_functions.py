"""Calendar, minute keys, validation, rollup, text cleaning and small
operators on rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sahmflow.functions import calendar, text, timekeys
from sahmflow.operators import snapshots, trades
from sahmflow.schemas import RAW_EXECUTION_SCHEMA


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


@pytest.mark.parametrize("day,expected", [
    ("2001-03-21", 13800101), ("2019-01-24", 13971104), ("2021-03-20", 13991230),
    ("2021-09-22", 14000631), ("1970-01-01", 13481011)])
def test_gregorian_to_jalali(spark, day, expected):
    y, m, d = calendar.from_date(F.to_date(F.lit(day)))
    assert _one(spark, calendar.day_key(y, m, d)) == expected


def test_jalali_round_trip_over_many_days(spark):
    days = spark.range(-25000, 30000).select(F.col("id").alias("e"))
    y, m, d = calendar.from_epoch_day("e")
    back = days.select("e", (calendar.day_number(y, m, d) - F.lit(492269)).alias("e2"),
                       calendar.is_valid_day(y, m, d).alias("ok"))
    assert back.filter((F.col("e") != F.col("e2")) | ~F.col("ok")).count() == 0


def test_week_start_is_the_saturday_before_or_on_each_day(spark):
    # Gregorian weekday of every Jalali day over many years: the week key must
    # name a Saturday no more than six days earlier.
    days = spark.range(-2000, 20000).select(F.col("id").alias("e"))
    y, m, d = calendar.from_epoch_day("e")
    keys = days.select("e", calendar.day_key(y, m, d).alias("k")).cache()
    keyed = keys.select("e", calendar.week_start_key("k").alias("w")).cache()
    wy, wm, wd = (F.floor(F.col("w") / 10000), F.pmod(F.floor(F.col("w") / 100), F.lit(100)),
                  F.pmod(F.col("w"), F.lit(100)))
    back = keyed.select("e", (calendar.day_number(wy, wm, wd) - F.lit(492269)).alias("we"))
    greg = back.select((F.col("e") - F.col("we")).alias("gap"),
                       F.dayofweek(F.date_add(F.lit(dt.date(1970, 1, 1)), F.col("we").cast("int")))
                       .alias("dow"))
    assert greg.filter((F.col("gap") < 0) | (F.col("gap") > 6) | (F.col("dow") != 7)).count() == 0


@pytest.mark.parametrize("day,week", [
    (13991013, 13991013), (13991019, 13991013), (13991020, 13991020),
    (13991230, 13991230), (14000101, 13991230), (14000107, 14000107)])
def test_week_start_examples(spark, day, week):
    assert _one(spark, calendar.week_start_key(F.lit(day))) == week


def test_weekly_activity_counts_each_trade_once_and_holders_distinct(spark):
    rows = [  # minute trades of one symbol over two weeks; a self-trade and a NULL quantity
        ("u1", "A", 10, 5.0, "B", "S", 139910130900), ("u2", "A", 5, 5.0, "C", "S", 139910190900),
        ("u3", "A", None, 5.0, "A", "S", 139910191000), ("u4", "D", 7, 5.0, "A", "S", 139910200900)]
    schema = ("timeuuid string, buyer string, freq long, price double, seller string, "
              "symbol string, time long")
    got = {r.week_start: r for r in trades.weekly_symbol_activity(spark.createDataFrame(rows, schema))
           .collect()}
    assert (got[13991013].shares, got[13991013].trades, got[13991013].holders) == (15, 3, 3)
    assert (got[13991020].shares, got[13991020].trades, got[13991020].holders) == (7, 1, 2)


@pytest.mark.parametrize("on,born,expected", [
    ("13971104", "13600101", 13823), ("14000101", "13990101", 366),
    (None, "13600101", None), ("1397011", "13600101", None), ("13971230", "13600101", None),
    ("13990001", "13600101", None), ("13990831", "13600101", None), ("00000000", "13600101", None),
    ("13991230", "13991229", 1), ("13971104", "13600101 ", None)])
def test_age_days(spark, on, born, expected):
    expr = calendar.age_days(F.lit(on).cast("string"), F.lit(born).cast("string"))
    assert _one(spark, expr) == expected


def test_minute_key_and_nominal_minutes(spark):
    assert _one(spark, timekeys.minute_key(F.lit(13), F.lit(97), F.lit(1), F.lit(5), F.lit(9), F.lit(3))) \
        == 139701050903
    assert _one(spark, timekeys.minute_key(F.lit(14), F.lit(0), F.lit(1), F.lit(5), F.lit(9), F.lit(30))) \
        == 140001050930
    assert _one(spark, timekeys.nominal_minutes(F.lit(139701051000), F.lit(139701050900))) == 60
    assert _one(spark, timekeys.nominal_minutes(F.lit(139702010900), F.lit(139701310900))) == 600
    assert _one(spark, timekeys.nominal_minutes(F.lit(139702010000), F.lit(139701311000))) == 0


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_EXECUTION_SCHEMA)


def test_validation_and_rejects_cover_the_input(spark):
    base = (13, 99, 7, 1)
    rows = [base + (13, 59, "S", "B1", "S1", 10, 100.0, None),
            base + (14, 0, "S", "B1", "S1", 10, 100.0, None),
            base + (None, 0, "S", "B1", "S1", 10, 100.0, None),
            base + (10, 0, "S", "B1", "S1", 10, 100.0, " "),
            base + (10, 0, "S", "B1", "S1", None, None, None)]
    raw = _raw(spark, rows)
    kept = trades.valid_executions(raw).collect()
    assert [(r.TEHH, r.TEMN) for r in kept] == [(13, 59), (10, 0)]
    reasons = sorted(r.reason for r in trades.rejected_executions(raw).collect())
    assert reasons == ["after_hours", "cancelled", "no_hour"]


def test_rollup_uses_plain_mean_and_counts_repeats(spark):
    base = (13, 97, 1, 5, 9, 3, "S", "B1", "S1")
    raw = _raw(spark, [base + (10, 100.0, None), base + (30, 200.0, None), base + (30, 200.0, None),
                       base + (None, None, None)])
    row = trades.minute_trades(raw).collect()[0]
    assert row.freq == 70 and row.price == pytest.approx(500.0 / 3) and row.time == 139701050903
    assert len(row.timeuuid) == 36


def test_merged_partials_equal_one_rollup_of_all_rows(spark):
    base = (13, 97, 1, 5, 9, 3, "S", "B1", "S1")
    first = [base + (10, 100.0, None), base + (None, 300.0, None), base + (5, None, None)]
    second = [base + (30, 200.0, None), (13, 97, 1, 5, 9, 4, "S", "B1 ", "S1", None, None, None)]
    partials = (trades.partial_rollup(_raw(spark, first))
                .unionByName(trades.partial_rollup(_raw(spark, second))))
    merged = sorted(tuple(r) for r in trades.merge_partials(partials).collect())
    whole = sorted(tuple(r) for r in trades.minute_trades(_raw(spark, first + second)).collect())
    assert [r[:3] + r[4:] for r in merged] == [r[:3] + r[4:] for r in whole]   # ids included
    for a, b in zip(merged, whole):   # mean price, NULL when every price was NULL
        assert (a[3] is None and b[3] is None) or a[3] == pytest.approx(b[3])


def test_strip_whitespace_keeps_non_ascii(spark):
    # made-up text: U+00A0 and U+200C are not ASCII whitespace and must stay
    value = " a\tb\nc\x0bd\x0ce\rf g\u00a0h\u200ci "
    assert _one(spark, text.strip_ascii_whitespace(F.lit(value))) == "abcdefg\u00a0h\u200ci"
    assert _one(spark, text.strip_ascii_whitespace(F.lit("   "))) == ""
    assert _one(spark, text.strip_ascii_whitespace(F.lit(None).cast("string"))) is None


def test_snapshot_diff_and_symmetric_example(spark):
    schema = "CICODE string, CINAME string"
    old = spark.createDataFrame([("1", "a b"), ("2", None), ("3", "x")], schema)
    new = spark.createDataFrame([("1", "ab"), ("2", None), ("4", "y"), ("4", "y")], schema)
    clean = snapshots.clean_text
    assert [tuple(r) for r in snapshots.added_or_changed(clean(new), clean(old)).collect()] == [("4", "y")]
    sym = sorted(tuple(r) for r in snapshots.symmetric_difference(clean(old), clean(new)).collect())
    assert sym == [("3", "x"), ("4", "y")]


def test_schema_of_raw_files_is_fixed():
    assert [f.name for f in RAW_EXECUTION_SCHEMA.fields][:2] == ["TECENT", "TEYY"]
    assert isinstance(RAW_EXECUTION_SCHEMA["TESHRS"].dataType, T.LongType)


def test_desc_rank_matches_window_rank(spark):
    from pyspark.sql import Window

    from sahmflow.operators.ranking import desc_rank
    import random
    rnd = random.Random(4)
    rows = [(i, float(rnd.choice([1, 2, 2, 3, 5, 8, 8, 8]) + rnd.choice([0, 0.5]))) for i in range(500)]
    rows += [(999, None)]
    df = spark.createDataFrame(rows, "id long, v double")
    got = {r.id: r.rank for r in desc_rank(df, "v", ranges=7).collect()}
    want = {r.id: r.rank for r in df.filter("v is not null")
            .withColumn("rank", F.rank().over(Window.orderBy(F.col("v").desc()))).collect()}
    assert got.pop(999) is None
    assert got == want
