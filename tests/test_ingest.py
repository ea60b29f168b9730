"""Incremental loading from a landing folder, and the repair of days whose
files it skipped, on small daily files written here."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F
from sahmflow.plans import ingest
from sahmflow.schemas import RAW_EXECUTION_COLUMNS, TRADE_COLUMNS

# Executions as (day, hour, minute, symbol, buyer, seller, shares, price, cancel).
FILES = {
    "13990701.csv": [(13990701, 9, 0, "S1", "W", "X", 10, 100.0, None),
                     (13990701, 9, 0, "S1", "W", "X", 30, 200.0, None),
                     (13990701, 14, 5, "S1", "W", "X", 5, 100.0, None)],   # after hours
    "13990703.csv": [(13990703, 10, 0, "S1", "X", "W", 40, 150.0, None),
                     (13990703, 10, 1, "S2", "Y", "Y", 7, 10.0, None)],    # a self-trade
    # Lands after 13990703.csv, so the incremental load skips it.
    "13990702.csv": [(13990702, 11, 0, "S2", "W", "Z", 3, 11.0, None),
                     (13990702, 11, 0, "S2", "W ", "Z", 4, 12.0, None),   # trailing blank: another code
                     (13990702, 11, 5, "S2", "Z", "W", 2, 13.0, " ")],     # cancelled
    # Sent again: repeats a row of its day and adds one.
    "13990701_resend.csv": [(13990701, 9, 0, "S1", "W", "X", 10, 100.0, None),
                            (13990701, 9, 30, "S1", "X", "W", 8, 120.0, None)],
}
LANDING_ORDER = ["13990701.csv", "13990703.csv", "13990702.csv", "13990701_resend.csv"]


def _write_files(folder: str) -> None:
    header = "|".join(RAW_EXECUTION_COLUMNS)
    for name, rows in FILES.items():
        lines = [header]
        for day, hh, mn, sym, buyer, seller, shares, price, cancel in rows:
            cent, yy, mm, dd = day // 1000000, day // 10000 % 100, day // 100 % 100, day % 100
            fields = [cent, yy, mm, dd, hh, mn, sym, buyer, seller, shares, price,
                      "" if cancel is None else f'"{cancel}"']
            lines.append("|".join(str(f) for f in fields))
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def _listing(spark):
    start = dt.datetime(2020, 9, 23, 18, 0)
    return spark.createDataFrame(
        [(name, start + dt.timedelta(hours=i)) for i, name in enumerate(LANDING_ORDER)],
        "file_name string, landed_at timestamp")


def _bag(df):
    return sorted(tuple(r) for r in df.select(*TRADE_COLUMNS).collect())


def test_reload_of_given_days_leaves_other_days_alone(spark, scratch_dir):
    landing_dir = os.path.join(scratch_dir, "landing")
    os.makedirs(landing_dir)
    _write_files(landing_dir)
    store = ingest.TradeStore.under(os.path.join(scratch_dir, "store"))
    watch = spark.createDataFrame([("W",)], "shcode string")
    listing = _listing(spark)
    ingest.ingest_incremental(spark, landing_dir, watch, store, listing)
    before = _bag(ingest.read_trades(spark, store).filter(F.col("time") >= 139907030000))

    days = spark.createDataFrame([(13990702,)], "day int")
    ingest.reload_days(spark, landing_dir, watch, store, days, listing)
    after = ingest.read_trades(spark, store)
    assert _bag(after.filter(F.col("time") >= 139907030000)) == before
    day2 = after.filter(F.col("time").between(139907020000, 139907029999))
    assert sorted((r.buyer, r.freq) for r in day2.collect()) == [("W", 3), ("W ", 4)]


def _write_rows(folder: str, name: str, rows: list[tuple]) -> None:
    """A made-up daily file of (day, buyer, shares, price), all in one minute of the day."""
    lines = ["|".join(RAW_EXECUTION_COLUMNS)]
    for day, buyer, shares, price in rows:
        date = [day // 1000000, day // 10000 % 100, day // 100 % 100, day % 100]
        lines.append("|".join(str(value) for value in [*date, 9, 0, "S1", buyer, "X", shares, price, ""]))
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


def test_files_of_one_day_that_all_load_are_rolled_up_as_one(spark, scratch_dir):
    # The first file holds no trade of its own day, so the next one of that day loads too.
    _write_rows(scratch_dir, "13990702.csv", [(13990701, "W", 10, 100.0), (13990701, "W", 10, 100.0), (13990701, "", 1, 5.0)])
    _write_rows(scratch_dir, "13990702_more.csv", [(13990701, "W", 20, 400.0), (13990702, "W", 1, 7.0)])
    _write_rows(scratch_dir, "13990702_resend.csv", [(13990702, "W", 9, 9.0)])  # skipped
    _write_rows(scratch_dir, "13990703.csv", [])
    _write_rows(scratch_dir, "13990704.csv", [(13990704, "V", 3, 8.0)])
    start = dt.datetime(2020, 9, 23, 18, 0)
    names = ["13990702.csv", "13990702_more.csv", "13990702_resend.csv", "13990703.csv", "13990704.csv"]
    listing = spark.createDataFrame([(name, start + dt.timedelta(hours=i)) for i, name in enumerate(names)],
                                    "file_name string, landed_at timestamp")
    store = ingest.TradeStore.under(os.path.join(scratch_dir, "store"))
    watch = spark.createDataFrame([("W",), (None,)], "shcode string")
    for _ in range(2):  # the second run adds nothing
        ingest.ingest_incremental(spark, scratch_dir, watch, store, listing)
        trades = {(row.time, row.buyer): (row.freq, row.price) for row in ingest.read_trades(spark, store).collect()}
        assert trades == {(139907010900, "W"): (40, 200.0), (139907010900, None): (1, 5.0),
                          (139907020900, "W"): (1, 7.0), (139907040900, "V"): (3, 8.0)}
        assert ingest.read_trades(spark, store).count() == 4
        assert sorted(row.freq for row in ingest.read_ledger(spark, store, "buyer").collect()) == [1, 40]


def test_a_load_decides_on_files_by_the_trades_it_has_rolled_up(spark, scratch_dir, monkeypatch):
    _write_files(scratch_dir)
    plans, last_trade_days = [], ingest.last_trade_days

    def noted(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return last_trade_days(rows)

    monkeypatch.setattr(ingest, "last_trade_days", noted)
    store = ingest.TradeStore.under(os.path.join(scratch_dir, "store"))
    watch = spark.createDataFrame([("W",)], "shcode string")
    ingest.ingest_incremental(spark, scratch_dir, watch, store, _listing(spark))
    assert len(plans) == 1 and "InMemoryTableScan" in plans[0]


def test_a_ledger_is_caught_up_from_trades_rolled_up_once(spark, scratch_dir, monkeypatch):
    # The first file has no watched buyer, so the resend of its day loads too.
    _write_rows(scratch_dir, "13990701.csv", [(13990701, "V", 1, 1.0), (13990701, "", 1, 1.0)])
    _write_rows(scratch_dir, "13990701_resend.csv", [(13990701, "W", 10, 100.0), (13990701, "W", 10, 100.0), (13990701, "V", 1, 1.0)])
    _write_rows(scratch_dir, "13990702.csv", [(13990702, "W", 5, 3.0)])
    plans, last_trade_days = [], ingest.last_trade_days

    def noted(rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return last_trade_days(rows)

    monkeypatch.setattr(ingest, "last_trade_days", noted)
    start = dt.datetime(2020, 9, 23, 18, 0)
    names = ["13990701.csv", "13990701_resend.csv", "13990702.csv"]
    listing = spark.createDataFrame([(name, start + dt.timedelta(hours=i)) for i, name in enumerate(names)],
                                    "file_name string, landed_at timestamp")
    store = ingest.TradeStore.under(os.path.join(scratch_dir, "store"))
    watch = spark.createDataFrame([("W",), ("W",), (None,)], "shcode string")
    for _ in range(2):  # the second run adds nothing
        ingest.catch_up_ledger(spark, scratch_dir, watch, store, "buyer", listing)
        ledger = ingest.read_ledger(spark, store, "buyer").collect()
        assert sorted((row.time, row.buyer, row.freq, row.price) for row in ledger) == [
            (139907010900, "W", 20, 100.0), (139907020900, "W", 5, 3.0)]
    assert "InMemoryTableScan" in plans[0]
