"""Lots and scores of watched holders kept in step with the watchlist. Codes are made up for the tests."""

from __future__ import annotations

import contextlib
import io
import re
import uuid

import pytest

from sahmflow.operators import scoring, trades as trade_ops
from sahmflow.operators.matching import holder_symbol_returns
from sahmflow.plans import watched
from sahmflow.sources.tables import read_table


@pytest.fixture()
def store(spark, scratch_dir):
    made = watched.WatchedStore(f"watched_{uuid.uuid4().hex[:12]}", f"{scratch_dir}/store", 4, 4)
    yield made
    spark.sql(f"DROP TABLE IF EXISTS {made.table}")


def _trades(spark):
    rows = [("1", "A", 10, 100.0, "X", "S", 139907010930), ("2", "X", 10, 110.0, "A", "S", 139907010940),
            ("3", "B", 5, 10.0, "B", "S", 139907010950), ("4", "C", 5, 20.0, "A", "T", 139907010950),
            ("5", "A", None, None, "C", "T", 139907020950)]
    return spark.createDataFrame(rows, "timeuuid string, buyer string, freq long, price double, seller string, symbol string, time long")


def _codes(spark, text):
    return spark.createDataFrame([(code,) for code in text], "shcode string")


def _lots(spark, store):
    return sorted((row.shcode, row.side, row.timeuuid) for row in watched.stored_lots(spark, store).collect())


def _scores(spark, store):
    return {row.shcode: (row.t, row.nplus) for row in watched.stored_scores(spark, store).collect()}


A_LOTS = [("A", "B", "1"), ("A", "B", "5"), ("A", "S", "2"), ("A", "S", "4")]


def test_holders_come_stay_and_go(spark, store):
    trades = _trades(spark)
    watched.update_watchlist(trades, _codes(spark, "AAC"), store)
    assert _lots(spark, store) == [*A_LOTS, ("C", "B", "4"), ("C", "S", "5")]
    assert _scores(spark, store) == {"A": (100.0, 1000.0), "C": (0.0, 0.0)}
    changes = watched.update_watchlist(trades, _codes(spark, "ABN"), store)
    assert {tuple(row) for row in watched.watchlist_report(changes, store).collect()} == {
        ("A", "kept", 2, 2, 100.0, 1000.0, 0.1), ("B", "added", 1, 1, 0.0, 0.0, None),
        ("N", "added", 0, 0, 0.0, 0.0, None), ("C", "removed", 0, 0, None, None, None)}
    assert _lots(spark, store) == [*A_LOTS, ("B", "B", "3"), ("B", "S", "3")]
    files = set(spark.table(store.table).inputFiles())
    again = watched.update_watchlist(trades, _codes(spark, "ABN"), store)
    assert {row.change for row in again.collect()} == {"kept"} and set(spark.table(store.table).inputFiles()) == files
    watched.update_watchlist(trades, _codes(spark, ""), store)
    assert _lots(spark, store) == [] and _scores(spark, store) == {}


def test_a_run_that_dies_leaves_no_unlisted_lots(spark, store, monkeypatch):
    trades = _trades(spark)
    watched.update_watchlist(trades, _codes(spark, "A"), store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(watched.documents, "save_collection", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            watched.update_watchlist(trades, _codes(spark, "BC"), store)
    watched.update_watchlist(trades, _codes(spark, "A"), store)
    assert _lots(spark, store) == A_LOTS and _scores(spark, store) == {"A": (100.0, 1000.0)}


def test_scoring_again_shuffles_no_stored_lots(spark, store, data_root):
    data_dir = f"{data_root}/sf0.001"
    trades = trade_ops.minute_trades(read_table(spark, data_dir, "trade_executions"))
    holders = trades.selectExpr("buyer AS shcode").distinct()
    watched.update_watchlist(trades, holders, store)
    again = watched.score_lots(watched.stored_lots(spark, store))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shown = io.StringIO()
        with contextlib.redirect_stdout(shown):
            watched.score_lots(watched.stored_lots(spark, store)).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    lines = shown.getvalue().splitlines()
    scans = [number for number, line in enumerate(lines) if "FileScan parquet" in line]
    # Above each scan comes an aggregate or a window before any exchange.
    for scan in scans:
        above = [re.search(r"[A-Z]\w+", line)[0] for line in lines[:scan][::-1] if re.search(r"[A-Z]\w+", line)]
        first = next(name for name in above if name in ("Exchange", "HashAggregate", "Window"))
        assert first != "Exchange"
    assert len(scans) == 2 and "REPARTITION_BY_COL" not in shown.getvalue()
    legs = trade_ops.trade_legs(trades).join(holders, "shcode", "left_semi")
    expected = scoring.with_all_holders(scoring.holder_totals(holder_symbol_returns(legs)), holders)
    assert {r.shcode: pytest.approx(r.t) for r in expected.collect()} == {r.shcode: r.t for r in watched.stored_scores(spark, store).collect()}
    assert {r.shcode: pytest.approx(r.t) for r in again.collect()}.items() <= {r.shcode: r.t for r in expected.collect()}.items()
