"""Physical plans of the jobs: no Python evaluation, no Cartesian product or
nested-loop join, no single-partition exchange over fact data, and filters
and column pruning that reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from sahmflow.plans import  scores, trades

# Jobs with one ordered pass in a single partition, over rows whose number
# does not grow with the trade or registry volume.
METADATA_WINDOWS = {
    "holder_leaderboard": "offsets of at most 512 ratio ranges",
    "consecutive_snapshot_diffs": "one row per snapshot version",
    "registry_history": "one row per snapshot version",
    "trades_with_party_details": "distinct day keys",
    "snapshot_as_of": "distinct day keys",
    "file_as_of": "distinct day keys and dated files",
    "skipped_late_files": "one row per landed file",
}

NEVER = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
         "FlatMapGroupsInPandas", "MapInPandas"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_trade_scan_reads_only_needed_columns_with_filters_pushed(spark, data_root):
    plan = _plan(scores.holder_scores(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("source_file" not in s for s in scans)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert pushed and all("IsNull(TECNCL)" in p and "LessThanOrEqual(TEHH,13)" in p for p in pushed)


def test_matching_shuffles_the_lots_once(spark, data_root):
    plan = _plan(scores.holder_scores(spark, f"{data_root}/sf0.001"))
    by_minute = [line for line in plan.splitlines()
                 if "hashpartitioning(shcode" in line and "REPARTITION_BY_COL" in line]
    assert len(by_minute) == 1


# How often a job matches or numbers lots: once for each set of lots.
LOT_MOVES = {
    "matched_lot_pairs": 1,
    "per_minute_holder_scores": 1,
    "discounted_holder_scores": 1,
    "holder_monthly_returns": 1,
    "score_consistency_check": 2,
    "holder_symbol_returns": 1,
    "holder_scores": 1,
    "returns_by_holder_group": 1,
    "symbol_returns": 1,
    "winner_backtest": 2,
    "matched_quantities": 1,
    "lot_sequence": 1,
}
