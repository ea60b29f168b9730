"""Work buckets and the stored-score checks, on rows built here and on the
stored tables."""

from __future__ import annotations

import xxhash

from sahmflow.operators import scoring
from sahmflow.plans import scores


def _signed(u: int) -> int:
    return u - (1 << 64) if u >= 1 << 63 else u


def test_buckets_follow_the_code_hash_and_spread_evenly(spark):
    # Codes with Persian letters, a trailing blank and U+200C, and repeats.
    codes = [f"سهام{i}" for i in range(3000)] + ["A", "A ", "A‌", "A"]
    watch = spark.createDataFrame([(c,) for c in codes], "shcode string")
    for n in (1, 3, 7):
        got = {r.shcode: r.partitionIndex for r in scoring.assign_buckets(watch, n).collect()}
        assert len(got) == len(set(codes))
        expected = {c: _signed(xxhash.xxh64_intdigest(c.encode("utf-8"), seed=42)) % n for c in set(codes)}
        assert got == expected
        sizes = [list(got.values()).count(b) for b in range(n)]
        assert min(sizes) >= 0.8 * len(got) / n


def test_score_differences_flag_only_holders_that_differ(spark):
    schema = "shcode string, t double, nplus double, ratio double"
    ledger = spark.createDataFrame([("A", 10.0, 100.0, 0.1), ("B", 5.0, 50.0, 0.1),
                                    ("C", 1.0, 0.0, None)], schema)
    trades = spark.createDataFrame([("A", 10.004, 100.0, 0.1), ("B", 5.0, 60.0, 0.083),
                                    ("D", 3.0, 30.0, 0.1)], schema)
    got = scoring.score_differences(ledger, trades).collect()
    assert [(r.shcode, r.ledger_nplus, r.trades_nplus) for r in got] == [("B", 50.0, 60.0)]


def test_ledger_scores_equal_trade_scores_for_watched_holders(spark, data_root):
    for scale in ("sf0.01", "odd"):
        assert scores.score_consistency_check(spark, f"{data_root}/{scale}").count() == 0
