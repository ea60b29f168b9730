"""Holder scores and the workflows around stored scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sahmflow.functions.ids import bucket_of
from sahmflow.operators.ranking import desc_rank
from sahmflow.schemas import WINNER_MIN_RATIO


def ratio(t, nplus):
    """``t / nplus``; NULL (never NaN or an error) when ``nplus`` is 0."""
    return F.try_divide(F.col(t) if isinstance(t, str) else t,
                        F.col(nplus) if isinstance(nplus, str) else nplus)


def holder_totals(symbol_returns: DataFrame) -> DataFrame:
    """Sums ``t`` and ``nplus`` over symbols, then divides.

    The aggregate is partial map-side, so a holder with many symbols is
    combined before the shuffle."""
    return (symbol_returns.groupBy("shcode")
            .agg(F.sum("t").alias("t"), F.sum("nplus").alias("nplus"))
            .select("shcode", F.col("t").cast("double"), F.col("nplus").cast("double"),
                    ratio("t", "nplus").cast("double").alias("ratio")))


def with_all_holders(scores: DataFrame, holders: DataFrame) -> DataFrame:
    """One row per distinct holder code; holders without a score get
    ``t = 0``, ``nplus = 0`` and a NULL ratio."""
    codes = holders.select("shcode").distinct()
    return (codes.join(scores, "shcode", "left")
            .select("shcode", F.coalesce("t", F.lit(0.0)).alias("t"),
                    F.coalesce("nplus", F.lit(0.0)).alias("nplus"),
                    ratio(F.coalesce("t", F.lit(0.0)), F.coalesce("nplus", F.lit(0.0)))
                    .cast("double").alias("ratio")))


def storable(scores: DataFrame) -> DataFrame:
    """Scores worth storing: ``t`` not 0 once rounded to 2 decimals.

    Holders with ``t = 0`` are never stored, so they stay pending."""
    return scores.filter(F.round("t", 2) != 0)


def select_winners(scores: DataFrame, min_ratio: float = WINNER_MIN_RATIO) -> DataFrame:
    """Stored scores with ``ratio > min_ratio``; NULL and NaN never pass."""
    r = F.col("ratio")
    return scores.filter(r.isNotNull() & ~F.isnan(r) & (r > F.lit(min_ratio)))


def assign_buckets(watchlist: DataFrame, n: int = 3) -> DataFrame:
    """Each distinct watched code with a stable bucket in ``[0, n)``."""
    return (watchlist.select("shcode").distinct()
            .select("shcode", bucket_of("shcode", n).alias("partitionIndex")))


def pending_holders(watchlist: DataFrame, scores: DataFrame,
                    bucket: int | None = None, n_buckets: int = 3) -> DataFrame:
    """Distinct watched codes with no stored score, optionally of one bucket.

    An anti join, so repeated stored scores cost nothing extra."""
    codes = watchlist.select("shcode").distinct()
    if bucket is not None:
        codes = codes.filter(bucket_of("shcode", n_buckets) == F.lit(bucket))
    stored = scores.select("shcode")
    return codes.join(stored, "shcode", "left_anti")


def winner_trades(trades: DataFrame, winners: DataFrame) -> DataFrame:
    """Every trade of every winner, once per distinct winner among its two
    parties: a trade between two winners appears twice, a self-trade once.

    Each trade is exploded to its distinct parties and equi-joined to the
    winners; the winner set is small in practice and Spark broadcasts it when
    its measured size is under the broadcast threshold."""
    codes = winners.select("shcode").distinct()
    parties = trades.select(
        "*", F.explode(F.array_distinct(F.array("buyer", "seller"))).alias("shcode"))
    return parties.join(codes, "shcode", "inner").select(
        "shcode", "timeuuid", "buyer", "freq", "price", "seller", "symbol", "time")


def leaderboard(scores: DataFrame) -> DataFrame:
    """Holders with a ratio, best first; ties share a rank
    (1 + holders with a strictly greater ratio).

    The rank is a distributed prefix sum over distinct ratios, so no stage
    holds every holder in one task; only the final sort of the output is
    global, and Spark range-partitions it."""
    ranked = desc_rank(scores.filter(F.col("ratio").isNotNull()), "ratio")
    return (ranked.select("shcode", "t", "nplus", "ratio", "rank")
            .orderBy(F.col("ratio").desc(), F.col("shcode")))


def symbol_totals(symbol_returns: DataFrame) -> DataFrame:
    """Realized profit and matched cost per symbol over all holders."""
    return (symbol_returns.groupBy("symbol")
            .agg(F.sum("t").alias("t"), F.sum("nplus").alias("nplus"),
                 F.count(F.when(F.col("nplus") > 0, F.lit(1))).alias("holders"))
            .select("symbol", F.col("t").cast("double"), F.col("nplus").cast("double"),
                    ratio("t", "nplus").cast("double").alias("ratio"),
                    F.col("holders").cast("long")))


def score_changes(stored: DataFrame, fresh: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Each stored score beside a fresh recomputation, flagging changes."""
    new = fresh.select("shcode", F.col("t").alias("new_t"), F.col("nplus").alias("new_nplus"))
    j = stored.join(new, "shcode", "left")
    nt = F.coalesce("new_t", F.lit(0.0))
    nn = F.coalesce("new_nplus", F.lit(0.0))
    return j.select(
        "shcode", "t", "nplus", "ratio", nt.alias("new_t"), nn.alias("new_nplus"),
        ratio(nt, nn).cast("double").alias("new_ratio"),
        ((F.abs(F.col("t") - nt) > tolerance) | (F.abs(F.col("nplus") - nn) > tolerance))
        .alias("changed"))


def score_differences(ledger_scores: DataFrame, trade_scores: DataFrame,
                      tolerance: float = 0.01) -> DataFrame:
    """Holders whose ledger-based and trade-based scores differ."""
    a = ledger_scores.select("shcode", F.col("t").alias("ledger_t"), F.col("nplus").alias("ledger_nplus"))
    b = trade_scores.select("shcode", F.col("t").alias("trades_t"), F.col("nplus").alias("trades_nplus"))
    j = a.join(b, "shcode", "inner")
    return (j.filter((F.abs(F.col("ledger_t") - F.col("trades_t")) > tolerance)
                     | (F.abs(F.col("ledger_nplus") - F.col("trades_nplus")) > tolerance))
            .select("shcode", "ledger_t", "trades_t", "ledger_nplus", "trades_nplus"))
