"""Scoring jobs: realized returns per holder and the stored-score workflows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sahmflow.operators import matching, scoring
from sahmflow.operators import trades as trade_ops
from sahmflow.plans.trades import MINUTE_TRADES_CTE, TRADE_LEGS_CTE, all_legs, executions, stored_trades
from sahmflow.sources.tables import new_work_folder, read_table

SCORE_COLUMNS = ["shcode", "t", "nplus", "ratio"]


def _scores_from_legs(legs: DataFrame) -> DataFrame:
    return scoring.holder_totals(matching.holder_symbol_returns(legs))


def holder_symbol_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized profit and matched buy cost per holder and symbol."""
    return matching.holder_symbol_returns(all_legs(spark, data_dir))


def holder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holder's realized return: profit over matched cost, summed over
    symbols before dividing."""
    return _scores_from_legs(all_legs(spark, data_dir))


def matched_lot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matched sell-buy lot pair with quantity and holding minutes."""
    return matching.matched_lot_pairs(all_legs(spark, data_dir))


def matched_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holder and symbol: bought, sold, matched and unmatched quantity."""
    return matching.matched_quantities(all_legs(spark, data_dir))


def open_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What holders still hold of their purchases, valued at each symbol's latest price.

    That price is the average of the last minute with a priced trade."""
    held = matching.open_quantities(all_legs(spark, data_dir))
    priced = trade_ops.with_time_key(trade_ops.valid_executions(executions(spark, data_dir)).filter(
        (F.col("TESHRS") > 0) & F.col("TEPRCE").isNotNull()))
    minutes = priced.groupBy(F.col("TESYMB").alias("symbol"), "time").agg(
        (F.sum(F.col("TESHRS") * F.col("TEPRCE")) / F.sum("TESHRS")).alias("price"))
    last = minutes.groupBy("symbol").agg(F.max_by("price", "time").alias("last_price"))
    value = F.col("quantity") * F.col("last_price")
    return held.join(last, "symbol", "left").select(
        "shcode", "symbol", "quantity", "cost", "last_price", value.alias("value"), (value - F.col("cost")).alias("profit"))


def winner_backtest(spark: SparkSession, data_dir: str, cut: int = 14000101) -> DataFrame:
    """Holders who won before the Jalali day ``cut``, with their scores from then on.

    Each side sees only its own executions, so what happens later can't change who
    is listed, and later sells match later buys alone."""
    raw = executions(spark, data_dir)
    day = (F.col("TECENT") * 100 + F.col("TEYY")) * 10000 + F.col("TEMM") * 100 + F.col("TEDD")

    def scores(rows: DataFrame, period: str) -> DataFrame:
        found = _scores_from_legs(trade_ops.trade_legs(trade_ops.minute_trades(rows)))
        return found.select("shcode", *[F.col(name).alias(f"{period}_{name}") for name in SCORE_COLUMNS[1:]])

    past = scores(raw.filter(day < cut), "past").filter(F.col("past_ratio") > scoring.WINNER_MIN_RATIO)
    both = past.join(scores(raw.filter(day >= cut), "later"), "shcode", "left")
    return both.fillna(0.0, ["later_t", "later_nplus"]).withColumn(
        "still_winning", F.coalesce(F.col("later_ratio") > scoring.WINNER_MIN_RATIO, F.lit(False)))


def holder_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized profit, matched cost and ratio per holder and Jalali month of
    the sell, summed over symbols; the months of a holder add up to its
    holder score."""
    monthly = matching.monthly_returns(all_legs(spark, data_dir))
    return monthly.select("shcode", "sell_month", "t", "nplus",
                          scoring.ratio("t", "nplus").cast("double").alias("ratio"))


def discounted_holder_scores(spark: SparkSession, data_dir: str,
                             annual_rate: float = 0.2) -> DataFrame:
    """Holder scores with each matched profit discounted over its holding time."""
    return scoring.holder_totals(
        matching.discounted_symbol_returns(all_legs(spark, data_dir), annual_rate))


def per_minute_holder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder scores with each matched profit divided by its holding minutes."""
    return scoring.holder_totals(matching.per_minute_symbol_returns(all_legs(spark, data_dir)))


def holder_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holders ranked by realized return ratio, best first."""
    return scoring.leaderboard(holder_scores(spark, data_dir))


def symbol_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized profit and matched cost per symbol over all holders."""
    return scoring.symbol_totals(holder_symbol_returns(spark, data_dir))


def prior_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prior_scores")


def watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holder_watchlist")


def select_winners(spark: SparkSession, data_dir: str,
                   min_ratio: float = scoring.WINNER_MIN_RATIO) -> DataFrame:
    """Stored scores above the winner threshold, copied unchanged."""
    return scoring.select_winners(prior_scores(spark, data_dir), min_ratio)


def assign_buckets(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Stable work buckets for the watched holders, stored as a table."""
    buckets = scoring.assign_buckets(watchlist(spark, data_dir), n)
    target = new_work_folder(spark, "buckets")
    buckets.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def pending_holders(spark: SparkSession, data_dir: str, bucket: int | None = None) -> DataFrame:
    """Watched holders with no stored score yet."""
    return scoring.pending_holders(watchlist(spark, data_dir), prior_scores(spark, data_dir), bucket)


def winner_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trades of the winners, appended to a collected-trades table."""
    winners = scoring.select_winners(prior_scores(spark, data_dir))
    rows = scoring.winner_trades(stored_trades(spark, data_dir), winners)
    target = new_work_folder(spark, "collection")
    rows.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def rescore_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Already-scored holders recomputed from the full trades into a second
    scores table; only non-zero results are stored."""
    holders = prior_scores(spark, data_dir).select("shcode").distinct()
    legs = all_legs(spark, data_dir).join(holders, "shcode", "left_semi")
    fresh = scoring.storable(_scores_from_legs(legs))
    target = new_work_folder(spark, "scores2")
    fresh.write.mode("append").parquet(target)
    return spark.read.parquet(target).select(*SCORE_COLUMNS)


def score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores beside a fresh recomputation, flagging changed holders."""
    stored = prior_scores(spark, data_dir)
    legs = all_legs(spark, data_dir).join(stored.select("shcode").distinct(), "shcode", "left_semi")
    return scoring.score_changes(stored, _scores_from_legs(legs))


def ledger_scores(buyer_ledger: DataFrame, seller_ledger: DataFrame,
                  holders: DataFrame) -> DataFrame:
    """Scores of ``holders`` from the side ledgers; each holder gets a row."""
    codes = holders.select("shcode").distinct()
    legs = trade_ops.ledger_legs(buyer_ledger, seller_ledger).join(codes, "shcode", "left_semi")
    return scoring.with_all_holders(_scores_from_legs(legs), codes)


def watched_ledgers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Buyer and seller ledgers of the watched holders over all stored
    trades, as a backfill writes them."""
    from sahmflow.plans.ingest import ledger_rows
    trades = stored_trades(spark, data_dir)
    watch = watchlist(spark, data_dir)
    return ledger_rows(trades, watch, "buyer"), ledger_rows(trades, watch, "seller")


def ledger_holder_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watched holder scored from the two side ledgers, holders
    without lots or matches included."""
    buys, sells = watched_ledgers(spark, data_dir)
    return ledger_scores(buys, sells, watchlist(spark, data_dir))


def score_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watched holders whose ledger-based score differs from the
    full-trade score; empty when ledgers and matching agree."""
    trade_scores = holder_scores(spark, data_dir).join(
        watchlist(spark, data_dir).select("shcode").distinct(), "shcode", "left_semi")
    return scoring.score_differences(ledger_holder_scores(spark, data_dir), trade_scores)


# Reference SQL (DuckDB dialect).  The matching is written in the same
# set-based form as the jobs; tests also check the jobs against a plain
# sequential statement of the rule.
def _matching_cte(lots_sql: str) -> str:
    return f"""
lots AS ({lots_sql}),
usable AS (SELECT * FROM lots WHERE shcode IS NOT NULL AND symbol IS NOT NULL AND time IS NOT NULL
           AND price IS NOT NULL AND freq IS NOT NULL AND freq > 0),
minute AS (SELECT shcode, symbol, time,
                  CAST(sum(CASE WHEN side = 'B' THEN freq ELSE 0 END) AS BIGINT) AS bq,
                  CAST(sum(CASE WHEN side = 'S' THEN freq ELSE 0 END) AS BIGINT) AS sq
           FROM usable GROUP BY ALL),
m1 AS (SELECT *, CAST(sum(bq) OVER w AS BIGINT) AS c_thru, CAST(sum(sq) OVER w - sq AS BIGINT) AS d_prev
       FROM minute WINDOW w AS (PARTITION BY shcode, symbol ORDER BY time DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
m2 AS (SELECT *, min(d_prev - c_thru) OVER (PARTITION BY shcode, symbol ORDER BY time DESC
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap
       FROM m1),
m3 AS (SELECT *, c_thru + least(0, gap) AS m_after FROM m2),
m4 AS (SELECT *, coalesce(lag(m_after) OVER (PARTITION BY shcode, symbol ORDER BY time DESC), 0) AS m_prev,
              max(m_after) OVER (PARTITION BY shcode, symbol) AS m_final FROM m3),
alloc AS (SELECT *, coalesce(sum(freq) OVER (PARTITION BY shcode, symbol, time, side
                                             ORDER BY price, freq, counterparty
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS qb
          FROM usable),
matched AS (SELECT a.shcode, a.symbol, a.side, a.price, a.freq,
                   greatest(0, least(a.freq, CASE WHEN a.side = 'B' THEN m.m_after - (m.m_prev + a.qb)
                                                  ELSE m.m_final - (m.d_prev + a.qb) END)) AS q
            FROM alloc a JOIN m4 m USING (shcode, symbol, time)),
symbol_returns AS (SELECT shcode, symbol,
                          CAST(sum(CASE WHEN side = 'B' THEN -q * price ELSE q * price END) AS DOUBLE) AS t,
                          CAST(sum(CASE WHEN side = 'B' THEN q * price ELSE 0 END) AS DOUBLE) AS nplus
                   FROM matched GROUP BY ALL),
holder_scores AS (SELECT shcode, sum(t) AS t, sum(nplus) AS nplus,
                         sum(t) / nullif(sum(nplus), 0) AS ratio
                  FROM symbol_returns GROUP BY shcode)
"""


_TRADE_LOTS = "SELECT * FROM trade_legs"

HOLDER_SYMBOL_RETURNS_SQL = ("WITH " + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS)
                             + " SELECT * FROM symbol_returns")

HOLDER_SCORES_SQL = ("WITH " + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS)
                     + " SELECT * FROM holder_scores")

HOLDER_LEADERBOARD_SQL = ("WITH " + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS) + """
SELECT *, rank() OVER (ORDER BY ratio DESC) AS rank FROM holder_scores WHERE ratio IS NOT NULL
""")

SYMBOL_RETURNS_SQL = ("WITH " + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS) + """
SELECT symbol, sum(t) AS t, sum(nplus) AS nplus, sum(t) / nullif(sum(nplus), 0) AS ratio,
       count(*) FILTER (WHERE nplus > 0) AS holders
FROM symbol_returns GROUP BY symbol
""")

MATCHED_QUANTITIES_SQL = ("WITH " + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS) + """
SELECT shcode, symbol,
       CAST(sum(CASE WHEN side = 'B' THEN freq ELSE 0 END) AS BIGINT) AS bought,
       CAST(sum(CASE WHEN side = 'S' THEN freq ELSE 0 END) AS BIGINT) AS sold,
       CAST(sum(CASE WHEN side = 'S' THEN q ELSE 0 END) AS BIGINT) AS matched,
       CAST(sum(CASE WHEN side = 'B' THEN freq - q ELSE 0 END) AS BIGINT) AS unmatched_bought,
       CAST(sum(CASE WHEN side = 'S' THEN freq - q ELSE 0 END) AS BIGINT) AS unmatched_sold
FROM matched GROUP BY shcode, symbol
""")

OPEN_POSITIONS_SQL = ("WITH " + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS) + """,
sold AS (SELECT TESYMB AS symbol, TECENT * 100 + TEYY AS y, TEMM AS m, TEDD AS d, TEHH AS h, TEMN AS n, TESHRS AS q, TEPRCE AS p
         FROM trade_executions WHERE TECNCL IS NULL AND TEHH <= 13 AND TESHRS > 0 AND TEPRCE IS NOT NULL),
newest AS (SELECT * FROM sold QUALIFY rank() OVER (PARTITION BY symbol ORDER BY y DESC, m DESC, d DESC, h DESC, n DESC) = 1),
prices AS (SELECT symbol, sum(q * p) / sum(q) AS last_price FROM newest GROUP BY symbol),
held AS (SELECT shcode, symbol, CAST(sum(freq - q) AS BIGINT) AS quantity, sum((freq - q) * price) AS cost
         FROM matched WHERE side = 'B' GROUP BY ALL HAVING sum(freq - q) > 0)
SELECT shcode, symbol, quantity, cost, last_price, quantity * last_price AS value, quantity * last_price - cost AS profit
FROM held LEFT JOIN prices USING (symbol)
""")


def _scores_where(condition: str) -> str:
    return (f"""(WITH trade_executions AS (SELECT * FROM main.trade_executions
 WHERE (TECENT * 100 + TEYY) * 10000 + TEMM * 100 + TEDD {condition}), """
            + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS) + "SELECT * FROM holder_scores)")


WINNER_BACKTEST_SQL = f"""
SELECT p.shcode, p.t AS past_t, p.nplus AS past_nplus, p.ratio AS past_ratio, coalesce(l.t, 0) AS later_t,
       coalesce(l.nplus, 0) AS later_nplus, l.ratio AS later_ratio, coalesce(l.ratio > 0.00001, false) AS still_winning
FROM {_scores_where("< 14000101")} p LEFT JOIN {_scores_where(">= 14000101")} l USING (shcode) WHERE p.ratio > 0.00001
"""

SELECT_WINNERS_SQL = "SELECT * FROM prior_scores WHERE ratio > 0.00001 AND NOT isnan(ratio)"

PENDING_HOLDERS_SQL = """
SELECT DISTINCT shcode FROM holder_watchlist
WHERE shcode NOT IN (SELECT shcode FROM prior_scores)
"""

WINNER_TRADES_SQL = "WITH " + MINUTE_TRADES_CTE + """,
winners AS (SELECT DISTINCT shcode FROM prior_scores WHERE ratio > 0.00001 AND NOT isnan(ratio))
SELECT w.shcode, t.* FROM minute_trades t JOIN winners w ON w.shcode = t.buyer
UNION ALL
SELECT w.shcode, t.* FROM minute_trades t JOIN winners w ON w.shcode = t.seller WHERE t.buyer <> t.seller
"""

RESCORE_HOLDERS_SQL = ("WITH " + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS) + """
SELECT * FROM holder_scores
WHERE shcode IN (SELECT shcode FROM prior_scores) AND round(t, 2) <> 0
""")

SCORE_CHANGES_SQL = ("WITH " + TRADE_LEGS_CTE + "," + _matching_cte(_TRADE_LOTS) + """
SELECT p.shcode, p.t, p.nplus, p.ratio, coalesce(h.t, 0) AS new_t, coalesce(h.nplus, 0) AS new_nplus,
       coalesce(h.t, 0) / nullif(coalesce(h.nplus, 0), 0) AS new_ratio,
       abs(p.t - coalesce(h.t, 0)) > 0.005 OR abs(p.nplus - coalesce(h.nplus, 0)) > 0.005 AS changed
FROM prior_scores p LEFT JOIN holder_scores h USING (shcode)
""")

_LEDGER_LOTS = """
SELECT buyer AS shcode, symbol, 'B' AS side, time, CAST(NULL AS VARCHAR) AS counterparty, freq, price
FROM minute_trades WHERE buyer IN (SELECT shcode FROM holder_watchlist)
UNION ALL
SELECT seller, symbol, 'S', time, NULL, freq, price
FROM minute_trades WHERE seller IN (SELECT shcode FROM holder_watchlist)
"""

LEDGER_HOLDER_SCORES_SQL = ("WITH " + MINUTE_TRADES_CTE + "," + _matching_cte(_LEDGER_LOTS) + """
SELECT w.shcode, coalesce(h.t, 0) AS t, coalesce(h.nplus, 0) AS nplus,
       coalesce(h.t, 0) / nullif(coalesce(h.nplus, 0), 0) AS ratio
FROM (SELECT DISTINCT shcode FROM holder_watchlist) w LEFT JOIN holder_scores h USING (shcode)
""")
