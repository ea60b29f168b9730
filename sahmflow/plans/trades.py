"""Jobs over the raw executions: validation, minute trades and lots.

Each job takes ``(spark, data_dir)``, reads the stored tables under
``data_dir`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sahmflow.operators import trades as ops
from sahmflow.sources.tables import new_work_folder, read_table
from sahmflow.schemas import RAW_EXECUTION_COLUMNS


def executions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_executions")


def stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute trades table: all executions of every file rolled up."""
    return ops.minute_trades(executions(spark, data_dir))


def all_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.trade_legs(stored_trades(spark, data_dir))


def valid_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions that count as trades: not cancelled, at or before hour 13."""
    return ops.valid_executions(executions(spark, data_dir))


def rejected_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Executions the ingest drops, with the reason, written to a quarantine
    table beside the trades and returned as stored."""
    rejected = ops.rejected_executions(executions(spark, data_dir)).select(
        *RAW_EXECUTION_COLUMNS, "source_file", "reason")
    target = new_work_folder(spark, "quarantine")
    rejected.write.mode("overwrite").partitionBy("reason").parquet(target)
    return spark.read.schema(rejected.schema).parquet(target)


def minute_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """One trade per minute, symbol, seller and buyer, with total shares and
    plain mean price."""
    return stored_trades(spark, data_dir)


def file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per daily file: raw rows, rows kept, cancelled rows and trades made."""
    return ops.file_ingest_audit(executions(spark, data_dir))


def merge_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All executions, those of days that were sent again counted once."""
    return ops.merge_files(read_table(spark, data_dir, "trade_executions"))


def trade_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minute trade as a buy lot and a sell lot."""
    return all_legs(spark, data_dir)


def holder_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols each holder traded on either side."""
    return ops.holder_symbols(all_legs(spark, data_dir))


def last_sell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest sell minute per holder and symbol."""
    return ops.last_sell_times(all_legs(spark, data_dir))


def eligible_buys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy lots strictly before the holder's last sell of the symbol."""
    return ops.eligible_buys(all_legs(spark, data_dir))


def lot_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots numbered newest first per holder, symbol and side."""
    return ops.lot_sequence(all_legs(spark, data_dir))


def busiest_buyer(trades: DataFrame) -> str | None:
    """The buyer code with the most minute trades (ties: smallest code).

    Only one aggregated row reaches the driver."""
    row = (trades.groupBy("buyer").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("buyer")).first())
    return None if row is None else row["buyer"]


def holder_trades(spark: SparkSession, data_dir: str, code: str | None = None) -> DataFrame:
    """All trades of one holder as buyer or seller; by default the busiest
    buyer's."""
    trades = stored_trades(spark, data_dir)
    if code is None:
        code = busiest_buyer(trades)
    return ops.holder_trades(trades, code)


def weekly_symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and Jalali week: shares traded, minute trades and distinct
    holders, from the minute trades of all executions."""
    return ops.weekly_symbol_activity(stored_trades(spark, data_dir))


# Reference SQL (DuckDB dialect, tables as views under their own names) that
# states what each job above returns; the tests compare the jobs with it.
VALID_EXECUTIONS_SQL = """
SELECT * FROM trade_executions WHERE TECNCL IS NULL AND TEHH <= 13
"""

REJECTED_EXECUTIONS_SQL = """
SELECT *, CASE WHEN TECNCL IS NOT NULL THEN 'cancelled'
               WHEN TEHH IS NULL THEN 'no_hour' ELSE 'after_hours' END AS reason
FROM trade_executions
WHERE NOT coalesce(TECNCL IS NULL AND TEHH <= 13, false)
"""

MINUTE_TRADES_CTE = """
minute_trades AS (
  SELECT regexp_replace(md5(to_json(struct_pack(time := time, symbol := TESYMB, seller := TESAC,
                                                buyer := TEBAC))),
                        '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\\1-\\2-\\3-\\4-\\5') AS timeuuid,
         TEBAC AS buyer, CAST(sum(TESHRS) AS BIGINT) AS freq,
         avg(TEPRCE) AS price, TESAC AS seller, TESYMB AS symbol, time
  FROM (SELECT *, (CAST(TECENT AS BIGINT) * 100 + TEYY) * 100000000 + TEMM * 1000000
                  + TEDD * 10000 + TEHH * 100 + TEMN AS time
        FROM trade_executions WHERE TECNCL IS NULL AND TEHH <= 13)
  GROUP BY time, TESYMB, TESAC, TEBAC)
"""

MINUTE_TRADES_SQL = "WITH " + MINUTE_TRADES_CTE + " SELECT * FROM minute_trades"

TRADE_LEGS_CTE = MINUTE_TRADES_CTE + """,
trade_legs AS (
  SELECT buyer AS shcode, symbol, 'B' AS side, time, seller AS counterparty, freq, price FROM minute_trades
  UNION ALL
  SELECT seller, symbol, 'S', time, buyer, freq, price FROM minute_trades)
"""

TRADE_LEGS_SQL = "WITH " + TRADE_LEGS_CTE + " SELECT * FROM trade_legs"

HOLDER_SYMBOLS_SQL = "WITH " + TRADE_LEGS_CTE + " SELECT DISTINCT shcode AS code, symbol FROM trade_legs"

LAST_SELL_TIMES_SQL = "WITH " + TRADE_LEGS_CTE + """
SELECT shcode, symbol, max(time) AS last_sell_time FROM trade_legs WHERE side = 'S' GROUP BY ALL
"""

ELIGIBLE_BUYS_SQL = "WITH " + TRADE_LEGS_CTE + """,
last_sell AS (SELECT shcode, symbol, max(time) AS t FROM trade_legs WHERE side = 'S' GROUP BY ALL)
SELECT l.shcode, l.symbol, l.time, l.counterparty, l.freq, l.price
FROM trade_legs l JOIN last_sell s USING (shcode, symbol)
WHERE l.side = 'B' AND l.time < s.t
"""

LOT_SEQUENCE_SQL = "WITH " + TRADE_LEGS_CTE + """
SELECT *, CAST(row_number() OVER (PARTITION BY shcode, symbol, side
                                  ORDER BY time DESC, price, freq, counterparty) AS INTEGER) AS seq
FROM trade_legs WHERE shcode IS NOT NULL AND symbol IS NOT NULL AND price IS NOT NULL
  AND freq IS NOT NULL AND freq > 0
"""

FILE_INGEST_AUDIT_SQL = """
SELECT source_file, TRY_CAST(substr(source_file, 1, 8) AS INTEGER) AS file_day,
       count(*) AS raw_rows,
       count(*) FILTER (WHERE TECNCL IS NULL AND TEHH <= 13) AS valid_rows,
       count(*) FILTER (WHERE TECNCL IS NOT NULL) AS cancelled_rows,
       count(DISTINCT CASE WHEN TECNCL IS NULL AND TEHH <= 13 THEN
             ((CAST(TECENT AS BIGINT) * 100 + TEYY) * 100000000 + TEMM * 1000000 + TEDD * 10000
              + TEHH * 100 + TEMN, TESYMB, TESAC, TEBAC) END) AS trades
FROM trade_executions GROUP BY source_file
"""

HOLDER_TRADES_SQL = "WITH " + MINUTE_TRADES_CTE + """,
busiest AS (SELECT buyer FROM minute_trades GROUP BY buyer ORDER BY count(*) DESC, buyer LIMIT 1)
SELECT * FROM minute_trades WHERE buyer = (SELECT buyer FROM busiest) OR seller = (SELECT buyer FROM busiest)
"""

WEEKLY_SYMBOL_ACTIVITY_SQL = "WITH " + MINUTE_TRADES_CTE + """,
k AS (SELECT *, time // 10000 AS day FROM minute_trades),
e AS (SELECT *, 365 * (day // 10000 - 1) + (8 * (day // 10000) + 21) // 33
                + CASE WHEN (day // 100) % 100 <= 7 THEN 31 * ((day // 100) % 100 - 1)
                       ELSE 30 * ((day // 100) % 100 - 1) + 6 END
                + day % 100 - 492269 AS e FROM k),
s AS (SELECT *, e - (((e + 5) % 7) + 7) % 7 + 492268 AS n FROM e),
y AS (SELECT *, 1 + (33 * n + 3) // 12053 AS wy FROM s),
q AS (SELECT *, n - (365 * (wy - 1) + (8 * wy + 21) // 33) AS wk FROM y),
m AS (SELECT *, CASE WHEN wk < 216 THEN wk // 31 + 1 ELSE (wk - 6) // 30 + 1 END AS wm FROM q),
w AS (SELECT *, CAST(wy * 10000 + wm * 100
                     + wk - CASE WHEN wm <= 7 THEN 31 * (wm - 1) ELSE 30 * (wm - 1) + 6 END + 1
                     AS INTEGER) AS week_start FROM m),
h AS (SELECT symbol, week_start, count(DISTINCT holder) AS holders
      FROM (SELECT symbol, week_start, buyer AS holder FROM w
            UNION ALL SELECT symbol, week_start, seller FROM w)
      WHERE holder IS NOT NULL GROUP BY ALL)
SELECT symbol, week_start, CAST(sum(freq) AS BIGINT) AS shares, count(*) AS trades,
       CAST(coalesce(any_value(h.holders), 0) AS BIGINT) AS holders
FROM w LEFT JOIN h USING (symbol, week_start)
GROUP BY symbol, week_start
"""

MERGE_RESENT_FILES_SQL = """
WITH f AS (SELECT * EXCLUDE source_file, source_file, count(*) AS n FROM trade_executions GROUP BY ALL),
m AS (SELECT * EXCLUDE (source_file, n), max(n) AS n FROM f GROUP BY ALL)
SELECT * EXCLUDE (n, i) FROM (SELECT *, unnest(range(n)) AS i FROM m)
"""
