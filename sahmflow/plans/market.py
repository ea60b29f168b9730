"""Daily market tables and reports on holders for people who follow the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sahmflow.functions.calendar import day_number_of_text
from sahmflow.operators import scoring, snapshots
from sahmflow.operators import trades as ops
from sahmflow.plans.scores import HOLDER_SCORES_SQL, holder_scores
from sahmflow.plans.snapshots import jalali_age_sql
from sahmflow.plans.trades import MINUTE_TRADES_CTE, all_legs, executions
from sahmflow.sources import documents
from sahmflow.sources.tables import new_work_folder, read_table

# ASCII white space, the no-break space and the zero-width non-joiner.
INVISIBLE = " \t\n\x0b\f\r\u00a0\u200c"


def daily_symbol_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol and traded day: shares, turnover, lowest, highest, average
    and closing price, and the change from the close of the day traded before.

    The close is the average price of the day's last minute.  Executions are
    summed per minute before they are shuffled, so a hot symbol stays small."""
    sold = ops.with_time_key(ops.valid_executions(executions(spark, data_dir)).filter(
        (F.col("TESHRS") > 0) & F.col("TEPRCE").isNotNull()))
    minutes = sold.groupBy(F.col("TESYMB").alias("symbol"), "time").agg(
        F.sum("TESHRS").alias("shares"), F.sum(F.col("TESHRS") * F.col("TEPRCE")).alias("turnover"),
        F.min("TEPRCE").alias("low"), F.max("TEPRCE").alias("high"))
    days = ops.with_trade_day(minutes).groupBy("symbol", "day").agg(
        F.sum("shares").alias("shares"), F.sum("turnover").alias("turnover"),
        F.min("low").alias("low"), F.max("high").alias("high"),
        F.max_by(F.col("turnover") / F.col("shares"), F.col("time")).alias("close"))
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("day"))
    return days.withColumn("previous_close", before).select(
        "symbol", "day", "shares", "turnover", "low", "high",
        (F.col("turnover") / F.col("shares")).alias("average"), "close", "previous_close",
        (F.try_divide("close", "previous_close") - 1).alias("change"))


def holder_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holder codes that differ from another code only in blanks or invisible
    characters, with how often each trades and where it is listed."""
    parties = executions(spark, data_dir).select(F.explode(F.array_distinct(F.array("TEBAC", "TESAC"))).alias("code"))
    found = parties.groupBy("code").agg(F.count("*").alias("executions"))
    lists = (("watched", "holder_watchlist", "shcode"), ("scored", "prior_scores", "shcode"),
             ("registered", "registry_snapshots", "CICODE"))
    for _, table, column in lists:
        found = found.unionByName(
            read_table(spark, data_dir, table).select(F.col(column).alias("code"), F.lit(table).alias("listed")),
            allowMissingColumns=True)
    codes = found.filter("code IS NOT NULL").groupBy("code").agg(
        F.coalesce(F.sum("executions"), F.lit(0)).alias("executions"),
        *[F.coalesce(F.bool_or(F.col("listed") == table), F.lit(False)).alias(name) for name, table, _ in lists]
    ).withColumn("clean_code", F.translate("code", INVISIBLE, ""))
    same = F.count("*").over(Window.partitionBy("clean_code"))
    return codes.withColumn("same", same).filter("same > 1").select(
        "code", "clean_code", "executions", "watched", "scored", "registered")


def winner_net_buying_job(spark: SparkSession, legs: DataFrame, scores: DataFrame, fmt: str,
                          target: dict[str, str]) -> DataFrame:
    """Per day and symbol, what holders with a winning stored score bought and
    sold, saved to the collection that ``target`` names.

    A new run replaces the report: in files as a whole, in a database by ids made
    of day and symbol."""
    winners = scoring.select_winners(scores).select("shcode").distinct()
    bought, sold = F.col("side") == "B", F.col("side") == "S"
    daily = ops.with_trade_day(legs.join(winners, "shcode", "left_semi")).groupBy("day", "symbol").agg(
        F.coalesce(F.sum(F.when(bought, F.col("freq"))), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(F.when(sold, F.col("freq"))), F.lit(0)).alias("sold"),
        F.count_distinct(F.when(bought, F.col("shcode"))).alias("buyers"),
        F.count_distinct(F.when(sold, F.col("shcode"))).alias("sellers"))
    report = daily.select("day", "symbol", "bought", "sold", (F.col("bought") - F.col("sold")).alias("net"),
                          "buyers", "sellers")
    if "path" in target:
        documents.write_documents(report, fmt, target, mode="overwrite")
        return documents.read_documents(spark, fmt, target, report.schema)
    named = documents.with_document_id(report, "day", "symbol")
    documents.write_documents(named, fmt, {**target, **documents.REPLACE_BY_ID})
    return documents.read_documents(spark, fmt, target).select(report.columns)


def winner_net_buying(spark: SparkSession, data_dir: str) -> DataFrame:
    """What winning holders bought and sold per day and symbol."""
    target = {"path": new_work_folder(spark, "winner_net_buying")}
    return winner_net_buying_job(spark, all_legs(spark, data_dir), read_table(spark, data_dir, "prior_scores"),
                                 "parquet", target)


def returns_by_holder_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized returns summed by birth decade, city and broker of the holders, as
    in the last registry version.

    Each dimension covers all holders: those the registry doesn't know, or without
    a real birth day, count under NULL.  The scores are computed once and counted
    in all dimensions by one aggregate."""
    registry = read_table(spark, data_dir, "registry_snapshots")
    _, last = snapshots.endpoint_paths(registry)
    known = snapshots.first_row_per_code(
        registry.filter(F.col(snapshots.PATH) == F.lit(last)), ["CICODE"], ["CIBORN", "CICITY", "CIBRKR"])
    decade = F.when(day_number_of_text("CIBORN").isNotNull(), F.concat(F.substring("CIBORN", 1, 3), F.lit("0")))
    groups = {"birth_decade": decade, "city": F.col("CICITY"), "broker": F.col("CIBRKR")}
    rows = [F.struct(F.lit(name).alias("dimension"), value.alias("value")) for name, value in groups.items()]
    scores = holder_scores(spark, data_dir).select(F.col("shcode").alias("CICODE"), "t", "nplus")
    return (scores.join(known, "CICODE", "left").select("t", "nplus", F.inline(F.array(*rows)))
            .groupBy("dimension", "value")
            .agg(F.count("*").alias("holders"), F.sum("t").alias("t"), F.sum("nplus").alias("nplus"))
            .withColumn("ratio", F.col("t") / F.nullif("nplus", F.lit(0.0))))


# Reference SQL (DuckDB dialect).
DAILY_SYMBOL_PRICES_SQL = """
WITH sold AS (
  SELECT TESYMB AS symbol, (TECENT * 100 + TEYY) * 10000 + TEMM * 100 + TEDD AS day,
         TEHH * 60 + TEMN AS minute, TESHRS AS n, TEPRCE AS p
  FROM trade_executions WHERE TECNCL IS NULL AND TEHH <= 13 AND TESHRS > 0 AND TEPRCE IS NOT NULL),
closes AS (
  SELECT symbol, day, sum(n * p) / sum(n) AS close FROM sold s
  WHERE minute = (SELECT max(minute) FROM sold o WHERE o.symbol = s.symbol AND o.day = s.day) GROUP BY ALL),
days AS (
  SELECT symbol, day, sum(n)::BIGINT AS shares, sum(n * p) AS turnover, min(p) AS low, max(p) AS high
  FROM sold GROUP BY ALL)
SELECT symbol, day::INTEGER AS day, shares, turnover, low, high, turnover / shares AS average, close,
       lag(close) OVER w AS previous_close, close / nullif(lag(close) OVER w, 0) - 1 AS change
FROM days JOIN closes USING (symbol, day) WINDOW w AS (PARTITION BY symbol ORDER BY day)
"""

HOLDER_CODE_VARIANTS_SQL = """
WITH codes AS (
  SELECT TEBAC AS code FROM trade_executions UNION SELECT TESAC FROM trade_executions
  UNION SELECT shcode FROM holder_watchlist UNION SELECT shcode FROM prior_scores
  UNION SELECT CICODE FROM registry_snapshots),
cleaned AS (
  SELECT code, translate(code, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160) || chr(8204), '')
         AS clean_code FROM codes),
traded AS (
  SELECT code, count(*) AS n FROM (
    SELECT TEBAC AS code FROM trade_executions UNION ALL
    SELECT TESAC FROM trade_executions WHERE TESAC <> TEBAC) GROUP BY code)
SELECT code, clean_code, coalesce(n, 0)::BIGINT AS executions,
       code IN (SELECT shcode FROM holder_watchlist) AS watched, code IN (SELECT shcode FROM prior_scores) AS scored,
       code IN (SELECT CICODE FROM registry_snapshots) AS registered
FROM cleaned LEFT JOIN traded USING (code)
WHERE clean_code IN (SELECT clean_code FROM cleaned GROUP BY clean_code HAVING count(*) > 1)
"""

WINNER_NET_BUYING_SQL = "WITH " + MINUTE_TRADES_CTE + """,
winners AS (SELECT DISTINCT shcode FROM prior_scores WHERE ratio > 0.00001),
sides AS (
  SELECT time // 10000 AS day, symbol, freq AS b, 0 AS s, buyer AS wb, NULL AS ws FROM minute_trades
  WHERE buyer IN (SELECT shcode FROM winners)
  UNION ALL
  SELECT time // 10000, symbol, 0, freq, NULL, seller FROM minute_trades
  WHERE seller IN (SELECT shcode FROM winners))
SELECT day::INTEGER AS day, symbol, coalesce(sum(b), 0)::BIGINT AS bought, coalesce(sum(s), 0)::BIGINT AS sold,
       (coalesce(sum(b), 0) - coalesce(sum(s), 0))::BIGINT AS net, count(DISTINCT wb) AS buyers,
       count(DISTINCT ws) AS sellers
FROM sides GROUP BY ALL
"""

RETURNS_BY_HOLDER_GROUP_SQL = f"""
WITH s AS ({HOLDER_SCORES_SQL}),
r AS (SELECT CICODE, CIBORN, CICITY, CIBRKR FROM registry_snapshots
      WHERE snapshot_path = (SELECT max(snapshot_path) FROM registry_snapshots)
      QUALIFY row_number() OVER (PARTITION BY CICODE ORDER BY CIBORN NULLS LAST, CICITY NULLS LAST,
                                 CIBRKR NULLS LAST) = 1),
h AS (SELECT t, nplus, CICITY, CIBRKR,
             CASE WHEN {jalali_age_sql('CIBORN', 'CIBORN')} = 0 THEN CIBORN[:3] || '0' END AS decade
      FROM s LEFT JOIN r ON CICODE = shcode),
g AS (SELECT 'birth_decade' AS dimension, decade AS value, t, nplus FROM h
      UNION ALL SELECT 'city', CICITY, t, nplus FROM h UNION ALL SELECT 'broker', CIBRKR, t, nplus FROM h)
SELECT dimension, value, count(*) AS holders, sum(t) AS t, sum(nplus) AS nplus,
       sum(t) / nullif(sum(nplus), 0) AS ratio
FROM g GROUP BY 1, 2
"""
