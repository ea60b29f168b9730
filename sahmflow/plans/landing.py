"""Jobs over the landing directory listing and the high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sahmflow.functions.calendar import from_epoch_day, idiv
from sahmflow.functions.timekeys import day_of_key
from sahmflow.operators import landing as ops
from sahmflow.operators import trades as trade_ops
from sahmflow.schemas import EMPTY_MARK_DAY
from sahmflow.sources.tables import new_work_folder, read_table


def landing_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing directory listing: file names and landing times."""
    return read_table(spark, data_dir, "landing_files")


def file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated daily trade files with the day each covers."""
    return ops.file_catalog(landing_listing(spark, data_dir))


def new_files(spark: SparkSession, data_dir: str, mark: int = EMPTY_MARK_DAY) -> DataFrame:
    """Dated files an incremental load must read, given the mark."""
    return ops.new_files(file_catalog(spark, data_dir), mark)


def file_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trade-document day, the latest daily file dated on or before it."""
    from sahmflow.operators.snapshots import as_of
    requests = read_table(spark, data_dir, "trade_documents").select(
        F.col("FILE_DATE").alias("request_day"))
    return as_of(requests, "request_day", file_catalog(spark, data_dir), "file_day", "file_day")


def last_trade_days(rows: DataFrame) -> DataFrame:
    """``(file_name, last_day)`` per source file: the latest day of its valid
    executions, or of its trades if ``rows`` are rolled up already and so have a
    ``time``.  Files without any are left out."""
    keyed = rows if "time" in rows.columns else trade_ops.with_time_key(trade_ops.valid_executions(rows))
    return keyed.groupBy(F.col("source_file").alias("file_name")).agg(day_of_key(F.max("time")).alias("last_day"))


def skipped_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily files an incremental loader skips because a later-dated file
    landed first, with the mark in force when each landed."""
    raw = read_table(spark, data_dir, "trade_executions")
    replay = ops.replay_landings(file_catalog(spark, data_dir), last_trade_days(raw))
    return replay.filter(~F.col("loaded")).select("file_name", "file_day", "landed_at", "mark_day")


def jalali_calendar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jalali day, month and key columns of each file's UTC landing date."""
    listing = landing_listing(spark, data_dir)
    epoch_day = idiv(F.unix_seconds(F.col("landed_at")), 86400)
    y, m, d = from_epoch_day(epoch_day)
    return listing.select(
        "file_name",
        F.lpad(m.cast("string"), 2, "0").alias("jmm"),
        F.lpad(d.cast("string"), 2, "0").alias("jdd"),
        (y * 10000 + m * 100 + d).cast("int").alias("jalali_day"),
        (y * 100 + m).cast("int").alias("jalali_month"))


def read_mark(spark: SparkSession, trades_path: str, default: int = EMPTY_MARK_DAY) -> DataFrame:
    """The high-water mark of a stored trades table, as a one-row table.  A
    missing table gives the default; any other read failure is raised."""
    try:
        trades = spark.read.schema("time long").parquet(trades_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.range(1).select(F.lit(default).cast("long").alias("mark_day"))
        raise
    return ops.high_water_mark(trades, default)


def mark_value(spark: SparkSession, trades_path: str, default: int = EMPTY_MARK_DAY) -> int:
    """The mark as a number: one aggregated value reaches the driver."""
    return int(read_mark(spark, trades_path, default).first()["mark_day"])


def high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last loaded trading day of the stored minute trades."""
    target = new_work_folder(spark, "trades")
    from sahmflow.plans.ingest import write_by_day
    write_by_day(trade_ops.minute_trades(read_table(spark, data_dir, "trade_executions")), target)
    return read_mark(spark, target)


# Reference SQL (DuckDB dialect).
FILE_CATALOG_SQL = """
SELECT file_name, CAST(substr(file_name, 1, 8) AS INTEGER) AS file_day, landed_at
FROM landing_files
WHERE suffix(file_name, '.csv') AND regexp_matches(file_name, '^[0-9]{8}')
"""

NEW_FILES_SQL = f"""
SELECT file_name, file_day FROM ({FILE_CATALOG_SQL}) WHERE file_day > 13800101 AND length(file_name) > 5
"""

FILE_AS_OF_SQL = f"""
WITH f AS ({FILE_CATALOG_SQL}),
r AS (SELECT DISTINCT FILE_DATE AS request_day FROM trade_documents)
SELECT request_day, (SELECT max(file_day) FROM f WHERE file_day <= request_day) AS file_day FROM r
"""

# A running maximum states the rule where every file holds trades of its own day only.
SKIPPED_LATE_FILES_SQL = f"""
WITH f AS ({FILE_CATALOG_SQL}),
t AS (SELECT source_file AS file_name, bool_or(TECNCL IS NULL AND TEHH <= 13) AS has_trades
      FROM trade_executions GROUP BY 1),
m AS (SELECT f.*, greatest(13800101, coalesce(max(CASE WHEN t.has_trades THEN f.file_day END)
           OVER (ORDER BY f.landed_at, f.file_name ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           13800101)) AS mark_day
      FROM f LEFT JOIN t USING (file_name))
SELECT file_name, file_day, landed_at, CAST(mark_day AS INTEGER) AS mark_day FROM m WHERE file_day <= mark_day
"""

_JALALI_OF_EPOCH_DAY = """
WITH e AS (SELECT file_name, CAST(floor(epoch(landed_at) / 86400) AS BIGINT) + 492268 AS n FROM landing_files),
y AS (SELECT file_name, n, 1 + (33 * n + 3) // 12053 AS y FROM e),
k AS (SELECT file_name, y, n - (365 * (y - 1) + (8 * y + 21) // 33) AS k FROM y),
m AS (SELECT file_name, y, k, CASE WHEN k < 216 THEN k // 31 + 1 ELSE (k - 6) // 30 + 1 END AS m FROM k),
d AS (SELECT file_name, y, m, k - CASE WHEN m <= 7 THEN 31 * (m - 1) ELSE 30 * (m - 1) + 6 END + 1 AS d FROM m)
"""

JALALI_CALENDAR_KEYS_SQL = _JALALI_OF_EPOCH_DAY + """
SELECT file_name, lpad(CAST(m AS VARCHAR), 2, '0') AS jmm, lpad(CAST(d AS VARCHAR), 2, '0') AS jdd,
       CAST(y * 10000 + m * 100 + d AS INTEGER) AS jalali_day, CAST(y * 100 + m AS INTEGER) AS jalali_month
FROM d
"""

HIGH_WATER_MARK_SQL = """
SELECT coalesce(max((CAST(TECENT AS BIGINT) * 100 + TEYY) * 10000 + TEMM * 100 + TEDD), 13800101) AS mark_day
FROM trade_executions WHERE TECNCL IS NULL AND TEHH <= 13
"""
