"""Registry snapshot jobs: cleaning, deltas between versions, counts and
as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sahmflow.functions.calendar import age_days
from sahmflow.operators import snapshots as ops
from sahmflow.operators import trades as trade_ops
from sahmflow.plans.trades import MINUTE_TRADES_CTE
from sahmflow.schemas import SNAPSHOT_COLUMNS
from sahmflow.sources import files
from sahmflow.sources.parts import sync_copy
from sahmflow.sources.tables import new_work_folder, read_table

PATH = ops.PATH


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_snapshots")


def clean_snapshot_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registry row with all ASCII whitespace removed from its values."""
    return ops.clean_text(registry(spark, data_dir), SNAPSHOT_COLUMNS)


def _endpoints(snaps: DataFrame) -> tuple[DataFrame, DataFrame, str | None, str | None]:
    first, last = ops.endpoint_paths(snaps)
    return (ops.version_rows(snaps, first), ops.version_rows(snaps, last), first, last)


def snapshot_diff(spark: SparkSession, data_dir: str, new_path: str | None = None,
                  old_path: str | None = None) -> DataFrame:
    """Distinct rows of the newer version that the older lacks, as raw text;
    by default the last and first versions."""
    snaps = registry(spark, data_dir)
    if new_path is None or old_path is None:
        first, last = ops.endpoint_paths(snaps)
        new_path = last if new_path is None else new_path
        old_path = first if old_path is None else old_path
    return ops.added_or_changed(ops.version_rows(snaps, new_path), ops.version_rows(snaps, old_path))


def snapshot_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct whole rows in the first and last versions."""
    snaps = registry(spark, data_dir)
    first, last = ops.endpoint_paths(snaps)
    chosen = snaps.filter(F.col(PATH).isin(first, last))
    return ops.version_counts(chosen).select(PATH, "distinct_rows")


def snapshot_version_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows and distinct rows of every version."""
    return ops.version_counts(registry(spark, data_dir))


def symmetric_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows found in exactly one of the first and last versions."""
    old, new, _, _ = _endpoints(registry(spark, data_dir))
    return ops.symmetric_difference(ops.clean_text(old), ops.clean_text(new))


def consecutive_snapshot_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every adjacent pair of versions, the rows the newer adds or changes."""
    return ops.consecutive_diffs(registry(spark, data_dir))


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct registry row with the versions from and until which it was valid."""
    return ops.row_history(registry(spark, data_dir))


def trades_with_party_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute trade with name, birth day, city and broker of seller and
    buyer, as the registry had them on the trade's day."""
    raw = read_table(spark, data_dir, "trade_executions")
    trades = trade_ops.with_trade_day(trade_ops.minute_trades(raw))
    days = trade_ops.with_trade_day(trade_ops.with_time_key(trade_ops.valid_executions(raw))).select("day")
    details = {"CINAME": "name", "CIBORN": "born", "CICITY": "city", "CIBRKR": "broker"}
    found = ops.details_on_day(trades, registry(spark, data_dir), {"seller": "seller", "buyer": "buyer"}, details, days)
    return found.select("time", "symbol", "seller", "buyer", "freq", "price", "snapshot_day",
                        *[f"{party}_{name}" for party in ("seller", "buyer") for name in details.values()])


def keyed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the last version whose holder code is not in the first."""
    old, new, _, _ = _endpoints(registry(spark, data_dir))
    return ops.keyed_anti_diff(new, old, ["CICODE"])


def snapshot_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each trade-document day, the registry version current on it."""
    days = registry(spark, data_dir).select(ops.path_day(PATH).alias("snapshot_day"))
    requests = read_table(spark, data_dir, "trade_documents").select(
        F.col("FILE_DATE").alias("request_day"))
    return ops.as_of(requests, "request_day", days, "snapshot_day", "snapshot_day")


def holder_ages_at_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age in days of each holder of the last version, on the version's day."""
    snaps = registry(spark, data_dir)
    _, last = ops.endpoint_paths(snaps)
    rows = snaps.filter(F.col(PATH) == F.lit(last))
    on = F.regexp_extract(F.col(PATH), r"([0-9]{8})\.csv$", 1)
    return rows.select("CICODE", age_days(on, "CIBORN").alias("age_days"))


def sync_registry_copy(spark: SparkSession, data_dir: str, n_parts: int = 64) -> DataFrame:
    """A stored copy of the registry brought to every version in turn, with the
    rows that each version added and removed.

    Only parts of the copy whose digest changed are read and written."""
    snaps, copy = registry(spark, data_dir), new_work_folder(spark, "registry_copy")
    done = []
    for path in sorted(row[PATH] for row in snaps.select(PATH).distinct().collect()):  # one row per version
        change = sync_copy(ops.version_rows(snaps, path), copy, "CICODE", n_parts)
        done.append((path, change.rows_before, change.added, change.removed, change.rows_after))
    return spark.createDataFrame(
        done, "snapshot_path string, rows_before long, added long, removed long, rows_after long")


def delta_report_from_files(spark: SparkSession, snapshot_dir: str, report_path: str,
                            infer: bool = False) -> tuple[DataFrame, int]:
    """The snapshot delta job over a folder of CSV versions.

    Finds the first and last version by path, reads each as CSV with a
    header (raw text, or with inferred types when ``infer``), removes all
    ASCII whitespace, and overwrites a CSV report with the distinct rows of
    the last version that the first lacks.  Returns the report as read back
    and its row count."""
    listing = files.list_files(spark, snapshot_dir).filter(F.col("file_name").endswith(".csv"))
    ends = listing.agg(F.min("path").alias("first"), F.max("path").alias("last")).first()
    old = files.scan_snapshot(spark, ends["first"], infer)
    new = files.scan_snapshot(spark, ends["last"], infer)
    cols = new.columns
    old = ops.clean_text(old.toDF(*cols), cols)
    new = ops.clean_text(new, cols)
    delta = ops.added_or_changed(new, old)
    files.write_csv_report(delta, report_path, order=cols, single_file=False)
    schema = ", ".join(f"`{name}` string" for name in cols)
    report = spark.read.options(header="true", **files.QUOTED_TEXT).schema(schema).csv(report_path)
    return report, report.count()


# Reference SQL (DuckDB dialect).  ``regexp_replace`` with an explicit
# character class: the six ASCII whitespace characters.
_WS = "'[ \\t\\n\\x0B\\f\\r]'"
_CLEAN_COLUMNS = ", ".join(f"regexp_replace({c}, {_WS}, '', 'g') AS {c}"
                           for c in ("CICODE", "CINAME", "CIBORN", "CICITY", "CIBRKR", "CIBAL"))
_DATA = "CICODE, CINAME, CIBORN, CICITY, CIBRKR, CIBAL"
_ENDS = """ends AS (SELECT min(snapshot_path) AS first, max(snapshot_path) AS last FROM registry_snapshots)"""

CLEAN_SNAPSHOT_TEXT_SQL = f"SELECT snapshot_path, {_CLEAN_COLUMNS} FROM registry_snapshots"

SNAPSHOT_DIFF_SQL = f"""WITH {_ENDS}
SELECT {_DATA} FROM registry_snapshots WHERE snapshot_path = (SELECT last FROM ends)
EXCEPT
SELECT {_DATA} FROM registry_snapshots WHERE snapshot_path = (SELECT first FROM ends)
"""

SNAPSHOT_DELTA_REPORT_SQL = f"""WITH {_ENDS}
SELECT {_CLEAN_COLUMNS} FROM registry_snapshots WHERE snapshot_path = (SELECT last FROM ends)
EXCEPT
SELECT {_CLEAN_COLUMNS} FROM registry_snapshots WHERE snapshot_path = (SELECT first FROM ends)
"""

SYMMETRIC_SNAPSHOT_DIFF_SQL = f"""WITH {_ENDS},
a AS (SELECT {_CLEAN_COLUMNS} FROM registry_snapshots WHERE snapshot_path = (SELECT first FROM ends)),
b AS (SELECT {_CLEAN_COLUMNS} FROM registry_snapshots WHERE snapshot_path = (SELECT last FROM ends))
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

SNAPSHOT_DISTINCT_COUNTS_SQL = f"""WITH {_ENDS}
SELECT snapshot_path, count(*) AS distinct_rows
FROM (SELECT DISTINCT snapshot_path, {_DATA} FROM registry_snapshots
      WHERE snapshot_path IN ((SELECT first FROM ends), (SELECT last FROM ends)))
GROUP BY snapshot_path
"""

SNAPSHOT_VERSION_COUNTS_SQL = f"""
SELECT r.snapshot_path, r.rows, d.distinct_rows
FROM (SELECT snapshot_path, count(*) AS rows FROM registry_snapshots GROUP BY 1) r
JOIN (SELECT snapshot_path, count(*) AS distinct_rows
      FROM (SELECT DISTINCT snapshot_path, {_DATA} FROM registry_snapshots) GROUP BY 1) d
USING (snapshot_path)
"""

CONSECUTIVE_SNAPSHOT_DIFFS_SQL = f"""
WITH v AS (SELECT snapshot_path, lag(snapshot_path) OVER (ORDER BY snapshot_path) AS previous_path
           FROM (SELECT DISTINCT snapshot_path FROM registry_snapshots))
SELECT v.snapshot_path, v.previous_path, r.*
FROM v, LATERAL (SELECT {_DATA} FROM registry_snapshots WHERE snapshot_path = v.snapshot_path
                 EXCEPT
                 SELECT {_DATA} FROM registry_snapshots WHERE snapshot_path = v.previous_path) r
WHERE v.previous_path IS NOT NULL
"""

KEYED_SNAPSHOT_DIFF_SQL = f"""WITH {_ENDS}
SELECT {_DATA} FROM registry_snapshots n
WHERE snapshot_path = (SELECT last FROM ends)
  AND NOT EXISTS (SELECT 1 FROM registry_snapshots o
                  WHERE o.snapshot_path = (SELECT first FROM ends)
                    AND o.CICODE IS NOT DISTINCT FROM n.CICODE)
"""

SNAPSHOT_AS_OF_SQL = """
WITH s AS (SELECT DISTINCT CAST(regexp_extract(snapshot_path, '([0-9]{8})\\.csv$', 1) AS INTEGER) AS d
           FROM registry_snapshots),
r AS (SELECT DISTINCT FILE_DATE AS request_day FROM trade_documents)
SELECT request_day, (SELECT max(d) FROM s WHERE d <= request_day) AS snapshot_day FROM r
"""

_JALALI_DAY_NUMBER = """
CASE WHEN regexp_full_match({x}, '[0-9]{{8}}')
      AND CAST(substr({x}, 5, 2) AS INTEGER) BETWEEN 1 AND 12
      AND CAST(substr({x}, 7, 2) AS INTEGER) >= 1
      AND CAST(substr({x}, 1, 4) AS INTEGER) >= 1
      AND CAST(substr({x}, 7, 2) AS INTEGER) <=
          CASE WHEN CAST(substr({x}, 5, 2) AS INTEGER) <= 6 THEN 31
               WHEN CAST(substr({x}, 5, 2) AS INTEGER) <= 11 THEN 30
               WHEN (365 * CAST(substr({x}, 1, 4) AS BIGINT) + (8 * (CAST(substr({x}, 1, 4) AS BIGINT) + 1) + 21) // 33)
                  - (365 * (CAST(substr({x}, 1, 4) AS BIGINT) - 1) + (8 * CAST(substr({x}, 1, 4) AS BIGINT) + 21) // 33) = 366
               THEN 30 ELSE 29 END
THEN 365 * (CAST(substr({x}, 1, 4) AS BIGINT) - 1) + (8 * CAST(substr({x}, 1, 4) AS BIGINT) + 21) // 33
     + CASE WHEN CAST(substr({x}, 5, 2) AS INTEGER) <= 7 THEN 31 * (CAST(substr({x}, 5, 2) AS INTEGER) - 1)
            ELSE 30 * (CAST(substr({x}, 5, 2) AS INTEGER) - 1) + 6 END
     + CAST(substr({x}, 7, 2) AS INTEGER)
END"""


def jalali_age_sql(on: str, born: str) -> str:
    """DuckDB expression: signed days between two ``yyyyMMdd`` texts, NULL
    unless both are real Jalali days written as exactly eight digits."""
    return (f"CAST(({_JALALI_DAY_NUMBER.format(x=on)}) - ({_JALALI_DAY_NUMBER.format(x=born)}) "
            "AS BIGINT)")


HOLDER_AGES_AT_SNAPSHOT_SQL = f"""
SELECT CICODE, {jalali_age_sql("regexp_extract(snapshot_path, '([0-9]{8})\\.csv$', 1)", "CIBORN")} AS age_days
FROM registry_snapshots
WHERE snapshot_path = (SELECT max(snapshot_path) FROM registry_snapshots)
"""

REGISTRY_HISTORY_SQL = f"""
WITH v AS (SELECT snapshot_path, row_number() OVER (ORDER BY snapshot_path) AS n
           FROM (SELECT DISTINCT snapshot_path FROM registry_snapshots)),
p AS (SELECT DISTINCT {_DATA}, n FROM registry_snapshots JOIN v USING (snapshot_path)),
r AS (SELECT *, n - row_number() OVER (PARTITION BY {_DATA} ORDER BY n) AS run FROM p),
e AS (SELECT {_DATA}, min(n) AS a, max(n) AS b FROM r GROUP BY {_DATA}, run)
SELECT {_DATA}, f.snapshot_path AS valid_from, t.snapshot_path AS valid_to
FROM e JOIN v f ON f.n = e.a LEFT JOIN v t ON t.n = e.b + 1
"""

_PARTY_ROWS = """r AS (SELECT CICODE, CINAME, CIBORN, CICITY, CIBRKR,
                      CAST(regexp_extract(snapshot_path, '([0-9]{8})[.]csv$', 1) AS INTEGER) AS snapshot_day
               FROM registry_snapshots
               QUALIFY row_number() OVER (PARTITION BY snapshot_path, CICODE ORDER BY CINAME NULLS LAST,
                       CIBORN NULLS LAST, CICITY NULLS LAST, CIBRKR NULLS LAST) = 1)"""

TRADES_WITH_PARTY_DETAILS_SQL = f"""WITH {MINUTE_TRADES_CTE}, {_PARTY_ROWS},
d AS (SELECT *, (SELECT max(snapshot_day) FROM r WHERE snapshot_day <= time // 10000) AS snapshot_day FROM minute_trades)
SELECT d.time, symbol, seller, buyer, freq, price, d.snapshot_day,
       s.CINAME AS seller_name, s.CIBORN AS seller_born, s.CICITY AS seller_city, s.CIBRKR AS seller_broker,
       b.CINAME AS buyer_name, b.CIBORN AS buyer_born, b.CICITY AS buyer_city, b.CIBRKR AS buyer_broker
FROM d LEFT JOIN r s ON s.CICODE = seller AND s.snapshot_day = d.snapshot_day
       LEFT JOIN r b ON b.CICODE = buyer AND b.snapshot_day = d.snapshot_day
"""

SYNC_REGISTRY_COPY_SQL = f"""
WITH v AS (SELECT snapshot_path, row_number() OVER (ORDER BY snapshot_path) AS n, count(*) AS held
           FROM registry_snapshots GROUP BY snapshot_path),
c AS (SELECT n, {_DATA}, count(*) AS times FROM registry_snapshots JOIN v USING (snapshot_path) GROUP BY ALL),
d AS (SELECT n, {_DATA}, sum(times) AS more
      FROM (SELECT * FROM c UNION ALL SELECT n + 1, {_DATA}, -times FROM c) GROUP BY ALL)
SELECT snapshot_path, coalesce(lag(held) OVER (ORDER BY n), 0) AS rows_before, added, removed, held AS rows_after
FROM v JOIN (SELECT n, sum(greatest(more, 0)) AS added, sum(greatest(-more, 0)) AS removed FROM d GROUP BY n) USING (n)
"""
