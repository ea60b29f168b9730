"""Loading daily execution files into the trades table and the watched
holders' buyer and seller ledgers.

Writes are repeatable: every table is partitioned by trading day and by the
day of the file the rows came in, and written with dynamic partition
overwrite, so a load replaces only what the same files wrote before. Ids are
hashes of the trade key, and the trades table (which holds the high-water
mark) is written last.  A run that
dies halfway is simply run again.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sahmflow.functions.ids import trade_id
from sahmflow.operators import landing
from sahmflow.operators import trades as ops
from sahmflow.plans.landing import last_trade_days, mark_value
from sahmflow.schemas import (BUYER_LEDGER_COLUMNS, SELLER_LEDGER_COLUMNS,
                              TRADE_COLUMNS, TRADE_KEY, TRADE_SCHEMA,
                              ledger_schema)
from sahmflow.sources.files import EMPTY_APART, QUOTED_TEXT, list_files, scan_raw_trades

SIDES = {"buyer": BUYER_LEDGER_COLUMNS, "seller": SELLER_LEDGER_COLUMNS}


@dataclass(frozen=True)
class TradeStore:
    """Folders of the trades table and the two ledgers."""
    trades: str
    buyer: str
    seller: str

    @staticmethod
    def under(root: str) -> "TradeStore":
        root = root.rstrip("/")
        return TradeStore(f"{root}/transactions", f"{root}/transactionsbuyer",
                          f"{root}/transactionsseller")

    def ledger(self, side: str) -> str:
        return self.buyer if side == "buyer" else self.seller


def write_by_day(df: DataFrame, path: str) -> None:
    """Appends rows by trading day and file day; such a pair present in ``df``
    is replaced as a whole, so rewriting the same batch is harmless and rows
    of the day from other files stay.  Without a column ``file_day`` the
    trading day stands for it.

    Rows are range-partitioned by minute first, so each task holds a
    contiguous stretch of time and writes few files per day, while a heavy
    day is still split over several tasks by the sampled range bounds."""
    (_with_days(df).repartitionByRange("time").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "file_day").parquet(path))


def _with_days(df: DataFrame) -> DataFrame:
    dated = ops.with_trade_day(df)
    return dated if "file_day" in df.columns else dated.withColumn("file_day", F.col("day"))


def file_trades(rows: DataFrame, by_file: bool = False) -> DataFrame:
    """Minute trades of daily files, rolled up per file day, with that day.
    ``by_file`` rolls up every file on its own and keeps ``source_file``.
    A trade's id is that of its key alone, as in ``minute_trades``."""
    day = F.substring("source_file", 1, 8).cast("int")
    valid = ops.valid_executions(rows)
    if by_file:
        rolled = ops.minute_rollup(valid, per=["source_file"]).withColumn("file_day", day)
    else:
        rolled = ops.minute_rollup(valid.withColumn("file_day", day), per=["file_day"])
    return rolled.withColumn("timeuuid", trade_id(*TRADE_KEY))


def ledger_rows(trades: DataFrame, watchlist: DataFrame, side: str) -> DataFrame:
    """Trades whose buyer (or seller) equals a watched code exactly: a semi
    join, so repeated watchlist codes add nothing."""
    codes = watchlist.select(F.col("shcode").alias(side)).distinct()
    origin = [name for name in ("source_file", "file_day") if name in trades.columns]
    return trades.join(codes, side, "left_semi").select(*SIDES[side], *origin)


def _paths(listing: DataFrame, landing_dir: str, names: DataFrame) -> list[str]:
    """Full paths of the chosen files.  Only file names reach the driver:
    one per daily file."""
    has_path = "path" in listing.columns
    rows = names.join(listing.select("file_name", *(["path"] if has_path else [])),
                      "file_name").collect()
    base = landing_dir.rstrip("/")
    return [r["path"] if has_path else f"{base}/{r['file_name']}" for r in rows]


def _replayed_trades(spark: SparkSession, landing_dir: str, listing: DataFrame,
                     start_mark: int, stored=lambda trades: trades) -> tuple[DataFrame, DataFrame]:
    """Trades that a loader run after every landing would store, and the persisted
    trades by file that they are taken from, which the caller releases.
    ``stored(trades)`` gives what the table with the mark keeps of some trades.

    Only files dated after the starting mark can load, so only those are read.
    Which of them load depends on the days of their trades, so each file is
    rolled up once, for this decision and for the tables.  The last file to land
    decides about no other."""
    catalog = landing.file_catalog(listing).filter(F.col("file_day") > start_mark)
    paths = _paths(listing, landing_dir, landing.new_files(catalog, start_mark).select("file_name"))
    raw = scan_raw_trades(spark, paths)
    by_file = stored(file_trades(raw, by_file=True)).persist(StorageLevel.MEMORY_AND_DISK)
    deciding = [row["file_name"] for row in landing.deciding_files(catalog).collect()]
    last_days = last_trade_days(by_file.filter(F.col("source_file").isin(deciding)))
    loaded = landing.replay_landings(catalog, last_days, start_mark).filter("loaded").collect()
    files_of_day = Counter(row["file_day"] for row in loaded)
    alone = [row["file_name"] for row in loaded if files_of_day[row["file_day"]] == 1]
    together = [row["file_name"] for row in loaded if files_of_day[row["file_day"]] > 1]
    trades = by_file.filter(F.col("source_file").isin(alone)).drop("source_file")
    if together:  # Mean prices of several files don't add up: their rows are rolled up as one.
        trades = trades.unionByName(stored(file_trades(raw.filter(F.col("source_file").isin(together)))))
    return trades, by_file


def ingest_incremental(spark: SparkSession, landing_dir: str, watchlist: DataFrame,
                       store: TradeStore, listing: DataFrame | None = None) -> DataFrame:
    """Loads the daily files past the high-water mark into trades and both
    ledgers, as if a run had followed every landing in landing order.

    The mark is read from the stored trades; a file dated on or before the
    mark at the time it landed is skipped for good.  Returns the rolled-up
    trades written by this run."""
    listing = list_files(spark, landing_dir) if listing is None else listing
    trades, by_file = _replayed_trades(spark, landing_dir, listing, mark_value(spark, store.trades))
    for side in ("buyer", "seller"):
        write_by_day(ledger_rows(trades, watchlist, side), store.ledger(side))
    write_by_day(trades, store.trades)
    by_file.unpersist()
    return trades.select(*TRADE_COLUMNS)


def reload_days(spark: SparkSession, landing_dir: str, watchlist: DataFrame,
                store: TradeStore, days: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """Rebuilds the given trading days (column ``day``, ``yyyyMMdd``) in the
    trades table and both ledgers from every dated file of those days.

    Only the files of those days are read, all of a day's files are rolled
    up together, and each table is written with dynamic partition overwrite:
    other days are untouched and a rerun rewrites the same partitions.  A
    reloaded day's trade keys include those loaded before, so its ledger
    partitions are replaced too.  The trades table is written last, as in
    the incremental load.  Returns the trades written."""
    listing = list_files(spark, landing_dir) if listing is None else listing
    wanted = days.select(F.col("day").cast("int").alias("file_day")).distinct()
    names = landing.file_catalog(listing).join(wanted, "file_day", "left_semi").select("file_name")
    trades = file_trades(scan_raw_trades(spark, _paths(listing, landing_dir, names)))
    trades = trades.persist(StorageLevel.MEMORY_AND_DISK)
    for side in ("buyer", "seller"):
        write_by_day(ledger_rows(trades, watchlist, side), store.ledger(side))
    write_by_day(trades, store.trades)
    trades.unpersist()
    return trades.select(*TRADE_COLUMNS)


def skipped_days(spark: SparkSession, landing_dir: str, listing: DataFrame) -> DataFrame:
    """Days (column ``day``) with a dated file that a loader run after every
    landing skipped: a late file or a resend."""
    catalog = landing.file_catalog(listing)
    raw = scan_raw_trades(spark, _paths(listing, landing_dir, landing.deciding_files(catalog)))
    replay = landing.replay_landings(catalog, last_trade_days(raw))
    return replay.filter(~F.col("loaded")).select(F.col("file_day").alias("day")).distinct()


def reload_skipped_days(spark: SparkSession, landing_dir: str, watchlist: DataFrame,
                        store: TradeStore, listing: DataFrame | None = None) -> DataFrame:
    """Repairs what the incremental load skips for good: every day that has
    a skipped late or resent file is rebuilt from all of its files.  The
    mark does not move, since each such day is on or before it."""
    listing = list_files(spark, landing_dir) if listing is None else listing
    return reload_days(spark, landing_dir, watchlist, store,
                       skipped_days(spark, landing_dir, listing), listing)


def catch_up_ledger(spark: SparkSession, landing_dir: str, watchlist: DataFrame,
                    store: TradeStore, side: str, listing: DataFrame | None = None) -> DataFrame:
    """Brings one ledger up to date from the landing directory using the
    ledger's **own** mark: a file counts only when it adds rows to this
    ledger.  Only the chosen ledger is written."""
    listing = list_files(spark, landing_dir) if listing is None else listing
    ledger, by_file = _replayed_trades(spark, landing_dir, listing, mark_value(spark, store.ledger(side)),
                                       lambda trades: ledger_rows(trades, watchlist, side))
    write_by_day(ledger, store.ledger(side))
    by_file.unpersist()
    return ledger.select(*SIDES[side])


def backfill_ledger(spark: SparkSession, landing_dir: str, watchlist: DataFrame,
                    store: TradeStore, side: str) -> DataFrame:
    """Loads every daily file into one ledger with no mark: all rows rolled
    up across files, then the watched side's trades appended."""
    listing = list_files(spark, landing_dir)
    names = landing.file_catalog(listing).select("file_name")
    raw = scan_raw_trades(spark, _paths(listing, landing_dir, names))
    ledger = ledger_rows(ops.minute_trades(raw), watchlist, side)
    (_with_days(ledger).repartitionByRange("time").write.mode("append")
     .partitionBy("day", "file_day").parquet(store.ledger(side)))
    return ledger


def archive_files(spark: SparkSession, landing_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Converts all daily files of a landing folder into one typed archive.

    Returns the archive, a row per execution with its ``source_file``, and the
    quarantine: rows whose values don't fit their columns, as the text ``row`` with
    ``source_file``.  Values may hold delimiters, quotes and line feeds, and empty
    text differs from NULL.  All files are read once, and both tables are written
    by that run under the new ``folder``."""
    paths = [row["path"] for row in list_files(spark, landing_dir).filter(F.col("file_name").endswith(".csv")).collect()]
    rows = scan_raw_trades(spark, paths, "row", **QUOTED_TEXT, **EMPTY_APART)
    rows.withColumn("readable", F.col("row").isNull()).write.partitionBy("readable").parquet(folder)
    stored = spark.read.schema(rows.schema.add("readable", "boolean")).parquet(folder)
    return stored.filter("readable").drop("row", "readable"), stored.filter("NOT readable").select("source_file", "row")


def read_ledger(spark: SparkSession, store: TradeStore, side: str) -> DataFrame:
    return spark.read.schema(ledger_schema(side)).parquet(store.ledger(side)).select(*SIDES[side])


def read_trades(spark: SparkSession, store: TradeStore) -> DataFrame:
    return spark.read.schema(TRADE_SCHEMA).parquet(store.trades).select(*TRADE_COLUMNS)
