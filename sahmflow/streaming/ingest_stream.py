"""Streaming ingest: daily execution files processed once each as they land.

A stream of file paths feeds ``foreachBatch``.  Each
micro-batch rolls up its rows per file and writes the trades table and both
ledgers partitioned by source file with dynamic partition overwrite, so a
batch replayed after a failure rewrites exactly the partitions it wrote
before: the sink is idempotent and the checkpoint gives exactly-once
results.  No aggregation state is kept between batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sahmflow.operators import landing
from sahmflow.operators import trades as ops
from sahmflow.plans.ingest import SIDES, TradeStore
from sahmflow.schemas import TRADE_COLUMNS, TRADE_SCHEMA
from sahmflow.sources.files import file_stream, scan_raw_trades, whole_files


def _write_by_file(df: DataFrame, path: str) -> None:
    """Replaces the partitions of the files in ``df``. Rows are gathered by file
    first, large files split and small tasks merged, so the number of stored files
    follows that of daily files and their size, not the number of tasks."""
    (df.hint("rebalance", F.col("source_file")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("source_file").parquet(path))


def _batch_writer(watchlist: DataFrame, store: TradeStore):
    # A stream's own session plans without adaptive execution, which sizes the tasks.
    spark = watchlist.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        dated = scan_raw_trades(spark, whole_files(batch)).withColumnRenamed("source_file", "file_name").withColumn(
            "_day", landing.file_day()).withColumnRenamed("file_name", "source_file")
        rows = dated.filter(F.col("_day").isNotNull()).drop("_day")
        trades = ops.minute_rollup(ops.valid_executions(rows), per=["source_file"])
        # Three writes read the batch's trades: roll the files up once.
        trades = trades.persist(StorageLevel.MEMORY_AND_DISK)
        for side in ("buyer", "seller"):
            codes = watchlist.select(F.col("shcode").alias(side)).distinct()
            _write_by_file(trades.join(codes, side, "left_semi").select("source_file", *SIDES[side]),
                           store.ledger(side))
        _write_by_file(trades, store.trades)
        trades.unpersist()
    return write


def start_ingest_stream(spark: SparkSession, landing_dir: str, watchlist: DataFrame,
                        store: TradeStore, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Starts the stream.  With ``available_now`` it processes every file
    present and stops; otherwise it keeps watching the folder every minute."""
    writer = (file_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(_batch_writer(watchlist, store))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_trades(spark: SparkSession, store: TradeStore) -> DataFrame:
    """Trades written by the stream: one row per file and trade key."""
    return spark.read.schema(TRADE_SCHEMA).parquet(store.trades).select(*TRADE_COLUMNS)
