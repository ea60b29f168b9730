"""Holder scores kept current while execution files stream in.

A later file can change earlier matches (the latest sell chooses first), so
scores cannot be folded batch by batch.  But a trade only changes the matches
of its buyer and its seller in its own symbol.  Each micro-batch therefore:

1. stores its valid executions under ``partials/batch=<id>`` as partial sums
   (shares, price sum, price count) per lot, one lot for each side of a trade;
2. matches again only the (holder, symbol) groups it touches, from the stored
   partials of these groups;
3. writes the returns of these groups under ``returns/batch=<id>``;
4. writes the scores of the holders it touches under ``scores/batch=<id>``: over
   a holder's symbols, the sum of the returns that the latest batch stored.

Partials and returns are tables bucketed by holder and symbol.  A batch shuffles
its own executions once; stored lots are matched where they lie.

Every write replaces the batch's own partition, so a replayed batch is
harmless.  A holder's current score is the one of the latest batch that has it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sahmflow.operators import matching, scoring
from sahmflow.operators import trades as ops
from sahmflow.sources.files import file_stream, scan_raw_trades
from sahmflow.sources.tables import read_if_stored

GROUP = ["shcode", "symbol"]
LOT = [*GROUP, "side", "time", "counterparty"]
COLUMNS = {
    "partials": "shcode string, symbol string, side string, time long, counterparty string, "
                "freq_sum long, price_sum double, price_n long, bucket int",
    "returns": "shcode string, symbol string, t double, nplus double",
}


def partials_by_party(rows: DataFrame, n_buckets: int) -> DataFrame:
    """Valid executions summed per lot of their buyer and of their seller, with the
    bucket of that holder and symbol.  Each bucket is one partition.

    Executions without a holder, symbol or minute never match and are left out."""
    executions = ops.with_time_key(ops.valid_executions(rows)).select(
        "time", F.col("TESYMB").alias("symbol"), F.col("TEBAC").alias("buyer"), F.col("TESAC").alias("seller"),
        F.col("TESHRS").alias("freq"), F.col("TEPRCE").alias("price"))
    lots = ops.trade_legs(executions).dropna(subset=[*GROUP, "time"]).repartition(n_buckets, *GROUP)
    sums = lots.groupBy(*LOT).agg(
        F.sum("freq").alias("freq_sum"), F.sum("price").alias("price_sum"), F.count("price").alias("price_n"))
    # The number that Spark gives the bucket, so a filter on it skips whole files.
    return sums.withColumn("bucket", F.pmod(F.hash(*GROUP), F.lit(n_buckets)).cast("int"))


def party_legs(stored: DataFrame) -> DataFrame:
    """Lots from partials of any number of files.

    A minute trade split over files is merged, so it has one mean price. A
    self-trade gives its holder both lots."""
    return stored.groupBy(*LOT).agg(
        F.sum("freq_sum").cast("long").alias("freq"),
        F.try_divide(F.sum("price_sum"), F.sum("price_n")).cast("double").alias("price"))


def current_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each holder's score as the latest batch with one of its trades left it."""
    score = F.struct("t", "nplus", "ratio")
    latest = spark.read.parquet(f"{root.rstrip('/')}/scores").groupBy("shcode").agg(F.max_by(score, "batch").alias("s"))
    return latest.select("shcode", "s.*")


def stored_buckets(spark: SparkSession, root: str, wanted: int) -> int:
    """The bucket count that ``root`` was started with; ``wanted`` is stored for a new one."""
    settings = read_if_stored(spark, f"{root}/settings")
    if settings is None:
        spark.range(1).select(F.lit(wanted).alias("n_buckets")).write.parquet(f"{root}/settings")
        return wanted
    return settings.first()["n_buckets"]


def bucketed_table(spark: SparkSession, root: str, kind: str, n_buckets: int) -> str:
    """Name of the table over ``<root>/<kind>``, which a new session's catalog may not have yet."""
    name = f"score_stream_{kind}_{hashlib.sha256(root.encode()).hexdigest()[:16]}"
    place = f"{root}/{kind}".replace("'", "\\'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {name} ({COLUMNS[kind]}, batch long)
        USING parquet OPTIONS (partitionOverwriteMode 'dynamic', compression 'zstd') PARTITIONED BY (batch)
        CLUSTERED BY ({", ".join(GROUP)}) SORTED BY ({", ".join(GROUP)}) INTO {n_buckets} BUCKETS LOCATION '{place}'""")
    return name


def _batch_scorer(spark: SparkSession, root: str, n_buckets: int):
    partials, returns = (bucketed_table(spark, root, kind, n_buckets) for kind in COLUMNS)

    def store(rows: DataFrame, table: str, batch_id: int) -> None:
        rows.withColumn("batch", F.lit(batch_id).cast("long")).write.insertInto(table, overwrite=True)

    def score(batch: DataFrame, batch_id: int) -> None:
        # Partials add up, so the parts of a file may come in different batches.
        rows = scan_raw_trades(spark, sorted(row["path"] for row in batch.collect()))
        store(partials_by_party(rows, n_buckets), partials, batch_id)
        # The touched groups are read back from the batch's own partition
        # rather than by rolling up its files again.
        mine = spark.table(partials).where(F.col("batch") == batch_id)
        buckets = [row["bucket"] for row in mine.select("bucket").distinct().collect()]
        history = (spark.table(partials).where(F.col("bucket").isin(buckets))
                   .join(mine.select(*GROUP).distinct(), GROUP, "left_semi"))
        store(matching.holder_symbol_returns(party_legs(history), gathered=True), returns, batch_id)
        latest = spark.table(returns).groupBy(*GROUP).agg(
            F.max_by(F.struct("t", "nplus"), "batch").alias("s"), F.max("batch").alias("batch"))
        touched = latest.groupBy("shcode").agg(
            F.sum("s.t").alias("t"), F.sum("s.nplus").alias("nplus"), F.max("batch").alias("batch"))
        scores = touched.where(F.col("batch") == batch_id).select(
            "shcode", "t", "nplus", scoring.ratio("t", "nplus").cast("double").alias("ratio"), "batch")
        (scores.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{root}/scores"))
    return score


def start_score_stream(spark: SparkSession, landing_dir: str, root: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       available_now: bool = True, n_buckets: int = 64) -> StreamingQuery:
    """Starts the scoring stream over a folder of daily execution files.

    ``n_buckets`` is how finely the stored trades are split by holder and
    symbol. It is fixed when ``root`` is first used; choose more for more data."""
    root = root.rstrip("/")
    writer = (file_stream(spark, landing_dir, max_files_per_trigger).writeStream
              .foreachBatch(_batch_scorer(spark, root, stored_buckets(spark, root, n_buckets)))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
