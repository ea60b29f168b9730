"""Stored lots and scores of the watched holders, kept in step with the watchlist.

Both ledgers are one table of lots with a ``side``. It is partitioned by side and
a hash of the holder, so a change of the watchlist rewrites only the parts of the
holders it adds or drops. Inside a part, lots are bucketed by holder, symbol and
minute, as the matching needs them: scoring again shuffles minute totals but no
lots, and a hot holder is spread over all buckets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sahmflow.functions.ids import bucket_of
from sahmflow.operators import scoring
from sahmflow.operators.matching import holder_symbol_returns
from sahmflow.sources import documents
from sahmflow.sources.tables import new_work_folder, read_if_stored

LOT_COLUMNS = ["timeuuid", "time", "symbol", "shcode", "freq", "price", "side", "part"]
BUCKETED_BY = ["shcode", "symbol", "time"]


@dataclass(frozen=True)
class WatchedStore:
    """The lots table's name in the session's catalog, and the folder that holds its
    files and the scores. Scores have one row for each holder on the stored list.

    ``n_parts`` and ``n_buckets`` are fixed when the store is first used. There are
    up to ``2 * n_parts * n_buckets`` files, so choose them by the size of the lots."""
    table: str
    root: str
    n_parts: int = 8
    n_buckets: int = 8

    @property
    def scores(self) -> str:
        return f"{self.root.rstrip('/')}/scores"


def _create_table(spark: SparkSession, store: WatchedStore) -> None:
    place = f"{store.root.rstrip('/')}/lots".replace("'", "\\'")
    spark.sql(f"""CREATE TABLE IF NOT EXISTS {store.table}
        (timeuuid string, time long, symbol string, shcode string, freq long, price double, side string, part int)
        USING parquet OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (side, part)
        CLUSTERED BY ({", ".join(BUCKETED_BY)}) INTO {store.n_buckets} BUCKETS LOCATION '{place}'""")


def stored_lots(spark: SparkSession, store: WatchedStore) -> DataFrame:
    """All lots of the listed holders; a trade with oneself gives one on each side."""
    return spark.table(store.table).filter(F.col("shcode").isNotNull())


def stored_scores(spark: SparkSession, store: WatchedStore) -> DataFrame:
    """One score for each holder on the stored list, as the last complete update left it."""
    scores = documents.read_if_stored(spark, "parquet", store.scores)
    return spark.createDataFrame([], "shcode string, t double, nplus double, ratio double") if scores is None else scores


def score_lots(lots: DataFrame) -> DataFrame:
    """Scores of the holders of stored lots, without a shuffle of the lots."""
    legs = lots.select("shcode", "symbol", "side", "time", F.lit(None).cast("string").alias("counterparty"), "freq", "price")
    return scoring.holder_totals(holder_symbol_returns(legs, placed=True))


def _log(spark: SparkSession, store: WatchedStore, parts: list[int], done: bool) -> None:
    """Notes that parts are about to be written again, or that they are complete."""
    steps = read_if_stored(spark, f"{store.root.rstrip('/')}/steps")
    step = 1 + (steps.agg(F.max("step")).first()[0] if steps else 0)
    rows = spark.createDataFrame([(step, part, done) for part in parts], "step int, part int, done boolean")
    rows.coalesce(1).write.mode("append").parquet(f"{store.root.rstrip('/')}/steps")


def _unfinished(spark: SparkSession, store: WatchedStore) -> set[int]:
    """Parts that a run which died may have left with other lots than those listed."""
    steps = read_if_stored(spark, f"{store.root.rstrip('/')}/steps")
    if steps is None:
        return set()
    last = steps.groupBy("part").agg(F.max_by("done", "step").alias("done"))
    return {row["part"] for row in last.filter("NOT done").collect()}


def _lots_of(trades: DataFrame, codes: DataFrame, n_parts: int) -> DataFrame:
    parties = F.array(*[F.struct(F.col(party).alias("shcode"), F.lit(side).alias("side"))
                        for party, side in (("buyer", "B"), ("seller", "S"))])
    lots = trades.select("timeuuid", "time", "symbol", "freq", "price", F.inline(parties))
    return lots.join(codes, "shcode", "left_semi").withColumn("part", bucket_of("shcode", n_parts)).select(*LOT_COLUMNS)


def update_watchlist(trades: DataFrame, watchlist: DataFrame, store: WatchedStore) -> DataFrame:
    """Makes the store hold the lots and scores of exactly the holders on ``watchlist``.

    Returns ``shcode`` and ``change`` for every code on the old or new list: added,
    removed or kept. Codes compare exactly; repeated and NULL codes count for nothing.

    Parts with an added or dropped holder are written again from ``trades``, in
    which a trade always has the same id; other parts are not touched. Only added
    holders are scored. The scores, which are also the stored list, are written
    after the lots, and parts are noted before they change: whatever list the next
    run gets, it writes those of a run that died again."""
    spark = trades.sparkSession
    _create_table(spark, store)
    documents.finish_saving(spark, "parquet", store.scores)
    old = stored_scores(spark, store)
    codes = watchlist.select("shcode").filter("shcode IS NOT NULL").distinct()
    sides = codes.withColumn("new", F.lit(True)).join(
        old.select("shcode").distinct().withColumn("old", F.lit(True)), "shcode", "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("kept")
    folder = new_work_folder(spark, "watchlist_changes")
    sides.select("shcode", change.alias("change"), bucket_of("shcode", store.n_parts).alias("part")).write.parquet(folder)
    changes = spark.read.parquet(folder)
    changed = {row["part"] for row in changes.filter("change != 'kept'").select("part").distinct().collect()}
    touched = sorted(changed | _unfinished(spark, store))
    if not touched:
        return changes.drop("part")
    in_touched = F.col("part").isin(touched)
    listed = changes.filter(in_touched & (F.col("change") != "removed")).select("shcode")
    _log(spark, store, touched, done=False)
    # A part is replaced only if it gets rows, so each gets one without a holder.
    marks = spark.createDataFrame([(side, part) for side in "BS" for part in touched], "side string, part int")
    lots = _lots_of(trades, listed, store.n_parts).unionByName(marks, allowMissingColumns=True)
    lots.repartition(store.n_buckets, *BUCKETED_BY).write.insertInto(store.table, overwrite=True)
    added = changes.filter("change = 'added'").select("shcode")
    fresh = score_lots(stored_lots(spark, store).filter(in_touched).join(added, "shcode", "left_semi"))
    kept = old.join(codes, "shcode", "left_semi")
    documents.save_collection(kept.unionByName(scoring.with_all_holders(fresh, added)), "parquet", store.scores)
    _log(spark, store, touched, done=True)
    return changes.drop("part")


def watchlist_report(changes: DataFrame, store: WatchedStore) -> DataFrame:
    """Each code of an update with its stored lots on both sides and its score.
    Removed codes have no lots and no score."""
    spark = changes.sparkSession
    counts = stored_lots(spark, store).groupBy("shcode").agg(
        *[F.count_if(F.col("side") == side).alias(name) for name, side in (("buy_trades", "B"), ("sell_trades", "S"))])
    none = F.lit(0).cast("long")
    return changes.join(counts, "shcode", "left").join(stored_scores(spark, store), "shcode", "left").select(
        "shcode", "change", F.coalesce("buy_trades", none).alias("buy_trades"),
        F.coalesce("sell_trades", none).alias("sell_trades"), "t", "nplus", "ratio")
