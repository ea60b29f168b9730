"""Streaming jobs: the score stream's helpers, and the ingest, score and
snapshot streams over files written here, across restarts."""

from __future__ import annotations

import pytest

from sahmflow.schemas import RAW_EXECUTION_SCHEMA
from sahmflow.streaming.score_stream import party_legs, partials_by_party


def _execution(minute: int, buyer: str, seller: str, shares: int, price: float | None) -> dict:
    return {"TECENT": 13, "TEYY": 99, "TEMM": 7, "TEDD": 1, "TEHH": 9, "TEMN": minute, "TESYMB": "S",
            "TEBAC": buyer, "TESAC": seller, "TESHRS": shares, "TEPRCE": price, "TECNCL": None}


def test_stored_partials_give_each_party_its_lots(spark):
    # Made-up executions of two files; the first key occurs in both.
    files = [[_execution(0, "B", "A", 10, 100.0), _execution(1, "B", "B", 2, None)],
             [_execution(0, "B", "A", 5, 110.0)]]
    stored = [partials_by_party(spark.createDataFrame(rows, RAW_EXECUTION_SCHEMA), 8) for rows in files]
    legs = party_legs(stored[0].unionByName(stored[1])).drop("symbol").collect()
    first, second = 139907010900, 139907010901
    assert {tuple(leg) for leg in legs} == {
        ("A", "S", first, "B", 15, 105.0), ("B", "B", first, "A", 15, 105.0),
        ("B", "B", second, "B", 2, None), ("B", "S", second, "B", 2, None)}
    assert len(legs) == 4


def test_stored_lots_are_matched_where_they_lie(spark, scratch_dir):
    from pyspark.sql import functions as F

    from sahmflow.operators.matching import holder_symbol_returns
    from sahmflow.streaming.score_stream import bucketed_table

    # Made-up executions: B buys 10 at 100 and sells 4 of them at 130, in two batches.
    table = bucketed_table(spark, scratch_dir, "partials", 4)
    for batch, row in enumerate([_execution(0, "B", "A", 10, 100.0), _execution(1, "C", "B", 4, 130.0)]):
        partials = partials_by_party(spark.createDataFrame([row], RAW_EXECUTION_SCHEMA), 4)
        partials.withColumn("batch", F.lit(batch).cast("long")).write.insertInto(table, overwrite=True)
    returns = holder_symbol_returns(party_legs(spark.table(table)), gathered=True)
    assert "Exchange" not in returns._jdf.queryExecution().executedPlan().toString()
    assert {tuple(row) for row in returns.collect()} == {("A", "S", 0.0, 0.0), ("B", "S", 120.0, 400.0), ("C", "S", 0.0, 0.0)}


def test_streams_read_a_file_of_parts_as_a_whole(spark, scratch_dir):
    import os

    from sahmflow.plans import ingest
    from sahmflow.streaming import ingest_stream

    # Made-up executions of one minute, in one daily file of three parts.
    rows = [_execution(0, "B", "A", shares, 100.0) for shares in (1, 2, 4)]
    landing = os.path.join(scratch_dir, "landing")
    (spark.createDataFrame(rows, RAW_EXECUTION_SCHEMA).repartition(3)
     .write.options(header="true", sep="|").csv(f"{landing}/13990701.csv"))
    store = ingest.TradeStore.under(os.path.join(scratch_dir, "store"))
    watch = spark.createDataFrame([("B",)], "shcode string")
    ingest_stream.start_ingest_stream(spark, landing, watch, store, os.path.join(scratch_dir, "checkpoint"),
                                      max_files_per_trigger=1).awaitTermination()
    assert [trade.freq for trade in ingest_stream.read_stream_trades(spark, store).collect()] == [7]


def test_ingest_stream_stores_few_files_for_a_daily_file(spark, scratch_dir):
    import os

    from sahmflow.plans import ingest
    from sahmflow.streaming import ingest_stream

    # Made-up executions of 60 minutes a day, whose trades are rolled up by many tasks.
    landing = os.path.join(scratch_dir, "landing")
    rows = spark.createDataFrame([_execution(minute, "B", "A", 1, 100.0) for minute in range(60)], RAW_EXECUTION_SCHEMA)
    for name in ("13990701.csv", "13990702.csv"):
        rows.coalesce(1).write.options(header="true", sep="|").csv(f"{landing}/{name}")
    store = ingest.TradeStore.under(os.path.join(scratch_dir, "store"))
    watch = spark.createDataFrame([("B",)], "shcode string")
    ingest_stream.start_ingest_stream(spark, landing, watch, store, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    for table in (store.trades, store.buyer):
        stored = spark.read.parquet(table)
        assert stored.count() == 120 and len(stored.inputFiles()) == 2
