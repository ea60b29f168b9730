"""Exact ranks of a distributed table by sorting with regular samples.

Rows are dealt into runs, and each run is sorted on its own. A sample taken at
even steps through the sorted runs gives splitters, which cut every run into
segments. All pieces of a segment go to one task and are merged there, and the
number of rows in the segments before it turns places within a segment into
ranks. The row's own number is the last sort key, so equal rows are split as
evenly as all others, and no segment holds more than about twice its share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sahmflow.llm.components import checkpointed

#: Runs and segments at most. The driver gathers about this number squared of sampled keys.
MOST_RUNS = 512


def _packed(batch: pa.RecordBatch, keys: list[str]) -> np.ndarray:
    """The keys of each row as bytes that sort like the row's longs."""
    columns = [batch.column(batch.schema.get_field_index(key)).to_numpy(zero_copy_only=False) for key in keys]
    unsigned = np.stack([column.astype(np.int64) for column in columns], axis=1).view(np.uint64) ^ np.uint64(1 << 63)
    return np.ascontiguousarray(unsigned.astype(">u8")).view(f"S{8 * len(keys)}").ravel()


def _sample(batches: Iterator[pa.RecordBatch], keys: list[str], step: int) -> Iterator[pa.RecordBatch]:
    """Every ``step``-th row of a sorted run."""
    passed = 0
    for batch in batches:
        chosen = np.arange(-passed % step, batch.num_rows, step)
        passed += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(_packed(batch, keys)[chosen].tolist(), pa.binary())], names=["key"])


def _cut(batches: Iterator[pa.RecordBatch], keys: list[str], splitters: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add the segment of every row; a sorted run needs one search for each splitter."""
    for batch in batches:
        ends = np.searchsorted(_packed(batch, keys), splitters)
        lengths = np.diff(np.concatenate([[0], ends, [batch.num_rows]]))
        segments = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segments)], names=[*batch.schema.names, "_segment"])


def with_rank(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add long ``rank``, which numbers all rows from 1 in the order of ``keys``.

    ``keys`` name long columns without nulls, all in ascending order. Rows equal in all
    of them are ranked in the order of their numbers. The table is read once.
    """
    spark = rows.sparkSession
    count = min(MOST_RUNS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [*keys, "_row"]
    numbered = rows.withColumn("_row", F.monotonically_increasing_id())
    runs = checkpointed(numbered.repartition(count, "_row").sortWithinPartitions(*order))
    step = max(1, -(-runs.count() // count**2))
    sample = runs.select(*order).mapInArrow(partial(_sample, keys=order, step=step), "key binary").toArrow()
    sampled = np.sort(np.array(sample.column("key").to_pylist(), f"S{8 * len(order)}"))
    splitters = sampled[np.arange(1, count) * len(sampled) // count] if len(sampled) else sampled
    schema = T.StructType([*runs.schema.fields, T.StructField("_segment", T.IntegerType())])
    cut = runs.mapInArrow(partial(_cut, keys=order, splitters=splitters), schema)
    held = np.zeros(count + 1, np.int64)
    for segment, size in cut.groupBy("_segment").count().collect():
        held[segment + 1] = size
    before = F.element_at(F.lit(np.cumsum(held).tolist()), F.col("_segment") + 1)
    place = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    return cut.repartitionById(count, "_segment").withColumn("rank", before + place).drop("_row", "_segment")
