"""Search a table of vectors in blocks that are each small enough for one task.

Vectors and queries are dealt by hash. Every block of vectors meets every block
of queries once, and each query's best results of all blocks are merged. A task
holds at most about ``BLOCK_ROWS`` vectors and ``QUERY_ROWS`` queries.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 2048

#: (vector ids, vectors, query ids, queries) to (query id, vector id, score) arrays.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) in double precision, without null, empty or non-finite vectors, one row per id."""
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).dropDuplicates(["id"])


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table.column("id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids)
    return ids[order], values.reshape(len(ids), -1)[order]


def best_in_blocks(vectors: DataFrame, queries: DataFrame, search: Search, k: int, score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest scores, ties to the smaller id.

    Both tables have columns id and vector. Vectors of different length never meet.
    """
    blocks = max(1, -(-vectors.count() // BLOCK_ROWS))
    parts = max(1, -(-queries.count() // QUERY_ROWS))

    def numbers(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    size = F.size("vector").alias("dimensions")
    held = vectors.select("id", "vector", size, own(blocks).alias("block"), numbers(parts).alias("part"))
    asked = queries.select("id", "vector", size, numbers(blocks).alias("block"), own(parts).alias("part"))

    def search_block(left: pa.Table, right: pa.Table) -> pa.Table:
        if left.num_rows and right.num_rows:
            found = search(*_matrix(left), *_matrix(right))
        else:
            found = ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64())
        return pa.table([pa.array(x, kind) for x, kind in zip(found, kinds, strict=True)], names=["query_id", "vec_id", "score"])

    key = ["dimensions", "block", "part"]
    found = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(
        search_block, f"query_id long, vec_id long, score {score_type}"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def first_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
