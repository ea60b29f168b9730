"""Global ranks without a single ordered partition.

``rank() OVER (ORDER BY v DESC)`` puts every row into one task.  Here the
rank of a value is ``1 + (rows with a strictly greater value)``, computed as
a distributed prefix sum:

1. rows are counted per distinct value (partial aggregate, ties collapse);
2. distinct values are cut into value ranges at approximate quantiles (a
   bounded list of cut points reaches the driver);
3. per range, the rows of all higher ranges give an offset (one row per
   range, a tiny window);
4. within a range, a running sum over its distinct values finishes the rank.

Every partition holds one value range of *distinct values*, so a value
shared by many rows costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sahmflow.sources.tables import shared_folder

RANGES = 512


def _range_index(col: str, cuts: list[float]):
    """Index of the value range: the number of cut points below the value."""
    if not cuts:
        return F.lit(0)
    arr = F.array(*[F.lit(float(c)) for c in cuts])
    return F.size(F.filter(arr, lambda c: c < F.col(col)))


def desc_rank(df: DataFrame, col: str, out: str = "rank", ranges: int = RANGES) -> DataFrame:
    """Adds ``out`` = 1 + number of rows whose ``col`` is strictly greater
    (ties share a rank).  Rows with a NULL ``col`` get a NULL rank.

    The input is read twice -- once for the cut points, once for the ranks
    -- so it is checkpointed to the shared folder first: whatever computes
    it (for holder scores, the whole lot matching) runs one time, and the
    lineage is cut there."""
    shared_folder(df.sparkSession)
    df = df.checkpoint()
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(counts.approxQuantile(col, probs, 0.0005))) if ranges > 1 else []
    counts = counts.withColumn("_r", _range_index(col, cuts))
    per_range = counts.groupBy("_r").agg(F.sum("_n").alias("_rn"))
    higher = Window.orderBy(F.col("_r").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("_r", F.coalesce(F.sum("_rn").over(higher), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_r").orderBy(F.col(col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (counts.withColumn("_above", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
              .join(offsets, "_r")
              .select(col, (F.col("_off") + F.col("_above") + 1).cast("long").alias(out)))
    return df.join(ranked, col, "left")
