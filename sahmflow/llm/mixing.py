"""Mix sources to target weights by Pareto order sampling.

A source whose target is ``r`` times its size gets ``floor(r)`` whole copies of
every document. For the rest ``f`` of ``r``, each document draws a uniform
number ``u``, and documents are taken in ascending order of the odds of ``u``
divided by the odds of ``f``. This gives a sample of fixed size, measured in
words: documents are taken while their sum stays within what the source still
needs, then the one further document that brings the sum closest to it.

The order is never materialised as a whole. Documents are summed in narrow
slices of the ranking, so only the slice where a source's sample ends is
sorted, and a source may hold most of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sahmflow.llm.components import checkpointed

#: Slices of the ranking for each source; one holds about 1/4096 of its documents.
SLICES = 4096


def word_count(text: Column) -> Column:
    """Words, that is, runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of (source, source_size), one row per source.

    Sources in code-point order, null last, weigh ``weights``, repeating. They
    divide ``share`` times all words by weight. No target exceeds ``most``
    times its source's size; what is over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), place + 1))
    weighed = weighed.withColumn("cap", most * F.col("source_size"))
    # Sources fill up in the order of cap over weight. The first that stays below its cap sets the common level, and levels only fall after it.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (
        share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    ) / F.sum("weight").over(after)
    levels = weighed.withColumn("level", level)
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(whole)
    target = F.least(F.col("cap"), F.coalesce(reached * F.col("weight"), F.col("cap")))
    return levels.select("source", "source_size", target.alias("target"))


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, source, size, source_size, target, taken and copies.

    ``size`` counts words, ``taken`` is ``copies`` times it. See
    ``source_targets`` for the targets. The draw depends on the id and
    ``seed`` only, so reruns agree.

    Documents without words take no part and are taken 0 times. A null source
    is a source of its own. Repeated rows and rows without an id come back as
    often as they occur; rows of one id are drawn alike. An empty table gives
    no rows.
    """
    draw = (F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    # Every step below needs the sizes, so the texts are read once for all of them.
    sized = checkpointed(
        documents.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            draw.alias("draw"),
        )
    )
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    ratio = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    whole = F.floor(ratio + 1e-12)
    targets = targets.withColumns({"whole": whole, "part": F.greatest(ratio - whole, F.lit(0.0))}).withColumn(
        "needed", F.col("part") * F.col("source_size")
    )
    odds = (F.col("draw") / (1 - F.col("draw"))) / (F.col("part") / (1 - F.col("part")))
    ranked = (
        sized.join(targets.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
        .drop("its_source")
        .withColumn("rank", F.when((F.col("part") > 0) & (F.col("size") > 0), odds))
        # draw is the rank's distribution function, so slices of it hold equal numbers of documents.
        .withColumn("slice", F.floor(F.col("draw") * SLICES))
    )

    slices = ranked.where("rank IS NOT NULL").groupBy("source", "slice", "needed").agg(F.sum("size").alias("words"))
    running = Window.partitionBy("source").orderBy("slice")
    ends = (
        slices.withColumn("reached", F.sum("words").over(running))
        .where("reached > needed")
        .groupBy("source", "needed")
        .agg(F.min("slice").alias("last_slice"), F.min(F.struct("slice", F.col("reached") - F.col("words"))).alias("at"))
        .select(F.col("source").alias("end_source"), "last_slice", F.col("at.col2").alias("before"))
    )
    placed = ranked.join(ends, F.col("source").eqNullSafe(F.col("end_source")), "left").drop("end_source")
    last = placed.where("rank IS NOT NULL AND slice = last_slice")
    order = Window.partitionBy("source").orderBy("rank", "id").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        last.withColumn("reached", F.col("before") + F.sum("size").over(order))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("reached") <= F.col("needed"), F.struct("rank", "id"))).alias("last_taken"),
            F.max(F.when(F.col("reached") <= F.col("needed"), F.col("reached"))).alias("sum_taken"),
            F.first("before").alias("sum_before"),
            F.first("needed").alias("goal"),
        )
        .select(
            F.col("source").alias("cut_source"),
            "last_taken",
            (F.col("goal") - F.coalesce("sum_taken", "sum_before")).alias("gap"),
        )
    )
    drawn = placed.join(cut, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source")
    in_last = F.coalesce(F.struct("rank", "id") <= F.col("last_taken"), F.lit(False))
    inside = F.col("rank").isNotNull() & (
        F.col("last_slice").isNull() | (F.col("slice") < F.col("last_slice")) | ((F.col("slice") == F.col("last_slice")) & in_last)
    )
    drawn = drawn.withColumn("inside", inside)
    misses = F.abs(F.col("gap") - F.col("size"))
    closing = (
        drawn.where(~F.col("inside") & F.col("rank").isNotNull() & (misses < F.col("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(misses.alias("miss"), F.col("rank"), F.col("id"))).alias("closing"))
        .select(F.col("source").alias("closing_source"), "closing")
    )
    drawn = drawn.join(closing, F.col("source").eqNullSafe(F.col("closing_source")), "left")
    extra = F.coalesce((F.col("id") == F.col("closing.id")) & ~F.col("inside"), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + (F.col("inside") | extra).cast("long")).otherwise(0).cast("long")
    return drawn.select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
    )
