"""Pack documents into fixed-length training sequences by best fit.

A document goes into the fullest sequence that still has room for it and holds
neither another copy of it nor too many documents of its source. Open sequences
are kept in the order of their free room and carry one bitmap of sources and
one of duplicate clusters. The search starts at the tightest sequence that is
long enough and steps to the next roomier one until both bitmaps allow it.

Documents are dealt by hash into independent groups of about ``GROUP_ROWS``,
so hot sources and large clusters spread evenly. Only ids, sizes and keys
travel, never texts.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_ROWS = 8192


def best_fit(pieces: list[tuple[int, object, object]], capacity: int, per_source: int) -> list[tuple[int, int]]:
    """(sequence, offset) for each (size, source, cluster), placed largest first.

    Sizes are between 1 and ``capacity``. A source has ``per_source`` bits in
    the source bitmap and takes the lowest that is free. A null cluster
    conflicts with nothing.
    """
    source_bits: dict[object, int] = defaultdict(lambda: len(source_bits) * per_source)
    cluster_bits: dict[object, int] = defaultdict(lambda: len(cluster_bits))
    open_bins: list[tuple[int, int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    placed = [(0, 0)] * len(pieces)
    for row in sorted(range(len(pieces)), key=lambda row: (-pieces[row][0], row)):
        size, source, cluster = pieces[row]
        first = source_bits[source]
        full = (1 << per_source) - 1
        own = 0 if cluster is None else 1 << cluster_bits[cluster]
        at = bisect_left(open_bins, (size, -1))
        while at < len(open_bins):
            number = open_bins[at][1]
            if not clusters[number] & own and (sources[number] >> first) & full != full:
                break
            at += 1
        if at < len(open_bins):
            room, number = open_bins.pop(at)
        else:
            room, number = capacity, len(sources)
            sources.append(0)
            clusters.append(0)
        used = (sources[number] >> first) & full
        sources[number] |= (~used & (used + 1)) << first
        clusters[number] |= own
        placed[row] = (number, capacity - room)
        if room > size:
            insort(open_bins, (room - size, number))
    return placed


def pack_documents(
    documents: DataFrame,
    capacity: int = 4096,
    per_source: int = 4,
    id_col: str = "doc_id",
    size_col: str = "size",
    source_col: str = "source",
    cluster_col: str = "cluster",
) -> DataFrame:
    """One row per piece: ``id_col``, piece, start, size, sequence_id and offset.

    ``size_col`` counts the tokens or words of a document. One longer than
    ``capacity`` is cut into full pieces and a rest, each ``start`` tokens into
    the document. ``sequence_id`` is the piece's sequence and ``offset`` its
    place there. Nothing is dropped or shortened.

    A document of null or zero size gets one row with null sequence_id and
    offset. A null source counts as a source. A null cluster is a cluster of
    its own. Repeated rows are packed as often as they occur. An empty table
    gives no rows.
    """
    groups = max(1, -(-documents.count() // GROUP_ROWS))
    sized = documents.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(size_col), F.lit(0)).cast("long").alias("all"),
        F.col(source_col).cast("string").alias("source"),
        F.col(cluster_col).cast("string").alias("cluster"),
    )
    last_piece = F.greatest(F.ceil(F.col("all") / capacity) - 1, F.lit(0).cast("long"))
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last_piece))).select(
        "id",
        "piece",
        (F.col("piece") * capacity).alias("start"),
        F.least(F.lit(capacity).cast("long"), F.col("all") - F.col("piece") * capacity).alias("size"),
        "source",
        "cluster",
        F.pmod(F.xxhash64("id", "piece"), F.lit(groups)).alias("part"),
    )
    schema = "id long, piece long, start long, size long, sequence_id string, offset long"

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("piece", "ascending"), ("source", "ascending"), ("cluster", "ascending")])
        part = table.column("part")[0].as_py()
        rows = list(zip(*(table.column(name).to_pylist() for name in ("size", "source", "cluster")), strict=True))
        filled = [row for row, (size, _, _) in enumerate(rows) if size]
        places: list[tuple] = [(None, None)] * len(rows)
        for row, (number, offset) in zip(filled, best_fit([rows[row] for row in filled], capacity, per_source), strict=True):
            places[row] = (f"{part}-{number}", offset)
        return table.select(["id", "piece", "start", "size"]).append_column(
            "sequence_id", pa.array([sequence for sequence, _ in places], pa.string())
        ).append_column("offset", pa.array([offset for _, offset in places], pa.int64()))

    return pieces.groupBy("part").applyInArrow(pack, schema).withColumnRenamed("id", id_col)
