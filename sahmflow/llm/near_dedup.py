"""Near-duplicate documents by MinHash.

Every document becomes the set of its distinct word shingles. Two documents
are linked when the shared part of their sets is at least ``percent`` of the
union, and linked documents form one group.

1. 128 universal hash minima of each set, cut into 32 bands of four. Two sets
   that share 75 % of their union miss each other in all bands once in
   190,000 cases.
2. Documents with equal sets are one from here on, so large groups of copies
   cost nothing more.
3. Documents that share a band form a bucket. Within buckets of up to
   ``BUCKET`` documents all pairs are compared by their minima. Larger buckets
   are dealt into blocks of that size, by another rule for each band.
4. Pairs whose minima agree often enough are confirmed on the full sets, and
   connected components turn links into groups.
5. In a larger bucket a link may lie across two blocks. Whoever is not in the
   group of the bucket's first document by then is a stray, and is compared
   with the whole bucket on full sets, in blocks. No link is lost to bucket
   size; this step costs strays times bucket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sahmflow.llm.bloom import build_filter, unused_name, with_possible
from sahmflow.llm.components import checkpointed, connected_components
from sahmflow.llm.shingles import distinct_shingles, mix, text_chunks

MINIMA = 128
BAND = 4
BUCKET = 64
STRAY_BLOCK = 256
#: Pairs whose sets a task holds at a time.
CONFIRMED_ROWS = 200
#: Agreement of minima below which a pair is not confirmed: four standard errors under 75 %.
MARGIN = 4.0


def _universal_hashes() -> tuple[np.ndarray, np.ndarray]:
    """Odd multipliers and offsets of the universal hash functions."""
    random = np.random.default_rng(20240501)
    factors = random.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    return factors, random.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32)


def _signatures(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    factors, offsets = _universal_hashes()
    for batch in batches:
        for first, data, starts in text_chunks(batch.column(1)):
            shingles, at = distinct_shingles(data, starts, words)
            count = np.diff(at)
            full = np.flatnonzero(count)
            minima = np.zeros((len(full), MINIMA), np.uint32)
            totals = np.zeros((2, len(count)), np.uint64)
            if len(full):
                begin = at[full]
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                for k in range(MINIMA):
                    minima[:, k] = np.minimum.reduceat(short * factors[k] + offsets[k], begin)
                totals[0, full] = np.add.reduceat(shingles, begin)
                totals[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), begin)
            bands = np.zeros((len(full), MINIMA // BAND), np.uint64)
            for step in range(BAND):
                bands = mix(bands ^ minima[:, step::BAND]) + np.arange(1, MINIMA // BAND + 1, dtype=np.uint64)
            sketches = (minima & np.uint32(0xFFFF)).astype(np.uint16)
            filled = np.zeros(len(count) + 1, np.int64)
            filled[1:] = np.cumsum(count > 0)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, len(count)),
                    pa.array(count.astype(np.int64)),
                    pa.array(totals[0].view(np.int64)),
                    pa.array(totals[1].view(np.int64)),
                    pa.Array.from_buffers(
                        pa.binary(),
                        len(count),
                        [None, pa.py_buffer((filled * 2 * MINIMA).astype(np.int32)), pa.py_buffer(sketches.tobytes())],
                    ),
                    pa.ListArray.from_arrays(
                        pa.array((filled * (MINIMA // BAND)).astype(np.int32)), pa.array(bands.ravel().view(np.int64))
                    ),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "sketch", "bands"],
            )


def _likely_pairs(batches: Iterator[pa.RecordBatch], share: float) -> Iterator[pa.RecordBatch]:
    """Pairs of one block whose minima agree in about ``share`` of all cases, or more.

    Rows come sorted by block. Of large buckets only each document's closest
    partner within the block is passed on.
    """
    least = MINIMA * (share - MARGIN * (share * (1 - share) / MINIMA) ** 0.5)
    kept: list[np.ndarray] | None = None
    for batch in batches:
        names = ("bucket", "block", "id", "n_shingles", "large")
        rows = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
        sketch = batch.column("sketch")
        at = np.frombuffer(sketch.buffers()[1], np.int32)[sketch.offset : sketch.offset + len(sketch) + 1]
        rows.append(np.frombuffer(sketch.buffers()[2], np.uint8)[at[0] : at[-1]].view(np.uint16).reshape(-1, MINIMA))
        old = 0
        if kept is not None:
            old = len(kept[0])
            rows = [np.concatenate(pair) for pair in zip(kept, rows, strict=True)]
        bucket, block, ids, sizes, large, minima = rows
        found = []
        for lag in range(1, len(ids)):
            first = max(0, old - lag)
            same = (bucket[first:-lag] == bucket[first + lag :]) & (block[first:-lag] == block[first + lag :])
            left = np.flatnonzero(same) + first
            if not len(left):
                break
            right = left + lag
            near = np.minimum(sizes[left], sizes[right]) >= share * np.maximum(sizes[left], sizes[right])
            left, right = left[near], right[near]
            agree = (minima[left] == minima[right]).sum(axis=1)
            likely = agree >= least
            found.append(np.stack([left[likely], right[likely], agree[likely]]))
        if found:
            left, right, agree = np.concatenate(found, axis=1)
            order = np.lexsort((left, -agree, right))
            left, right = left[order], right[order]
            closest = np.ones(len(right), bool)
            closest[1:] = right[1:] != right[:-1]
            passed = closest | ~large[right].astype(bool)
            left, right = ids[left[passed]], ids[right[passed]]
            pairs = np.unique(np.stack([np.minimum(left, right), np.maximum(left, right)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["low", "high"])
        last = (bucket == bucket[-1]) & (block == block[-1]) if len(ids) else np.zeros(0, bool)
        kept = [values[last] for values in rows]


def _confirmed(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets share at least ``percent`` of their union."""
    slices = (batch.slice(first, CONFIRMED_ROWS) for batch in batches for first in range(0, batch.num_rows, CONFIRMED_ROWS))
    for batch in slices:
        sides = []
        for name in ("low_text", "high_text"):
            sides.append([])
            for _, data, starts in text_chunks(batch.column(name)):
                shingles, at = distinct_shingles(data, starts, words)
                sides[-1].extend(shingles[begin:end] for begin, end in zip(at[:-1], at[1:], strict=True))
        linked = [_similar(left, right, percent) for left, right in zip(*sides, strict=True)]
        yield batch.select(["low", "high"]).filter(pa.array(linked, pa.bool_()))


def _similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common > 0 and 100 * common >= percent * (len(left) + len(right) - common)


def _stray_links(table: pa.Table, words: int, percent: int) -> pa.Table:
    """Links between the strays of one block and its other documents, one for each pair of groups."""
    sets = []
    for _, data, starts in text_chunks(table.column("text").combine_chunks()):
        shingles, at = distinct_shingles(data, starts, words)
        sets.extend(shingles[begin:end] for begin, end in zip(at[:-1], at[1:], strict=True))
    group = table.column("component").to_numpy()
    stray = table.column("stray").to_numpy()
    members = np.flatnonzero(~stray)
    found = set()
    if len(members):
        shingles = np.concatenate([sets[i] for i in members])
        sizes = np.array([len(sets[i]) for i in members])
        begin = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        for row in np.flatnonzero(stray):
            own = sets[row]
            place = np.minimum(np.searchsorted(own, shingles), len(own) - 1)
            common = np.add.reduceat((own[place] == shingles).astype(np.int64), begin)
            linked = (100 * common >= percent * (sizes + len(own) - common)) & (group[members] != group[row])
            found.update((min(other, group[row]), max(other, group[row])) for other in np.unique(group[members[linked]]))
    return pa.table({"low": pa.array([x for x, _ in found], pa.int64()), "high": pa.array([y for _, y in found], pa.int64())})


def _confirmed_links(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Confirm pairs on whole texts. Only texts that occur in a pair are shuffled, each once."""
    wanted = pairs.select(F.explode(F.array("low", "high")).alias("id"))
    texts = with_possible(texts, F.col("id"), build_filter(wanted, "id"), "wanted").where("wanted").select("id", "text").dropDuplicates(["id"])
    both = pairs.join(texts.toDF("low", "low_text"), "low").join(texts.toDF("high", "high_text"), "high")
    return both.select("low", "high", "low_text", "high_text").mapInArrow(
        partial(_confirmed, words=words, percent=percent), "low long, high long"
    )


def _links_of_strays(members: DataFrame, groups: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between groups that meet in a large bucket, found on full sets."""
    named = groups.select(F.col("node").alias("id"), F.col("component"))
    first = groups.select(F.col("node").alias("first_id"), F.col("component").alias("first_component"))
    met = (
        members.where("large")
        .join(named, "id", "left")
        .join(first, "first_id", "left")
        .select(
            "id",
            F.coalesce("component", "id").alias("component"),
            F.coalesce("first_component", "first_id").alias("hub"),
        )
        .distinct()
        .withColumn("stray", F.col("component") != F.col("hub"))
    )
    size = met.groupBy("hub").agg(F.count("*").alias("all_rows"), F.count_if("stray").alias("strays")).where("strays > 0")
    met = checkpointed(met.join(size, "hub"))
    wanted = build_filter(met, "id")
    texts = with_possible(texts, F.col("id"), wanted, "wanted").where("wanted").select("id", "text").dropDuplicates(["id"])
    met = met.join(texts, "id").withColumns(
        {
            "blocks": F.ceil(F.col("all_rows") / STRAY_BLOCK),
            "parts": F.ceil(F.col("strays") / STRAY_BLOCK),
        }
    )
    columns = ["hub", "id", "component", "text"]
    against = met.select(
        *columns,
        F.lit(False).alias("stray"),
        F.pmod(F.xxhash64("id"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
    )
    strays = met.where("stray").select(
        *columns,
        F.lit(True).alias("stray"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        F.pmod(F.xxhash64("id"), "parts").alias("part"),
    )

    def links(table: pa.Table) -> pa.Table:
        return _stray_links(table, words, percent)

    return against.union(strays).groupBy("hub", "block", "part").applyInArrow(links, "low long, high long")


def near_duplicates(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id and kept.

    ``component_id`` is the smallest id that links lead to, the document's own
    included; ``kept`` marks the document that has it. Texts are compared with
    A-Z lower-cased. A text with fewer than ``words`` words is one shingle.

    Null and empty texts, and texts of white space, have no shingles and are
    linked with nothing. Repeated rows come back repeated. A row without an id
    gets null component_id and kept, and links nothing. Other columns are
    ignored. Ids must be integers.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = checkpointed(
        texts.mapInArrow(
            partial(_signatures, words=words),
            "id long, n_shingles long, set_a long, set_b long, sketch binary, bands array<long>",
        )
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = signed.where("n_shingles > 0 AND id IS NOT NULL")
    sets = filled.groupBy(*same_set).agg(F.min("id").alias("id"))
    # A set's first document stands for all documents with that set.
    firsts = checkpointed(filled.join(sets, [*same_set, "id"], "left_semi").dropDuplicates(["id"]))

    banded = firsts.select("id", F.explode("bands").alias("bucket"))
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("rows"), F.min("id").alias("first_id")).where("rows > 1")
    members = checkpointed(
        banded.join(buckets, "bucket").select(
            "bucket",
            "id",
            "first_id",
            (F.col("rows") > BUCKET).alias("large"),
            F.pmod(F.xxhash64("id", "bucket"), F.ceil(F.col("rows") / BUCKET)).alias("block"),
        )
    )
    blocks = members.join(firsts.select("id", "n_shingles", "sketch"), "id").select(
        "bucket", "block", "id", "n_shingles", "large", "sketch"
    )
    pairs = (
        blocks.repartition("bucket", "block")
        .sortWithinPartitions("bucket", "block", "id")
        .mapInArrow(partial(_likely_pairs, share=percent / 100), "low long, high long")
        .distinct()
    )
    links = _confirmed_links(checkpointed(pairs), texts, words, percent)
    groups = connected_components(links, "low", "high")
    if not members.where("large").isEmpty():
        more = connected_components(_links_of_strays(members, groups, texts, words, percent), "low", "high")
        more = more.toDF("component", "joined")
        known = groups.union(more.select("component", "component")).distinct()
        groups = known.join(more, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))

    named = sets.join(groups, sets["id"] == groups["node"], "left").select(
        *same_set, F.coalesce("component", "id").alias("component_id")
    )
    # Documents without shingles or id would all share one key, so they don't enter the join.
    grouped = filled.join(named, same_set).select("id", "n_shingles", "component_id")
    alone = signed.where("n_shingles = 0 OR id IS NULL").select("id", "n_shingles", F.col("id").alias("component_id"))
    return grouped.union(alone).select(
        F.col("id").alias(id_col), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns.

    Of repeated rows with one id, one stays. Rows without an id all stay. Only
    documents that may go are shuffled.
    """
    judged = near_duplicates(documents.select(id_col, text_col), id_col, text_col).where(F.col(id_col).isNotNull())
    settled = judged.groupBy(id_col).agg(F.count("*").alias("rows"), F.every("kept").alias("kept"))
    touched = checkpointed(settled.where("rows > 1 OR NOT kept"))
    touches = unused_name(documents, "_touched")
    marked = with_possible(documents, F.col(id_col), build_filter(touched, id_col), touches)
    rest = marked.where(touches).join(touched.where("NOT kept").select(id_col), id_col, "left_anti")
    columns = [F.col(f"`{column}`") for column in documents.columns]
    return marked.where(f"NOT {touches}").select(*columns).union(rest.dropDuplicates([id_col]).select(*columns))
