"""Draw documents that resemble a target corpus, by importance resampling.

A feature is a run of consecutive words, counted in one of a fixed number of
buckets. The counts of all documents and of all target texts give every bucket
a gain: how much likelier its features are in the target. A document's weight
is the mean gain of its features. Adding a random number with a Gumbel
distribution to each weight and taking the highest sums draws documents without
replacement, each with odds that grow with its weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sahmflow.llm.components import checkpointed
from sahmflow.llm.regular_sort import with_rank

#: Bytes of a text whose words are held at once.
PIECE_BYTES = 1 << 20
#: A-Z become lower case. Digits, letters and all bytes beyond ASCII stay, and the rest parts words.
_WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or chr(byte).isalnum() else 32 for byte in range(256)
)


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size."""
    start = 0
    while start < len(text):
        piece = text[start : start + PIECE_BYTES].translate(_WORD_BYTES)
        if start + PIECE_BYTES < len(text):
            piece = piece[: piece.rfind(b" ") + 1] or text[start:].translate(_WORD_BYTES).partition(b" ")[0]
        start += len(piece)
        yield piece.split()


def _features(text: bytes, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(new words, buckets of the features that end in them) for each part of a text."""
    carried: list[bytes] = []
    for words in _words(text):
        held = carried + words
        found = []
        for length in range(1, longest + 1):
            first = max(0, len(carried) - length + 1)
            runs = held[first:] if length == 1 else map(b" ".join, zip(*(held[first + i :] for i in range(length))))
            found.append(np.fromiter(map(crc32, runs), np.int64) % buckets)
        carried = held[len(held) - min(len(held), longest - 1) :]
        yield len(words), np.concatenate(found)


def _count(batches: Iterator[pa.RecordBatch], longest: int, buckets: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for text in batch.column(0):
            for _, found in _features(text.as_py() or b"", longest, buckets):
                counts += np.bincount(found, minlength=buckets)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = np.zeros((3, batch.num_rows), np.int64)
        for row, text in enumerate(batch.column(1)):
            for words, found in _features(text.as_py() or b"", longest, len(gains)):
                sums[:, row] += words, len(found), gains[found].sum()
        words, features, gained = sums
        columns = [batch.column(0), pa.array(words), pa.array(features), pa.array(gained // np.maximum(features, 1))]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "n_words", "n_features", "weight"])


def bucket_counts(texts: DataFrame, text_col: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    counted = texts.select(F.col(text_col).cast("binary")).mapInArrow(
        partial(_count, longest=longest, buckets=buckets), "bucket long, n long"
    )
    sums = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of a nat by which a bucket's features are likelier in the target, with one count added to each."""
    size = len(documents)
    in_all, in_target = float(documents.sum() + size), float(target.sum() + size)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * in_all / ((s + 1) * in_target)))
            for s, t in zip(documents.tolist(), target.tolist(), strict=True)
        ],
        np.int64,
    )


def _noise(id_col: str, seed: int) -> Column:
    """Thousandths of a Gumbel variable, fixed by the document's id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 2.0**32)))


def resample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, n_features, weight, score and rank, all long.

    Of the documents with at least ``least_words`` words, ``percent`` in a hundred
    are drawn: those with the highest scores, ties to the smaller id. They are ranked
    from 1, and ``rank`` is null for all others. Words are runs of letters, digits and
    characters beyond ASCII. Features are runs of 1 to ``longest`` of them.

    A null or empty text has no features and weight 0. Repeated rows are drawn each on
    its own, rows without an id last among equals. An empty table gives no rows, and
    without target texts all features that are equally rare gain the same.
    """
    gains = bucket_gains(*(bucket_counts(rows, text_col, longest, buckets) for rows in (documents, target)))
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    weighed = texts.mapInArrow(
        partial(_weigh, gains=gains, longest=longest), "id long, n_words long, n_features long, weight long"
    )
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + _noise("id", seed)))
    enough = F.col("n_words") >= least_words
    drawn = scored.where(enough).count() * percent // 100
    order = {"_order": -F.col("score"), "_tie": F.coalesce("id", F.lit((1 << 63) - 1))}
    ranked = with_rank(scored.where(enough).withColumns(order), list(order))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    every = ranked.select(*scored.columns, rank).union(scored.where(~enough).withColumn("rank", F.lit(None).cast("long")))
    return every.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
