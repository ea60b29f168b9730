"""Score documents by the cross-entropy difference of two n-gram models.

One model is counted on target texts, the other on the whole corpus. Both share
one vocabulary, the same smoothing, and counts scaled to the same total, so
their losses can be compared. A document's score is its mean loss per token
under the background model less that under the target model, in bits: the
higher, the more the document is like the target.

Every word and word pair seen ``LEAST_COUNT`` times enters the models, which
are a distributed table and grow with the corpus. All rarer words count as one
unknown word, and rarer pairs are predicted from the single words.

A text's loss is a sum over its words and pairs, so the table holds what each
of them adds. Entries with a large share of the corpus are sent to all tasks;
no more than ``1 / share`` can reach a share. The others are joined with the
words and pairs of each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sahmflow.llm.components import checkpointed
from sahmflow.llm.shingles import text_chunks, word_hashes

#: Shares of the corpus from which words and pairs are sent to all tasks.
WORD_SHARE = 2.0**-18
PAIR_SHARE = 2.0**-20
#: Entries seen less often say nothing about other texts.
LEAST_COUNT = 3
#: Words' worth of trust in single words when a pair is predicted.
SMOOTHING = 20.0
#: Words that a task counts before it hands on their sums.
COUNTED_WORDS = 1 << 20
#: The filter of known keys has 2 to this power longs, 16 MB, at any number of keys.
FILTER_POWER = 21
#: Key of the row that counts all words.
_ALL = -(1 << 63)
_SIDES = ("target", "background")


@dataclass(frozen=True)
class PairModels:
    """Both models over one vocabulary, as bits that each entry adds to a text's losses.

    An entry is a word, a word that another one follows, or a pair. ``keys``
    holds the sorted keys of the frequent ones, ``bits`` their two rows of
    bits, target and background. ``others`` is the table of all other entries:
    key, target and background. ``known`` is a filter that all keys pass.
    Every word adds ``unknown`` first, and a known word's entry the difference.
    """

    keys: np.ndarray
    bits: np.ndarray
    known: np.ndarray
    unknown: np.ndarray
    others: DataFrame


def _follows(before: np.ndarray, count: int) -> np.ndarray:
    """Whether each word has a word before it in the same text."""
    follows = np.ones(count, bool)
    follows[before[:-1][np.diff(before) > 0]] = False
    return follows


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first << 1) ^ second


def _sums(words: list[np.ndarray], pairs: list[np.ndarray]) -> pa.RecordBatch:
    """Counts of words, which have no ``first``, of pairs, and of all words together."""
    every, (first, second) = np.concatenate(words), np.concatenate(pairs, axis=1)
    single, times = np.unique(every, return_counts=True)
    _, at, pair_times = np.unique(_pair_keys(first, second), return_index=True, return_counts=True)
    none = pa.nulls(len(single) + 1, pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.concat_arrays([none, pa.array(first[at])]),
            pa.array(np.concatenate([single, [_ALL], second[at]])),
            pa.array(np.concatenate([times, [len(every)], pair_times])),
        ],
        names=["first", "word", "n"],
    )


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, pairs, size = [], [], 0
    for batch in batches:
        for _, data, starts in text_chunks(batch.column(0)):
            hashes, before = word_hashes(data, starts)
            hashes = hashes.view(np.int64)
            second = np.flatnonzero(_follows(before, len(hashes)))
            words.append(hashes)
            pairs.append(np.stack([hashes[second - 1], hashes[second]]))
            size += len(hashes)
            if size >= COUNTED_WORDS:
                yield _sums(words, pairs)
                words, pairs, size = [], [], 0
    if words:
        yield _sums(words, pairs)


def _filter_of(entries: DataFrame) -> np.ndarray:
    """Three bits for each key, in the long that its highest bits name."""

    def bit(shift: int) -> Column:
        place = F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    bits = bit(0).bitwiseOR(bit(6)).bitwiseOR(bit(12))
    rows = entries.groupBy(F.shiftrightunsigned("key", 64 - FILTER_POWER).alias("at")).agg(F.bit_or(bits).alias("bits")).toArrow()
    known = np.zeros(1 << FILTER_POWER, np.int64)
    known[rows.column("at").to_numpy()] = rows.column("bits").to_numpy()
    return known


def _may_be_known(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """False only for keys that are surely not in the filter."""
    keys = keys.view(np.uint64)
    one, last = np.uint64(1), np.uint64(63)
    bits = one << (keys & last) | one << (keys >> np.uint64(6) & last) | one << (keys >> np.uint64(12) & last)
    return known.view(np.uint64)[keys >> np.uint64(64 - FILTER_POWER)] & bits == bits


def fit_pair_models(corpus: DataFrame, target: DataFrame, text_col: str = "text") -> PairModels:
    """Count both models. ``target`` holds the target texts, which may also be in ``corpus``.

    Null and empty texts add nothing. Without target texts both models are equal.
    """
    none = F.lit(0).cast("long")
    in_corpus, in_target = (
        rows.select(F.col(text_col).cast("string").alias("text")).mapInArrow(_counted, "first long, word long, n long")
        for rows in (corpus, target)
    )
    both = in_target.select("first", "word", F.col("n").alias("t"), none.alias("n")).union(
        in_corpus.select("first", "word", none.alias("t"), "n")
    )
    sums = both.groupBy("first", "word").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    counts = checkpointed(sums.where((F.greatest("t", "n") >= LEAST_COUNT) | (F.col("word") == _ALL)))
    total = counts.where(F.col("first").isNull() & (F.col("word") == _ALL)).first()
    in_all, of_target = (total["n"], total["t"]) if total else (0, 0)
    # Smoothing weighs as much in one model as in the other only if both have seen as many words.
    scale = of_target / max(in_all, 1) if of_target else 1.0
    every = float(of_target or in_all)
    counts = counts.where(F.col("word") != _ALL).select(
        "first",
        "word",
        F.greatest("t", "n").alias("seen"),
        F.col("t" if of_target else "n").cast("double").alias("target"),
        (F.col("n") * F.lit(scale)).alias("background"),
    )
    words, pairs = counts.where("first IS NULL").drop("first"), counts.where("first IS NOT NULL")
    size, *sums = words.agg(F.count("*"), *(F.coalesce(F.sum(side), F.lit(0.0)) for side in _SIDES)).first()
    outcomes = every + size + 1
    unknown = -np.log2((np.maximum(every - np.array(sums), 0.0) + 1) / outcomes)

    def entries(rows: DataFrame, key: Column, share: float, bits: list[Column]) -> DataFrame:
        often = F.col("seen") >= share * max(in_all, 1)
        return rows.select(key.alias("key"), often.alias("often"), *(b.alias(side) for b, side in zip(bits, _SIDES, strict=True)))

    single = [-F.log2((F.col(side) + 1) / outcomes) - float(bits) for side, bits in zip(_SIDES, unknown, strict=True)]
    # What pairs are known to follow a word is set against the smoothing, so that all chances after it add up to 1.
    followed = pairs.groupBy(F.col("first").alias("word")).agg(*(F.sum(name).alias(name) for name in ("seen", *_SIDES)))
    chances = words.select("word", *(((F.col(side) + 1) / outcomes).alias(f"{side}_chance") for side in _SIDES))
    paired = [-F.log2(1 + F.col(side) / (SMOOTHING * F.col(f"{side}_chance"))) for side in _SIDES]
    table = checkpointed(
        entries(words, F.col("word"), WORD_SHARE, single)
        .union(entries(followed, F.bitwise_not("word"), WORD_SHARE, [F.log2(1 + F.col(side) / SMOOTHING) for side in _SIDES]))
        .union(entries(pairs.join(chances, "word"), F.shiftleft("first", 1).bitwiseXOR(F.col("word")), PAIR_SHARE, paired))
    )
    frequent = table.where("often").toArrow()
    order = np.argsort(frequent.column("key").to_numpy())
    bits = np.stack([frequent.column(side).to_numpy()[order] for side in _SIDES])
    others = table.where("NOT often").select("key", *_SIDES)
    return PairModels(frequent.column("key").to_numpy()[order], bits, _filter_of(table), unknown, others)


def _parts(batches: Iterator[pa.RecordBatch], models: Broadcast) -> Iterator[pa.RecordBatch]:
    """One row per document with the bits of its frequent entries, and one for each other entry it may have."""
    keys, bits, known, unknown = models.value
    for batch in batches:
        for first, data, starts in text_chunks(batch.column(2)):
            hashes, before = word_hashes(data, starts)
            hashes = hashes.view(np.int64)
            count = np.diff(before)
            second = np.flatnonzero(_follows(before, len(hashes)))
            text = np.repeat(np.arange(len(count)), count)
            found = np.concatenate([hashes, ~hashes[second - 1], _pair_keys(hashes[second - 1], hashes[second])])
            owner = np.concatenate([text, text[second], text[second]])
            possible = _may_be_known(found, known)
            found, owner = found[possible], owner[possible]
            place = np.minimum(np.searchsorted(keys, found), max(len(keys) - 1, 0))
            often = keys[place] == found if len(keys) else np.zeros(len(found), bool)
            sums = [
                count * unknown[side] + np.bincount(owner[often], bits[side, place[often]], len(count)) for side in (0, 1)
            ]
            found, owner = found[~often], owner[~often]
            order = np.lexsort((found, owner))
            found, owner = found[order], owner[order]
            fresh = np.flatnonzero(np.diff(found, prepend=0).astype(bool) | np.diff(owner, prepend=-1).astype(bool))
            times = np.diff(fresh, append=len(found))
            found, owner = found[fresh], owner[fresh]
            rows = batch.column(0).slice(first, len(count)).to_numpy()
            absent = pa.nulls(len(found), pa.int64())
            zeros = np.zeros(len(found))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([rows, rows[owner]])),
                    pa.concat_arrays([batch.column(1).slice(first, len(count)), absent]),
                    pa.concat_arrays([pa.array(count.astype(np.int64)), absent]),
                    # A document's own row takes part in the join zero times, with a key that spreads these rows.
                    pa.array(np.concatenate([rows, found])),
                    pa.array(np.concatenate([np.zeros(len(count), np.int64), times])),
                    *(pa.array(np.concatenate([side, zeros])) for side in sums),
                ],
                names=["row", "id", "n_words", "key", "times", "target_sum", "background_sum"],
            )


def score_documents(
    documents: DataFrame, models: PairModels, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, n_words, target_loss, background_loss and score.

    Losses are bits per word over the whole text; ``score`` is the background
    loss less the target loss. A text without words has losses and score 0.
    Repeated rows come back repeated, and an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast((models.keys, models.bits, models.known, models.unknown))
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).cast("long").alias("id"),
        F.col(text_col).cast("string").alias("text"),
    )
    parts = texts.mapInArrow(
        partial(_parts, models=shared),
        "row long, id long, n_words long, key long, times long, target_sum double, background_sum double",
    )
    sums = [
        F.sum(F.col(f"{side}_sum") + F.col("times") * F.coalesce(side, F.lit(0.0))).alias(f"{side}_sum") for side in _SIDES
    ]
    scored = parts.join(models.others.hint("merge"), "key", "left").groupBy("row").agg(
        F.max("id").alias(id_col), F.max("n_words").alias("n_words"), *sums
    )
    losses = [(F.col(f"{side}_sum") / F.greatest("n_words", F.lit(1))).alias(f"{side}_loss") for side in _SIDES]
    return scored.select(id_col, "n_words", *losses).withColumn("score", F.col("background_loss") - F.col("target_loss"))
