"""Quality scores from how well a text compresses.

Two zstandard dictionaries are built from labelled good and bad texts. A text
like the good ones gets smaller with the first, one like the bad ones with the
second. The difference of the two sizes, over the larger of them, is the main
input of a logistic curve that turns it into a probability. The curve also sees
how far the text compresses at all, because a text that repeats itself hardly
needs either dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sahmflow.llm.bloom import rows_with_keys

LEVEL = 3
DICTIONARY_BYTES = 112 * 1024
SAMPLE_BYTES = 2000
#: Score from which a document counts as good.
LEAST_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries for good and bad texts, and the curve's centre, scale and weights."""

    good: bytes
    bad: bytes
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray


def _dictionary(texts: list[bytes]) -> bytes:
    """A trained dictionary, or the texts themselves where there are too few to train one."""
    samples = [text[at : at + SAMPLE_BYTES] for text in texts for at in range(0, len(text), SAMPLE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=LEVEL)
    prepared = zstandard.ZstdCompressionDict(dictionary)
    prepared.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=prepared)


def _inputs(texts: Iterator[bytes], good: bytes, bad: bytes) -> np.ndarray:
    by_good, by_bad = _compressor(good), _compressor(bad)
    sizes = np.array([(len(by_good.compress(text)), len(by_bad.compress(text)), len(text) + 1) for text in texts], float)
    sizes = sizes.reshape(-1, 3)
    difference = (sizes[:, 1] - sizes[:, 0]) / sizes[:, :2].max(axis=1)
    shrunk = np.log(sizes[:, :2].min(axis=1) / sizes[:, 2])
    return np.column_stack([np.ones(len(sizes)), difference, shrunk, shrunk**2])


def _logistic_weights(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a lightly damped logistic regression, by Newton's method."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - 0.1 * weights
        bend = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    most_rows: int = 1000,
    most_bytes: int = 8_000_000,
) -> QualityModel:
    """Learn from labelled documents: 1 is good, 0 is bad.

    The sample is bounded: per label, up to ``most_rows`` documents in the
    order of a hash of their id, and of these as many as fit ``most_bytes``.
    Texts of more than a tenth of that come last, so one of them never takes
    the place of many others.
    One half builds the dictionaries, the other fits the curve. Null labels and
    labelled rows without a text are left out. Without examples of both labels
    every score is 0.5.
    """
    known = labels.select(F.col(id_col), F.col(label_col).cast("int").alias("_label")).where("_label IN (0, 1)")
    known = known.dropDuplicates([id_col])
    order = Window.partitionBy("_label").orderBy(F.xxhash64(id_col), id_col)
    # Hashes are spread evenly, so this share of them surely holds the first rows, and only these are put in order.
    found = known.groupBy("_label").count().collect()
    early = F.lit(False)
    for label, count in found:
        share = 2 * (most_rows + 100) / count
        early = early | ((F.col("_label") == label) & (F.xxhash64(id_col) / 2.0**64 + 0.5 <= share))
    sample = known.where(early).withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= most_rows)
    texts = rows_with_keys(documents.select(id_col, F.col(text_col).alias("_text")), id_col, sample)
    size = F.octet_length("_text")
    running = Window.partitionBy("_label").orderBy(size > most_bytes // 10, "_place").rowsBetween(Window.unboundedPreceding, 0)
    rows = (
        texts.where(size <= most_bytes)
        .join(sample, id_col)
        .withColumn("_bytes", F.sum(size).over(running))
        .where(F.col("_bytes") <= most_bytes)
        .orderBy("_label", "_place")
        .select("_label", "_text")
        .collect()
    )
    by_label = [[row["_text"].encode() for row in rows if row["_label"] == label] for label in (0, 1)]
    if min(map(len, by_label)) < 2:
        return QualityModel(b"", b"", np.zeros(4), np.ones(4), np.zeros(4))
    bad, good = (_dictionary(texts[::2]) for texts in by_label)
    rest = [text for texts in by_label for text in texts[1::2]]
    truth = np.repeat([0.0, 1.0], [len(texts[1::2]) for texts in by_label])
    inputs = _inputs(iter(rest), good, bad)
    centre, scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-9
    centre[0], scale[0] = 0, 1
    return QualityModel(good, bad, centre, scale, _logistic_weights((inputs - centre) / scale, truth))


def _rate(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """Score of every text; null counts as empty."""
    inputs = _inputs((text.as_buffer() or b"" for text in texts), model.good, model.bad)
    return 1 / (1 + np.exp(-np.clip(((inputs - model.centre) / model.scale) @ model.weights, -30, 30)))


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_rate(batch.column(1), model))], names=["id", "score"])


def score_quality(
    documents: DataFrame, model: QualityModel, least: float = LEAST_SCORE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, score from 0 to 1, and predicted, 1 from ``least`` on.

    Only the whole text enters the score; a null text counts as empty. Repeated
    rows come back repeated, and an empty table gives no rows.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    scored = texts.mapInArrow(partial(_scores, model=model), "id long, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def keep_good(documents: DataFrame, model: QualityModel, least: float = LEAST_SCORE, text_col: str = "text") -> DataFrame:
    """The documents that score ``least`` or more, with all their columns.

    Python tasks get the texts and return only scores, so no text travels back."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_rate(texts, model))

    return documents.where(score(F.col(text_col).cast("string")) >= least)
