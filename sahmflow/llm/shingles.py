"""Vectorised word shingles over Arrow text columns.

Texts are read straight from the Arrow buffers as UTF-8 bytes. A-Z is
lower-cased, words are runs of bytes other than ASCII white space, and every
word and shingle becomes a 64-bit hash. Nothing here loops over words in
Python, and the working memory is bounded by ``CHUNK_BYTES`` or the longest
single text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every lower-cased byte, and which bytes are white space."""
    byte = np.arange(256)
    lowered = np.where((byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint64)
    blank = (byte == 32) | ((byte >= 9) & (byte <= 13))
    return mix((lowered + np.uint64(1)) * np.uint64(_BASE)), blank


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = pow(_BASE, -1, 1 << 64)
    return tuple(
        np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]).cumprod(dtype=np.uint64)
        for base in (_BASE, inverse)
    )


def text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about CHUNK_BYTES.

    Null texts count as empty.
    """
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text.

    The last array has one entry more than there are texts.
    """
    _, blank = _byte_codes()
    inside = ~blank[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    bounds = offsets[1:-1]
    bounds = bounds[(bounds > 0) & (bounds < len(data))]
    opens[bounds] = inside[bounds]
    closes[bounds - 1] = inside[bounds - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every lower-cased word, and the number of words before each text."""
    codes, _ = _byte_codes()
    starts, ends, before = word_spans(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), before
    powers, inverses = _powers(max(CHUNK_BYTES, 1 << int(len(data)).bit_length() if len(data) > CHUNK_BYTES else 0))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64)), before


def distinct_shingles(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and how many come before each text.

    A text with fewer than ``words`` words has its whole word sequence as its
    only shingle; one without words has none.
    """
    hashes, before = word_hashes(data, offsets)
    count = np.diff(before)
    made = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = np.concatenate([[0], np.cumsum(made)])
    text = np.repeat(np.arange(len(count)), made)
    first = before[:-1][text] + np.arange(at[-1]) - at[:-1][text]
    length = np.minimum(count, words)[text]
    shingles = length.astype(np.uint64)
    for step in range(words):
        inside = step < length
        following = hashes[np.where(inside, first + step, 0)] if len(hashes) else hashes
        shingles = shingles * _SHINGLE_BASE + np.where(inside, following, np.uint64(0))
    shingles = mix(shingles)
    for start, end in zip(at[:-1], at[1:], strict=True):
        shingles[start:end].sort()
    fresh = np.ones(len(shingles), bool)
    fresh[1:] = shingles[1:] != shingles[:-1]
    fresh[at[:-1][made > 0]] = True
    return shingles[fresh], np.concatenate([[0], np.cumsum(fresh)])[at]
