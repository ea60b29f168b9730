"""Approximate nearest neighbours by cosine, from one-bit codes.

Unit vectors are taken relative to their block's mean, turned by a random
rotation, and reduced to the signs of their components, packed into words. Two
numbers per vector correct the estimate: its distance from the mean and how
well its signs agree with it. A query's components become small integers, so
that sums over a code's bits are counts of common bits. Every estimate comes
with an error bound. Only vectors that may still be among the nearest, given
the bounds, are compared in full.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sahmflow.llm.vector_blocks import best_in_blocks, first_of, usable_vectors

#: Bits for each component of a query.
QUERY_BITS = 6
#: Width of the error bound in standard errors.
WIDTH = 3.0


def random_rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random rotation, the same for every task."""
    drawn = np.random.default_rng(seed).standard_normal((dimensions, dimensions))
    rotation, upper = np.linalg.qr(drawn)
    return rotation * np.sign(np.diag(upper))


def _packed(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words."""
    padded = np.zeros((bits.shape[0], -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class OneBitCodes:
    """Packed signs and correction numbers of a block of unit vectors."""

    def __init__(self, units: np.ndarray) -> None:
        dimensions = units.shape[1]
        self.root = np.sqrt(dimensions)
        self.rotation = random_rotation(dimensions)
        self.mean = units.mean(axis=0)
        turned = (units - self.mean) @ self.rotation
        self.distance = np.sqrt((turned**2).sum(axis=1))
        self.codes = _packed(turned > 0)
        self.ones = np.bitwise_count(self.codes).sum(axis=1).astype(float)
        agreement = np.abs(turned).sum(axis=1) / self.root / np.maximum(self.distance, 1e-12)
        self.agreement = np.where(self.distance > 1e-12, agreement, 1.0)
        spread = np.sqrt(np.maximum(1 - self.agreement**2, 0)) / self.agreement
        self.error = self.distance * spread * WIDTH / np.sqrt(max(dimensions - 1, 1))

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products with a unit vector, and their error bounds."""
        turned = query @ self.rotation
        low = turned.min()
        step = max((turned.max() - low) / ((1 << QUERY_BITS) - 1), 1e-12)
        levels = np.rint((turned - low) / step).astype(np.int64)
        common = np.zeros(len(self.codes))
        for bit in range(QUERY_BITS):
            plane = _packed(((levels >> bit) & 1).astype(bool)[None, :])
            common += np.bitwise_count(self.codes & plane).sum(axis=1) * float(1 << bit)
        positive = low * self.ones + step * common
        product = (2 * positive - turned.sum()) / self.root / self.agreement
        rounding = WIDTH * step * self.distance / self.agreement
        return query @ self.mean + self.distance * product, self.error + rounding


def nearest_by_cosine(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query, ties to the smaller id.

    ``score`` is the exact cosine in double precision. Every row is indexed. A
    query never finds the row with its own id. With fewer than ``k`` other
    rows, all are returned.

    Null, empty and zero vectors, and those with null or non-finite components,
    take no part, nor do rows without an id. Of rows with one id, one takes
    part. Vectors meet only those of equal length. Empty tables give no rows.
    """

    def nonzero(rows: DataFrame) -> DataFrame:
        return usable_vectors(rows, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    def search(ids, held, query_ids, asked):
        lengths = np.sqrt((held**2).sum(axis=1))
        codes = OneBitCodes(held / lengths[:, None])
        found = []
        for query_id, query in zip(query_ids, asked, strict=True):
            length = np.sqrt((query**2).sum())
            near, error = codes.estimate(query / length)
            other = ids != query_id
            surely = np.where(other, near - error, -np.inf)
            least = np.partition(surely, -k)[-k] if len(ids) > k else -np.inf
            rows = np.flatnonzero(other & (near + error >= least))
            scores = (held[rows] * query).sum(axis=1) / (lengths[rows] * length)
            kept = first_of(scores, ids[rows], k)
            found.append((ids[rows[kept]], scores[kept]))
        return (
            np.repeat(query_ids, [len(near) for near, _ in found]),
            np.concatenate([near for near, _ in found]),
            np.concatenate([scores for _, scores in found]),
        )

    return best_in_blocks(nonzero(vectors), nonzero(queries), search, k, "double")
