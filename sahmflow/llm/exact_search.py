"""Exact search for the largest inner products with an M-tree.

An inner product is no distance. But when every vector gets one more component
that lifts it to the length of the longest, the largest product is the smallest
distance from the query, and the triangle inequality holds.

The tree is built of pages. Each page has a routing vector, a covering radius
and its distance from the parent's routing vector, and leaves also hold each
vector's distance from the page's own. A query visits pages in the order of the
least distance they could hold. Stored distances rule out pages and vectors
before any distance to them is computed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sahmflow.llm.vector_blocks import best_in_blocks, first_of, usable_vectors

PAGE_ROWS = 128
FAN_OUT = 16


@dataclass
class Page:
    """A node: a leaf has rows and their distances, an inner page has pages below it."""

    routing: np.ndarray
    radius: float
    rows: np.ndarray
    distances: np.ndarray
    below: list[Page] = field(default_factory=list)
    routings: np.ndarray | None = None
    radii: np.ndarray | None = None
    from_parent: np.ndarray | None = None


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - point) ** 2).sum(axis=1))


def build_tree(points: np.ndarray, rows: np.ndarray, routing: int | None = None) -> Page:
    """An M-tree over some rows of ``points``, split around routing vectors that lie far apart."""
    centre = points[rows[0] if routing is None else routing]
    distances = _distances(points[rows], centre)
    page = Page(centre, float(distances.max()), rows, distances)
    if len(rows) <= PAGE_ROWS or page.radius == 0:
        return page
    routings, nearest = [rows[int(distances.argmax())]], _distances(points[rows], points[rows[int(distances.argmax())]])
    owner = np.zeros(len(rows), np.int64)
    while len(routings) < min(FAN_OUT, -(-len(rows) // PAGE_ROWS) + 1) and nearest.max() > 0:
        routings.append(rows[int(nearest.argmax())])
        own = _distances(points[rows], points[routings[-1]])
        owner[own < nearest] = len(routings) - 1
        nearest = np.minimum(nearest, own)
    page.below = [build_tree(points, rows[owner == i], row) for i, row in enumerate(routings) if (owner == i).any()]
    page.routings = np.stack([child.routing for child in page.below])
    page.radii = np.array([child.radius for child in page.below])
    page.from_parent = _distances(page.routings, centre)
    return page


def search_tree(
    root: Page, points: np.ndarray, query: np.ndarray, exact: np.ndarray, product: np.ndarray, ids: np.ndarray, skip: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` largest products of ``product`` with the rows of ``exact``.

    ``query`` is ``product`` lifted like ``points``. The row with id ``skip`` takes no part.
    """
    slack = 1e-9 * (1 + float(np.sqrt((query**2).sum())) + root.radius)
    reach = float("inf")
    best_ids, best = np.empty(0, np.int64), np.empty(0)
    start = float(np.sqrt(((root.routing - query) ** 2).sum()))
    waiting = [(0.0, 0, start, root)]
    order = 0
    while waiting:
        least, _, centre, page = heappop(waiting)
        if least > reach:
            break
        if page.below:
            # The distance from the parent bounds the distance from the query before it is computed.
            near = np.flatnonzero(np.abs(centre - page.from_parent) - page.radii <= reach)
            away = _distances(page.routings[near], query)
            for child, distance in zip(near, away, strict=True):
                bound = distance - page.radii[child] - slack
                if bound <= reach:
                    order += 1
                    heappush(waiting, (bound, order, distance, page.below[child]))
            continue
        rows = page.rows[np.abs(centre - page.distances) <= reach + slack]
        rows = rows[ids[rows] != skip]
        scores = np.concatenate([best, exact[rows] @ product])
        best_ids = np.concatenate([best_ids, ids[rows]])
        kept = first_of(scores, best_ids, k)
        best_ids, best = best_ids[kept], scores[kept]
        if len(best) == k:
            squared = (query**2).sum() + (points[0] ** 2).sum() - 2 * best[-1]
            reach = float(np.sqrt(max(squared, 0.0))) + slack
    return best_ids, best


def largest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` largest inner products, ties to the smaller id.

    Components ``x`` become the integers ``floor(scale * x)``, and scores are
    exact. A query never finds the row with its own id. With fewer than ``k``
    other rows, all are returned.

    Null and empty vectors, and those with null or non-finite components, take
    no part, nor do rows without an id. Of rows with one id, one takes part.
    Vectors meet only those of equal length. Empty tables give no rows.
    """

    def whole(rows: DataFrame) -> DataFrame:
        floored = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
        return usable_vectors(rows, id_col, vector_col).select("id", floored.alias("vector"))

    def search(ids, held, query_ids, asked):
        lengths = (held**2).sum(axis=1)
        points = np.column_stack([held, np.sqrt(lengths.max() - lengths)])
        tree = build_tree(points, np.arange(len(ids)))
        found = [
            (query_id, *search_tree(tree, points, np.append(query, 0.0), held, query, ids, query_id, k))
            for query_id, query in zip(query_ids, asked, strict=True)
        ]
        repeated = np.repeat(query_ids, [len(near) for _, near, _ in found])
        return (
            repeated,
            np.concatenate([near for _, near, _ in found]),
            np.concatenate([scores for _, _, scores in found]).astype(np.int64),
        )

    return best_in_blocks(whole(vectors), whole(queries), search, k, "long")
