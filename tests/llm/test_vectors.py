"""Exact and approximate vector search against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pytest

from sahmflow.llm import exact_search, vector_blocks
from sahmflow.llm.ann_search import nearest_by_cosine
from sahmflow.llm.exact_search import largest_products

ODD = [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [1.0] * 7 + [float("nan")]), (9005, [1.0] * 7 + [None]), (None, [1.0] * 8)]


@pytest.fixture(scope="module")
def table(spark):
    random = np.random.default_rng(3)
    values = random.standard_normal((900, 8)) / 4 + np.repeat(random.standard_normal((9, 8)), 100, axis=0)
    values[400:600] = values[400]  # a third of some blocks are ties
    rows = [(i, [float(x) for x in row]) for i, row in enumerate(values)]
    return values, spark.createDataFrame([*rows, *ODD], "vec_id long, embedding array<double>")


def _by_query(rows) -> dict[int, list]:
    found: dict[int, list] = {}
    for row in sorted(rows, key=lambda row: (row.query_id, row.rank)):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def test_largest_products_are_exact_with_ties(table, monkeypatch):
    values, vectors = table
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 300)
    monkeypatch.setattr(vector_blocks, "QUERY_ROWS", 10)
    found = _by_query(largest_products(vectors, vectors.where("vec_id % 30 = 0")).collect())
    whole = np.append(np.floor(256 * values), np.zeros((1, 8)), axis=0).astype(int)  # 9003 is a zero vector
    ids = np.append(np.arange(900), 9003)
    for query in range(0, 900, 30):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((ids, -scores)) if i != query][:5]
        assert found[query] == [(ids[i], scores[i]) for i in order]


def test_a_tree_of_many_pages_equals_a_full_search():
    random = np.random.default_rng(5)
    held = np.floor(random.standard_normal((3000, 6)) * 100)
    points = np.column_stack([held, np.sqrt((held**2).sum(axis=1).max() - (held**2).sum(axis=1))])
    ids = np.arange(3000)
    tree = exact_search.build_tree(points, ids)
    assert tree.below
    for row in range(0, 3000, 100):
        near, scores = exact_search.search_tree(tree, points, np.append(held[row], 0.0), held, held[row], ids, row, 7)
        products = held @ held[row]
        wanted = [i for i in np.lexsort((ids, -products)) if i != row][:7]
        assert list(near) == wanted and list(scores) == [products[i] for i in wanted]


def test_near_neighbours_recall_and_exact_cosines(table):
    values, vectors = table
    found = _by_query(nearest_by_cosine(vectors, vectors.where("vec_id % 30 = 0")).collect())
    lengths = np.sqrt((values**2).sum(axis=1))
    hits = 0
    for query in range(0, 900, 30):
        cosines = values @ values[query] / lengths / lengths[query]
        least = sorted(np.delete(cosines, query))[-5]
        assert len(found[query]) == 5 and all(score == pytest.approx(cosines[i], abs=1e-12) for i, score in found[query])
        hits += sum(score >= least - 1e-12 for _, score in found[query])
    assert hits >= 0.9 * 5 * 30


@pytest.mark.parametrize("search", [largest_products, nearest_by_cosine])
def test_few_or_no_vectors(table, search):
    _, vectors = table
    few = vectors.where("vec_id < 3 OR vec_id > 9003")
    assert search(few, few.where("vec_id = 0 OR vec_id > 9003")).count() == 2
    assert search(vectors.limit(0), vectors).count() == 0
    assert search(vectors, vectors.limit(0)).count() == 0
