from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import documents
from tests.support import assert_rows_equal
from windlake.llm.hilbert import compute_hilbert_keys
from windlake.llm.neighbours import search_neighbours

SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_small_window_reaches_target_recall_on_clustered_and_duplicate_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 24))[rng.integers(40, size=3000)] + rng.normal(
        0, 0.3, (3000, 24)
    )
    matrix[::3] = matrix[0]
    vectors = documents(spark, list(enumerate(matrix.tolist())), SCHEMA)
    search = search_neighbours(
        vectors, col("vec_id") % 10 == 0, 10, curves=8, max_probes=100
    )

    neighbours_by_query = defaultdict(list)
    for row in search.neighbours.orderBy("query_id", "rank").collect():
        neighbours_by_query[row.query_id].append(row.vec_id)
        assert row.rank == len(neighbours_by_query[row.query_id])
        assert row.score == np.cumsum(matrix[row.query_id] * matrix[row.vec_id])[-1]
    assert sorted(neighbours_by_query) == list(range(0, 3000, 10))

    recalls = []
    for query_id, neighbours in neighbours_by_query.items():
        ranking = np.argsort(-(matrix * matrix[query_id]).sum(axis=1), kind="stable")
        exact_neighbours = ranking[ranking != query_id][:10].tolist()
        recalls.append(len(set(exact_neighbours) & set(neighbours)) / 10)
        assert query_id % 3 or neighbours == exact_neighbours
    assert np.mean(recalls) >= 0.9
    assert search.window < 150


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (1, [-1.0, 1.0]),
    ]
    rows += [
        (None, [9.0, 9.0]),
        *((10 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    search = search_neighbours(
        documents(spark, rows, SCHEMA), col("vec_id") % 10 == 0, curves=2
    )
    assert_rows_equal(
        search.neighbours, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])], [(0, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    search = search_neighbours(
        documents(spark, rows, SCHEMA), col("vec_id") == 0, curves=2
    )
    assert search.neighbours.columns == ["query_id", "rank", "vec_id", "score"]
    assert search.neighbours.isEmpty()
