import math
import random

import pytest

from tests.builders import make_df, rows
from trafficsift.llm.vector_search import build_index, search

SCHEMA = "vec_id long, embedding array<double>, score string, levels string"
INVALID_VECTORS = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]


def brute_force_top_k(vectors, k):
    quantized = {
        (i, tuple(math.floor(256 * x) for x in vector)) for i, vector in vectors
    }
    for query_id, query in sorted(quantized):
        scores = [
            (-sum(map(math.prod, zip(query, v))), i)
            for i, v in quantized
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(("k", "block_values"), [(5, 1 << 20), (3, 700), (400, 1500)])
def test_search_matches_brute_force(spark, k, block_values):
    rng = random.Random(k)
    vectors = [[rng.gauss(0, 1) for _ in range(9)] for _ in range(150)]
    vectors += [[rng.choice([-1.0, 0.0, 1.0]) for _ in range(2)] for _ in range(100)]
    vectors += [[], [0.0] * 9, [1e6] * 9, [-3e5, 1e-9], [-1e-9] * 12]
    valid_rows = list(zip(rng.sample(range(-99, 999), len(vectors)), vectors))
    edge_case_rows = [*enumerate(INVALID_VECTORS, 1000), (None, [9.0]), *valid_rows[:5]]
    vectors_df = make_df(spark, valid_rows + edge_case_rows, SCHEMA)
    neighbors_df = search(
        build_index(vectors_df, block_values=block_values),
        vectors_df,
        k,
        batch_queries=100,
    )
    assert rows(neighbors_df) == list(brute_force_top_k(valid_rows, k))


@pytest.mark.parametrize("vectors", [[[0.5, 0.5]] * 4, [[], []], [[1.0]]])
def test_identical_vectors_are_ranked_by_id(spark, vectors):
    vectors_df = make_df(spark, enumerate(vectors), SCHEMA)
    assert rows(search(build_index(vectors_df), vectors_df, 2)) == list(
        brute_force_top_k(enumerate(vectors), 2)
    )


def test_scores_are_clamped_to_int64_range(spark):
    vectors_df = make_df(spark, enumerate([[1e300], [1e30], [-1e30], [0.0]]), SCHEMA)
    neighbors_df = search(build_index(vectors_df), vectors_df.where("vec_id = 0"))
    assert rows(neighbors_df) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 0),
        (0, 3, 2, -(2**63)),
    ]
