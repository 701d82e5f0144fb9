import math
from itertools import zip_longest

import numpy as np
import pytest

from tests.llm.corpus import make_df
from tremorgrid.llm.mtree import best_first_search, bulk_load
from tremorgrid.llm.search import build_index, quantize_vectors

SCHEMA = "vec_id bigint, embedding array<double>"


def random_vectors(distribution, count=6000):
    rng = np.random.default_rng(5)
    noise = rng.integers(-4, 5, (count, 8))
    centres = rng.normal(size=(30, 8))
    centres = np.round(200 * centres / np.linalg.norm(centres, axis=1, keepdims=True))
    return {
        "clusters": centres[rng.integers(30, size=count)] + noise,
        "ties": noise // 4,
        "mixed_norms": noise * rng.integers(0, 100, (count, 1)),
        "copies": np.where(np.arange(count)[:, None] % 3, noise, noise[0]),
        "zeros": 0 * noise,
    }[distribution].astype(float)


@pytest.mark.parametrize(
    "shape", ["clusters", "ties", "mixed_norms", "copies", "zeros"]
)
def test_tree_search_matches_full_scan(shape):
    vectors = random_vectors(shape)
    ids = np.arange(len(vectors))
    top_k = best_first_search(*bulk_load(ids, vectors), vectors[::50], 20, ids[::50])

    scores = vectors[::50] @ vectors.T
    scores[ids[::50, None] == ids] = -np.inf
    assert (top_k.ids == np.argsort(-scores, kind="stable")[:, :20]).all()


def test_bounds_prune_most_dot_products_on_structured_data():
    angles = np.random.default_rng(6).uniform(0, 2 * np.pi, 20_000)
    vectors = np.round(1000 * np.c_[np.cos(angles), np.sin(angles)])
    top_k = best_first_search(
        *bulk_load(np.arange(len(vectors)), vectors), vectors[:100], 10
    )
    assert top_k.products_computed < 0.05 * 100 * len(vectors)


def test_search_handles_edge_case_rows_across_shards_and_blocks(spark):
    valid_rows = [
        (i, list(vector)) for i, vector in enumerate(random_vectors("ties", 300))
    ]
    valid_rows += [
        (300, []),
        (301, [9.0]),
        (302, [1.0] * 12),
        (303, [2.0] * 8),
        (303, [2.0] * 8),
    ]
    invalid_rows = [
        (400, None),
        (401, [1.0, None]),
        (402, [math.nan]),
        (403, [-math.inf]),
    ]
    vectors_df = make_df(spark, [*valid_rows, *invalid_rows, (None, [5.0])], SCHEMA)
    result_df = build_index(vectors_df, shard_rows=100).search(
        vectors_df, k=5, block_rows=120
    )

    expected = []
    for query_id, query in dict(valid_rows).items():
        ranked = sorted(
            (-sum(x * y for x, y in zip_longest(query, vector, fillvalue=0)), vec_id)
            for vec_id, vector in valid_rows
            if vec_id != query_id
        )
        expected += [
            (query_id, i + 1, match_id, -neg_score)
            for i, (neg_score, match_id) in enumerate(ranked[:5])
        ]
    assert sorted(result_df.collect()) == expected


def test_search_handles_few_or_no_candidates(spark):
    pair_df = quantize_vectors(
        make_df(spark, [(1, [0.5, -0.01]), (2, [0.26, 1.0])], SCHEMA), steps=4
    )
    empty_df = make_df(spark, [], SCHEMA)
    assert sorted(build_index(pair_df).search(pair_df, k=20).collect()) == [
        (1, 1, 2, -2),
        (2, 1, 1, -2),
    ]
    assert build_index(empty_df).search(pair_df, k=3).count() == 0
    assert build_index(pair_df).search(empty_df, k=3).count() == 0
