"""Tests that ball-tree search returns exactly the same results as brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from coldhaul.llm import search
from tests.comparison import assert_same_rows
from tests.llm import corpus

VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scored = [
            (-sum(map(int.__mul__, query, v)), n) for n, v in rows if n != query_id
        ]
        hits += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scored)[:k], 1)
        ]
    return hits


@pytest.mark.parametrize("largest", [2, 10**9])
def test_matches_brute_force_across_shards_and_blocks(
    frame, monkeypatch, like_a_cluster, largest
):
    monkeypatch.setattr(search, "LEAF_ROWS", 4)
    vectors = np.random.default_rng(1).integers(-largest, largest + 1, (400, 4))
    vectors[::3], vectors[7] = vectors[0], 0
    rows = list(enumerate(vectors.tolist()))
    result_df = search.top_inner_products(
        frame(VECTOR_SCHEMA, rows[::7]),
        frame(VECTOR_SCHEMA, rows),
        k=9,
        shard_rows=25,
        block_rows=20,
    )
    assert_same_rows(result_df, reference_top_k(rows[::7], rows, 9))


def test_bounds_and_shared_kth_score_prune_candidates():
    rng = np.random.default_rng(2)
    centres = rng.integers(-500, 500, (40, 8))
    vectors = centres.repeat(500, axis=0) + rng.integers(-9, 9, (20_000, 8))
    queries = vectors[::200]
    ids = np.arange(len(vectors))
    baseline_hits = search.TopKHits(5, np.full(100, -(2**63)), np.zeros(100, int))
    baseline_cost = search.branch_and_bound(queries, None, vectors, ids, baseline_hits)
    assert (baseline_hits.scores == -np.sort(-queries @ vectors.T)[:, :5]).all()
    assert baseline_cost < 0.5 * len(queries) * len(vectors)

    thresholded_hits = search.TopKHits(
        5, baseline_hits.scores[:, 0] + 1, np.zeros(100, int)
    )
    assert (
        search.branch_and_bound(queries, None, vectors, ids, thresholded_hits)
        < baseline_cost
    )
    assert not len(thresholded_hits.hits()[0])


def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
        [1e12, 1.0],
    ]
    rows = [
        (1, [1.0, -0.26]),
        (1, [1.0, -0.26]),
        (2, [2.0]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(invalid_vectors, 10)
    floats_df = frame("vec_id int, embedding array<float>", rows)
    floats_df = corpus.with_conflicting_columns(floats_df, "score")
    vectors_df = floats_df.withColumn("embedding", search.quantise(col("embedding"), 4))
    valid_rows = [(1, [4, -2]), (2, [8]), (3, [])]
    assert_same_rows(
        search.top_inner_products(vectors_df, vectors_df),
        reference_top_k(valid_rows, valid_rows, 10),
    )
    assert (
        search.top_inner_products(vectors_df, vectors_df, skip_own_id=False).count()
        == 9
    )
    for inputs in (
        (vectors_df, frame(VECTOR_SCHEMA, [])),
        (frame(VECTOR_SCHEMA, []), vectors_df),
    ):
        assert search.top_inner_products(*inputs).collect() == []


def test_nearest_embeddings_matches_reference_sql(spark, datasets):
    corpus.assert_query_matches_sql(spark, datasets["large"], "nearest_embeddings")
