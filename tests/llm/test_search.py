"""Tests for top-k search against a brute-force Python reference."""

import math
import random

import pytest
from pyspark.sql.functions import col

from streetpulse.llm.queries import nearest_embeddings
from streetpulse.llm.search import quantise, top_k_search
from tests.llm.corpora import with_clashing_columns
from tests.support.results import assert_same_rows, collect_dicts, collect_sorted_tuples


def make_vectors_df(spark, rows):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<double>"
    )
    return with_clashing_columns(
        embeddings_df.select("vec_id", quantise(col("embedding")).alias("terms"))
    )


def brute_force_top_k(vectors: dict, query_ids, k=5):
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in query_ids:
        scored_candidates = [
            (
                -sum(map(int.__mul__, quantised[query_id], quantised[candidate_id])),
                candidate_id,
            )
            for candidate_id in quantised
            if candidate_id != query_id
        ]
        results += [
            (query_id, rank, candidate_id, -negated_score)
            for rank, (negated_score, candidate_id) in enumerate(
                sorted(scored_candidates)[:k], 1
            )
        ]
    return sorted(results)


def test_sample_embeddings(spark, sample):
    assert_same_rows(
        collect_dicts(nearest_embeddings(spark, sample.data_dir)),
        sample.rows("nearest_embeddings"),
    )


@pytest.mark.parametrize("per_block", [40, 10_000])
def test_handles_ties_and_sparse_or_invalid_vectors(spark, per_block):
    rng = random.Random(0)
    valid_vectors = [
        [rng.uniform(-1, 1) * (rng.random() < 0.1) for _ in range(30)]
        for _ in range(150)
    ]
    valid_vectors += [[0.5, -0.25, 1e-9, -1e-9]] * 80 + [
        [],
        [0.0] * 30,
        [-3.0] * 40,
        [4e6, 3e6],
        [-4e6, 2e6],
    ]
    vectors = dict(zip(rng.sample(range(-500, 500), len(valid_vectors)), valid_vectors))
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan],
        [math.inf, 1.0],
        [-math.inf],
        [1e300],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 1000),
        (None, [9.0]),
        next(iter(vectors.items())),
    ]
    vectors_df = make_vectors_df(spark, rows)
    result_df = top_k_search(
        vectors_df,
        vectors_df,
        queries_per_block=per_block,
        candidates_per_block=per_block,
    )
    assert collect_sorted_tuples(result_df) == brute_force_top_k(vectors, vectors)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, count):
    vectors = {n: [n - 1.0] for n in range(count)}
    vectors_df = make_vectors_df(spark, list(vectors.items()))
    assert collect_sorted_tuples(
        top_k_search(vectors_df, vectors_df)
    ) == brute_force_top_k(vectors, vectors)
