"""Tests that binary quantization gives unbiased cosine estimates and that links match brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from rowtide.llm import embedding_dedup, jobs
from rowtide.llm.embedding_dedup import Hashing, group_similar_embeddings
from tests.llm.support import count_rows, table


def make_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def unit(values: np.ndarray) -> np.ndarray:
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def make_vector_pairs(
    cosine: float, num_pairs: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    first, noise = map(
        unit, np.random.default_rng(seed).standard_normal((2, num_pairs, 48))
    )
    orthogonal = unit(noise - (noise * first).sum(axis=1, keepdims=True) * first)
    return first, cosine * first + math.sqrt(1 - cosine**2) * orthogonal


def test_cosine_estimates_are_unbiased_and_match_standard_error():
    first, second = make_vector_pairs(0.9, 1, seed=1)
    z_scores = []
    for seed in range(800):
        rotation = embedding_dedup.rotation(seed, 48)
        codes, factors = embedding_dedup.quantize(first @ rotation)
        error = (
            embedding_dedup.estimate_cosines(codes, factors, second @ rotation)[0] - 0.9
        )
        z_scores.append(error / embedding_dedup.standard_error(factors, 64, 0.9))
    assert abs(np.mean(z_scores)) < 0.12
    assert np.std(z_scores) == pytest.approx(1, abs=0.1)


@pytest.mark.parametrize("buckets", [200, 100_000])
def test_lsh_maintains_recall_as_bucket_count_grows(buckets):
    lsh = Hashing.tuned(buckets, 0.9, 0.99, seed=0)
    first_buckets, second_buckets = map(
        lsh.buckets, make_vector_pairs(0.9, 2000, seed=2)
    )
    assert (first_buckets == second_buckets).any(axis=1).mean() > 0.975
    assert (first_buckets == np.roll(second_buckets, 1, axis=0)).mean() < 20 / buckets


def test_recall_against_brute_force_with_dense_near_duplicate_cluster(spark):
    above_threshold = make_vector_pairs(0.9001, 400, seed=3)
    below_threshold = make_vector_pairs(0.8999, 200, seed=4)
    dense_cluster = unit(
        np.ones(48) + 0.1 * np.random.default_rng(5).standard_normal((600, 48))
    )
    vectors = np.vstack(
        [*above_threshold, *below_threshold, dense_cluster, dense_cluster[:5]]
    )
    result_df = group_similar_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), bucket_size=32
    )
    _, link_counts, component_ids, is_kept = np.array(sorted(result_df.collect())).T
    expected_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (link_counts <= expected_counts).all() and link_counts[
        :800
    ].sum() >= 0.98 * expected_counts[:800].sum()
    assert (link_counts[1200:] == expected_counts[1200:]).all() and set(
        component_ids[1200:]
    ) == {1200}
    assert (is_kept == (component_ids == np.arange(len(vectors)))).all()


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [1e-300, 2e-300]),
        (23, [1.0, 2.0, 0.0]),
    ]
    rows += [
        (24, [-1.0]),
        (24, [-1.0]),
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors),
    ]
    expected = [
        (20, 2, 20, True),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
    ]
    expected += [(24, 1, 24, True), (24, 1, 24, True), (None, 0, None, True)]
    expected += [(n, 0, n, True) for n in range(len(invalid_vectors))]
    assert count_rows(
        group_similar_embeddings(make_embeddings_df(spark, rows))
    ) == Counter(expected)


def test_empty_input_has_no_groups(spark):
    assert group_similar_embeddings(make_embeddings_df(spark, [])).count() == 0


def test_embedding_duplicates_job_matches_brute_force(spark, sample_dir):
    rows = jobs.read_table(spark, sample_dir, "embeddings").collect()
    vectors = unit(np.array([row.embedding for row in rows]))
    expected = zip(
        (row.vec_id for row in rows), (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    )
    result_df = jobs.embedding_duplicates(spark, sample_dir)
    assert count_rows(result_df, "vec_id", "n_links") == Counter(expected)
