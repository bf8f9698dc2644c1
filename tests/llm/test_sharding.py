"""Tests that sharding gives exact shard sizes, preserves all rows and shuffles uniformly."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowtide.llm import jobs, sharding
from rowtide.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_documents, count_rows


def expected_slots(sizes: list[int]) -> Counter:
    return Counter(
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    )


@pytest.mark.parametrize("counts", [[0], [5, 0, 1000, 3], [3 * 10**10, 7, 10**11]])
def test_communication_matrix_has_exact_marginals(counts):
    matrix = sample_communication_matrix(np.array(counts), 16, np.random.default_rng(1))
    assert matrix.sum(axis=1).tolist() == counts
    assert matrix.min() >= 0 and np.ptp(matrix.sum(axis=0)) <= 1


@pytest.mark.parametrize("largest_urn", [10**9, 20])
def test_communication_matrix_counts_are_hypergeometric(monkeypatch, largest_urn):
    monkeypatch.setattr(sharding, "_LARGEST_URN", largest_urn)
    rng = np.random.default_rng(2)
    samples = [
        sample_communication_matrix(np.array([120, 280]), 4, rng)[0, 0]
        for _ in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(30, abs=0.3)
    assert np.var(samples) == pytest.approx(120 * 0.25 * 0.75 * 280 / 399, rel=0.1)


def test_shard_and_slot_are_uncorrelated_with_input_order(spark, tmp_path):
    input_df = spark.range(8003, numPartitions=5)
    sharded_df = shuffle_into_shards(input_df, 4, seed=1)
    assert count_rows(sharded_df, "shard", "slot") == expected_slots(
        [2001, 2001, 2001, 2000]
    )
    _, shard, slot = values = np.array(sorted(sharded_df.collect())).T
    assert np.abs(np.corrcoef(values)[0, 1:]).max() < 0.04
    assert np.mean(shard[1:] == shard[:-1]) == pytest.approx(0.25, abs=0.02)
    assert abs(np.corrcoef(slot[1:], slot[:-1])[0, 1]) < 0.04
    assert count_rows(shuffle_into_shards(input_df, 4, seed=1)) == count_rows(
        sharded_df
    )
    assert count_rows(shuffle_into_shards(input_df, 4, seed=2)) != count_rows(
        sharded_df
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [n for f in files for n in pq.read_table(f)["slot"].to_pylist()] == list(
        range(2000)
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_sharding_preserves_edge_case_rows(spark, rows):
    sharded_df = shuffle_into_shards(documents(spark, rows), 16)
    assert count_rows(sharded_df, "shard", "slot") == expected_slots([1] * len(rows))
    assert count_rows(sharded_df, "doc_id", "text", "row") == Counter(
        (*row, "mine") for row in rows
    )


def test_shard_assignment_includes_every_document(spark, sample_dir):
    docs = jobs.read_table(spark, sample_dir, "documents").collect()
    assignments_df = jobs.shard_assignment(spark, sample_dir)
    assert count_rows(assignments_df, "doc_id", "size", "text_crc32") == Counter(
        (doc.doc_id, len(doc.text.encode()) + 1, zlib.crc32(doc.text.encode()))
        for doc in docs
    )
    assert count_rows(assignments_df, "shard", "slot") == expected_slots(
        [len(docs[n::16]) for n in range(16)]
    )
