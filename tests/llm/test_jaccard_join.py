"""Tests that the Jaccard similarity join exactly matches a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import frames, jaccard_join, jobs
from rowtide.llm.set_relations import Family, iter_candidate_pairs
from rowtide.llm.shingles import shingle_sets
from tests.llm.support import (
    documents,
    brute_force_components,
    make_edge_case_documents,
    random_text,
    count_rows,
    shingles,
)


def expected_clusters(rows: list[tuple], width: int, threshold_percent: int) -> Counter:
    doc_shingles = [shingles(text, width) for _, text in rows]

    def is_linked(a: int, b: int) -> bool:
        overlap = len(doc_shingles[a] & doc_shingles[b])
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(doc_shingles[a]) + len(doc_shingles[b]) - overlap
        )

    components = brute_force_components([doc_id for doc_id, _ in rows], is_linked)
    return Counter(
        (row[0], len(shingle_set), component_id, degree)
        for row, shingle_set, (degree, component_id) in zip(
            rows, doc_shingles, components
        )
    )


def make_near_duplicates(num_copies: int, num_words: int, seed: int) -> list[str]:
    """Generate texts one edit away from an earlier text, so similarities straddle any threshold."""
    rng = random.Random(seed)
    texts = [random_text(num_words, seed).split()]
    for _ in range(num_copies):
        copy = list(rng.choice(texts))
        pos = rng.randrange(len(copy))
        copy[pos : pos + rng.randint(0, 2)] = rng.choices(
            ["x", "y", "Z"], k=rng.randint(0, 2)
        )
        texts.append(copy)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize("width", [1, 3, 5])
def test_shingle_hashing_preserves_set_sizes_and_overlaps(width):
    texts = [None, "", " ", "a", "A\x0b", "a b", "a  B c", "É", "é", "a\u00a0b", "a\0"]
    texts += ["ab c d e f"]
    texts += [
        "x" * 8,
        "x" * 9,
        "x" * 16,
        "abcdefgh12345678",
        "12345678abcdefgh",
        "a b a b a b a",
    ]
    hashes, offsets = shingle_sets(pa.array(texts), width)
    hashed_sets = [set(hashes[start:end]) for start, end in zip(offsets, offsets[1:])]
    expected_sets = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == [
        len(shingle_set) for shingle_set in expected_sets
    ]
    for a, b in combinations(range(len(texts)), 2):
        assert len(hashed_sets[a] & hashed_sets[b]) == len(
            expected_sets[a] & expected_sets[b]
        )


def test_family_overlaps_match_exact_intersection_sizes():
    texts = [*make_near_duplicates(12, 30, 1), random_text(9, 2)]
    hashes, offsets = shingle_sets(pa.array(texts), 2)
    members = pa.record_batch({"size": np.diff(offsets)})
    left = Family.of(members[:6], hashes, offsets[:7])
    right = Family.of(members[6:], hashes, offsets[6:])
    doc_shingles = [shingles(text, 2) for text in texts]
    assert left.overlaps(right).tolist() == [
        [len(a & b) for b in doc_shingles[6:]] for a in doc_shingles[:6]
    ]
    assert right.overlaps(right).tolist() == [
        [len(a & b) for b in doc_shingles[6:]] for a in doc_shingles[6:]
    ]


def test_block_skipping_yields_exactly_the_pairs_passing_both_filters():
    randint = random.Random(3).randint
    entries = sorted(
        (randint(0, 2), randint(20, 40), randint(0, 8)) for _ in range(200)
    )
    candidates = iter_candidate_pairs(*np.array(entries).T, Fraction(4, 5))
    expected = {
        (b, a)
        for (a, first), (b, second) in combinations(enumerate(entries), 2)
        if first[0] == second[0]
        and 9 * min(first[1] - first[2], second[1] - second[2])
        >= 4 * (first[1] + second[1])
    }
    assert {
        pair for probes, matches in candidates for pair in zip(probes, matches)
    } == expected


@pytest.mark.parametrize("width, percent, shuffled", [(3, 90, False), (5, 80, True)])
def test_join_matches_brute_force_with_small_families_and_tiles(
    spark, monkeypatch, width, percent, shuffled
):
    monkeypatch.setattr(jaccard_join, "_LIST_ENTRIES", 8)
    if shuffled:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    passage = random_text(60, 5)
    texts = make_near_duplicates(150, 120, 6) + make_near_duplicates(30, 25, 7)
    texts += [f"{passage} {random_text(seed % 12, seed)}" for seed in range(100, 160)]
    texts += [
        "a b",
        "A  b",
        "a",
        *(random_text(width - 1 + size, 8) for size in (7, 8, 9, 10)),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(), (None, texts[0])]
    result_df = jaccard_join.jaccard_join(
        documents(spark, rows), width, percent / 100, family_size=7
    )
    assert count_rows(result_df) == expected_clusters(rows, width, percent)


def test_shingle_groups_job_matches_brute_force(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert count_rows(jobs.shingle_groups(spark, sample_dir)) == expected_clusters(
        rows, 3, 90
    )


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    text = random_text(200, 1)
    edge_case_rows = make_edge_case_documents()
    docs_df = documents(
        spark, [(5, text), (3, f"{text} more"), (4, text.upper()), *edge_case_rows]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        {(3, f"{text} more"), *edge_case_rows}
    )


def test_empty_input_has_no_groups(spark):
    assert jaccard_join.jaccard_join(documents(spark, [])).count() == 0
