"""Tests that repeated substring removal exactly matches a brute-force sliding-window count."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import frames, jobs, repeats
from rowtide.llm.repeats import drop_repeats, remove_repeats
from rowtide.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    count_rows,
)


def expected_rows(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        mask = bytearray(len(text))
        for pos in range(len(text) - length + 1):
            if counts[text[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        results.append(
            (
                doc_id,
                spans,
                bytes(byte for byte, is_repeated in zip(text, mask) if not is_repeated),
            )
        )
    return results


def expected_passages(rows: list[tuple], length: int) -> list[tuple]:
    texts = [re.sub(rb"\s", b" ", (text or "").encode()) for _, text in rows]
    words_by_doc = [list(re.finditer(rb"\S+", text)) for text in texts]
    windows_by_doc = [
        [(first.start(), last.end()) for first, last in zip(words, words[length - 1 :])]
        for words in words_by_doc
    ]
    counts = Counter(
        text[start:end]
        for text, windows in zip(texts, windows_by_doc)
        for start, end in windows
    )
    results = []
    for text, windows in zip(texts, windows_by_doc):
        mask = bytearray(len(text))
        for start, end in windows:
            if counts[text[start:end]] > 1:
                mask[start:end] = b"x" * (end - start)
        results.append(tuple(run.span() for run in re.finditer(b"x+", mask)))
    return results


def removed(docs_df, *args) -> Counter:
    rows = remove_repeats(docs_df, *args).select("doc_id", "spans", "kept").collect()
    return Counter(
        (doc_id, tuple(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@pytest.mark.parametrize("seed", range(4))
def test_sort_suffixes_returns_sorted_order_and_lcp_array(seed):
    rng = random.Random(seed)
    parts = [
        b"\0",
        b"\xff",
        b"ab",
        b"a" * 40,
        b"the same long and repeated run of bytes",
    ]
    text = b"".join(rng.choices(parts, k=60))
    starts = np.arange(len(text))
    stops = np.minimum(
        starts + rng.choices([0, 5, 7, 28, 90, 900], k=len(text)), len(text)
    )
    buckets = starts // 400
    order, lcp = sort_suffixes(np.frombuffer(text, np.uint8), starts, stops, buckets)
    suffixes = [(buckets[n], text[starts[n] : stops[n]]) for n in order]
    assert suffixes == sorted(suffixes) and sorted(order) == starts.tolist()
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix([a[1], b[1]])) if a[0] == b[0] else -1
        for a, b in zip(suffixes, suffixes[1:])
    ]


@pytest.mark.parametrize(
    "length, bucket_size, shuffled", [(400, 4, False), (24, 512, True)]
)
def test_repeated_spans_match_brute_force(
    spark, monkeypatch, length, bucket_size, shuffled
):
    if shuffled:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(1)
    passage = random_text(200, 1)
    other_text = random_text(300, 2)
    texts = [
        random_text(rng.randrange(40), 100 + n)
        + passage[rng.randrange(500) :][:size]
        + "é" * (n % 3)
        for n, size in enumerate(rng.choices(range(350, 800), k=60))
    ]
    texts += ["".join(rng.choices(["ab" * 9, "abc", "a" * 30], k=70)) for _ in range(6)]
    texts += [
        other_text[:length],
        f"#{other_text[:length]}#",
        other_text[-length + 1 :],
        other_text[-length + 1 :],
    ]
    texts += [
        random_text(90, 3) * 2,
        other_text[600:800],
        other_text[800:1000],
        other_text[600:1000],
    ]
    rows = [*enumerate(texts), *make_edge_case_documents(), (0, random_text(99, 4))]
    rows.append((None, random_text(30_000, 77)[65_000:66_000]))
    assert removed(documents(spark, rows), length, bucket_size) == Counter(
        expected_rows(rows, length)
    )


def test_long_periodic_text_avoids_sorting_every_window(spark):
    rows = [
        (
            1,
            f"{random_text(9, 1)}{'a' * 300_000}!{'aaaaaaaaaaab ' * 9000}{random_text(99, 2)}",
        )
    ]
    segment_batches = repeats._split_byte_segments(pa.array([rows[0][1]]), 400, 301)
    assert sum(batch.shape[1] for batch in segment_batches) < 2000
    assert removed(documents(spark, rows)) == Counter(expected_rows(rows, 400))


def test_repeat_removal_job_matches_brute_force(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = [len(text.encode()) for _, text in rows]
    assert count_rows(jobs.repeat_removal(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, spans, kept_bytes), size in zip(expected_rows(rows, 400), sizes)
    )


@pytest.mark.parametrize(
    "words, bucket_size, shuffled", [(50, 4, False), (3, 512, True)]
)
def test_repeated_passages_match_brute_force(
    spark, monkeypatch, words, bucket_size, shuffled
):
    if shuffled:
        monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    rng = random.Random(2)
    passage = random_text(150, 1).split()
    texts = [
        rng.choice([" ", " ", "\n", "\t", "\v", "\f", "\r\n"]).join(
            [
                random_text(rng.randrange(40), 100 + n),
                *passage[rng.randrange(70) :][:size],
            ]
        )
        + "é" * (n % 3)
        for n, size in enumerate(rng.choices(range(45, 80), k=80))
    ]
    texts += [
        " ".join(rng.choices(["a b " * 9, "a", "a " * 30], k=40)) for _ in range(6)
    ]
    at_threshold = random_text(words, 2)
    below_threshold = random_text(words - 1, 3)
    boundary_text = random_text(words, 4)
    texts += [
        at_threshold,
        f"# {at_threshold} #",
        below_threshold,
        below_threshold,
        boundary_text,
        f"x{boundary_text}",
        f"{boundary_text}\u00a0",
    ]
    long_word_text = " ".join(word * 99 for word in random_text(70, 5).split())
    long_text = random_text(70_000, 6)
    texts += [
        long_word_text,
        f"a {long_word_text}",
        long_text,
        " ".join(long_text.split()[65_500:65_600]),
        " " * 500,
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_documents(),
        (0, random_text(60, 7) * 2),
        (1, "z " * 9000),
    ]
    result_df = remove_repeats(documents(spark, rows), 400, bucket_size, words)
    assert Counter(
        (
            doc_id,
            tuple(map(tuple, spans)),
            bytes(kept_bytes),
            tuple(map(tuple, passages)),
        )
        for doc_id, spans, kept_bytes, passages in result_df[
            "doc_id", "spans", "kept", "passages"
        ].collect()
    ) == Counter(
        (*row, passages)
        for row, passages in zip(
            expected_rows(rows, 400), expected_passages(rows, words)
        )
    )


@pytest.mark.parametrize("rows", [[], [(1, "x" * 500), (2, " " * 500), (3, None)]])
def test_finds_no_passages_below_word_threshold(spark, rows):
    results = remove_repeats(documents(spark, rows), passage_words=50).collect()
    assert [row.passages for row in results] == [[]] * len(rows)


def test_repeat_report_matches_brute_force(spark, sample_dir):
    rows = (
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    sizes = [len(text.encode()) for _, text in rows]
    passage_stats = [
        (sum(end - start for start, end in spans), len(spans))
        for spans in expected_passages(rows, 50)
    ]
    assert count_rows(jobs.repeat_report(spark, sample_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            *stats,
        )
        for (doc_id, spans, kept_bytes), size, stats in zip(
            expected_rows(rows, 400), sizes, passage_stats
        )
    )


def test_drop_repeats_respects_character_boundaries_and_drops_emptied_documents(spark):
    passage = random_text(30, 1)
    rows = [
        (1, f"a {passage}é b"),
        (2, f"c{passage}è d"),
        (3, passage),
        (4, ""),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_repeats(docs_df, 100)
    assert deduplicated_df.columns == docs_df.columns
    assert set(count_rows(deduplicated_df, "doc_id", "text")) == {
        (1, "a  b"),
        (2, "c d"),
        (4, ""),
        (None, None),
    }
    assert set(count_rows(deduplicated_df, "spans", "rest")) == {("mine", "mine")}


def test_empty_input_has_no_repeats(spark):
    assert not removed(documents(spark, []))
