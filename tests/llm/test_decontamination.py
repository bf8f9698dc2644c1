"""Tests that decontamination finds exact and edited benchmark items without false positives."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rowtide.llm import gram_filter, jobs
from rowtide.llm.decontamination import BenchmarkIndex, drop_contaminated, find_leaks
from rowtide.llm.edit_index import embed, min_substring_edit_distance
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    count_rows,
    table,
)


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def reference_edit_distance(item: bytes, text: bytes) -> int:
    row = [0] * (len(text) + 1)
    for i, item_byte in enumerate(item, start=1):
        prev_row, row = row, [i]
        for j, text_byte in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (item_byte != text_byte),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


# Inject synthetic typos: random insertions, substitutions and deletions.
def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos, (inserted, num_deleted) = rng.randrange(len(text)), rng.choice(
            [("q", 0), ("q", 1), ("", 1)]
        )
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


# Generate synthetic text from random Chinese characters.
def unspaced(length: int, rng: random.Random) -> str:
    return "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(length))


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(1)
    for _ in range(300):
        item, text = (bytes(rng.choices(b"abc", k=rng.randint(n, 80))) for n in (1, 0))
        assert min_substring_edit_distance(item, text) == reference_edit_distance(
            item, text
        )


def test_random_walk_embedding_realigns_shifted_strings():
    text = random_text(60, 1).encode()
    windows = np.array(
        [list(text[:200]), list(text[:20] + text[21:201]), list(text[100:300])]
    )
    step_tables = np.random.default_rng(1).integers(
        2, size=(50, 400, 256), dtype=np.uint8
    )
    embeddings = np.array([embed(windows, step_table) for step_table in step_tables])
    near_distance, far_distance = (
        np.median((embeddings[:, :, 0] != embeddings[:, :, n]).sum(axis=1))
        for n in (1, 2)
    )
    assert near_distance < 20 and far_distance > 300


def test_meets_target_recall_with_max_allowed_edits():
    rng = random.Random(2)
    items = [random_text(num_words, num_words) for num_words in range(12, 112)]
    index = BenchmarkIndex(
        pa.table({"item_id": range(100), "text": items}), 0.06, 0.99, seed=0
    )
    injected_items = [items[n % 100] for n in range(600)]
    copies = [
        add_typos(item, int(0.06 * len(item)) - 1, rng) for item in injected_items
    ]
    texts = [
        f"{random_text(20, 1000 + n)} {copy} {random_text(9, 2000 + n)}"
        for n, copy in enumerate(copies)
    ]
    matches = index.search(pa.array(texts))
    assert set(matches) <= {
        (row, item.encode()) for row, item in enumerate(injected_items)
    }
    assert len(matches) >= 0.98 * len(injected_items)
    for (row, item), edits in list(matches.items())[::40]:
        assert edits == reference_edit_distance(
            item, " ".join(texts[row].split()).encode()
        )


def test_finds_item_inside_unspaced_paragraph(spark):
    rng = random.Random(3)
    item, prefix, suffix = (unspaced(length, rng) for length in (60, 700, 500))
    docs_df = documents(
        spark, [(1, f"{prefix}。{item}。{suffix}"), (2, prefix + suffix)]
    )
    items_df = benchmark(spark, [(7, item)])
    assert count_rows(
        find_leaks(docs_df, items_df), "doc_id", "item_id", "edits"
    ) == Counter([(1, 7, 0)])
    assert count_rows(drop_contaminated(docs_df, items_df), "doc_id") == Counter([(2,)])


def test_finds_exact_match_at_any_offset():
    rng = random.Random(4)
    items = [unspaced(n, rng) for n in (1, 2, 5, 30, 200)] + [
        random_text(n, n) for n in (1, 2, 3, 9)
    ]
    index = BenchmarkIndex(
        pa.table({"item_id": range(9), "text": items}), 0.06, 0.99, seed=0
    )
    paddings = ["", "z", "é", "z" * 40, unspaced(3, rng), unspaced(300, rng)]
    texts = [
        prefix + item + suffix
        for item in items
        for prefix in paddings
        for suffix in paddings
    ]
    expected = {
        (row, item.encode()): 0
        for row, text in enumerate(texts)
        for item in items
        if item in text
    }
    assert index.search(pa.array(texts)) == expected


def test_meets_target_recall_for_edited_copies_in_unspaced_text():
    rng = random.Random(5)
    items = [unspaced(length, rng) for length in range(20, 120)]
    texts = []
    index = BenchmarkIndex(
        pa.table({"item_id": range(100), "text": items}), 0.06, 0.99, seed=0
    )
    for chars in map(list, items * 3):
        for pos in rng.sample(range(len(chars)), int(0.06 * len(chars))):
            chars[pos] = rng.choice(
                ["", unspaced(1, rng), chars[pos] + unspaced(1, rng)]
            )
        texts.append(unspaced(150, rng) + "".join(chars) + unspaced(50, rng))
    matches = index.search(pa.array(texts))
    assert set(matches) <= {(row, item.encode()) for row, item in enumerate(items * 3)}
    assert len(matches) >= 0.98 * len(texts)


def test_finds_reworded_and_truncated_copies(spark):
    items, copies = [(n, random_text(40, n)) for n in range(20)], []
    for item_id, item in items:
        words = item.split()
        # Simulate rewording by replacing three words.
        reworded = [
            "other" if pos in (7, 19, 31) else word for pos, word in enumerate(words)
        ]
        copies += [(item_id, " ".join(reworded)), (item_id, " ".join(words[:36]))]
    leaks_df = find_leaks(documents(spark, copies), benchmark(spark, items))
    assert count_rows(leaks_df, "doc_id", "item_id") == Counter(
        (n, n) for n, _ in copies
    )


@pytest.mark.parametrize("share", [0, 0.06, 0.15, 0.2])
def test_ngram_filter_has_no_false_negatives_with_max_allowed_edits(monkeypatch, share):
    monkeypatch.setattr(gram_filter, "_HASHED_AT_ONCE", 100)
    monkeypatch.setattr(gram_filter, "_MOST_HITS", 300)
    rng = random.Random(6)
    for n in range(300):
        items = [random_text(1 + n % 60, seed) for seed in (n, 1000 + n)]
        max_edits = [int(share * len(item)) for item in items]
        prefix = "7" * rng.randrange(900)
        copy = add_typos(items[n % 2], max_edits[n % 2], rng)
        data = np.frombuffer((prefix + copy + "7" * (n % 3)).encode(), np.uint8)
        ngram_filter = gram_filter.NGramFilter(
            [item.encode() for item in items], max_edits
        )
        starts = len(prefix) + np.arange(len(copy))
        assert ngram_filter.passing(data, starts, 1).tolist() == starts.tolist()


def test_handles_edge_case_rows_and_multiple_blocks(spark):
    item = random_text(40, 1)
    long_item = random_text(900, 2)
    items = [
        (1, item),
        (2, long_item),
        (None, "Äé 😀"),
        (4, None),
        (5, ""),
        (6, "?!"),
        (7, item),
    ]
    midpoint = len(item) // 2
    rows = [
        (1, f"{random_text(50, 3)}. {item.upper().replace(' ', ',\n')}!"),
        (2, f"{random_text(20_000, 4)} {long_item[:2000]}q{long_item[2000:]}"),
        (None, f"glued{item}on"),
        (3, f"{random_text(9, 5)} {item[:midpoint]}"),
        (4, f"{item[midpoint:]} {random_text(9, 6)}"),
        *make_edge_case_documents(),
    ]
    docs_df = documents(spark, rows)
    leaks_df = find_leaks(docs_df, benchmark(spark, items), block_bytes=2000)
    expected = [
        (1, 1, 0),
        (1, 7, 0),
        (2, 2, 1),
        (None, 1, 0),
        (None, 7, 0),
        (9004, None, 0),
    ]
    assert count_rows(leaks_df, "doc_id", "item_id", "edits") == Counter(expected)
    clean_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert clean_df.columns == docs_df.columns
    assert count_rows(clean_df, "doc_id", "text") == Counter(
        row for row in rows[3:] if row[0] != 9004
    )


def test_empty_inputs_have_no_leaks(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, [(1, "a b")])).count() == 0
    assert find_leaks(documents(spark, [(1, "a b")]), benchmark(spark, [])).count() == 0
    assert (
        find_leaks(documents(spark, [(1, None)]), benchmark(spark, [(1, "a")])).count()
        == 0
    )


def test_benchmark_leaks_job_matches_substring_search(spark, larger_dir):
    docs = jobs.read_table(spark, larger_dir, "documents").collect()
    items = jobs.read_table(spark, larger_dir, "benchmark").collect()
    texts = {doc.doc_id: doc.text.lower() for doc in docs}
    expected = [
        (doc_id, item.item_id)
        for item in items
        for doc_id, text in texts.items()
        if item.text.lower() in text
    ]
    assert expected
    assert count_rows(
        jobs.benchmark_leaks(spark, larger_dir), "doc_id", "item_id"
    ) == Counter(expected)
