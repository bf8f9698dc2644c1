"""Tests that token files and packed sequences round-trip the tokenizer's ids exactly."""

import json
import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rowtide.llm import jobs, packing
from rowtide.llm.grammar import Grammar
from rowtide.llm.packing import pack_sequences
from rowtide.llm.token_files import TokenFile, read_token_files, write_token_files
from rowtide.llm.tokens import Encoder, Vocabulary
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    count_rows,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return jobs.training_vocabulary()


def reference_token_ids(vocabulary: Vocabulary, texts) -> list[bytes]:
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    encoded = (
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    )
    return [np.array([*ids, vocabulary.end_id], "<u4").tobytes() for ids in encoded]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    vocabulary = Vocabulary.load(name, end_id=2)
    rng = random.Random(1)
    fragments = [
        *"aZs.,'! \n\t\x1c\u00a0\u2003\u0301éΣİ7😀\0",
        "...",
        "'re",
        "<|endoftext|>",
        "word",
    ]
    texts = [
        None,
        "",
        " ",
        "a",
        ".",
        *("".join(rng.choices(fragments, k=30)) for _ in range(500)),
    ]
    alphabet = [*map(chr, range(0x41, 0x520)), *" " * 300]
    texts += ["".join(rng.choices(alphabet, k=200)) for _ in range(100)]
    encoder = Encoder(vocabulary)
    for batch in (texts[:3], texts, texts[::-1]):
        ids, offsets = encoder.encode(pa.array(batch))
        actual = [
            ids[start:stop].astype("<u4").tobytes()
            for start, stop in zip(offsets, offsets[1:])
        ]
        assert actual == reference_token_ids(vocabulary, batch)


@pytest.mark.parametrize(
    "ids",
    [
        [7],
        [3] * 1001,
        [1, 2, 3] * 500,
        [70_000, 5, 65_535] * 50,
        np.random.default_rng(1).integers(3, size=5000),
        np.random.default_rng(2).zipf(1.5, size=50_000) % 49_408,
    ],
)
def test_grammar_expands_arbitrary_ranges(ids):
    ids, rng = np.array(ids), random.Random(1)
    grammar = Grammar.from_bytes(Grammar.of(ids).to_bytes())
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    for start in rng.choices(range(len(ids)), k=20):
        stop = rng.randint(start + 1, len(ids))
        assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_builds_nested_rules():
    grammar = Grammar.of(np.tile(np.arange(64), 100))
    assert len(grammar.sequence) < 100 and grammar.lengths.max() >= 64


def test_grammar_compresses_infrequent_repeated_passage_to_one_symbol():
    passage = np.arange(64)
    fillers = np.arange(100, 50_100).reshape(5, -1)
    ids = np.concatenate([part for filler in fillers for part in (filler, passage)])
    grammar = Grammar.of(ids)
    assert len(grammar.sequence) == fillers.size + 5
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()


def test_token_files_store_all_rows_sorted_by_doc_id(spark, vocabulary, tmp_path):
    rows = [
        (50 - n, random_text(n * 9, n)) for n in range(40)
    ] + make_edge_case_documents()
    write_token_files(documents(spark, rows), str(tmp_path), vocabulary, shard_ids=4096)
    (tmp_path / "part-00000000-lost.repair").write_bytes(b"left by a failed attempt")
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = zip(
        (row[0] for row in rows),
        reference_token_ids(vocabulary, (row[1] for row in rows)),
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in actual) == Counter(expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(r[0] for r in rows if r[0]),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]

    entry = max(
        json.loads((tmp_path / "manifest.json").read_text()), key=lambda e: e["items"]
    )
    token_stream = np.frombuffer(b"".join(row.ids for row in actual), "<u4")[
        entry["start"] :
    ]
    with pa.OSFile(str(tmp_path / entry["name"])) as file:
        assert (
            TokenFile(file).ids(4000, 9000).tolist() == token_stream[4000:9000].tolist()
        )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(tmp_path), vocabulary)


def test_rejects_truncated_token_file():
    with pytest.raises(ValueError, match="whole token file"):
        TokenFile(pa.BufferReader(b"too short"))


def test_packed_sequences_are_full_and_boundaries_reconstruct_documents(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(packing, "_IDS_AT_ONCE", 1000)
    rows = [(n, random_text(n * 3, n)) for n in range(40)] + make_edge_case_documents()
    packed_df = pack_sequences(documents(spark, rows), vocabulary, length=128, pad_id=9)
    *full_sequences, last = sequences = packed_df.orderBy("sequence_id").collect()
    assert [row.sequence_id for row in sequences] == list(range(len(sequences)))
    assert {row.n_tokens for row in full_sequences} == {128}
    assert np.frombuffer(last.ids, "<u4")[last.n_tokens :].tolist() == [9] * (
        128 - last.n_tokens
    )
    reconstructed = []
    for row in sequences:
        lengths = [segment.length for segment in row.boundaries]
        assert [s.offset for s in row.boundaries] + [row.n_tokens] == [
            0,
            *accumulate(lengths),
        ]
        for segment in row.boundaries:
            if segment.start == 0:
                reconstructed.append([segment.doc_id, 4 * segment.doc_tokens, b""])
            assert len(reconstructed[-1][2]) == 4 * segment.start
            reconstructed[-1][2] += row.ids[4 * segment.offset :][: 4 * segment.length]
    expected = zip(rows, reference_token_ids(vocabulary, (row[1] for row in rows)))
    assert Counter(map(tuple, reconstructed)) == Counter(
        (row[0], len(ids), ids) for row, ids in expected
    )


def test_empty_input_produces_no_tokens(spark, vocabulary, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), vocabulary)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert pack_sequences(documents(spark, []), vocabulary).count() == 0


def test_job_checksums_match_reference_token_ids(spark, vocabulary, sample_dir):
    rows = jobs.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ids_by_doc = dict(
        zip(
            (row.doc_id for row in rows),
            reference_token_ids(vocabulary, (r.text for r in rows)),
        )
    )
    start_offsets = accumulate(
        (len(data) // 4 for data in ids_by_doc.values()), initial=0
    )
    assert count_rows(jobs.token_file_index(spark, sample_dir)) == Counter(
        (doc_id, start, len(data) // 4, zlib.crc32(data))
        for (doc_id, data), start in zip(ids_by_doc.items(), start_offsets)
    )
    segments = jobs.packed_pieces(spark, sample_dir).collect()
    assert 4 * sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        expected_bytes = ids_by_doc[segment.doc_id][4 * segment.start :][
            : 4 * segment.length
        ]
        assert (
            segment.ids_crc32 == zlib.crc32(expected_bytes)
            and segment.offset + segment.length <= 4096
        )
