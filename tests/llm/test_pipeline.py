"""Tests that each corpus pipeline stage removes exactly the bad data injected for that stage."""

import string
from collections import Counter

import pytest

import corpus_pipeline
from rowtide.llm.jobs import read_table
from rowtide.session import truncate_lineage
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    count_rows,
)

# Made-up placeholder for toxic language.
INSULT = "grumblewit"
PASSAGE = random_text(51, 1)
ITEM = random_text(25, 2)
# Some clean documents share boilerplate that is too short to count as a repeated passage.
CLEAN_DOCS = [
    (n, f"{random_text(100, 100 + n)} {random_text(40 * (n > 50), 6)}")
    for n in range(60)
]
TOXIC_DOCS = [
    (n, f"{random_text(60, 100 + n)} {INSULT} {random_text(40, 900 + n)}")
    for n in range(60, 80)
]
DUPLICATE_DOCS = [(200, CLEAN_DOCS[0][1]), (201, f"{CLEAN_DOCS[1][1]} and more")]
REPEATED_PASSAGE_DOCS = [
    (300, f"{random_text(70, 3)}!{PASSAGE}"),
    (301, f"{PASSAGE}?{random_text(70, 4)}"),
]
ONE_LETTER, _, REPEATED_ROW = make_edge_case_documents()[5:8]
CONTAMINATED_DOCS = [(400, f"{random_text(70, 5)} {ITEM.upper()}.")]


def write_folder(spark, folder, rows) -> str:
    labels = [
        (doc_id, int(INSULT in text)) for doc_id, text in CLEAN_DOCS + TOXIC_DOCS[:15]
    ]
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) AS n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> list:
    """Return the input documents followed by the output of each stage."""
    rows = [
        *CLEAN_DOCS,
        *TOXIC_DOCS,
        *DUPLICATE_DOCS,
        *REPEATED_PASSAGE_DOCS,
        *CONTAMINATED_DOCS,
        *make_edge_case_documents(),
    ]
    folder = write_folder(spark, tmp_path_factory.mktemp("corpus"), rows)
    stage_dfs = [read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(truncate_lineage(stage(spark, stage_dfs[-1], folder)))
    return stage_dfs


@pytest.mark.parametrize(
    "stage, gone, new",
    [
        (1, TOXIC_DOCS, []),
        (2, [*DUPLICATE_DOCS, REPEATED_ROW], []),
        (
            3,
            [*REPEATED_PASSAGE_DOCS, ONE_LETTER],
            [(n, text.replace(PASSAGE, "")) for n, text in REPEATED_PASSAGE_DOCS],
        ),
        (4, CONTAMINATED_DOCS, []),
    ],
    ids=[name for name, _ in corpus_pipeline.STAGES[:-1]],
)
def test_filter_stage_changes_only_targeted_rows(outputs, stage, gone, new):
    before, after = (
        count_rows(df, "doc_id", "text") for df in outputs[stage - 1 : stage + 1]
    )
    assert (before - after, after - before) == (Counter(gone), Counter(new))
    assert outputs[stage].dtypes == outputs[0].dtypes
    assert outputs[stage].filter("n_chars IS DISTINCT FROM length(text)").isEmpty()


@pytest.mark.parametrize(
    "passage, shorter",
    [
        (
            " ".join(string.ascii_letters[:50]),
            " ".join(string.ascii_letters[:2:-1]) + "long",
        ),
        (
            random_text(99, 7).replace(" ", "")[:400],
            random_text(99, 8).replace(" ", "")[:399],
        ),
    ],
    ids=["short_words", "unspaced"],
)
def test_repeated_passage_threshold_is_50_words_or_400_bytes(spark, passage, shorter):
    rows = [
        (1, f"({passage})"),
        (2, f"[{passage}]"),
        (3, f"({shorter})"),
        (4, f"[{shorter}]"),
    ]
    deduplicated_df = corpus_pipeline.without_repeats(spark, documents(spark, rows), "")
    assert count_rows(deduplicated_df, "doc_id", "text") == Counter(
        [(1, "()"), (2, "[]"), *rows[2:]]
    )


def test_packs_all_remaining_documents(outputs):
    doc_starts_df = outputs[-1].selectExpr("inline(boundaries)").filter("start = 0")
    assert count_rows(doc_starts_df, "doc_id") == count_rows(outputs[-2], "doc_id")


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path, [])).count() == 0
