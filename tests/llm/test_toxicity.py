"""Tests that the compression classifier detects toxic documents outside its training set."""

import random

import pytest

from rowtide.llm import jobs
from rowtide.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    count_rows,
    table,
)

# Synthetic placeholders for abusive terms.
INSULTS = ["grumblewit", "snarkface", "blorthead"]
WORDS = random_text(300, 1).split()


def labels(spark, rows):
    return table(spark, rows, "doc_id long, toxic int")


def text(seed: int, toxic: bool, num_words: int = 60) -> str:
    rng = random.Random(seed)
    words = rng.choices(WORDS, k=num_words) + rng.choices(
        INSULTS, k=toxic * rng.randint(1, 3)
    )
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def lessons() -> tuple[list, list]:
    label_rows = [(n, int(n % 6 == 0)) for n in range(300)]
    return [
        (n, text(n, toxic, 10 + n * 7 % 400)) for n, toxic in label_rows
    ], label_rows


def test_detects_single_insult_at_end_of_long_text(spark, lessons):
    train_rows, label_rows = lessons
    long_text = text(1, False, 30_000)
    unseen_rows = [
        (1000, long_text),
        (1001, f"{long_text} SNARKFACE!"),
        (None, text(2, True)),
        (None, ""),
    ]
    docs_df = documents(spark, [*train_rows, *unseen_rows])
    filtered_df = drop_toxic(
        docs_df,
        labels(spark, [*label_rows, *label_rows, (None, 1), (1000, None), (5000, 1)]),
    )
    assert filtered_df.columns == docs_df.columns
    non_toxic_rows = [
        row for row, (_, toxic) in zip(train_rows, label_rows) if not toxic
    ]
    assert set(count_rows(filtered_df, "doc_id", "text")) == {
        *non_toxic_rows,
        unseen_rows[0],
        unseen_rows[3],
    }


def test_edge_case_scores_depend_only_on_text(spark, lessons):
    train_rows, label_rows = lessons
    rows = [*train_rows, *make_edge_case_documents()]
    scores_df, model = score_toxicity(
        documents(spark, rows), labels(spark, label_rows), 200_000
    )
    actual = scores_df.collect()
    assert len(actual) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    rekeyed_scores_df = model.score(
        documents(spark, [(7, doc_text) for _, doc_text in rows])
    )
    assert count_rows(rekeyed_scores_df, "text_hash", "score") == count_rows(
        scores_df, "text_hash", "score"
    )


def test_detects_rare_insult_despite_skewed_term_frequencies(spark):
    insults = [INSULTS[0], *[INSULTS[2]] * 40] * 200
    rows = [
        (n, f"{text(n, False, 5)} {suffix}")
        for n, suffix in enumerate(insults + [""] * 9000)
    ]
    label_rows = [(n, int(n < len(insults))) for n, _ in rows]
    scores_df, _ = score_toxicity(documents(spark, rows), labels(spark, label_rows))
    assert set(count_rows(scores_df, "doc_id", "predicted")) == set(label_rows)


@pytest.mark.parametrize(
    "marks, predicted", [([], 0), ([(1, 0)], 0), ([(1, 1), (1, 0)], 1)]
)
def test_insufficient_labels_produce_constant_prediction(spark, marks, predicted):
    scores_df, _ = score_toxicity(
        documents(spark, [(1, "a"), (2, None)]), labels(spark, marks)
    )
    assert count_rows(scores_df, "predicted") == {(predicted,): 2}


def test_empty_input_produces_no_scores(spark):
    assert score_toxicity(documents(spark, []), labels(spark, [(1, 1)]))[0].count() == 0


def test_held_out_recall_and_false_positive_rate(spark, larger_dir):
    data_dir = larger_dir.replace("sf0.01", "sf0.1")
    scores_df = jobs.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_scores_df = scores_df.join(
        jobs.read_table(spark, data_dir, "labels"), "doc_id"
    )
    confusion_matrix = count_rows(labeled_scores_df, "toxic", "predicted")
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        < 0.01
    )
