"""Test toxicity scoring trained on document labels. All text, including insults, is synthetic."""

import pytest

from pitchledger.llm import jobs, toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_fold,
    labels,
    generate_text,
)
from tests.support import read_stored_rows

INSULT = "You utter numbskull."


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            i,
            f"{generate_text(i, 30)} {INSULT * (i % 5 == 0)} {generate_text(-i - 1, 30)}",
        )
        for i in range(300)
    ]
    label_rows = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (999, 1),
    ]
    return toxicity.train(
        create_documents_df(spark, rows + rows[:9], clashing=True),
        labels(spark, label_rows),
    )


def test_locates_toxic_sentences(spark, model):
    texts = [
        f"Ünï 😀. {INSULT} {generate_text('a')}\n{INSULT}",
        generate_text("b"),
        f"{generate_text('c', 50_000)} {INSULT}",
    ]
    toxic_row, clean_row, long_row = toxicity.judge(
        create_documents_df(spark, list(enumerate(texts))), model
    ).collect()
    for row, num_insults in ((toxic_row, 2), (clean_row, 0), (long_row, 1)):
        assert [row.text[span.start : span.end] for span in row.toxicity.sentences] == [
            INSULT
        ] * num_insults
    p_first_clean, p_second_clean = (
        1 - span.score for span in toxic_row.toxicity.sentences
    )
    assert 1 - toxic_row.toxicity.score == pytest.approx(
        p_first_clean * p_second_clean * (1 - clean_row.toxicity.score), rel=0.05
    )


def test_edge_case_rows_are_non_toxic_and_preserve_columns(odd_docs, no_docs, model):
    scored_df = toxicity.judge(odd_docs, model)
    rows = scored_df.collect()
    assert (
        scored_df.columns == odd_docs.columns
        and [row[:2] for row in rows] == EDGE_CASE_ROWS
    )
    assert all(
        0 < row.toxicity.score < 0.1 and not row.toxicity.sentences for row in rows
    )
    assert toxicity.judge(no_docs, model).isEmpty()


def test_predicts_non_toxic_without_labels(spark, odd_docs):
    untrained = toxicity.train(odd_docs, labels(spark, []))
    assert toxicity.judge(odd_docs, untrained).where("toxicity.score >= 0.5").isEmpty()


def test_predicts_held_out_labels(spark, sample_dir):
    expected = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(sample_dir, "labels")
    }
    rows = jobs.toxicity_scores(spark, sample_dir).collect()
    assert all(row.held_out == (assign_fold(row.doc_id, 5) == 0) for row in rows)
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    outcomes = [
        (expected[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in expected
    ]
    assert (
        outcomes.count((1, 1)) > outcomes.count((1, 0))
        and outcomes.count((0, 1)) <= len(outcomes) / 50
    )
