"""Test k-nearest-neighbour quality scoring on synthetic text, some deliberately low quality."""

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.llm import jobs, quality_neighbours
from pitchledger.llm.samples import labelled_sample
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, labels, generate_text
from tests.support import read_stored_rows


def make_document_text(doc_id):
    return (
        generate_text(doc_id)
        if doc_id % 3
        else generate_text(doc_id).upper().replace(" ", "!! ")
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(i, make_document_text(i)) for i in range(10, 160)]
    label_rows = [(i, int(i % 3 > 0)) for i in range(160)]
    return create_documents_df(spark, rows + EDGE_CASE_ROWS[:4], clashing=True), labels(
        spark, label_rows
    )


@pytest.fixture(scope="module")
def model(labelled):
    return quality_neighbours.train(*labelled)


def test_batched_scores_match_per_document_scores(spark, model):
    rows = [(i, make_document_text(i)) for i in range(1000, 1300)]
    for row in quality_neighbours.score(
        create_documents_df(spark, rows).coalesce(1), model
    ).collect():
        ((vector,),) = model.embed(pa.array([row.text]))
        similarities = model.vectors.astype(float) @ vector
        nearest = np.argsort(-similarities)[: quality_neighbours.NEIGHBOURS]
        weights = similarities[nearest] ** quality_neighbours.SHARPNESS
        assert row.score == pytest.approx(
            np.average(model.labels[nearest], weights=weights), abs=1e-4
        )
        assert (row.score >= 0.3) == (row.doc_id % 3 > 0)


def test_scores_edge_case_rows(odd_docs, no_docs, model):
    scored_df = quality_neighbours.score(odd_docs, model)
    rows = scored_df.collect()
    assert (
        scored_df.columns == odd_docs.columns
        and [row[:2] for row in rows] == EDGE_CASE_ROWS
    )
    assert all(0 <= row.score <= 1 for row in rows) and rows[4].score > 0.9
    assert [row.score for row in rows[:3]] == pytest.approx([2 / 3] * 3, abs=0.02)
    assert quality_neighbours.score(no_docs, model).isEmpty()


def test_score_defaults_to_half_without_labels(spark, odd_docs, no_docs):
    untrained = quality_neighbours.train(no_docs, labels(spark, []))
    assert {
        row.score for row in quality_neighbours.score(odd_docs, untrained).collect()
    } == {0.5}


def test_sample_respects_limits_and_is_independent_of_partitioning(labelled):
    docs_df, labels_df = labelled
    row_limited = labelled_sample(docs_df, labels_df, 40, 10**9).collect()
    byte_limited = labelled_sample(
        docs_df.repartition(7), labels_df, 40, 5_000
    ).collect()
    assert 38 <= len(row_limited) <= 40 and set(byte_limited) < set(row_limited)
    assert 4_000 < sum(len(row.text) for row in byte_limited) <= 5_000


def test_predicts_held_out_labels(spark, sample_dir):
    expected = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    rows = jobs.quality_scores(spark, sample_dir).where("held_out").collect()
    assert (
        np.mean(
            [
                row.predicted == expected[row.doc_id]
                for row in rows
                if row.doc_id in expected
            ]
        )
        > 0.97
    )
