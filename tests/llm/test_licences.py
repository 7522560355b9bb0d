"""Test licence detection on notice wordings unseen in training, embedded in synthetic text."""

import re

import pytest

from pitchledger.llm import jobs, licence_model, licences
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows, physical_plan


@pytest.fixture(scope="module")
def model(no_docs):
    return licence_model.train(no_docs)


def test_classifies_unseen_notices_and_labels_incidental_mentions_unknown(spark, model):
    cases = {
        "This library is released under the MIT licence.": "MIT",
        "# SPDX-License-Identifier: Apache-2.0": "Apache",
        "Photos are available under a CC BY-SA 4.0 licence.": "CC-BY-SA",
        "Distributed under the terms of the GNU Lesser General Public License, version 2.1": "LGPL",
        "(c) 2031 Ashby Press. ALL RIGHTS RESERVED.": "proprietary",
        "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy": "MIT",
        "Licensed under the Eclipse Public License.": "unknown",
        "My cousin teaches at MIT.": "unknown",
        "Der Zug fährt mit der Post.": "unknown",
        "A fishing license is free for the general public.": "unknown",
    }
    rows = [
        (i, f"{generate_text(i)}\n\n{text}\n{generate_text(-i)}")
        for i, text in enumerate(cases)
    ]
    classified_df = licences.classify_paragraphs(
        create_documents_df(spark, rows * 2), model
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(classified_df))
    actual = sorted(classified_df.collect())
    assert [row.family for row in actual] == list(cases.values())
    assert [row.confirmed for row in actual] == [
        family != "unknown" for family in cases.values()
    ]
    assert all((row.probability >= 0.5) == row.confirmed for row in actual)


def test_scan_handles_edge_cases_and_notice_at_end_of_long_text(spark, no_docs, model):
    two_notice_text = f"Released under the MIT License.\n{generate_text('long', 40_000)}\nAll rights reserved."
    scanned_df = licences.scan(
        create_documents_df(
            spark, [*EDGE_CASE_ROWS, (9, two_notice_text)], clashing=True
        ),
        model,
    )
    expected = [(doc_id, []) for doc_id in dict(EDGE_CASE_ROWS) if doc_id is not None]
    assert_rows(
        scanned_df.select("doc_id", "families"),
        [*expected, (9, ["MIT", "proprietary"])],
    )
    assert licences.scan(no_docs, model).isEmpty()


def test_job_detects_licence_notices_without_false_positives(
    spark, small_dir, small_texts
):
    phrases = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (doc_id, [family for family, phrase in phrases.items() if phrase in text])
        for doc_id, text in small_texts.items()
    ]
    assert any(families for _, families in expected)
    assert_rows(
        jobs.licence_notices(spark, small_dir).select("doc_id", "families"), expected
    )
