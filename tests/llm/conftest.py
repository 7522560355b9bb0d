from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import read_stored_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_documents_df(spark, [], clashing=True)


@pytest.fixture(scope="session")
def small_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.001"))


@pytest.fixture(scope="session")
def small_texts(small_dir):
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(small_dir, "documents")
    }
