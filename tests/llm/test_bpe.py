"""Test the backtracking encoder and the offset decoder against the ``tokenizers`` library."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchledger.llm import bpe, jobs
from pitchledger.llm.subwords import TextEncoder, get_tokenizer_path
from tests.support import assert_rows

TEXT_FRAGMENTS = [
    *"aab e'sT1.,=\n\t\r",
    "  ",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "é",
    "😀",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(jobs.BYTE_VOCABULARY)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(bpe.BacktrackingEncoder(bpe.read_vocabulary(vocabulary)).encode)


@settings(database=None, deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_rows_round_trip(odd_docs, no_docs, vocabulary, library):
    for row in bpe.decode(bpe.encode(odd_docs, vocabulary), vocabulary).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")
    assert bpe.decode(bpe.encode(no_docs, vocabulary), vocabulary).isEmpty()


def test_decoding_malformed_ids_matches_reference_tokenizer(spark, vocabulary, library):
    truncated_ids = library.encode("a😀").ids[:-1]
    ids_df = spark.createDataFrame(
        [[None], [[64, None, -5, 10**6, 65]], [truncated_ids]], "ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, vocabulary).collect()]
    assert decoded == ["", "ab", library.decode(truncated_ids)]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(get_tokenizer_path(jobs.WORD_VOCABULARY))


def test_job_digests_match_reference_tokenizer(spark, small_dir, small_texts, library):
    expected = []
    for doc_id, text in small_texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_rows(jobs.bpe_round_trip(spark, small_dir), expected)
