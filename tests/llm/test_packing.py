"""Test that sequence packing preserves all tokens and respects limits, using synthetic data."""

import random
import zlib
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pitchledger.llm import jobs, packing
from pitchledger.llm.subwords import (
    PLAIN_PIECE,
    build_library_encoder,
    get_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import read_stored_rows

TEXT_FRAGMENTS = [
    *"aAeÉßÿ's1.,!?<|\n\t ",
    "  ",
    " ",
    "́",
    "İ",
    "Σ",
    "ing",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(jobs.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return build_library_encoder(Tokenizer.from_file(vocabulary))


@settings(database=None, deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_encoder_matches_reference_tokenizer(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_plain_token_merges_match_reference_tokenizer(vocabulary, encoder, ids_of):
    tokens = [
        token.removesuffix("</w>")
        for token in Tokenizer.from_file(vocabulary).get_vocab()
    ]
    variants = (
        fmt.format(token) for token in tokens for fmt in ("{}", "{}q", "q{}", "q{};")
    )
    text = " ".join(filter(PLAIN_PIECE.fullmatch, variants))
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_complementary_demands_share_a_bin():
    demands = np.array([[50, 50, 50, 50], [1, 1, 1, 1], [45, 45, 5, 5]])
    bins, offsets = packing.place(demands, np.array([100, 4, 50]))
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [0, 0, 50, 50]


def test_instruction_packing_respects_all_limits(spark, vocabulary, ids_of):
    rng = random.Random(2)
    limits = packing.SequenceLimits(tokens=256, segments=6, loss_tokens=128)
    sizes = [0, 3, 10, 30, 30, 200]
    rows = [
        (
            i,
            generate_text(i, rng.choice(sizes)) or None,
            generate_text(-i, rng.choice(sizes)),
        )
        for i in range(300)
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    )
    chunks_df = packing.chunk_examples(
        examples_df, vocabulary, 2, limits, prompt="question"
    )
    sequences = packing.assemble_sequences(
        packing.pack(chunks_df, limits, pieces_per_pool=300)
    ).collect()
    actual, usage = defaultdict(dict), []
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, "<i4").tolist()
        usage.append(
            (
                len(ids),
                len(sequence.segments),
                sum(seg.loss_tokens for seg in sequence.segments),
            )
        )
        for seg in sequence.segments:
            for i in range(seg.length):
                is_loss_token = i >= seg.length - seg.loss_tokens
                actual[seg.doc_id][seg.start + i] = ids[seg.offset + i], is_loss_token
    for doc_id, question, answer in rows:
        expected = [(token_id, False) for token_id in ids_of(question)] + [
            (token_id, True) for token_id in [*ids_of(answer), 2]
        ]
        assert actual[doc_id] == dict(enumerate(expected))
    capacity = np.array([256, 6, 128])
    first_fit_bins = []
    assert (np.array(usage) <= capacity).all()
    for demand in sorted(
        ((chunk.length, 1, chunk.loss_tokens) for chunk in chunks_df.collect()),
        reverse=True,
    ):
        if (
            free := next(
                (free for free in first_fit_bins if (free >= demand).all()), None
            )
        ) is None:
            first_fit_bins.append(free := capacity.copy())
        free -= demand
    assert len(sequences) <= 1.02 * len(first_fit_bins)


def assert_valid_packing(chunks, rows, ids_of):
    """Assert each token is in exactly one chunk and sequences are contiguous and within the limit."""
    ids_by_doc = {doc_id: [*ids_of(text), 2] for doc_id, text in rows}
    covered_positions = defaultdict(list)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        token_ids = ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids, "<u4")
        ) and chunk.doc_tokens == len(ids_by_doc[chunk.doc_id])
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        covered_positions[chunk.doc_id] += range(
            chunk.start, chunk.start + chunk.length
        )
    for doc_id, token_ids in ids_by_doc.items():
        num_copies = [row[0] for row in rows].count(doc_id)
        assert sorted(covered_positions[doc_id]) == sorted(
            [*range(len(token_ids))] * num_copies
        )
    assert max(sequence_lengths.values()) <= 4096
    return list(sequence_lengths.values())


def test_packing_handles_edge_case_rows(odd_docs, no_docs, ids_of):
    assert_valid_packing(
        jobs.build_packing_plan(odd_docs).collect(), EDGE_CASE_ROWS, ids_of
    )
    assert jobs.build_packing_plan(no_docs).isEmpty()


def test_job_padding_totals_less_than_two_sequences(
    spark, small_dir, small_texts, ids_of
):
    sequence_lengths = assert_valid_packing(
        jobs.packed_documents(spark, small_dir).collect(), small_texts.items(), ids_of
    )
    assert 4096 * len(sequence_lengths) - sum(sequence_lengths) < 2 * 4096


def test_only_assistant_tokens_contribute_to_loss(spark, small_dir, ids_of):
    answers = [
        row["text"]
        for row in read_stored_rows(small_dir, "conversations")
        if row["role"] == "assistant"
    ]
    usage_by_sequence = defaultdict(lambda: np.zeros(3, int))
    for chunk in jobs.packed_instructions(spark, small_dir).collect():
        usage_by_sequence[chunk.sequence_id] += chunk.length, 1, chunk.loss_tokens
    tokens, _, loss_tokens = sum(usage_by_sequence.values())
    assert tokens > loss_tokens == sum(len(ids_of(answer)) + 1 for answer in answers)
    assert all(
        (usage <= astuple(jobs.INSTRUCTION_LIMITS)).all()
        for usage in usage_by_sequence.values()
    )
