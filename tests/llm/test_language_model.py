"""Test network gradients against finite differences and scores against a pure-Python reference."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, lit

from pitchledger.llm import jobs, language_model
from pitchledger.llm.attention import Network, NetworkConfig
from pitchledger.llm.subword_model import SubwordModel
from pitchledger.llm.subwords import get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    assign_fold,
    generate_text,
)
from tests.support import assert_rows

TINY_SHAPE = NetworkConfig(width=4, block=4, branching=4, depth=2)
BASE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path(jobs.WORD_VOCABULARY)


@pytest.fixture(scope="module")
def tiny_model():
    """Return a randomly initialized model with 20 token IDs, where odd IDs end a word."""
    rng = np.random.default_rng(1)
    model = SubwordModel.from_counts(
        rng.integers(1, 99, 40), np.arange(20) % 2 == 1, TINY_SHAPE
    )
    return replace(model, parameters=rng.normal(0, 0.6, len(model.parameters)))


def base_scores(texts, train_texts):
    def tokenize(text):
        return [*re.findall(rb"[^ \t-\r]+", (text or "").encode().lower()), None]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    total = counts.total()
    for doc_id, text in texts.items():
        token_counts = [counts[token] for token in tokenize(text)]
        score = math.fsum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), total, score


def test_gradients_match_finite_differences(tiny_model):
    rng = np.random.default_rng(2)
    inputs = rng.integers(0, 16, 20)
    targets = rng.integers(-1, 16, 16)
    parameters = tiny_model.parameters
    gradient = Network(TINY_SHAPE, np.zeros_like(parameters))
    Network(TINY_SHAPE, parameters).differentiate(inputs, targets, gradient)

    def loss(delta):
        return (
            -Network(TINY_SHAPE, parameters + delta)
            .log10_probabilities(inputs, targets)
            .sum()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in 1e-6 * np.eye(len(parameters))
    ]
    assert gradient.flat == pytest.approx(
        np.array(numerical_gradient) * math.log(10), abs=1e-5
    )


@pytest.mark.parametrize("context", [[], [3], [2], [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]])
def test_next_token_probabilities_sum_to_one(tiny_model, context):
    sequences = np.array([[*context, next_token, 19] for next_token in range(20)])
    scores = tiny_model.log10_probabilities(
        sequences.ravel(), np.arange(21) * sequences.shape[1]
    )
    scores = scores.reshape(sequences.shape)
    assert (10 ** scores[:, -2]).sum() == pytest.approx(1)
    assert np.allclose(scores[:, :-2], scores[0, :-2])


def test_token_score_depends_only_on_context_window(tiny_model):
    tokens = np.random.default_rng(3).integers(0, 9, 20_000) * 2 + 1
    perturbed = tokens.copy()
    offsets = np.array([0, len(tokens)])
    classes = tiny_model.classes
    perturbed[8_189] = next(
        token for token in range(1, 19, 2) if classes[token] != classes[tokens[8_189]]
    )
    before, after = (
        tiny_model.log10_probabilities(ids, offsets) for ids in (tokens, perturbed)
    )
    assert (before < 0).all()
    assert np.flatnonzero(np.abs(before - after) > 1e-12).tolist() == list(
        range(8_189, 8_196)
    )


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, vocabulary):
    phrases = [
        "red fox runs",
        "blue whale dives",
        "green frog jumps",
        "grey wolf howls",
    ]
    texts = [
        " ".join(random.Random(seed).choices(phrases, k=40)) for seed in range(600)
    ]
    shuffled_text = " ".join(random.Random(0).sample(texts[0].split(), 120))
    docs_df = create_documents_df(spark, [(-1, shuffled_text), *enumerate(texts)])
    corpus = language_model.tokenize(docs_df, vocabulary, learn_from=col("doc_id") > 0)
    model = language_model.train(corpus, tokens_per_step=128)
    shuffled, held_out = sorted(
        language_model.score(corpus, model).where("doc_id <= 0").collect()
    )
    assert held_out.score > 0.5 * held_out.base_score
    assert shuffled.score < shuffled.base_score == pytest.approx(held_out.base_score)


def test_edge_case_scores_match_reference_with_shared_word_limit(spark, vocabulary):
    rows = [*EDGE_CASE_ROWS, (20, f"Unseen unseen {generate_text(20)}"), (21, None)]
    train_filter = coalesce(col("doc_id") < 20, lit(True))
    corpus = language_model.tokenize(
        create_documents_df(spark, rows, clashing=True), vocabulary, train_filter
    )
    model = language_model.train(corpus, most_shared_words=100)
    scored_rows = language_model.score(corpus, model).collect()
    assert_rows(
        [row[:5] for row in scored_rows],
        base_scores(dict(rows), [text for _, text in EDGE_CASE_ROWS]),
    )

    counts = {bytes(word): count for word, count in model.counts.collect()}
    for row in corpus.texts.where("doc_id IN (6, 20, 21)").collect():
        ids = np.frombuffer(row.subwords, "<u2")
        log_probs = model.subwords.log10_probabilities(ids, np.array([0, len(ids)]))
        boundaries = np.flatnonzero(corpus.word_ends[ids])[:-1] + 1
        expected = 0
        for word, (first, *rest) in zip(
            np.split(ids, boundaries), np.split(log_probs, boundaries)
        ):
            prefix_counts = [
                count
                for other, count in counts.items()
                if other[:2] == word[:1].tobytes()
            ]
            num_types = len(prefix_counts) or 1
            conditional_prob = (
                counts.get(word.tobytes(), 0) + num_types * 10 ** sum(rest)
            ) / (sum(prefix_counts) + num_types)
            expected += first + math.log10(conditional_prob)
        (actual,) = (
            scored_row for scored_row in scored_rows if scored_row.doc_id == row.doc_id
        )
        assert actual[5:] == pytest.approx((expected, log_probs.sum()), rel=1e-5)


def test_model_trained_on_empty_corpus_can_score(spark, no_docs, vocabulary):
    empty_corpus = language_model.tokenize(no_docs, vocabulary)
    model = language_model.train(empty_corpus)
    single_doc_corpus = language_model.tokenize(
        create_documents_df(spark, [(1, "two words")]), vocabulary
    )
    (row,) = language_model.score(single_doc_corpus, model).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and -15 < row.score < -13
    assert language_model.score(empty_corpus, model).isEmpty()


def test_job_trains_on_six_of_seven_folds(spark, small_dir, small_texts):
    rows = jobs.language_model_scores(spark, small_dir).collect()
    train_texts = [
        text for doc_id, text in small_texts.items() if assign_fold(doc_id, 7) != 2
    ]
    assert_rows(
        [[row[name] for name in BASE_COLUMNS] for row in rows],
        base_scores(small_texts, train_texts),
    )
    assert all(row.held_out == (assign_fold(row.doc_id, 7) == 2) for row in rows)
    assert all(-math.inf < row.score < 0 for row in rows)
