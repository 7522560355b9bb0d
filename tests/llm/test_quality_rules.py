"""Test quality rule counts and the likelihood ratio against plain Python, using synthetic text."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import coalesce, lit

from pitchledger.llm import jobs, quality_rules
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows, physical_plan, read_stored_rows

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counts_of(text):
    words = re.findall(quality_rules.WORD, text)
    lines = [line for line in text.split("\n") if re.search(quality_rules.WORD, line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(5)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_counts_for_edge_case_and_repetitive_texts(spark, no_docs):
    rng, fragments = random.Random(1), ["a ", "a ", "b ", "#\n", "\n", "\r\n"]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i % 60))) for i in range(100, 400)
    ]
    result_df = quality_rules.apply_rules(
        create_documents_df(spark, rows, clashing=True), [0.0]
    )
    expected = [(doc_id, *counts_of(text or "")) for doc_id, text in rows]
    assert_rows(
        result_df.select("doc_id", *COUNT_COLUMNS, "kept"),
        [(*row, not row[-1]) for row in expected],
    )
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(result_df))
    assert quality_rules.apply_rules(
        no_docs, quality_rules.log_ratios(no_docs, no_docs, 8)
    ).isEmpty()


def test_log_ratio_matches_multinomial_likelihood_ratio(spark):
    low_quality_rows = [
        (i, generate_text(i).upper().replace(" ", "$$$ ")) for i in range(100, 120)
    ]
    corpus_df = create_documents_df(
        spark,
        [(i, generate_text(i)) for i in range(100)] + low_quality_rows + [(120, None)],
    )
    ratios = quality_rules.log_ratios(
        corpus_df, corpus_df.where("doc_id < 50"), bucket_bits=12
    )
    hashes = quality_rules.ngram_hashes(coalesce("text", lit(""))).alias("hashes")
    rows = quality_rules.apply_rules(corpus_df, ratios).select("*", hashes).collect()
    buckets = [[ngram_hash % 4096 for ngram_hash in row.hashes] for row in rows]
    trusted_counts, raw_counts = (
        Counter(bucket for doc in docs for bucket in doc)
        for docs in (buckets[:50], buckets)
    )
    scale = trusted_counts.total() / raw_counts.total()
    for row, doc_buckets in zip(rows, buckets):
        total = sum(
            math.log((trusted_counts[b] + 5) / (raw_counts[b] * scale + 5))
            for b in doc_buckets
        )
        assert row.log_ratio == pytest.approx(
            total / max(len(doc_buckets), 1), abs=1e-4
        )
        assert row.kept == (row.doc_id < 100)


def test_job_filters_documents_by_quality(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_stored_rows(sample_dir, "documents")
    }
    labels = {
        row["doc_id"]: row["quality"] for row in read_stored_rows(sample_dir, "labels")
    }
    rows = jobs.quality_rule_verdicts(spark, sample_dir).collect()
    assert_rows(
        [row[:7] for row in rows],
        [(doc_id, *counts_of(text)) for doc_id, text in texts.items()],
    )
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)
