"""Test the near-duplicate join against brute-force pairwise comparison. All texts are synthetic."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pitchledger.llm import jaccard_join, jobs, minhash
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import assert_rows


def shingles(text):
    words = re.findall(r"[^ \t-\r]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def cluster_brute_force(texts):
    shingle_sets = {
        doc_id: shingles(text) for doc_id, text in texts.items() if doc_id is not None
    }
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    degrees = dict.fromkeys(shingle_sets, 0)
    for left, right in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if 5 * overlap >= 4 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
            degrees[left] += 1
            degrees[right] += 1
    return [(doc_id, min(clusters[doc_id]), degrees[doc_id]) for doc_id in shingle_sets]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize("block_weight", [jaccard_join.BLOCK_WEIGHT, 200_000])
def test_clusters_chains_and_threshold_ties_match_brute_force(spark, block_weight):
    base = generate_text("base", 200)
    chain = [f"w{i}" for i in range(300)]
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, apply_random_edits(base, i % 6, i)) for i in range(120)),
        *((300 + i, base.upper().replace(" ", "\n")) for i in range(30)),
        # Consecutive documents have a Jaccard similarity of exactly 0.8.
        *((400 + i, " ".join(chain[10 * i : 10 * i + 94])) for i in range(20)),
    ]
    result_df = jaccard_join.find_near_duplicates(
        create_documents_df(spark, rows, clashing=True), block_weight=block_weight
    )
    expected = cluster_brute_force(dict(rows))
    assert (419, 400, 1) in expected
    assert_rows(result_df, expected)


def test_deduplication_keeps_one_row_per_cluster_and_all_columns(odd_docs, no_docs):
    deduplicated_df = jaccard_join.drop_near_duplicates(odd_docs)
    assert deduplicated_df.schema.names == odd_docs.columns
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (doc_id, dict(EDGE_CASE_ROWS)[doc_id]) for doc_id in (-7, 1, 4, 5, 6, 8)
    ]
    assert jaccard_join.drop_near_duplicates(no_docs).isEmpty()


def test_posterior_first_reaches_tolerance_at_min_match_count():
    def compute_posterior(matches, num_hashes):
        similarities = np.linspace(0.8, 1, 20_001)
        density = (
            (num_hashes + 1)
            * float(math.comb(num_hashes, matches))
            * similarities**matches
        )
        return np.trapezoid(
            density * (1 - similarities) ** (num_hashes - matches), similarities
        )

    for num_hashes, min_matches in zip(
        (32, 64, 96, 128), minhash.min_match_counts(0.8, 1e-4).tolist()
    ):
        assert (
            compute_posterior(min_matches - 1, num_hashes)
            < 1e-4
            <= compute_posterior(min_matches, num_hashes)
        )


def test_pruning_keeps_only_similar_pairs():
    base = generate_text("base", 400)
    texts = [
        base,
        *(
            apply_random_edits(base, num_edits, i)
            for i, num_edits in enumerate([8] * 50 + [60] * 50)
        ),
    ]
    signatures = minhash.compute_signatures(
        minhash.compute_shingles(pa.array(texts), 5)
    )
    zeros = np.zeros(len(texts), int)
    candidate_indices = np.arange(1, len(texts))
    min_matches = minhash.min_match_counts(0.8, jaccard_join.TOLERANCE)
    _, retained_indices = minhash.filter_candidate_pairs(
        signatures, zeros, zeros[1:], candidate_indices, min_matches
    )
    assert retained_indices.tolist() == list(range(1, 51))


def test_job_matches_brute_force(spark, small_dir, small_texts):
    assert_rows(
        jobs.near_duplicate_classes(spark, small_dir), cluster_brute_force(small_texts)
    )
