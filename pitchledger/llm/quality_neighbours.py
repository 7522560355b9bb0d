"""Document quality scoring by k-nearest-neighbour voting in a latent semantic (LSA) space.

Each text is a bag of hashed terms: its words and their word shapes. A shape captures a word's case
and punctuation pattern, and whether it repeats the previous word. The embedding space comes from a
truncated SVD of the labelled documents' TF-IDF matrix. Their vectors are broadcast, and each task
computes exact cosine similarities against all of them, one block of documents at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitchledger.llm.ragged import from_blobs, parent_indices, to_blobs
from pitchledger.llm.samples import labelled_sample
from pitchledger.llm.tasks import BroadcastModel, apply_text_udf
from pitchledger.llm.words import STRIP_CHARS, hashes, split_words

MAX_TRAINING_ROWS = 6_000
MAX_TRAINING_BYTES = 64 << 20
WORD_TERMS, FORM_TERMS = 1_536, 512
TERMS = WORD_TERMS + FORM_TERMS
DIMENSIONS = 48
NEIGHBOURS = 15
# Votes are weighted by cosine similarity to this power, so a few close neighbours outweigh many
# distant ones.
SHARPNESS = 8
ROWS_PER_BLOCK = 256
# Letters, digits and non-ASCII bytes all map to 0 when encoding word shapes.
PUNCTUATION_BY_BYTE = np.array(
    [0 if b > 127 or chr(b).isalnum() else b for b in range(256)], np.uint64
)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _encode_word_forms(words: pa.Array, stripped_words: pa.Array) -> np.ndarray:
    """Encode each word's leading punctuation, trailing punctuation and case as an integer."""
    data, offsets = from_blobs(words)
    shapes = (
        PUNCTUATION_BY_BYTE[data[offsets[:-1]]] * 256
        + PUNCTUATION_BY_BYTE[data[offsets[1:] - 1]]
    )
    for predicate in (pc.utf8_is_lower, pc.utf8_is_title, pc.utf8_is_alpha):
        shapes = shapes * 2 + predicate(stripped_words).to_numpy(False)
    return shapes


def term_frequencies(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield dense blocks of square-root-scaled term counts, with one row per text."""
    words = split_words(texts)
    stripped_words = pc.utf8_trim(words.distinct, STRIP_CHARS)
    doc_indices = parent_indices(words.offsets)
    word_buckets = (hashes(pc.utf8_lower(stripped_words)) % WORD_TERMS).astype(np.int64)
    shape_buckets = (
        (_encode_word_forms(words.distinct, stripped_words) * HASH_MULTIPLIER >> 40)
        % (FORM_TERMS - 1)
    ).astype(np.int64)
    shape_terms = shape_buckets[words.codes] + WORD_TERMS
    shape_terms[1:][
        (words.codes[1:] == words.codes[:-1]) & (doc_indices[1:] == doc_indices[:-1])
    ] = (TERMS - 1)
    flat_indices = (
        np.stack([word_buckets[words.codes], shape_terms])
        + doc_indices % ROWS_PER_BLOCK * TERMS
    )
    for start in range(0, len(texts), ROWS_PER_BLOCK):
        offsets = words.offsets[start : start + ROWS_PER_BLOCK + 1]
        size = (len(offsets) - 1) * TERMS
        counts = np.bincount(
            flat_indices[:, offsets[0] : offsets[-1]].ravel(), minlength=size
        )
        yield np.sqrt(counts.reshape(-1, TERMS), dtype=np.float32)


def _l2_normalize(rows: np.ndarray) -> np.ndarray:
    rows /= np.sqrt(np.einsum("ij,ij->i", rows, rows)).clip(1e-12)[:, None]
    return rows


def _apply_tfidf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Apply TF-IDF in place.

    Word and shape features are L2-normalized separately, so they have equal weight regardless of
    text length.
    """
    frequencies *= idf
    _l2_normalize(frequencies[:, :WORD_TERMS])
    _l2_normalize(frequencies[:, WORD_TERMS:])
    return frequencies


def _principal_axes(matrix: np.ndarray, dimensions: int) -> np.ndarray:
    """Compute the top right singular vectors by subspace iteration (Halko, Martinsson and Tropp)."""
    basis = np.random.default_rng(0).standard_normal(
        (TERMS, dimensions + 16), np.float32
    )
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    reduced = matrix @ basis
    return basis @ np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, -dimensions:]


@dataclass(frozen=True)
class NeighbourModel:
    """A k-NN model: IDF weights (``rarity``), SVD axes, and training unit vectors and labels."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield blocks of L2-normalized embeddings. Texts without words get the zero vector."""
        for frequencies in term_frequencies(texts):
            yield _l2_normalize(_apply_tfidf(frequencies, self.rarity) @ self.axes)

    def vote(self, embeddings: np.ndarray, num_neighbours: int) -> np.ndarray:
        """Return the weighted fraction of positive labels among each embedding's neighbours."""
        similarities = embeddings @ self.vectors.T
        k = min(num_neighbours, len(self.labels))
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None] if k else 0
        rows, neighbours = np.nonzero(similarities >= np.maximum(kth_similarity, 1e-6))
        weights = similarities[rows, neighbours].astype(np.float64) ** SHARPNESS
        total_weight = np.bincount(rows, weights, len(embeddings))
        positive_weight = np.bincount(
            rows, weights * self.labels[neighbours], len(embeddings)
        )
        prior = np.full(
            len(embeddings), (self.labels.sum() + 1) / (len(self.labels) + 2)
        )
        return np.divide(
            positive_weight, total_weight, out=prior, where=total_weight > 0
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
    dimensions: int = DIMENSIONS,
) -> NeighbourModel:
    """Train on up to ``max_rows`` untruncated labelled documents totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` columns, where 1 means good quality. The model uses
    4 bytes per dimension for each training row and each term, or 1.5 MB by default.
    """

    def serialize_frequencies(texts: pa.Array) -> pa.Array:
        frequencies = np.concatenate(
            [block.astype(np.float16) for block in term_frequencies(texts)]
        )
        return to_blobs(frequencies.ravel(), np.arange(len(texts) + 1) * TERMS)

    sample_df = labelled_sample(docs, labels, max_rows, max_bytes)
    table = sample_df.select(
        "doc_id",
        "label",
        apply_text_udf(serialize_frequencies, "binary").alias("terms"),
    ).toArrow()
    table = table.sort_by("doc_id")
    matrix = from_blobs(table["terms"].combine_chunks(), np.float16)[0]
    matrix = matrix.astype(np.float32).reshape(-1, TERMS)
    idf = 1 + np.log(
        (len(matrix) + 1) / (np.count_nonzero(matrix, axis=0) + 1), dtype="f4"
    )
    axes = _principal_axes(_apply_tfidf(matrix, idf), dimensions)
    return NeighbourModel(
        idf, axes, _l2_normalize(matrix @ axes), table["label"].to_numpy()
    )


def score(
    docs: DataFrame,
    model: NeighbourModel,
    num_neighbours: int = NEIGHBOURS,
    into: str = "score",
) -> DataFrame:
    """Add a k-NN quality score between 0 and 1 as column ``into``, without a shuffle.

    All neighbours tied for k-th place are included. Texts with no similar training document,
    including null or empty texts, get the smoothed positive rate, which is 0.5 without labels.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)

    def score_batch(texts: pa.Array) -> pa.Array:
        blocks = broadcast_model.value.embed(texts)
        return pa.array(
            np.concatenate(
                [broadcast_model.value.vote(block, num_neighbours) for block in blocks]
            )
        )

    return docs.withColumn(into, apply_text_udf(score_batch, "double"))
