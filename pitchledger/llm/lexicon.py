"""Exact corpus word counts, with each word represented by the bytes of its subword ids.

The vocabulary grows with the corpus, so only a bounded number of the most frequent words is
broadcast. Counts for the remaining words are looked up with a join, which then has no hot keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, length, log2, substring

from pitchledger.llm.ragged import from_blobs, to_blobs
from pitchledger.llm.tasks import slice_batches
from pitchledger.runtime import materialize

SUBWORD_DTYPE = np.dtype("<u2")
MAX_BROADCAST_WORDS = 400_000
MAX_BROADCAST_WORD_LENGTH = 64


def word_offsets(ids: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """Return the start offset of each word in ``ids``, followed by the last word's end offset."""
    return np.append(0, np.flatnonzero(word_ends[ids]) + 1)


@dataclass(frozen=True)
class Lexicon:
    """Word count statistics that are broadcast to tasks.

    ``frequent`` holds the most frequent words and their counts. For each subword id, ``tokens`` and
    ``kinds`` hold the total and distinct counts of words that start with it.
    """

    frequent: pa.Table
    tokens: np.ndarray
    kinds: np.ndarray

    def counts_of(self, words: pa.Array) -> np.ndarray:
        """Return the count of each word, or 0 if it is not in ``frequent``."""
        indices = pc.index_in(words, value_set=self.frequent["word"])
        return self.frequent["n"].take(indices).fill_null(0).to_numpy()


def word_counts(texts: DataFrame, word_ends: np.ndarray) -> DataFrame:
    """Return a materialized table of each ``word`` in ``subwords`` and its count ``n``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "subwords"):
            ids, _ = from_blobs(batch["subwords"], SUBWORD_DTYPE)
            counts = to_blobs(ids, word_offsets(ids, word_ends)).value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "n"])

    partial_counts = texts.select("subwords").mapInArrow(
        count_words, "word binary, n long"
    )
    return materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))


def build_lexicon(
    counts: DataFrame, n_subwords: int, max_words: int = MAX_BROADCAST_WORDS
) -> Lexicon:
    """Build a ``Lexicon`` from ``word_counts`` output, with up to ``max_words`` frequent words."""
    freq_bin = floor(4 * log2("n"))
    histogram = sorted(counts.groupBy(freq_bin).count().collect(), reverse=True)
    cumulative_words = np.cumsum([n_words for _, n_words in histogram])
    top_bins = [
        row[0]
        for row, n_words in zip(histogram, cumulative_words)
        if n_words <= max_words
    ]
    frequent = counts.where(
        freq_bin.isin(top_bins) & (length("word") <= MAX_BROADCAST_WORD_LENGTH)
    )

    by_first_subword = counts.groupBy(substring("word", 1, SUBWORD_DTYPE.itemsize))
    first_subwords, *aggregates = (
        by_first_subword.agg(F.sum("n"), count("*")).toArrow().columns
    )
    prefix_counts = np.zeros((2, n_subwords), np.int64)
    prefix_counts[:, from_blobs(first_subwords.combine_chunks(), SUBWORD_DTYPE)[0]] = (
        aggregates
    )
    return Lexicon(frequent.toArrow().combine_chunks(), *prefix_counts)
