"""Word shingling, MinHash signatures, candidate pair pruning and exact Jaccard verification."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchledger.llm.ragged import lengths_to_offsets, concat_ranges, segment_sums
from pitchledger.llm.words import hashes, split_words

SIGNATURE_DTYPE = np.dtype("<u2")
VALUES = 128
VALUES_PER_BAND = 4
VALUES_PER_STEP = 32
BANDS = VALUES // VALUES_PER_BAND
# Four consecutive True bytes viewed as one uint32, meaning every value in the band matches.
FULL_BAND_MATCH = 0x01010101
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """Distinct 64-bit shingle hashes for a batch of texts, sorted ascending within each text."""

    values: np.ndarray
    offsets: np.ndarray


def compute_shingles(texts: pa.Array, size: int) -> Shingles:
    """Hash the lowercased ``size``-word shingles of each text. Shorter texts yield one shingle."""
    words = split_words(texts)
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - size + 1, 1)
    padded_offsets = lengths_to_offsets(counts + size - 1)
    padded = np.zeros(padded_offsets[-1] + size - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = hashes(
        pc.utf8_lower(words.distinct)
    )[words.codes]
    window_hashes = np.ones(padded_offsets[-1], np.uint64)
    for shift in range(size):
        window_hashes ^= padded[shift : shift + len(window_hashes)]
        window_hashes *= HASH_MULTIPLIER
        window_hashes ^= window_hashes >> 32
    values = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:stop].sort()
    is_first = np.append(True, values[1:] != values[:-1])
    is_first[offsets[:-1]] = True
    return Shingles(
        values[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
    )


def compute_signatures(shingles: Shingles) -> np.ndarray:
    """Return one signature row per text, with a 16-bit MinHash for each of ``VALUES`` permutations."""
    multipliers, increments = np.random.default_rng(0).integers(
        0, 1 << 32, (2, VALUES), np.uint32
    )
    hashes32 = shingles.values.astype(np.uint32)
    min_hashes = np.empty((VALUES, len(shingles.offsets) - 1), np.uint32)
    permuted = np.empty_like(hashes32)
    for row, multiplier, increment in zip(min_hashes, multipliers | 1, increments):
        np.multiply(hashes32, multiplier, out=permuted)
        permuted += increment
        np.minimum.reduceat(permuted, shingles.offsets[:-1], out=row)
    return np.ascontiguousarray((min_hashes.T * HASH_MULTIPLIER) >> 48, SIGNATURE_DTYPE)


def min_match_counts(threshold: float, tolerance: float) -> np.ndarray:
    """Return the minimum matches after each step for P(similarity >= threshold) >= ``tolerance``.

    The prior is uniform, so m matches among n values give the posterior Beta(m + 1, n - m + 1).
    Its mass above the threshold equals P(Binomial(n + 1, threshold) <= m).
    """
    binomial_pmf = np.array([1 - threshold, threshold])
    min_matches = []
    for num_compared in range(1, VALUES + 1):
        binomial_pmf = np.convolve(binomial_pmf, [1 - threshold, threshold])
        if num_compared % VALUES_PER_STEP == 0:
            min_matches.append(np.searchsorted(np.cumsum(binomial_pmf), tolerance))
    return np.array(min_matches)


def filter_candidate_pairs(
    signatures: np.ndarray,
    bands: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    min_matches: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune candidate pairs with too few matching signature values.

    To deduplicate across LSH bands, also drop pairs that match in an earlier band than the one
    that generated them.
    """
    matches = np.zeros(len(left), np.int64)
    bands_per_step = VALUES_PER_STEP // VALUES_PER_BAND
    for step, values in enumerate(np.split(signatures, len(min_matches), axis=1)):
        values = np.ascontiguousarray(values)
        is_equal = values.take(left, axis=0) == values.take(right, axis=0)
        matches += sum(
            np.bitwise_count(packed) for packed in is_equal.view(np.uint64).T
        )
        band_matches = np.packbits(
            (is_equal.view(np.uint32) == FULL_BAND_MATCH).ravel(), bitorder="little"
        )
        earlier_bands_mask = (
            1 << (bands[left] - step * bands_per_step).clip(0, bands_per_step)
        ) - 1
        keep_mask = (matches >= min_matches[step]) & (
            band_matches & earlier_bands_mask == 0
        )
        left = left[keep_mask]
        right = right[keep_mask]
        matches = matches[keep_mask]
    return left, right


class JaccardVerifier:
    """Computes exact Jaccard similarities between texts in a batch."""

    def __init__(self, shingles: Shingles):
        encoded = pa.array(shingles.values).dictionary_encode()
        self._codes = encoded.indices.to_numpy()
        self._held = np.zeros(len(encoded.dictionary), bool)
        self._offsets = shingles.offsets
        self._sizes = np.diff(shingles.offsets)

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> Iterator[np.ndarray]:
        rows, group_starts = np.unique(left, return_index=True)
        for row, candidates in zip(rows, np.split(right, group_starts[1:])):
            left_codes = self._codes[self._offsets[row] : self._offsets[row + 1]]
            right_codes = self._codes[
                concat_ranges(self._offsets[candidates], self._sizes[candidates])
            ]
            self._held[left_codes] = True
            yield segment_sums(
                self._held[right_codes], lengths_to_offsets(self._sizes[candidates])
            )
            self._held[left_codes] = False

    def similarities(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the Jaccard similarity of each row pair. Pairs must be sorted by ``left``."""
        intersection = np.concatenate([left[:0], *self._overlaps(left, right)])
        return intersection / (self._sizes[left] + self._sizes[right] - intersection)
