"""Dictionary encoding of the words in texts, so Python processes each distinct word only once."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from pitchledger.llm.ragged import (
    from_blobs,
    lengths_to_offsets,
    segment_sums,
    to_blobs,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
STRIP_CHARS = string.whitespace + string.punctuation + "¡¿«»‘’‚“”„–—…。、！？"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[offsets[i] : offsets[i + 1]]]``."""

    distinct: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray


def split_keeping_whitespace(texts: pa.Array, whole_gaps: bool = False) -> EncodedWords:
    """Split before each run of ASCII whitespace, so the pieces concatenate to the original text.

    With ``whole_gaps``, do not split right after a character that may be non-ASCII whitespace.
    """
    data, text_offsets = from_blobs(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    is_start = np.zeros(len(data) + 1, bool)
    np.greater(is_space[1:], is_space[:-1], out=is_start[1 : len(data)])
    if whole_gaps:
        after_multibyte = np.flatnonzero(is_start[2:-1] & (data[1:-1] >= 0x80))
        is_start[
            after_multibyte[np.isin(data[after_multibyte], UNICODE_SPACE_BYTES)] + 2
        ] = False
    is_start[text_offsets] = True
    piece_offsets = np.flatnonzero(is_start)
    pieces = to_blobs(data, piece_offsets).view(pa.string()).dictionary_encode()
    return EncodedWords(
        pieces.dictionary,
        pieces.indices.to_numpy(),
        np.searchsorted(piece_offsets, text_offsets),
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace, discarding the whitespace."""
    pieces = split_keeping_whitespace(texts)
    trimmed = pc.ascii_ltrim_whitespace(pieces.distinct)
    words = pc.if_else(pc.equal(trimmed, ""), None, trimmed).dictionary_encode()
    codes = words.indices.fill_null(-1).to_numpy()[pieces.codes]
    is_word = codes >= 0
    return EncodedWords(
        words.dictionary,
        codes[is_word],
        lengths_to_offsets(segment_sums(is_word, pieces.offsets)),
    )


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing whitespace and punctuation."""
    return pc.utf8_lower(pc.utf8_trim(words, STRIP_CHARS))


def to_python_strings(words: pa.Array) -> list[str]:
    """Convert to a list of Python strings, several times faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()


def hashes(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
