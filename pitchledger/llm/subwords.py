"""Subword tokenization of whole texts, encoding each distinct word only once."""

import os
import re
from array import array
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from pitchledger.llm.ragged import from_blobs, lengths_to_offsets, concat_ranges
from pitchledger.llm.words import (
    EncodedWords,
    split_keeping_whitespace,
    to_python_strings,
)

ID_DTYPE = np.dtype("<i4")
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 40
# BPE merging takes quadratic time, so ``WordEncoder`` splits longer words into chunks of this many
# characters.
MAX_MERGE_LENGTH = 100
# Common case: whitespace, Latin letters, then punctuation that no tokenizer treats specially.
PLAIN_PIECE = re.compile(r"[ \t-\r]*([A-Za-zÀ-ÖØ-öø-ÿ]{1,99})([!-&(-/:;?]{0,99})")
# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
BYTE_BY_CODE_POINT = dict(
    enumerate((b for b in range(256) if b not in PRINTABLE_BYTES), 0x100)
)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR."
        )
    return os.path.join(tokenizer_dir, filename)


def expand_word_token_ids(
    words: EncodedWords, ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the token ids of the distinct words into token ids and offsets for all texts."""
    lengths = np.diff(offsets)[words.codes]
    return (
        ids[concat_ranges(offsets[words.codes], lengths)],
        lengths_to_offsets(lengths)[words.offsets],
    )


def _get_end_of_word_suffix(tokenizer: Tokenizer) -> str | None:
    return getattr(tokenizer.model, "end_of_word_suffix", None)


class WordEncoder:
    """Applies the BPE merges of a byte-level vocabulary that has an end-of-word suffix."""

    def __init__(self, tokenizer: Tokenizer):
        if not (suffix := _get_end_of_word_suffix(tokenizer)):
            raise ValueError("The vocabulary does not mark word ends.")
        # Replace the suffix with a space. Ids increase in merge order, so they serve as ranks.
        ranks = {
            token.replace(suffix, " ")
            .translate(BYTE_BY_CODE_POINT)
            .encode("latin-1"): rank
            for token, rank in tokenizer.get_vocab().items()
        }
        self.word_ends = np.zeros(max(ranks.values()) + 1, bool)
        self.word_ends[
            [rank for token, rank in ranks.items() if token.endswith(b" ")]
        ] = True
        chunk_pattern = f"[^ ]{{1,{MAX_MERGE_LENGTH}}} ?"
        self._merger = tiktoken.Encoding(
            "words", pat_str=chunk_pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode_few(self, *words: str) -> list[int]:
        """Return the token ids of a few words, which must not contain spaces."""
        return self._merger.encode_ordinary(" ".join(words) + " ")

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and word offsets for a batch of non-empty words without spaces."""
        joined_bytes, _ = from_blobs(pc.binary_join_element_wise(words, "", " "))
        ids = self._merger.encode_to_numpy(
            joined_bytes.tobytes().decode(), disallowed_special=()
        )
        return ids, np.append(0, np.flatnonzero(self.word_ends[ids]) + 1)


class TextEncoder:
    """Encodes texts piece by piece, with a bounded cache of encoded pieces.

    This matches whole-text encoding for any tokenizer that ends a token where whitespace begins.
    """

    def __init__(self, encode_piece: Callable[[str], list[int]]):
        self._encode_piece = encode_piece
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and the text offsets into it."""
        words = split_keeping_whitespace(texts, whole_gaps=True)
        encoded = self._look_up(to_python_strings(words.distinct))
        token_counts = (
            np.fromiter(map(len, encoded), np.int64, len(encoded)) // ID_DTYPE.itemsize
        )
        ids = np.frombuffer(b"".join(encoded), np.intc).astype(ID_DTYPE, copy=False)
        return expand_word_token_ids(words, ids, lengths_to_offsets(token_counts))

    def _look_up(self, words: list[str]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached early.
            for word in list(islice(reversed(self._known), len(self._known) // 3)):
                del self._known[word]
        encoded = list(map(self._known.get, words))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            word = words[index]
            encoded[index] = array("i", self._encode_piece(word)).tobytes()
            if len(word) <= MAX_CACHED_WORD_LENGTH:
                self._known[word] = encoded[index]
        return encoded


def _lowercases_and_splits_punctuation(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits a plain piece into lowercased letters and punctuation."""
    characters = "".join(map(chr, range(256)))
    letters = "".join(filter(PLAIN_PIECE.fullmatch, characters))
    punctuation = "".join(
        char for char in characters if PLAIN_PIECE.fullmatch(f"a!{char}")
    )
    if not (
        _get_end_of_word_suffix(tokenizer)
        and tokenizer.normalizer
        and tokenizer.pre_tokenizer
    ):
        return False
    normalized = tokenizer.normalizer.normalize_str(
        f" \t\n\v\f\r{letters}{punctuation}"
    )
    words = [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)]
    expected = [
        part.encode().decode("latin-1") for part in (letters.lower(), punctuation)
    ]
    return [word.translate(BYTE_BY_CODE_POINT) for word in words] == expected


def build_library_encoder(tokenizer: Tokenizer) -> TextEncoder:
    """Build an encoder for a ``tokenizers`` model, without special tokens, padding or truncation.

    The library spends most of its time on character offsets. When its normalization and
    pre-tokenization of a plain piece are known, a fast path applies only the BPE merges.
    """
    tokenizer.no_truncation()
    tokenizer.no_padding()
    word_encoder = (
        WordEncoder(tokenizer)
        if _lowercases_and_splits_punctuation(tokenizer)
        else None
    )

    def encode_piece(piece: str) -> list[int]:
        if word_encoder and (plain_match := PLAIN_PIECE.fullmatch(piece)):
            return word_encoder.encode_few(plain_match[1].lower(), plain_match[2])
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return TextEncoder(encode_piece)
