"""Byte-level BPE with a backtracking encoder (no merge queue) and an offset table decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that BPE encodes the pair's bytes as those same two tokens. The encoder takes
the longest matching token, tries shorter ones until the pair is compatible, and backtracks if none
is. Each prefix has a unique encoding, so failed positions are never revisited and encoding runs in
time linear in the text length.
"""

import json
import math
import re
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from tokenizers.pre_tokenizers import ByteLevel

from pitchledger.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    iter_batch_slices,
    to_blobs,
    to_lists,
)
from pitchledger.llm.subwords import BYTE_BY_CODE_POINT, TextEncoder
from pitchledger.llm.tasks import BroadcastModel, apply_text_udf

NONE = -1
MAX_CACHED_PAIRS = 300_000
IDS_PER_SLICE = 500_000


def read_vocabulary(path: str) -> dict:
    """Load a ``tokenizers`` JSON file and validate that it describes plain byte-level BPE."""
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
        != (False, True)
        or spec["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} does not describe plain byte-level BPE.")
    return spec


class BacktrackingEncoder:
    """BPE encoder backed by an Aho-Corasick automaton and lookup tables for one vocabulary."""

    def __init__(self, spec: dict):
        vocabulary = spec["model"]["vocab"]
        self._count = vocab_size = max(vocabulary.values()) + 1
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_tokens = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._merge_rank: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}
        self._rank = [NONE] * vocab_size
        self._left = [NONE] * vocab_size
        self._right = [NONE] * vocab_size
        self._size = [0] * vocab_size
        self._shorter = [NONE] * vocab_size
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)

        reachable_tokens = self._apply_merges(vocabulary, spec["model"]["merges"])
        for text, token in reachable_tokens.items():
            prefixes = (text[:end] for end in range(len(text) - 1, 0, -1))
            self._shorter[token] = next(
                (reachable_tokens[p] for p in prefixes if p in reachable_tokens), NONE
            )
            self._size[token] = len(text)
            self._matcher.add_word(text, token)
        self._matcher.make_automaton()

    def _apply_merges(self, vocabulary: dict[str, int], merges: list) -> dict[str, int]:
        """Build the merge tables and return the tokens not pre-empted by earlier merges."""
        reachable_tokens = {
            text: token for text, token in vocabulary.items() if len(text) == 1
        }
        for rank, merge in enumerate(merges):
            left_text, right_text = (
                merge.split(" ") if isinstance(merge, str) else merge
            )
            left = reachable_tokens.get(left_text)
            right = reachable_tokens.get(right_text)
            if left is not None and right is not None and self._stay_apart(left, right):
                token = reachable_tokens[left_text + right_text] = vocabulary[
                    left_text + right_text
                ]
                self._rank[token], self._left[token], self._right[token] = (
                    rank,
                    left,
                    right,
                )
                self._merge_rank[left * self._count + right] = rank
        return reachable_tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the token boundary, undoing its merges latest first."""
        rank_limit = math.inf
        while self._merge_rank.get(left * self._count + right, math.inf) >= rank_limit:
            if self._rank[left] > self._rank[right]:
                rank_limit = self._rank[left]
                left = self._right[left]
            elif self._rank[right] != NONE:
                # Equal-rank merges apply left to right, so a cross-boundary merge wins this tie.
                rank_limit = self._rank[right] + 1
                right = self._left[right]
            else:
                return True
        return False

    def _merged(self, chunk: str) -> list[int]:
        sizes = self._size
        prefix_tokens = self._shorter
        pair_cache = self._compatible
        vocab_size = self._count
        longest_matches = [NONE] * (len(chunk) + 1)
        for end_index, token in self._matcher.iter(chunk):
            longest_matches[end_index + 1 - sizes[token]] = token
        tokens = []
        failed_positions = set()
        pos = 0
        token = longest_matches[0]
        while token != NONE:
            is_valid = pos + sizes[token] not in failed_positions
            if is_valid and tokens:
                pair_key = tokens[-1] * vocab_size + token
                if (is_valid := pair_cache.get(pair_key)) is None:
                    is_valid = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
            if is_valid:
                tokens.append(token)
                pos += sizes[token]
                token = longest_matches[pos]
            elif prefix_tokens[token] != NONE:
                token = prefix_tokens[token]
            else:
                failed_positions.add(pos)
                token = tokens.pop()
                pos -= sizes[token]
        return tokens

    def encode(self, text: str) -> list[int]:
        """Encode text as token ids, mapping special token strings directly to their ids."""
        if len(self._compatible) > MAX_CACHED_PAIRS:
            self._compatible.clear()
        ids = []
        for part in self._around_special.split(text):
            if part in self._special:
                ids.append(self._special[part])
            else:
                for chunk, _ in self._splitter.pre_tokenize_str(part):
                    ids += self._merged(chunk)
        return ids


class OffsetDecoder:
    """BPE decoder backed by a contiguous byte array and per-token offsets."""

    def __init__(self, spec: dict):
        bytes_by_id = {
            token: text.translate(BYTE_BY_CODE_POINT).encode("latin-1")
            for text, token in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        self._unknown = max(bytes_by_id) + 1
        tokens = [bytes_by_id.get(token, b"") for token in range(self._unknown + 1)]
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._sizes = np.array([len(token) for token in tokens])
        self._starts = lengths_to_offsets(self._sizes)

    def decode(self, id_lists: pa.ListArray) -> Iterator[pa.BinaryArray]:
        """Decode each list of token ids to bytes, yielding the results in batches."""
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        for batch_slice in iter_batch_slices(lengths, IDS_PER_SLICE):
            ids = id_lists[batch_slice].flatten().fill_null(NONE).to_numpy()
            ids = np.where((ids < 0) | (ids > self._unknown), self._unknown, ids)
            sizes = self._sizes[ids]
            data = self._bytes[concat_ranges(self._starts[ids], sizes)]
            yield to_blobs(
                data,
                lengths_to_offsets(sizes)[lengths_to_offsets(lengths[batch_slice])],
            )


def encode(docs_df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Encode ``text`` into an ``ids`` column without a shuffle. Null or empty text gives ``[]``."""
    bpe_encoder = BacktrackingEncoder(read_vocabulary(vocabulary_file))
    encoder = BroadcastModel(docs_df.sparkSession, TextEncoder(bpe_encoder.encode))
    ids = apply_text_udf(
        lambda texts: to_lists(*encoder.value.encode(texts)), "array<int>"
    )
    return docs_df.withColumn("ids", ids)


def decode(encoded_df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, including special tokens.

    Null lists, null ids and unknown ids produce no text. Invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = BroadcastModel(
        encoded_df.sparkSession, OffsetDecoder(read_vocabulary(vocabulary_file))
    )

    @arrow_udf("binary")
    def decode_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from decoder.value.decode(id_lists)

    return encoded_df.withColumn(
        "decoded", make_valid_utf8(decode_to_bytes("ids").cast("string"))
    )
