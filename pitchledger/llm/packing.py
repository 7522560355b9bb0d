"""Sequence packing under three simultaneous limits, solved as vector bin packing.

Each chunk consumes tokens, one segment and loss tokens. Sequences are filled one at a time by
picking the chunk whose demand has the largest weighted dot product with the remaining capacity
(Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for Vector Bin Packing", 2011). A sequence with
little loss-token capacity left therefore favours chunks with long prompts, and vice versa.

``chunk_examples`` tokenizes and splits examples, ``pack`` assigns the chunks to sequences, and
``assemble_sequences`` concatenates them.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from pitchledger.llm.columns import sanitize_text
from pitchledger.llm.ragged import lengths_to_offsets, concat_ranges, to_blobs
from pitchledger.llm.subwords import ID_DTYPE, TextEncoder, build_library_encoder
from pitchledger.llm.tasks import BroadcastModel, slice_batches
from pitchledger.operators.skew import repartition_by_hash
from pitchledger.runtime import materialize

CHUNK_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
CHUNKS_PER_POOL = 4_096
SEQUENCE_IDS_PER_POOL = 1 << 24


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4_096
    segments: int = 128
    loss_tokens: int = 4_096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("Every limit must be at least 1.")


def _iter_chunk_spans(
    total_tokens: int, prompt: int, limits: SequenceLimits
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, length, loss tokens) for the fewest chunks that each fit in a sequence."""
    start = 0
    while start < total_tokens:
        remaining_prompt = max(prompt - start, 0)
        length = min(
            total_tokens - start, limits.tokens, remaining_prompt + limits.loss_tokens
        )
        yield start, length, max(length - remaining_prompt, 0)
        start += length


def _chunk_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, eos_id: int, limits: SequenceLimits
) -> pa.RecordBatch:
    prompt_ids, prompt_offsets = encoder.encode(batch["prompt"])
    text_ids, text_offsets = encoder.encode(batch["text"])
    prompt_lengths = np.diff(prompt_offsets)
    text_lengths = np.diff(text_offsets)
    total_lengths = prompt_lengths + text_lengths + 1
    starts = lengths_to_offsets(total_lengths)[:-1]
    ids = np.full(total_lengths.sum(), eos_id, ID_DTYPE)
    ids[concat_ranges(starts, prompt_lengths)] = prompt_ids
    ids[concat_ranges(starts + prompt_lengths, text_lengths)] = text_ids
    row_lengths = enumerate(zip(total_lengths.tolist(), prompt_lengths.tolist()))
    spans = [
        (row, *span)
        for row, lengths in row_lengths
        for span in _iter_chunk_spans(*lengths, limits)
    ]
    rows, start, length, loss_tokens = np.array(spans, np.int64).T
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": start,
            "length": length,
            "loss_tokens": loss_tokens,
            "doc_tokens": total_lengths[rows],
            "ids": to_blobs(ids, lengths_to_offsets(length)),
        }
    )


def chunk_examples(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
) -> DataFrame:
    """Tokenize examples and split them into chunks that fit within ``limits``.

    The output follows ``CHUNK_SCHEMA``, with ``ids`` encoded as little-endian 32-bit integers.
    Each example consists of the tokens of the optional ``prompt`` column, the tokens of ``text``,
    and ``eos_id``. Only prompt tokens are excluded from the loss, so loss tokens are always at the
    end of a chunk. An example is split only if it does not fit in one sequence. Nulls are treated
    as empty strings, so the EOS token is still emitted. Duplicate rows are separate examples.
    """
    encoder = BroadcastModel(
        examples.sparkSession,
        build_library_encoder(Tokenizer.from_file(tokenizer_path)),
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(slice_batches(batches), "prompt"):
            yield _chunk_batch(batch, encoder.value, eos_id, limits)

    return examples.select(
        col("doc_id").cast("long"),
        (sanitize_text(prompt) if prompt else lit("")).alias("prompt"),
        sanitize_text().alias("text"),
    ).mapInArrow(tokenize, CHUNK_SCHEMA)


def place(demands: np.ndarray, capacity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin of each column of ``demands`` and its offset along the bin's first resource.

    Resources are weighted by their mean demand. Ties go to the lowest column index.
    """
    if (demands > capacity[:, None]).any():
        raise ValueError(
            "A piece exceeds the limits; cut and pack under the same ones."
        )
    normalized_demands = demands / capacity[:, None]
    weighted_demands = (
        normalized_demands * (normalized_demands.mean(axis=1) / capacity)[:, None]
    )
    bins, offsets = np.full((2, demands.shape[1]), -1)
    current_bin = 0
    while len(candidates := np.flatnonzero(bins < 0)):
        remaining = capacity.copy()
        while len(candidates):
            best = candidates[
                (remaining @ weighted_demands.take(candidates, axis=1)).argmax()
            ]
            bins[best], offsets[best] = current_bin, capacity[0] - remaining[0]
            remaining -= demands[:, best]
            fits = (demands.take(candidates, axis=1) <= remaining[:, None]).all(axis=0)
            candidates = candidates[fits & (candidates != best)]
        current_bin += 1
    return bins, offsets


def pack(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pieces_per_pool: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, laid out contiguously from 0.

    Chunks are hash-partitioned into pools of about ``pieces_per_pool``, which are packed in
    parallel. This keeps the cost linear and spreads out duplicates, but leaves one partially filled
    sequence per pool. All columns go through that single shuffle, so drop ``ids`` first if only
    the assignments are needed.
    """
    materialized_df = materialize(chunks.drop("sequence_id", "offset"))
    num_pools = max(1, math.ceil(materialized_df.count() / pieces_per_pool))
    # The file row index distinguishes duplicate rows and is stable across task retries.
    row_hash = xxhash64(
        "doc_id", "start", materialized_df.metadataColumn("_metadata").row_index
    )
    pooled_df = materialized_df.withColumn(
        "sequence_id", pmod(row_hash, lit(num_pools)) * SEQUENCE_IDS_PER_POOL
    )
    capacity = np.array(astuple(limits))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "length")]
        )
        tokens = pool["length"].to_numpy()
        loss_tokens = pool["loss_tokens"].to_numpy()
        bins, offsets = place(
            np.stack([tokens, np.ones_like(tokens), loss_tokens]), capacity
        )
        sequence_ids = pa.array(pool["sequence_id"].to_numpy() + bins)
        packed_pool = pool.drop_columns("sequence_id").append_column(
            "sequence_id", sequence_ids
        )
        return packed_pool.append_column("offset", pa.array(offsets))

    schema = StructType(list(pooled_df.schema)).add("offset", "long")
    return (
        repartition_by_hash(pooled_df, "sequence_id")
        .groupBy("sequence_id")
        .applyInArrow(pack_pool, schema)
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: unpadded ``ids`` and ``segments`` for attention and loss masks."""
    segment_cols = ["offset", "doc_id", "start", "length", "loss_tokens"]
    sorted_chunks = sort_array(collect_list(struct(*segment_cols, "ids"))).alias(
        "pieces"
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "segments"
            ),
        )
    )
