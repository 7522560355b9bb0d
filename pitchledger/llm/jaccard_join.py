"""A self-join on the Jaccard similarity of word shingles, with Bayesian pruning of candidates.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives whose MinHash signatures match in a band share an LSH bucket.
3. A candidate pair's signatures are compared 32 values at a time, and the pair is pruned once the
   posterior probability of reaching the threshold falls below a tolerance (Satuluri and
   Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
4. Texts are joined in only for the remaining pairs, which are then verified exactly.

Bucket size is not capped. A large bucket is split into blocks of bounded weight, and each pair of
blocks forms a *tile*, the unit of work. A pair is evaluated only in its first matching band, so
each link is counted once. Pairs are never materialized as rows: a tile emits one row per member,
with its link count and one edge of a spanning forest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from pitchledger.llm.columns import select_id_and_text
from pitchledger.llm.minhash import (
    BANDS,
    SIGNATURE_DTYPE,
    VALUES,
    VALUES_PER_BAND,
    JaccardVerifier,
    min_match_counts,
    filter_candidate_pairs,
    compute_shingles,
    compute_signatures,
)
from pitchledger.llm.ragged import (
    from_blobs,
    concat_ranges,
    iter_batch_slices,
    segment_sums,
    to_blobs,
)
from pitchledger.llm.tasks import ROW_OVERHEAD_BYTES, SLICE_BYTES, slice_batches
from pitchledger.operators.components import (
    connected_components,
    find_min_connected_nodes,
)
from pitchledger.operators.skew import repartition_by_hash
from pitchledger.runtime import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TOLERANCE = 1e-7
# A member's weight is its text size in bytes plus MEMBER_WEIGHT, limiting a block to 500 members.
BLOCK_WEIGHT, MEMBER_WEIGHT = 4_000_000, 8_000
SKETCH_SCHEMA = (
    "doc_id long, digest long, weight long, fingerprint binary, signature binary"
)
TILE_KEYS = ["band", "bucket", "low", "high"]


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per id with its 128-bit shingle set fingerprint and MinHash signature."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            shingles = compute_shingles(batch["text"], shingle_words)
            shingle_sets = np.split(shingles.values, shingles.offsets[1:-1])
            offsets = np.arange(len(batch) + 1) * VALUES
            yield (
                batch.drop_columns("text")
                .append_column(
                    "fingerprint", pa.array(map(xxhash.xxh3_128_digest, shingle_sets))
                )
                .append_column(
                    "signature", to_blobs(compute_signatures(shingles).ravel(), offsets)
                )
            )

    weight = (octet_length("text").cast("long") + MEMBER_WEIGHT).alias("weight")
    sketches = texts.select("doc_id", "digest", weight, "text").mapInArrow(
        sketch_batches, SKETCH_SCHEMA
    )
    first = F.min(struct(*sketches.columns[1:])).alias("first")
    return sketches.groupBy("doc_id").agg(first).select("doc_id", "first.*")


def _assign_tiles(representatives: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per representative and assigned tile. ``side`` is 0 for the lower block."""
    band_bytes = VALUES_PER_BAND * SIGNATURE_DTYPE.itemsize
    band_hashes = [
        xxhash64(substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(BANDS)
    ]
    banded = representatives.select(
        "doc_id", "weight", posexplode(array(*band_hashes)).alias(*TILE_KEYS[:2])
    )
    buckets = banded.groupBy(*TILE_KEYS[:2]).agg(
        count("*").alias("size"), F.sum("weight").alias("all")
    )
    n_blocks = (
        least("size", ceil(col("all") / block_weight)).cast("int").alias("blocks")
    )
    shared_buckets = materialize(
        buckets.where(col("size") > 1).select(*TILE_KEYS[:2], n_blocks)
    )
    # Collect each id's buckets (at most BANDS) first, so each signature is joined only once.
    buckets_by_doc = (
        banded.drop("weight").join(shared_buckets, TILE_KEYS[:2]).groupBy("doc_id")
    )
    members = (
        buckets_by_doc.agg(
            collect_list(struct(*shared_buckets.columns)).alias("buckets")
        )
        .join(representatives.select("doc_id", "signature"), "doc_id")
        .select("doc_id", "signature", inline("buckets"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
    )
    own_block = pmod(F.hash("doc_id"), "blocks")
    other_block = col("other")
    return members.select(
        *TILE_KEYS[:2],
        least(own_block, other_block).alias("low"),
        greatest(own_block, other_block).alias("high"),
        (own_block > other_block).cast("int").alias("side"),
        "doc_id",
        "signature",
    )


def _tile_offsets(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in TILE_KEYS])
    return np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0), True])


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows on tile boundaries, combining small tiles into one batch."""
    remainder = None
    for batch in filter(len, batches):
        buffered = batch if remainder is None else pa.concat_batches([remainder, batch])
        tile_starts = _tile_offsets(buffered)[:-1]
        row_bytes = (
            pc.binary_length(buffered[payload_col]).to_numpy()[: tile_starts[-1]]
            + ROW_OVERHEAD_BYTES
        )
        for tiles in iter_batch_slices(
            segment_sums(row_bytes, tile_starts), SLICE_BYTES
        ):
            yield buffered[tile_starts[tiles.start] : tile_starts[tiles.stop]]
        remainder = buffered[tile_starts[-1] :]
    if remainder is not None:
        yield remainder


def _iter_candidate_pairs(
    batch: pa.RecordBatch, min_matches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs that pass pruning within each tile, in bounded chunks."""
    offsets = _tile_offsets(batch)
    indices = np.arange(len(batch))
    sizes = np.diff(offsets)
    is_upper = batch["side"].to_numpy()
    ends = np.repeat(offsets[1:], sizes)
    cross_block_starts = np.where(
        is_upper, ends, ends - np.repeat(segment_sums(is_upper, offsets), sizes)
    )
    starts = np.where(
        pc.equal(batch["low"], batch["high"]).to_numpy(False),
        indices + 1,
        cross_block_starts,
    )
    signatures = from_blobs(batch["signature"], SIGNATURE_DTYPE)[0].reshape(-1, VALUES)
    n_pairs = ends - starts
    for chunk in iter_batch_slices(n_pairs, SLICE_BYTES // VALUES):
        a = np.repeat(indices[chunk], n_pairs[chunk])
        b = concat_ranges(starts[chunk], n_pairs[chunk])
        yield filter_candidate_pairs(
            signatures, batch["band"].to_numpy(), a, b, min_matches
        )


def _partition_by_tile(members: DataFrame) -> DataFrame:
    return repartition_by_hash(members, *TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "side", "doc_id"
    )


def _prune_candidates(members: DataFrame, min_matches: np.ndarray) -> DataFrame:
    """Return the tile members that still belong to a candidate pair after pruning."""

    def prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, "signature"):
            is_paired = np.zeros(len(batch), bool)
            for a, b in _iter_candidate_pairs(batch, min_matches):
                is_paired[a] = is_paired[b] = True
            yield batch.drop_columns("signature").filter(is_paired)

    return _partition_by_tile(members).mapInArrow(
        prune_batches, members.drop("signature").schema
    )


def _verify_candidates(
    members: DataFrame, min_matches: np.ndarray, shingle_words: int, threshold: float
) -> DataFrame:
    """Verify pairs and return each linked member's ``links`` and component ``root`` per tile."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, "text"):
            verifier = JaccardVerifier(compute_shingles(batch["text"], shingle_words))
            ids = batch["doc_id"].to_numpy()
            copies = batch["copies"].to_numpy()
            link_counts = np.zeros_like(ids)
            indices = np.arange(len(batch))
            roots = indices
            for a, b in _iter_candidate_pairs(batch, min_matches):
                is_linked = verifier.similarities(a, b) >= threshold
                a, b = a[is_linked], b[is_linked]
                np.add.at(link_counts, np.r_[a, b], copies[np.r_[b, a]])
                roots = find_min_connected_nodes(
                    np.r_[a, indices], np.r_[b, roots], len(batch)
                )
            result = pa.record_batch(
                {"doc_id": ids, "links": link_counts, "root": ids[roots]}
            )
            yield result.filter(link_counts > 0)

    return _partition_by_tile(members).mapInArrow(
        verify_batches, "doc_id long, links long, root long"
    )


def _join_texts(
    members: DataFrame, representatives: DataFrame, texts: DataFrame
) -> DataFrame:
    """Join the verification inputs. Each text is shuffled once by id, then to its few tiles."""
    enriched = members.join(representatives.drop("fingerprint", "weight"), "doc_id")
    join_keys = ["doc_id", "digest"]
    return enriched.join(texts.dropDuplicates(join_keys), join_keys).drop("digest")


def _cluster_links(links: DataFrame) -> DataFrame:
    """Return each linked representative's minimum connected id and link count to other texts."""
    components = materialize(connected_components(links, "doc_id", "root"))
    class_ids = materialize(
        components.groupBy("component").agg(F.min("node").alias("class_id"))
    )
    link_counts = links.groupBy(col("doc_id").alias("node")).agg(
        F.sum("links").alias("links")
    )
    return (
        components.join(class_ids, "component")
        .join(link_counts, "node")
        .drop("component")
    )


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = TOLERANCE,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``class_id`` and ``n_links`` per ``doc_id``.

    Two documents are linked if their similarity is at least ``threshold``. ``n_links`` counts a
    document's links, including those to exact duplicates. A class is a connected component,
    identified by its minimum id. There are no false positives. A pair with similarity 0.8 is missed
    by LSH banding with probability 5e-8, and by pruning with probability about ``tolerance``. The
    banding is suitable for thresholds of 0.7 and above.

    Matching ignores case and whitespace differences, and null and empty texts are duplicates of
    each other. Rows with a null id are dropped. A duplicate id counts once, using one of its texts.
    """
    texts = (
        select_id_and_text(docs)
        .dropna(subset="doc_id")
        .withColumn("digest", xxhash64("text"))
    )
    sketches = materialize(_compute_sketches(texts, shingle_words))
    first = F.min(struct("doc_id", "digest", "weight", "signature")).alias("first")
    groups = sketches.groupBy("fingerprint").agg(first, count("*").alias("copies"))
    representatives = materialize(groups.select("fingerprint", "copies", "first.*"))

    min_matches = min_match_counts(threshold, tolerance)
    members = _prune_candidates(
        _assign_tiles(representatives, block_weight), min_matches
    )
    members = _join_texts(members, representatives, texts)
    classes = _cluster_links(
        materialize(_verify_candidates(members, min_matches, shingle_words, threshold))
    )

    fingerprint_classes = representatives.join(
        classes, col("doc_id") == col("node"), "left"
    ).select(
        "fingerprint",
        coalesce("class_id", "doc_id").alias("class_id"),
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    return sketches.join(materialize(fingerprint_classes), "fingerprint").select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the minimum-id row of each ``find_near_duplicates`` class, with all its columns."""
    canonical = find_near_duplicates(docs, threshold).where(
        col("doc_id") == col("class_id")
    )
    return (
        docs.dropDuplicates(["doc_id"])
        .join(canonical, "doc_id", "semi")
        .to(docs.schema)
    )
