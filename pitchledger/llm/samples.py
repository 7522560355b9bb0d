"""Deterministic, size-limited training samples, independent of partitioning and row order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    split,
    struct,
    when,
    xxhash64,
)

from pitchledger.llm.columns import select_id_and_text, let, zip_with_offset
from pitchledger.runtime import materialize

SAMPLE_HASH_RANGE = 1 << 40


def sample_ids_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``doc_id`` hash, adding the hash as ``lot``.

    Hashes well above the expected cutoff are filtered out first, so that each task does not have
    to send ``max_rows`` rows.
    """
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    hashed_df = df.withColumn("lot", pmod(xxhash64("doc_id"), lit(SAMPLE_HASH_RANGE)))
    return (
        hashed_df.where(col("lot") < fraction * SAMPLE_HASH_RANGE)
        .orderBy("lot", "doc_id")
        .limit(max_rows)
    )


def _min_shingle_hash() -> Column:
    """Return the minimum four-word shingle hash, which most near-duplicates share."""
    shingles = split("text", " ")
    for _ in range(3):
        shingles = let(
            shingles, lambda sub_shingles: zip_with_offset(sub_shingles, xxhash64)
        )
    return coalesce(array_min(shingles), xxhash64("text"))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents totalling at most ``max_bytes`` of text.

    Returns ``doc_id``, untruncated ``text`` and ``label``. ``labels`` has ``doc_id`` and ``label``
    columns. Labels other than 0 and 1 are ignored, and conflicts resolve to 1. Near-duplicates with
    the same label are deduplicated, since they add no information. Ids with conflicting texts are
    dropped.
    """
    texts_df = select_id_and_text(docs)
    valid_labels_df = labels.select("doc_id", col("label").cast("int")).where(
        col("label").isin(0, 1)
    )
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_ids_df = sample_ids_by_hash(
        materialize(doc_labels_df.join(texts_df.select("doc_id"), "doc_id", "semi")),
        max_rows,
    )
    duplicate_groups = texts_df.join(broadcast(sampled_ids_df), "doc_id").groupBy(
        _min_shingle_hash(), "label"
    )
    deduplicated_df = duplicate_groups.agg(
        F.min(struct("lot", "doc_id", "text")).alias("first")
    )
    sample_df = materialize(deduplicated_df.select("first.*", "label"))

    size = when(count("*") == 1, F.sum(octet_length("text"))).alias("size")
    sizes_df = (
        sample_df.groupBy("lot", "doc_id").agg(size).where(col("size") <= max_bytes)
    )
    # A single-partition window is safe here: at most ``max_rows`` rows of three numeric columns.
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy(col("lot") < 0).orderBy("lot", "doc_id")
    )
    selected_df = sizes_df.withColumn("so_far", cumulative_bytes).where(
        col("so_far") <= max_bytes
    )
    return sample_df.join(broadcast(selected_df), "doc_id", "semi").select(
        "doc_id", "text", "label"
    )
