"""Exact top-k inner product search using dual cover trees.

Queries and rows are hash-partitioned by id into bounded blocks, so duplicate vectors cause no skew
and nothing is broadcast. One task indexes and searches each pair of blocks and returns k rows per
query. Spark then merges those partial results.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from pitchledger.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from pitchledger.llm.ragged import concat_ranges
from pitchledger.operators.skew import repartition_by_hash
from pitchledger.runtime import materialize

ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 8_192, 4_096
# Below this squared norm, every inner product fits in a long.
MAX_SQUARED_NORM = 2.0**62
MATCHES_SCHEMA = "query_id long, vec_id long, score long"


def quantize_embeddings(embeddings: DataFrame, scale: int = 1_024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, the element-wise floor of ``embedding`` times ``scale``.

    Drops vectors that are null, contain a null or non-finite component, or have a norm large enough
    to overflow a score.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    vector = transform(scaled, lambda x: floor(x)).alias("vector")
    return embeddings.where(squared_norm < MAX_SQUARED_NORM).select("vec_id", vector)


def _build_cover_tree(block: pa.Table, dimensions: int) -> CoverTree:
    lengths = pc.list_value_length(block["vector"]).to_numpy()
    points = np.zeros((len(block), dimensions), np.int64)
    flat_indices = concat_ranges(np.arange(len(block)) * dimensions, lengths)
    points.ravel()[flat_indices] = pc.list_flatten(block["vector"]).to_numpy()
    return CoverTree(block["vec_id"].to_numpy(), points)


def _assign_blocks(
    df: DataFrame, block_col: str, rows_per_block: int
) -> tuple[DataFrame, Column]:
    """Return deduplicated rows with a block id, and a column that explodes to all block ids."""
    grouped = df.dropna(subset=["vec_id", "vector"]).groupBy(col("vec_id").cast("long"))
    deduplicated = materialize(grouped.agg(F.min("vector")).toDF("vec_id", "vector"))
    num_blocks = max(1, math.ceil(deduplicated.count() / rows_per_block))
    block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    return (
        deduplicated.withColumn(block_col, pmod(F.hash("vec_id"), lit(num_blocks))),
        block_ids,
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    rows_per_block: int = ROWS_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output format of ``quantize_embeddings``. A query never matches the row with
    its own id, ties go to the smaller id, and if there are fewer than ``k`` other rows, all are
    returned. Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids
    keep their minimum vector.
    """

    def search_block_pair(query_block: pa.Table, data_block: pa.Table) -> pa.Table:
        columns = np.zeros((3, 0), np.int64)
        if len(query_block) and len(data_block):
            blocks = (query_block, data_block)
            dimensions = max(
                pc.max(pc.list_value_length(b["vector"])).as_py() for b in blocks
            )
            query_tree, data_tree = (
                _build_cover_tree(block, dimensions) for block in blocks
            )
            result = DualTreeSearch(query_tree, data_tree, k)
            columns = np.stack(
                np.broadcast_arrays(query_tree.ids[:, None], result.ids, result.scores)
            )
            columns = columns[:, result.scores != NO_SCORE]
        return pa.table(list(columns), names=["query_id", "vec_id", "score"])

    block_cols = ["query_block", "row_block"]
    query_df, query_block_ids = _assign_blocks(
        queries, "query_block", queries_per_block
    )
    data_df, row_block_ids = _assign_blocks(vectors, "row_block", rows_per_block)
    query_df = repartition_by_hash(
        query_df.withColumn("row_block", row_block_ids), *block_cols
    )
    data_df = repartition_by_hash(
        data_df.withColumn("query_block", query_block_ids), *block_cols
    )
    matches = (
        query_df.groupBy(*block_cols)
        .cogroup(data_df.groupBy(*block_cols))
        .applyInArrow(search_block_pair, MATCHES_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(col("rank") <= k)
