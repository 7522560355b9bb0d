"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from pitchledger.operators.skew import ROWS_PER_TASK
from pitchledger.runtime import materialize


def _distinct_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.where(col(src_col) != col(dst_col))
    return non_loop_edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def find_min_connected_nodes(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest 0-based node index in each node's component, given edges ``a`` to ``b``."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_representatives(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the node with the lowest hash (``lot``) reachable through these edges."""
    endpoint_codes, nodes = pd.factorize(pd.concat([edges.a, edges.b]))
    node_hashes = np.empty(len(nodes), np.int64)
    node_hashes[endpoint_codes] = np.concatenate([edges.lot_a, edges.lot_b])
    hash_order = np.argsort(node_hashes)
    a, b = np.argsort(hash_order)[endpoint_codes].reshape(2, -1)
    roots = hash_order[find_min_connected_nodes(a, b, len(nodes))]
    return pd.DataFrame(
        {"node": nodes[hash_order], "lot": node_hashes[roots], "leader": nodes[roots]}
    )


def _find_partition_representatives(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_TASK:
            yield _find_representatives(pd.concat(buffer))
            buffer = []
    if buffer:
        yield _find_representatives(pd.concat(buffer))


def _assign_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each node the lowest-hash representative that any task finds for it."""
    hashed_edges = edges.withColumns(
        {f"lot_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    schema = hashed_edges.select("a", "lot_a", "b").toDF("node", "lot", "leader").schema
    representative = F.min(struct("lot", "leader")).leader
    return (
        hashed_edges.mapInPandas(_find_partition_representatives, schema)
        .groupBy("node")
        .agg(representative.alias("component"))
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``node`` and ``component`` (the id of one member) for every non-isolated node.

    Each iteration rehashes the nodes and merges each into a nearby node with a lower hash. This
    shrinks the graph by at least a constant factor, and by far more when a task holds a whole
    region of it. The iteration count is logarithmic even for a chain, and a high-degree node's
    edges are never gathered into a single task.
    """
    remaining_edges = materialize(_distinct_edges(edges, src_col, dst_col))
    mappings = []
    for seed in count():
        representatives = materialize(_assign_representatives(remaining_edges, seed))
        mappings.append(representatives)
        for endpoint in "ab":
            remaining_edges = remaining_edges.join(
                representatives.toDF(endpoint, f"merged_{endpoint}"), endpoint
            )
        remaining_edges = materialize(
            _distinct_edges(remaining_edges, "merged_a", "merged_b")
        )
        if remaining_edges.isEmpty():
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("component", "later"), "component", "left"
        ).select("node", coalesce("later", "component").alias("component"))
    return labels
