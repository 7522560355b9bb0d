"""Low-dimensional approximate nearest neighbour search using shifted space-filling curves.

Two nearby points may be far apart on one Z-order curve, but rarely on all of several shifted curves
(Chan, "Approximate Nearest Neighbor Queries Revisited", 1998). Points are sorted along each curve
and compared within a fixed-size window, so the work per point does not grow with the table and no
self-join is needed.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan,
    col,
    collect_set,
    conv,
    explode,
    floor,
    lit,
    posexplode,
    shiftleft,
    sort_array,
    struct,
)

from pitchledger.operators.ranking import top_per_key
from pitchledger.operators.skew import salted_join
from pitchledger.runtime import materialize

NUM_CURVES = 5
# Number of rows on either side that a point is compared with on each curve.
SEARCH_WINDOW_ROWS = 48
# Coordinates are mapped to a bounded range, roughly linearly within this distance of zero.
UNIFORM_RANGE = 8.0
POINTS_PER_TASK = 20_000


def _z_order(axes: Sequence[str]) -> Column:
    """Compute the Z-order index by interleaving the bits of the shifted coordinates.

    For d axes, parsing a binary string in base 2^d spaces its digits d bits apart.
    """
    resolution = 2 ** (60 // len(axes) - 1)

    def spread_bits(axis: str) -> Column:
        normalized = atan(col("point")[axis] / UNIFORM_RANGE) / math.pi + 0.5
        shifted = normalized + col("curve") / NUM_CURVES
        return conv(F.bin(floor(shifted * resolution)), 2 ** len(axes), 10).cast("long")

    return sum(shiftleft(spread_bits(axis), shift) for shift, axis in enumerate(axes))


def _find_nearest_in_window(
    batch: pa.RecordBatch, query_rows: slice, count: int, radius: int
) -> pa.RecordBatch:
    """Find the ``count`` nearest candidates for each distinct point in ``query_rows``.

    The search covers ``radius`` rows on either side of the point, on the same curve.
    """
    points = np.column_stack(batch["point"].flatten())
    centres = np.arange(len(batch))[query_rows][
        batch["copy"].to_numpy()[query_rows] == 1
    ]
    padded = np.pad(points, ((radius, radius), (0, 0)), constant_values=np.inf)
    deltas = (
        sliding_window_view(padded, 2 * radius + 1, axis=0)[centres]
        - points[centres, :, None]
    )
    curves = sliding_window_view(
        np.pad(batch["curve"].to_numpy(), radius), 2 * radius + 1
    )[centres]
    distances = np.where(
        curves == curves[:, [radius]], np.sqrt((deltas**2).sum(axis=1)), np.inf
    )
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :count]
    distances = np.take_along_axis(distances, nearest, axis=1)
    is_valid = np.isfinite(distances)
    query_indices = centres[np.nonzero(is_valid)[0]]
    neighbours = batch["member"].take(query_indices + nearest[is_valid] - radius)
    return pa.record_batch(
        {
            "point": batch["point"].take(query_indices),
            "distance": distances[is_valid],
            "other": neighbours,
        }
    )


def _generate_candidates(
    count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield neighbour candidates, buffering trailing rows so that windows can span batches."""
    radius = max(SEARCH_WINDOW_ROWS, count)
    buffer = None
    start = 0
    for batch in filter(len, batches):
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        end = max(start, len(buffer) - radius)
        yield _find_nearest_in_window(buffer, slice(start, end), count, radius)
        buffer = buffer[max(0, end - radius) :]
        start = min(end, radius)
    if buffer is not None:
        yield _find_nearest_in_window(buffer, slice(start, None), count, radius)


def nearest_neighbours(
    df: DataFrame, id_columns: Sequence[str], axes: Sequence[str], k: int
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row, excluding the row itself.

    The result has the ``id_columns``, the 1-based rank ``place``, the exact Euclidean ``distance``,
    and the neighbour's ids as the struct ``other``. Rows with identical coordinates share one
    search, and only k + 1 of them are kept as candidates because the rest can be no closer. Up to
    five ``axes`` are supported, ideally with a scale near 1.
    """
    points = df.select(
        struct(*axes).alias("point"), struct(*id_columns).alias("member")
    )
    candidates = materialize(top_per_key(points, ["point"], ["member"], k + 1, "copy"))
    num_partitions = 1 + NUM_CURVES * candidates.count() // POINTS_PER_TASK
    curve_points = candidates.withColumn("curve", explode(lit(list(range(NUM_CURVES)))))
    sort_columns = ["curve", "position", "point"]
    template = points.select(
        "point", lit(0.0).alias("distance"), col("member").alias("other")
    )
    nearest = (
        curve_points.withColumn("position", _z_order(axes))
        .repartitionByRange(num_partitions, *sort_columns)
        .sortWithinPartitions(*sort_columns, "copy")
        .mapInArrow(partial(_generate_candidates, k + 1), template.schema)
        .groupBy("point")
        .agg(F.slice(sort_array(collect_set(struct("distance", "other"))), 1, k + 1))
        .toDF("point", "nearest")
    )
    neighbours = F.slice(F.filter("nearest", lambda x: x.other != col("member")), 1, k)
    return (
        salted_join(points, nearest, ["point"], ["member"], salts=2)
        .select("member.*", posexplode(neighbours).alias("index", "near"))
        .select(*id_columns, (col("index") + 1).alias("place"), "near.*")
    )
