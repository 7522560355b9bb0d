"""Exact edit-distance join that uses blocking to avoid comparing all pairs.

If a text is split into k + 1 segments, k edits leave at least one intact and near its original
position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Texts are therefore compared only within
blocks that share a segment. A common segment, such as 'Rovers', produces a skewed block. Matching
texts are still within k edits with that segment removed, so the block is split again the same way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    overlay,
    sequence,
    substr,
    when,
    xxhash64,
)

from pitchledger.operators.projection import union_by_name
from pitchledger.operators.skew import find_skewed_keys
from pitchledger.runtime import materialize

LARGE_BLOCK_THRESHOLD = 64
MAX_SPLITS = 5


def _split_into_blocks(df: DataFrame, max_edits: int, allow_shifts: bool) -> DataFrame:
    """Emit a row per segment, removing the segment from ``rest`` and hashing it into ``block``.

    Segment boundaries are based on ``length``, the length of the right-side text. With
    ``allow_shifts``, a left-side text emits each segment at every position that preceding edits
    could have shifted it to.
    """
    segment = col("segment")
    length = col("length")

    def get_boundary(index: Column) -> Column:
        return floor(index * length / (max_edits + 1)).cast("int")

    start = get_boundary(segment)
    width = get_boundary(segment + 1) - start
    length_diff = F.length("rest") - length
    edits_after = max_edits - segment
    min_pos = greatest(start - segment, start + length_diff - edits_after, lit(0))
    max_pos = least(
        start + segment, start + length_diff + edits_after, F.length("rest") - width
    )
    positions = (
        when(min_pos <= max_pos, sequence(min_pos, max_pos))
        if allow_shifts
        else array(start)
    )
    substr_pos = col("position") + 1
    return (
        df.withColumn("segment", explode(lit(list(range(max_edits + 1)))))
        .withColumn("position", explode(positions))
        .withColumns(
            {
                "block": xxhash64(
                    "block", "segment", substr("rest", substr_pos, width)
                ),
                "rest": overlay("rest", lit(""), substr_pos, width),
                "length": length - width,
            }
        )
        .drop("segment", "position")
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    text_cols: tuple[str, str],
    max_edits: int,
    skew_threshold: int = LARGE_BLOCK_THRESHOLD,
) -> DataFrame:
    """Join on ``join_keys`` where ``text_cols`` are within ``max_edits``, adding ``edits``.

    The inputs must share only ``join_keys``. Each is read several times and should be materialized.
    """
    left_text_col, right_text_col = text_cols

    def init_blocks(df: DataFrame, text_col: str, tolerance: int) -> DataFrame:
        lengths = sequence(
            greatest(F.length(text_col) - tolerance, lit(0)),
            F.length(text_col) + tolerance,
        )
        return df.withColumn("length", explode(lengths)).withColumns(
            {"rest": col(text_col), "block": xxhash64(*join_keys, "length")}
        )

    def match_within_blocks(probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        temp_cols = ("rest", "length")
        pairs = probe_df.drop(*temp_cols).join(
            index_df.drop(*temp_cols), [*join_keys, "block"]
        )
        distance = levenshtein(left_text_col, right_text_col, max_edits)
        return (
            pairs.drop("block").withColumn("edits", distance).where(col("edits") >= 0)
        )

    probe_df, index_df = init_blocks(left, left_text_col, max_edits), init_blocks(
        right, right_text_col, 0
    )
    matches = []
    for remaining_splits in reversed(range(MAX_SPLITS)):
        probe_df, index_df = _split_into_blocks(
            probe_df, max_edits, True
        ), _split_into_blocks(index_df, max_edits, False)
        splittable_df = index_df.where(col("length") > max_edits)
        skewed_blocks = (
            find_skewed_keys(splittable_df, ["block"], skew_threshold)
            if remaining_splits
            else None
        )
        if skewed_blocks is None:
            break
        matches.append(
            match_within_blocks(
                probe_df, index_df.join(skewed_blocks, "block", "left_anti")
            )
        )
        probe_df = materialize(
            probe_df.join(skewed_blocks, "block", "left_semi").distinct()
        )
        index_df = materialize(index_df.join(skewed_blocks, "block", "left_semi"))
    return union_by_name([*matches, match_within_blocks(probe_df, index_df)]).distinct()
