"""First, last and top-N rows per key, and ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, substring


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1. Null keys are treated as equal.

    Spark applies the limit in every map task before the shuffle (``WindowGroupLimit``), so each
    task shuffles at most ``n`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, with all its columns."""
    return top_per_key(df, key, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, with all its columns."""
    return first_per_key(df, key, [desc(name) for name in order_by])


def max_per_key_with_ties(
    df: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return all rows tied for their key's maximum of the non-null columns ``by``.

    Any number of rows can tie, so this uses a join, which unlike a window can be split on skew.
    """
    max_values = (
        df.groupBy(*key).agg(F.max(struct(*by)).alias("_top")).select(*key, "_top.*")
    )
    return df.join(max_values, [*key, *by], "left_semi").select(*df.columns)


def with_bucketed_rank(
    df: DataFrame, group_by: Sequence[str], scores: Sequence[str], name_col: str
) -> DataFrame:
    """Add ``place``, the 1-based rank in each group by descending ``scores``, then ``name_col``.

    Rows are numbered within buckets that share the same scores and first character of the name.
    Only a group's bucket sizes are shuffled to a single task, to compute each bucket's offset. The
    input is read twice, and the grouping and ordering columns must not be null.
    """
    bucketed = df.withColumn("_initial", substring(name_col, 1, 1))
    bucket_key = [*group_by, *scores, "_initial"]
    offset_window = Window.partitionBy(*group_by).orderBy(
        *map(desc, scores), "_initial"
    )
    offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(count("*").alias("_size"))
        .select(
            *bucket_key,
            (F.sum("_size").over(offset_window) - col("_size")).alias("_ahead")
        )
    )
    rank = col("_ahead") + F.row_number().over(
        Window.partitionBy(*bucket_key).orderBy(name_col)
    )
    return bucketed.join(offsets, bucket_key).select(
        *df.columns, rank.cast("int").alias("place")
    )
