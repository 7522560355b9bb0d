"""Build a version history (SCD Type 2) from repeated observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    lag,
    lead,
    max_by,
    row_number,
    struct,
    when,
)

from pitchledger.operators.skew import with_range_partition_id
from pitchledger.runtime import checkpoint


def _build_history_single_window(
    df: DataFrame, key_cols: Sequence[str], value: Column, order_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*key_cols).orderBy(*order_cols)
    flagged_df = df.withColumn("changed", ~value.eqNullSafe(lag(value).over(window)))
    return flagged_df.where("changed").select(
        *df.columns,
        row_number().over(window).alias("version_no"),
        col(order_cols[0]).alias("valid_from"),
        lead(order_cols[0]).over(window).alias("valid_to"),
    )


def versions(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the rows where a key's ``value_cols`` change when ordered by ``order_cols``.

    The first of ``order_cols`` must be a time column. Each output row gets ``version_no``,
    ``valid_from`` and ``valid_to``. The input is read more than once.

    Versions are computed within range partitions (``stretch``) of a key's rows, then reconciled
    across partition boundaries. Only the first version of each partition, with a summary of the
    rest, enters the per-key window.
    """
    partition_cols = [*key_cols, "stretch"]
    value = struct(*value_cols)
    partition_window = Window.partitionBy(*partition_cols)
    local_versions = _build_history_single_window(
        with_range_partition_id(df.distinct(), *key_cols, *order_cols),
        partition_cols,
        value,
        order_cols,
    )
    local_versions = checkpoint(
        local_versions.withColumns(
            {
                "steps": F.max("version_no").over(partition_window),
                "closing": max_by(value, "version_no").over(partition_window),
            }
        )
    )
    asc_window = Window.partitionBy(*key_cols).orderBy("stretch")
    desc_window = Window.partitionBy(*key_cols).orderBy(desc("stretch"))
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    versions_added = col("steps") - 1 + col("changed").cast("int")
    first_change = when(col("changed"), col("valid_from")).otherwise(col("valid_to"))
    first_versions = (
        local_versions.where(col("version_no") == 1)
        .withColumn("changed", ~value.eqNullSafe(lag("closing").over(asc_window)))
        .withColumn(
            "versions_before", F.sum(versions_added).over(asc_window) - col("steps")
        )
        .withColumn("next_change", F.min(first_change).over(lookahead_window))
    )
    boundaries = first_versions.select(
        *partition_cols, "versions_before", "next_change"
    )
    later_versions = local_versions.where(col("version_no") > 1).join(
        boundaries, partition_cols
    )
    return (
        first_versions.where("changed")
        .drop("changed")
        .unionByName(later_versions)
        .select(
            *df.columns,
            (col("versions_before") + col("version_no"))
            .cast("int")
            .alias("version_no"),
            "valid_from",
            coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )
