"""Salting and partitioning helpers for skewed data.

Joins between two stored tables are left to adaptive query execution (AQE), which broadcasts a side
that it has measured as small and otherwise splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from pitchledger.runtime import materialize, clone_session

NUM_SALTS = 16
# Maximum number of rows that a task holds in arrays at once (tens of megabytes).
ROWS_PER_TASK = 500_000
MAX_BROADCAST_KEYS = 100_000
# Approximate file or shuffle size of ROWS_PER_TASK rows with a few id columns.
NARROW_TASK_BYTES = "8m"


def salted_join(
    df: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    salts: int = NUM_SALTS,
) -> DataFrame:
    """Join a per-group ``summary`` to ``df``, salting the join key to avoid skew.

    AQE cannot split a join against an aggregate on the same key, because the join reuses the
    aggregate's partitions. The salt, a hash of the ``salt_by`` columns, spreads each group over
    several tasks and gives both sides a shuffle that can be split further.
    """
    salted = df.withColumn("_salt", pmod(F.hash(*salt_by), lit(salts)))
    replicated = summary.withColumn("_salt", explode(sequence(lit(0), lit(salts - 1))))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def find_skewed_keys(
    df: DataFrame, group_by: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return the keys of groups with more than ``max_rows`` rows, or None if there are none.

    The result gets a broadcast hint if it has at most ``MAX_BROADCAST_KEYS`` keys, so that joining
    on it to select those groups does not itself cause a skewed shuffle.
    """
    sizes = df.groupBy(*group_by).agg(count("*").alias("_size"))
    skewed_keys = materialize(sizes.where(col("_size") > max_rows).select(*group_by))
    num_keys = skewed_keys.count()
    if num_keys == 0:
        return None
    return broadcast(skewed_keys) if num_keys <= MAX_BROADCAST_KEYS else skewed_keys


def with_range_partition_id(df: DataFrame, *order_by: str) -> DataFrame:
    """Range-partition by ``order_by`` and add the ascending partition id as ``stretch``."""
    return df.repartitionByRange(*order_by).withColumn("stretch", spark_partition_id())


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_narrow_row_session(spark: SparkSession, max_rows: int) -> SparkSession:
    """Clone the session with small partitions for tables of up to ``max_rows`` narrow id rows.

    Spark sizes tasks by compressed bytes, but such rows take many times more space in a hash table.
    """
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), max_rows // ROWS_PER_TASK
    )
    return clone_session(
        spark,
        {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.files.maxPartitionBytes": NARROW_TASK_BYTES,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": NARROW_TASK_BYTES,
        },
    )


def repartition_by_hash(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by ``columns``, for work whose cost depends on row count rather than bytes.

    The explicit partition count prevents AQE from coalescing small partitions.
    """
    return df.repartition(get_shuffle_partitions(df), *columns)


def repartition_by_range(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``repartition_by_hash``, but partition by range to keep adjacent keys together."""
    return df.repartitionByRange(get_shuffle_partitions(df), *columns)
