"""Insert-if-absent and upsert by natural key, for tables with surrogate ids."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    pmod,
    row_number,
    xxhash64,
)

NUM_BUCKETS = 1 << 16


def generate_surrogate_key(key: Sequence[str]) -> Column:
    """Generate a unique positive id for each row of a table whose ``key`` is unique.

    Keys are hashed into buckets, which are numbered independently in interleaved ranges. Unlike a
    hash the ids cannot collide, and unlike a partition counter they are deterministic across
    retries and clusters.
    """
    bucket = pmod(xxhash64(*key), lit(NUM_BUCKETS))
    row_index = (
        row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("long") - 1
    )
    return row_index * NUM_BUCKETS + bucket + 1


def match_keys(
    incoming: DataFrame,
    stored: DataFrame,
    key: Sequence[str],
    id_column: str,
    highest_used: int,
    inherited: Sequence[str] = (),
) -> DataFrame:
    """Add each incoming row's id and ``stored_rows``, the count of stored rows with its key.

    ``incoming`` must have one row per key. An existing key takes its smallest stored id and that
    row's non-null ``inherited`` values. A new key's id is ``highest_used`` plus its unique
    ``serial``.
    """
    existing_keys = stored.groupBy(*key).agg(
        F.min(id_column).alias(id_column),
        count("*").alias("stored_rows"),
        *(min_by(name, id_column).alias(f"_{name}") for name in inherited),
    )
    matched = incoming.join(existing_keys, list(key), "left").withColumns(
        {
            id_column: coalesce(id_column, col("serial") + highest_used),
            "stored_rows": coalesce("stored_rows", lit(0)),
            **{name: coalesce(f"_{name}", name) for name in inherited},
        }
    )
    return matched.select(*incoming.columns, id_column, "stored_rows")


def insert_if_absent(table: DataFrame, matched: DataFrame) -> DataFrame:
    """Append the ``matched`` rows whose key is not already in ``table``."""
    return table.unionByName(
        matched.where(col("stored_rows") == 0).select(*table.columns)
    )


def upsert(
    table: DataFrame,
    stored: DataFrame,
    matched: DataFrame,
    key: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Upsert the ``matched`` rows into ``table``, replacing all existing rows with the same key.

    ``stored`` maps the table's ids to natural keys. Rows without a natural key are left unchanged.
    """
    updates = matched.where(col("stored_rows") > 0)
    replaced_ids = stored.join(updates, list(key), "left_semi").select(id_column)
    unchanged = table.join(replaced_ids, id_column, "left_anti")
    return unchanged.unionByName(matched.select(*table.columns))
