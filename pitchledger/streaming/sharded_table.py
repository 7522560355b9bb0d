"""A plain Parquet table that a stream updates by rewriting only the affected shards."""

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from pitchledger.runtime import cached, clone_session
from pitchledger.sources import paths
from pitchledger.sources.tables import write_table

SHARD = "shard"
# Hash bucket count; caps each batch's broadcast. A collision only causes rows to be merged again.
SLOTS = 1 << 21
# Keeping a file open per shard lets a task write its rows without sorting them first.
CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def _collect_shard_ids(rows: DataFrame) -> set[int]:
    return {row[SHARD] for row in rows.select(SHARD).distinct().collect()}


class ShardedTable:
    """The table ``name`` under ``root``, partitioned by the ``shard`` expression.

    ``shard`` must be derived from the row key, and ``empty_df`` is the table before the first
    batch. Any Parquet reader sees the current rows between batches. A reader that lists a shard
    while it is being overwritten must retry.

    ``group`` must also be derived from the key, at a finer granularity than ``shard``. Stored rows
    in groups that are absent from a batch are copied without a shuffle.
    """

    def __init__(
        self,
        root: str,
        name: str,
        empty_df: DataFrame,
        shard: Column,
        group: Column | None = None,
    ):
        self.path = f"{root}/{name}"
        self._staging = f"{root}/staging/{name}"
        self._spark = empty_df.sparkSession
        self._empty = empty_df
        self._shard = shard
        self._slot = pmod(xxhash64(shard if group is None else group), lit(SLOTS))
        self._copier = clone_session(self._spark, CONCURRENT_WRITER_CONF)
        self._schema = empty_df.withColumn(SHARD, shard).schema
        self._last_staged: str | None = None

    def read(self, shards: Collection[int] | None = None) -> DataFrame:
        """Read the full table, or only the given shards."""
        if not paths.exists(self._spark, self.path):
            return self._empty
        df = self._spark.read.schema(self._schema).parquet(self.path)
        return (df if shards is None else df.where(col(SHARD).isin(*shards))).drop(
            SHARD
        )

    def merge(
        self,
        batch_df: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> set[int]:
        """Merge the batch into the stored rows with ``merge_fn``; return the affected shard ids.

        ``merge_fn`` must process each key independently and leave already merged rows unchanged.

        The merged rows are staged before any shard is overwritten. When Spark retries a batch
        after a failure, the staged rows are written again, so nothing is lost or merged twice.
        """
        staging_path = f"{self._staging}-{batch_id}"
        with cached(batch_df) as incoming_df:
            shards = _collect_shard_ids(incoming_df.withColumn(SHARD, self._shard))
            if not paths.is_committed(self._spark, staging_path):
                self._stage(
                    self._merged(self.read(shards), incoming_df, merge_fn), staging_path
                )
        self._overwrite(self._copier.read.schema(self._schema).parquet(staging_path))
        return shards

    def replace(self, shards: Collection[int], rows: DataFrame) -> None:
        """Overwrite ``shards`` with ``rows`` derived from another table, clearing empty shards."""
        with cached(self._by_shard(rows)) as sharded_df:
            for empty_shard in set(shards) - _collect_shard_ids(sharded_df):
                if paths.exists(
                    self._spark, shard_path := f"{self.path}/{SHARD}={empty_shard}"
                ):
                    write_table(self._empty, shard_path)
            self._overwrite(sharded_df)

    def _merged(
        self,
        stored_df: DataFrame,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        buckets_df = broadcast(batch_df.select(self._slot.alias("_slot")).distinct())
        matched_df, unmatched_df = (
            stored_df.join(buckets_df, self._slot == col("_slot"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(merge_fn(matched_df.unionByName(batch_df)))

    def _by_shard(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(SHARD, self._shard).hint("rebalance", SHARD)

    def _stage(self, rows: DataFrame, staging_path: str) -> None:
        """Stage ``rows`` and delete this run's prior staged batch; Spark retries only the latest."""
        write_table(rows.withColumn(SHARD, self._shard), staging_path)
        paths.commit(self._spark, staging_path)
        if self._last_staged is not None:
            paths.remove(self._spark, self._last_staged)
        self._last_staged = staging_path

    def _overwrite(self, df: DataFrame) -> None:
        writer = df.write.options(
            **paths.NO_CHECKSUM_FILES, partitionOverwriteMode="dynamic"
        )
        writer.mode("overwrite").partitionBy(SHARD).parquet(self.path)
