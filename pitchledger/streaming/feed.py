"""Stream Parquet files from an input directory into a live table.

Late-arriving rows must never be dropped, so none of these queries uses a watermark.
"""

import math
from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from pitchledger.operators.skew import ROWS_PER_TASK
from pitchledger.sources import paths
from pitchledger.sources.schemas import SCHEMAS
from pitchledger.sources.tables import empty_table, read_table, table_path
from pitchledger.streaming.sharded_table import ShardedTable

MIN_REPLAY_BATCHES = 3
SHARDS_SETTING = "spark.pitchledger.live.shards"
# By default Spark skips a new file if it was last modified over a week before the newest one.
MAX_FILE_AGE = "36500d"
_SHARDS_MARKER_PREFIX = "shards-"


class LiveTable(ABC):
    """A table under ``root`` that is incrementally updated from a stream of the ``source`` table.

    ``columns`` lists the source columns to read; if it is empty, all columns are read.
    """

    source: ClassVar[str]
    columns: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, root: str):
        full_schema = SCHEMAS[self.source]
        self.spark = spark
        self.root = root
        self.schema = StructType(
            [full_schema[name] for name in self.columns or full_schema.names]
        )
        self.no_rows = empty_table(spark, self.schema)

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build this table's stream writer. It must be idempotent, as a batch may be retried."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current result from storage."""

    def sharded(
        self, name: str, empty_df: DataFrame, by: str, *extra_keys: Column
    ) -> ShardedTable:
        """Return a table under ``root``, hash-partitioned into shards on the key column ``by``.

        A batch is merged only with the stored rows that match it on ``by`` and ``extra_keys``.
        """
        shard = pmod(F.hash(by), lit(self._shards()))
        return ShardedTable(self.root, name, empty_df, shard, struct(by, *extra_keys))

    def _shards(self) -> int:
        """Return the shard count, fixed on the first run: the configured value or one per core."""
        if saved_counts := paths.list_folder_numbers(
            self.spark, self.root, _SHARDS_MARKER_PREFIX
        ):
            return saved_counts[0]
        cores = self.spark.sparkContext.defaultParallelism
        shard_count = int(self.spark.conf.get(SHARDS_SETTING, str(cores)))
        paths.commit(self.spark, f"{self.root}/{_SHARDS_MARKER_PREFIX}{shard_count}")
        return shard_count


def _read_source_stream(
    table: LiveTable, path: str, files_per_batch: int | None
) -> DataFrame:
    max_files = files_per_batch or table.spark.sparkContext.defaultParallelism
    reader = table.spark.readStream.schema(table.schema)
    return reader.options(
        maxFileAge=MAX_FILE_AGE, maxFilesPerTrigger=max_files
    ).parquet(path)


def start_stream(
    table: LiveTable,
    input_dir: str,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume streaming from ``input_dir`` into ``table``.

    Each micro-batch defaults to one file per core. With an ``interval`` such as '1 minute' the
    query keeps polling; without one it stops after processing all available files.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = table.writer(
        _read_source_stream(table, input_dir, files_per_batch)
    ).trigger(**trigger)
    return writer.start(checkpointLocation=f"{table.root}/checkpoint")


def _split_source_files(
    table: LiveTable, data_dir: str, target_dir: str, rows_per_file: int
) -> None:
    """Split new source files into ``target_dir``. The checkpoint tracks the processed files."""
    # Braces make the name a glob, which lets the stream read a single file as well as a directory.
    stream_df = _read_source_stream(
        table, table_path(data_dir, f"{{{table.source}}}"), None
    )
    writer = stream_df.writeStream.trigger(availableNow=True).options(
        maxRecordsPerFile=rows_per_file, checkpointLocation=f"{target_dir}-checkpoint"
    )
    writer.start(target_dir, "parquet").awaitTermination()


def replay(
    table: LiveTable, data_dir: str, batch_count: int = MIN_REPLAY_BATCHES
) -> DataFrame:
    """Stream the stored source table's unprocessed files into ``table`` and return its result.

    Micro-batches consist of whole files, and stored files can be any size, so they are first split
    into task-sized files. The full source is spread over ``batch_count`` batches regardless of its
    size, because each batch may rewrite all previously written data.
    """
    cores = table.spark.sparkContext.defaultParallelism
    input_dir = f"{table.root}/inbox"
    row_count = read_table(table.spark, data_dir, table.source).count()
    rows_per_batch = max(1, math.ceil(row_count / batch_count))
    _split_source_files(
        table,
        data_dir,
        input_dir,
        min(math.ceil(rows_per_batch / cores), ROWS_PER_TASK),
    )
    file_count = paths.count_input_files(
        table.spark.read.schema(table.schema).parquet(input_dir)
    )
    start_stream(
        table, input_dir, math.ceil(file_count / batch_count)
    ).awaitTermination()
    return table.read()
