"""Read and write Parquet tables. Reads always use an explicit schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pitchledger.kinds import FIXTURES, PLAYER_STATS
from pitchledger.sources import paths
from pitchledger.sources.schemas import SCHEMAS

RAW_TABLES = {FIXTURES: "raw_fixtures", PLAYER_STATS: "raw_player_stats"}
# Spark's default minimum split size for file scans.
MIN_SPLIT_BYTES = 4 << 20


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_with_min_parallelism(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if the scan would leave most cores idle.

    Intended for expensive per-row processing. A table with a few megabytes per core already has
    enough parallelism and is not shuffled.
    """
    df = read_table(spark, folder, name)
    estimated_tasks = paths.count_input_files(df)
    num_cores = spark.sparkContext.defaultParallelism
    if estimated_tasks < num_cores:
        estimated_tasks += (
            paths.size(spark, table_path(folder, name)) // MIN_SPLIT_BYTES
        )
    return (
        df
        if 2 * estimated_tasks >= num_cores
        else df.repartition(num_cores, df.columns[0])
    )


def read_raw(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    """Read the raw table for the given record kind."""
    return read_table(spark, folder, RAW_TABLES[kind])


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that Catalyst prunes from any plan that uses it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def write_table(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return a DataFrame that reads it back."""
    writer = rows.write.mode("overwrite").partitionBy(*partition_by)
    writer.options(**paths.NO_CHECKSUM_FILES, partitionOverwriteMode="static").parquet(
        path
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )
