"""Corpus table readers and fold assignment for training jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from pitchledger.sources import paths
from pitchledger.sources.tables import MIN_SPLIT_BYTES, table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the input is too small for a scan to use every core."""
    docs = read_corpus_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    if paths.count_input_files(docs) < parallelism:
        if (
            paths.size(spark, table_path(data_dir, "documents"))
            < parallelism * MIN_SPLIT_BYTES
        ):
            return docs.repartition(parallelism, "doc_id")
    return docs


def assign_fold(num_folds: int) -> Column:
    """Return each row's fold: the CRC-32 of its ``doc_id`` as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
