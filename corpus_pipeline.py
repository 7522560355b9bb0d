"""Build a training sequence packing plan from raw documents: filter, deduplicate, redact and pack.

Each stage takes a session, the previous stage's output and the data directory, whose labelled
documents train the two classifiers. Every stage except the last preserves its input columns.
Null and empty texts pass the filters and form one duplicate group. Long texts are not truncated.
Duplicate rows pass the filters and are then deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pitchledger.llm import (
    jaccard_join,
    jobs,
    quality_neighbours,
    secret_scan,
    toxicity,
)
from pitchledger.llm.columns import unique_column_name
from pitchledger.llm.tables import read_documents
from pitchledger.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose nearest labelled neighbours are mostly low quality."""
    score_col = unique_column_name(docs)
    scored_df = quality_neighbours.score(
        docs, jobs.train_quality_model(spark, sf_dir), into=score_col
    )
    return scored_df.where(col(score_col) >= jobs.GOOD_FROM).drop(score_col)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely to contain a toxic sentence."""
    toxicity_col = unique_column_name(docs)
    scored_df = toxicity.judge(
        docs, jobs.train_toxicity_model(spark, sf_dir), into=toxicity_col
    )
    return scored_df.where(col(toxicity_col).score < jobs.TOXIC_FROM).drop(toxicity_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group. Rows without an id are dropped."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping rows, and update ``n_chars`` where the text changes."""
    original_text_col = unique_column_name(docs)
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_text_col, col("text"))
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document tokens into sequences, returning one row per document chunk."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
