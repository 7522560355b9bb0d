"""Licence notice detection with a trained paragraph classifier, using only column expressions.

A paragraph is assigned the predicted family if its calibrated probability is at least 0.5, and is
labelled unknown otherwise. A prediction is confirmed if the paragraph also has a high bigram
overlap with one of that family's templates, relative to the smaller of the two bigram sets.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    broadcast,
    col,
    collect_list,
    collect_set,
    greatest,
    least,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from pitchledger.llm.columns import select_id_and_text
from pitchledger.llm.licence_model import (
    UNKNOWN,
    LicenceModel,
    has_features,
    create_literal_df,
    ngrams,
    split_paragraphs,
    iter_templates,
    with_margins,
)

MIN_SIMILARITY = 0.7
# Floor on a paragraph's bigram count, so that very short paragraphs cannot match a long template.
MIN_BIGRAMS = 8


def _filter_bigrams(ngrams_col: Column) -> Column:
    return F.filter(ngrams_col, lambda ngram: ngram.contains(" "))


def _template_bigrams(spark: SparkSession, model: LicenceModel) -> DataFrame:
    """Return the bigram features of each template, grouped by licence family."""
    templates_df = create_literal_df(
        spark, list(iter_templates()), "predicted string, text string"
    )
    features = split(lit(",".join(model.weights)), ",")
    bigrams = _filter_bigrams(array_intersect(ngrams(), features))
    return templates_df.groupBy("predicted").agg(
        collect_list(bigrams).alias("templates")
    )


def classify_paragraphs(
    docs: DataFrame, model: LicenceModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Classify each paragraph that contains a licence keyword.

    Returns ``family``, ``probability``, ``similarity`` and ``confirmed`` per paragraph, where
    ``paragraph`` is the zero-based index within the document. ``probability`` refers to the most
    likely known family, even when ``family`` is unknown. Duplicate rows are counted once. Only
    features are shuffled.
    """
    candidates_df = split_paragraphs(docs).where(has_features())
    ngrams_df = candidates_df.select(
        "doc_id", "paragraph", xxhash64("text").alias("digest"), ngrams()
    )
    features_df = ngrams_df.withColumn("bigrams", size(_filter_bigrams(col("ngrams"))))

    def overlap_coefficient(template: Column) -> Column:
        min_size = least(size(template), greatest("bigrams", lit(MIN_BIGRAMS)))
        return size(array_intersect(template, "features")) / min_size

    templates_df = broadcast(_template_bigrams(docs.sparkSession, model))
    probability = model.probability(col("margin"))
    similarity = array_max(transform("templates", overlap_coefficient))
    predictions_df = with_margins(features_df, model).join(templates_df, "predicted")
    scored_df = predictions_df.select(
        "doc_id",
        "paragraph",
        when(probability >= 0.5, col("predicted")).otherwise(UNKNOWN).alias("family"),
        probability.alias("probability"),
        when(probability >= 0.5, similarity).alias("similarity"),
    )
    return scored_df.withColumn(
        "confirmed", (col("similarity") >= min_similarity).eqNullSafe(True)
    )


def scan(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """Return the confirmed ``families`` and all known-family ``notices`` for each ``doc_id``.

    Both arrays are sorted, and are empty for documents without notices, including null or empty
    text. Rows with a null id are dropped, and rows sharing an id are treated as one document.
    """
    known_df = classify_paragraphs(docs, model).where(col("family") != UNKNOWN)
    notices_df = known_df.select(
        "doc_id", struct(*known_df.columns[1:]).alias("notice")
    )
    ids_df = select_id_and_text(docs).select("doc_id")
    confirmed_family = when(col("notice.confirmed"), col("notice.family"))
    return (
        ids_df.unionByName(notices_df, allowMissingColumns=True)
        .dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set(confirmed_family)).alias("families"),
            sort_array(collect_list("notice")).alias("notices"),
        )
    )
