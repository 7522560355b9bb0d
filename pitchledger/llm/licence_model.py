"""Paragraph classifier for the licence scan, trained and applied inside the JVM.

A multinomial logistic regression over word unigrams and bigrams predicts a paragraph's licence
family. A second regression, fitted on held-out examples, calibrates the margin into the probability
that the prediction is correct. Features are the n-grams of the built-in texts that contain a
keyword, so model size is independent of the corpus.
"""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_union,
    broadcast,
    col,
    collect_set,
    concat_ws,
    exists,
    exp,
    explode,
    explode_outer,
    from_json,
    get,
    inline,
    lit,
    log,
    lower,
    min_by,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import ArrayType, StructType

from pitchledger.llm import licence_texts
from pitchledger.llm.columns import select_id_and_text, let, zip_with_offset
from pitchledger.llm.samples import sample_ids_by_hash
from pitchledger.operators.projection import with_pushdown_barrier
from pitchledger.runtime import run_concurrently, materialize

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *sorted(licence_texts.NAMES | licence_texts.NOTICES))
# Matches lowercase ASCII letters, digits, and other scripts, excluding their punctuation blocks.
WORD = r"[a-z0-9ª-῿぀-퟿]+"
# A line that starts in lowercase, after any comment markers, continues the previous line.
PARAGRAPH_BREAK = r"\n(?![ \t#*/;%-]*+\p{Ll})"
# English stop words are excluded from the keywords, as are numbers and single letters.
STOP_WORDS = frozenset(
    "all an and any are as at be by can each for from have if in into is it may no not of on one "
    "or that the they this to was who with you your".split()
)
# Matching corpus paragraphs may be licence notices, so they are not used as negative examples.
LEGAL_WORDS = (
    r"(?i)licen[cs]|copyright|rights|permission|redistribut|public domain|warrant"
)
MAX_BACKGROUND_DOCUMENTS = 1_000
FRAGMENT_WORDS = 16


@dataclass(frozen=True)
class LicenceModel:
    """Feature weights and intercepts for each of ``CLASSES``, plus calibration parameters."""

    weights: dict[str, list[float]]
    intercepts: list[float]
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, margin: Column) -> Column:
        """Return the calibrated probability that a prediction with this margin is correct."""
        return 1 / (1 + exp(-self.slope * margin - self.shift))


def iter_templates() -> Iterator[tuple[str, str]]:
    """Yield ``(family, text)`` for every licence template."""
    for family, names in licence_texts.NAMES.items():
        yield from (
            (family, grant.format(name))
            for name in names
            for grant in licence_texts.GRANTS
        )
    for family, notices in licence_texts.NOTICES.items():
        yield from ((family, notice) for notice in notices)


def _iter_training_texts() -> Iterator[tuple[str, str]]:
    """Yield the templates, template fragments unique to one family, and negative examples."""
    yield from iter_templates()
    families_by_fragment = defaultdict(set)
    for family, text in iter_templates():
        words = text.split()
        for start in range(0, len(words) - FRAGMENT_WORDS, 2):
            families_by_fragment[" ".join(words[start:][:FRAGMENT_WORDS])].add(family)
    yield from (
        (min(families), fragment)
        for fragment, families in families_by_fragment.items()
        if len(families) == 1
    )
    for name in licence_texts.OTHER_NAMES:
        yield from ((UNKNOWN, grant.format(name)) for grant in licence_texts.GRANTS)
    yield from ((UNKNOWN, text) for text in licence_texts.NEGATIVE_EXAMPLES)


def _extract_keywords() -> set[str]:
    words = {
        word
        for _, text in _iter_training_texts()
        for word in re.findall(WORD, text.lower())
    }
    return {word for word in words - STOP_WORDS if len(word) > 1 and not word.isdigit()}


def create_literal_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a literal in the query plan, so no Python worker is needed."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def split_paragraphs(docs: DataFrame) -> DataFrame:
    """Split documents into rows of ``doc_id``, zero-based ``paragraph`` index and ``text``."""
    paragraphs = posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "text")
    return select_id_and_text(docs).select("doc_id", paragraphs)


def _extract_words() -> Column:
    normalized = F.replace(lower("text"), lit("licenc"), lit("licens"))
    return regexp_extract_all(normalized, lit(WORD), 0)


def has_features() -> Column:
    """Return whether ``text`` contains a keyword. Text without one has no model features."""
    return exists(
        _extract_words(), lambda word: word.isin(*sorted(_extract_keywords()))
    )


def ngrams() -> Column:
    """Return the distinct unigrams and space-separated bigrams of ``text``."""

    def with_bigrams(words: Column) -> Column:
        return array_union(
            words,
            zip_with_offset(words, lambda left, right: concat_ws(" ", left, right)),
        )

    return let(_extract_words(), with_bigrams).alias("ngrams")


def _top_known_family(logits: Column) -> Column:
    """Return a struct of the top known family and its log-odds against all other classes."""
    known_logits = F.slice(logits, 2, len(CLASSES))
    best_index = array_position(known_logits, array_max(known_logits)).cast("int")
    other_logits = F.filter(logits, lambda _, index: index != best_index)
    odds_against = aggregate(
        other_logits,
        lit(1e-15),
        lambda acc, logit: acc + exp(logit - array_max(known_logits)),
    )
    return struct(
        get(lit(list(CLASSES)), best_index).alias("predicted"),
        (-log(odds_against)).alias("margin"),
    )


def with_margins(df: DataFrame, model: LicenceModel) -> DataFrame:
    """Score the distinct rows whose ``ngrams`` contain ``features`` with ``_top_known_family``."""
    schema_ddl = "ngram string, by_class array<double>"
    weights = create_literal_df(
        df.sparkSession, list(model.weights.items()), schema_ddl
    )
    key_cols = df.drop("ngrams").columns
    matched = df.select(*key_cols, explode_outer("ngrams").alias("ngram")).join(
        broadcast(weights), "ngram"
    )
    # collect_set deduplicates features across repeated rows, so the model size bounds the set.
    feature_weights = sort_array(collect_set(struct(*weights.columns))).alias("held")

    def add_weights(logits: Column, class_weights: Column) -> Column:
        return zip_with(logits, class_weights, lambda logit, weight: logit + weight)

    logits = aggregate(
        "held.by_class", lit(model.intercepts).cast("array<double>"), add_weights
    )
    scored = (
        matched.groupBy(*key_cols)
        .agg(feature_weights)
        .withColumn("best", let(logits, _top_known_family))
    )
    return with_pushdown_barrier(scored, "best").select(
        *key_cols, col("held.ngram").alias("features"), "best.*"
    )


def _build_training_examples(
    docs: DataFrame, builtin_texts: DataFrame, max_background_docs: int
) -> DataFrame:
    """Union the built-in texts, copies prefixed with a corpus paragraph, and corpus negatives."""
    sampled_ids = sample_ids_by_hash(
        select_id_and_text(docs).select("doc_id").dropna(), max_background_docs
    )
    paragraphs = split_paragraphs(
        select_id_and_text(docs).join(broadcast(sampled_ids), "doc_id", "semi")
    )
    non_legal = paragraphs.where(~col("text").rlike(LEGAL_WORDS)).groupBy(
        F.hash("doc_id").alias("lot")
    )
    background = materialize(
        non_legal.agg(min_by("text", xxhash64("text")).alias("around"))
    )
    keyed_background = background.withColumn(
        "number", pmod("lot", lit(builtin_texts.count()))
    )
    paired = keyed_background.join(broadcast(builtin_texts), "number")
    augmented = paired.select("number", "family", concat_ws(" ", "around", "text"))
    return builtin_texts.union(augmented).union(
        background.select("lot", lit(UNKNOWN), "around")
    )


def _fit_model(examples: DataFrame, features: list[str]) -> LicenceModel:
    vectorizer = CountVectorizerModel.from_vocabulary(features, "ngrams", "features")
    label = (array_position(lit(list(CLASSES)), col("family")) - 1).alias("label")
    regression = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=30
    )
    fitted = regression.fit(
        vectorizer.transform(examples).select("features", label).coalesce(1)
    )
    weights = fitted.coefficientMatrix.toArray().T.round(4).tolist()
    return LicenceModel(
        dict(zip(features, weights, strict=True)), fitted.interceptVector.tolist()
    )


def _fit_calibration(examples: DataFrame, features: list[str]) -> dict[str, float]:
    """Fit Platt scaling on a 25% holdout, scored by a model trained on the remaining examples."""
    held_out = pmod(F.hash("number"), lit(4)) == 0
    predictions = with_margins(
        examples.where(held_out), _fit_model(examples.where(~held_out), features)
    )
    outcomes = predictions.select(
        array_to_vector(array("margin")).alias("features"),
        (col("predicted") == col("family")).cast("double").alias("label"),
    )
    calibrator = LogisticRegression(regParam=1e-4, maxIter=15).fit(
        materialize(outcomes).coalesce(1)
    )
    return {"slope": float(calibrator.coefficients[0]), "shift": calibrator.intercept}


def train(
    docs: DataFrame, max_background_docs: int = MAX_BACKGROUND_DOCUMENTS
) -> LicenceModel:
    """Fit on built-in texts and one paragraph each from up to ``max_background_docs`` documents."""
    spark = docs.sparkSession
    keywords = _extract_keywords()
    keyword_negatives = ((UNKNOWN, word) for word in sorted(keywords))
    rows = [
        (index, *example)
        for index, example in enumerate([*_iter_training_texts(), *keyword_negatives])
    ]
    builtin_texts = create_literal_df(
        spark, rows, "number int, family string, text string"
    )
    ngram_rows = builtin_texts.select(explode(ngrams())).distinct().collect()
    features = sorted(
        ngram for (ngram,) in ngram_rows if keywords.intersection(ngram.split())
    )
    examples = _build_training_examples(docs, builtin_texts, max_background_docs)
    examples = materialize(
        examples.select("number", "family", xxhash64("text").alias("digest"), ngrams())
    )
    fit_tasks = [
        lambda: _fit_model(examples, features),
        lambda: _fit_calibration(examples, features),
    ]
    model, calibration = run_concurrently(spark, fit_tasks)
    return replace(model, **calibration)
