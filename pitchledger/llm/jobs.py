"""Jobs that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    xxhash64,
)

from pitchledger.llm import (
    bpe,
    jaccard_join,
    language_model,
    licence_model,
    licences,
    packing,
    quality_neighbours,
    quality_rules,
    secret_scan,
    top_k,
    toxicity,
)
from pitchledger.llm.columns import select_id_and_text
from pitchledger.llm.subwords import get_tokenizer_path
from pitchledger.llm.tables import assign_fold, read_corpus_table, read_documents

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
INSTRUCTION_LIMITS = packing.SequenceLimits(
    tokens=4_096, segments=32, loss_tokens=3_072
)
TOXIC_FROM, GOOD_FROM = 0.5, 0.3
QUERY_STRIDE = 100


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(read_documents(spark, data_dir))


def _label_is_held_out() -> Column:
    return assign_fold(5) == 0


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and one ``labels`` column as ``label``, excluding the 20% holdout."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~_label_is_held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``."""
    return toxicity.train(
        _read_texts(spark, data_dir), read_training_labels(spark, data_dir, "toxic")
    )


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_neighbours.NeighbourModel:
    """Train the quality model on the labelled documents in ``data_dir``."""
    labels = read_training_labels(spark, data_dir, "quality")
    return quality_neighbours.train(_read_texts(spark, data_dir), labels)


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    return [
        col("doc_id"),
        _label_is_held_out().alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= threshold).cast("int").alias("predicted"),
    ]


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag its toxic sentences."""
    scored = toxicity.judge(
        _read_texts(spark, data_dir), train_toxicity_model(spark, data_dir), TOXIC_FROM
    )
    return scored.select(
        *_prediction_columns("toxicity.score", TOXIC_FROM), "toxicity.sentences"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using the labels of its nearest neighbours."""
    scored = quality_neighbours.score(
        _read_texts(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(*_prediction_columns("score", GOOD_FROM))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums of the token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    return bpe.decode(
        bpe.encode(_read_texts(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_packing_plan(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    limits: packing.SequenceLimits = packing.SequenceLimits(),
    prompt_col: str | None = None,
) -> DataFrame:
    """Return the sequence and offset of each document chunk, with a checksum of its token ids."""
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    chunks = packing.chunk_examples(
        docs, tokenizer_path, END_OF_DOCUMENT, limits, prompt_col
    )
    packed = packing.pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), limits
    )
    chunk_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return packed.select(*chunk_cols, "sequence_id", "offset", "loss_tokens")


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences of 4,096 tokens with little padding."""
    return build_packing_plan(_read_texts(spark, data_dir), tokenizer_dir)


def packed_instructions(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack every assistant response, using the preceding turn as a loss-masked prompt.

    An example's ``doc_id`` is the hash of its ``conv_id`` and ``turn``.
    """
    turns = read_corpus_table(spark, data_dir, "conversations")
    turn_keys = ["conv_id", "turn"]
    shifted_turns = turns.withColumn("turn", col("turn") + 1)
    prompts = shifted_turns.groupBy(*turn_keys).agg(F.min("text").alias("prompt"))
    responses = turns.where(col("role") == "assistant").groupBy(*turn_keys)
    examples = responses.agg(F.min("text").alias("text")).join(
        prompts, turn_keys, "left"
    )
    examples_with_ids = examples.withColumn("doc_id", xxhash64(*turn_keys))
    return build_packing_plan(
        examples_with_ids, tokenizer_dir, INSTRUCTION_LIMITS, "prompt"
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence families detected in each document and the matching paragraphs."""
    docs = _read_texts(spark, data_dir)
    return licences.scan(docs, licence_model.train(docs))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by five-word shingle Jaccard similarity (>= 0.8) and count their links."""
    return jaccard_join.find_near_duplicates(_read_texts(spark, data_dir))


def language_model_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute every document's log10 probability under the self-attention and unigram models.

    Both models are trained on six of seven folds.
    """
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    held_out = assign_fold(7) == 2
    corpus = language_model.tokenize(
        _read_texts(spark, data_dir), tokenizer_path, learn_from=~held_out
    )
    scored = language_model.score(corpus, language_model.train(corpus))
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each document by its text statistics and similarity to positive examples."""
    docs = _read_texts(spark, data_dir)
    positive_labels = read_training_labels(spark, data_dir, "quality").where(
        col("label") == 1
    )
    ratios = quality_rules.log_ratios(docs, positive_labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = quality_rules.apply_rules(docs, ratios)
    return results.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate the credentials in every document, without including their values in the output."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets,
            lambda secret: concat_ws(":", secret.kind, secret.start, secret.end),
        )
        return array_join(spans, ",")

    pattern_kinds = [kind for kind, *_ in secret_scan.SECRET_PATTERNS]
    return secret_scan.find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 inner product neighbours of every 100th embedding, excluding itself."""
    vectors = top_k.quantize_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return top_k.find_top_inner_products(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors
    )
