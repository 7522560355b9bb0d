"""Text scoring with a causal self-attention model trained on the corpus itself.

Texts are tokenized once into a table of subword ids, and the network scores each text once. A
network small enough to train on every token on CPUs cannot memorize the spelling of millions of
words. Its probability for the rest of a word, given the first subword, is therefore interpolated
with corpus counts (Witten and Bell, 1991). The result is still a distribution over all texts.

A unigram model with add-one smoothing over the same word counts is the baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    log10,
    lpad,
    pmod,
    unhex,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from pitchledger.llm import lexicon, subword_model
from pitchledger.llm.attention import NetworkConfig
from pitchledger.llm.lexicon import (
    MAX_BROADCAST_WORDS,
    SUBWORD_DTYPE,
    Lexicon,
    word_offsets,
)
from pitchledger.llm.ragged import from_blobs, segment_sums, to_blobs
from pitchledger.llm.subword_model import TOKENS_PER_STEP, SubwordModel
from pitchledger.llm.subwords import WordEncoder, expand_word_token_ids
from pitchledger.llm.tasks import BroadcastModel, slice_batches, apply_text_udf
from pitchledger.llm.words import split_words
from pitchledger.runtime import materialize

# (percentage of texts, learning rate) per training phase. Early phases are short so that tasks
# converge on a shared representation before training independently for longer.
PHASES = ((3, 0.03), (17, 0.01), (80, 0.003))
UNUSED = -1
PARTIAL_SCORE_SCHEMA = """
    doc_id long, digest long, word binary, unseen double, copies long,
    n_tokens long, n_known long, log_counts double, score double, attention_score double
"""


@dataclass(frozen=True)
class Corpus:
    """A materialized table of ``doc_id``, ``subwords`` and ``phase``, with a word-end id mask."""

    texts: DataFrame
    word_ends: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """The subword network, the full word count table, and the lexicon broadcast to tasks."""

    subwords: SubwordModel
    counts: DataFrame
    lexicon: Lexicon


def tokenize(
    docs: DataFrame, tokenizer_path: str, learn_from: Column | bool = True
) -> Corpus:
    """Encode each ASCII-lowercased text as subword ids, followed by an end-of-text token.

    Words are split on ASCII whitespace. ``train`` uses the rows where ``learn_from`` is true.
    """
    encoder = WordEncoder(Tokenizer.from_file(tokenizer_path))
    end_id = len(encoder.word_ends)
    if end_id > np.iinfo(SUBWORD_DTYPE).max:
        raise ValueError(f"The ids of {tokenizer_path} do not fit 16 bits.")
    broadcast_encoder = BroadcastModel(docs.sparkSession, encoder)

    def encode_texts(texts: pa.Array) -> pa.Array:
        words = split_words(pc.ascii_lower(texts))
        ids, word_bounds = broadcast_encoder.value.encode(words.distinct)
        ids, offsets = expand_word_token_ids(
            words, ids.astype(SUBWORD_DTYPE), word_bounds
        )
        return to_blobs(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    bucket = pmod(xxhash64("doc_id"), lit(100))
    phase_bounds = np.cumsum([percent for percent, _ in PHASES]).tolist()
    phase = when(
        lit(learn_from), sum((bucket >= bound).cast("int") for bound in phase_bounds)
    )
    texts = docs.select(
        col("doc_id").cast("long"),
        apply_text_udf(encode_texts, "binary").alias("subwords"),
        phase.otherwise(UNUSED).alias("phase"),
    )
    return Corpus(materialize(texts, "phase"), np.append(encoder.word_ends, True))


def train(
    corpus: Corpus,
    config: NetworkConfig = NetworkConfig(),
    tokens_per_step: int = TOKENS_PER_STEP,
    most_shared_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Train a model on every token in the training split. An empty split gives a uniform model."""
    texts = corpus.texts.where(col("phase") != UNUSED)
    word_ends = corpus.word_ends
    counts = lexicon.word_counts(texts, word_ends)
    learning_rates = [rate for _, rate in PHASES]
    return LanguageModel(
        subword_model.train(texts, word_ends, learning_rates, config, tokens_per_step),
        counts,
        lexicon.build_lexicon(counts, len(word_ends), most_shared_words),
    )


def _compute_partial_scores(
    batch: pa.RecordBatch, network: SubwordModel, vocab: Lexicon
) -> Iterator[pa.RecordBatch]:
    """Emit one row per text, plus one per word occurrence missing from the broadcast lexicon.

    ``unseen`` is the log10 of the pseudo-count that the network adds to a word's count.
    """
    ids, offsets = from_blobs(batch["subwords"], SUBWORD_DTYPE)
    log_probs = network.log10_probabilities(ids, offsets)
    word_bounds = word_offsets(ids, network.word_ends)
    words = to_blobs(ids, word_bounds)
    text_bounds = np.searchsorted(word_bounds, offsets)
    first_ids = ids[word_bounds[:-1]]
    first_log_probs = log_probs[word_bounds[:-1]]
    counts = vocab.counts_of(words)
    distinct_counts = vocab.kinds.clip(1)
    log_pseudo_counts = (
        np.log10(distinct_counts)[first_ids]
        + segment_sums(log_probs, word_bounds)
        - first_log_probs
    )
    rare_indices = np.flatnonzero(counts == 0)
    interpolated = np.log10(np.where(counts > 0, counts + 10**log_pseudo_counts, 1))
    metrics = {
        "copies": np.ones(len(batch), np.int64),
        "n_tokens": np.diff(text_bounds),
        "n_known": segment_sums(counts > 0, text_bounds),
        "log_counts": segment_sums(np.log10(counts + 1), text_bounds),
        "score": segment_sums(
            first_log_probs
            + interpolated
            - np.log10(vocab.tokens + distinct_counts)[first_ids],
            text_bounds,
        ),
        "attention_score": segment_sums(log_probs, offsets),
    }
    keys = {name: batch[name] for name in ("doc_id", "digest")}
    text_indices = np.searchsorted(text_bounds, rare_indices, "right") - 1
    rare_keys = {name: key.take(text_indices) for name, key in keys.items()}
    word_rows = pa.table(
        rare_keys
        | {"word": words.take(rare_indices), "unseen": log_pseudo_counts[rare_indices]}
    )
    text_rows = pa.table(keys | metrics)
    yield from pa.concat_tables(
        [word_rows, text_rows], promote_options="default"
    ).to_batches()


def score(corpus: Corpus, model: LanguageModel) -> DataFrame:
    """Return each text's ``doc_id``, counts and three log10 probabilities, end token included.

    ``score`` comes from the full model and ``attention_score`` from the network alone. For
    ``base_score``, a word or end token seen c times among the N ``train_tokens``, V of them
    distinct, has probability (c + 1) / (N + V + 1). ``n_known`` is the number of the text's
    ``n_tokens`` that were seen in training.

    A null or empty text contains only the end token. Rows are deduplicated by id and text, and
    scores do not depend on neighbouring rows.
    """
    broadcast_model = BroadcastModel(
        corpus.texts.sparkSession, (model.subwords, model.lexicon)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "subwords"):
            yield from _compute_partial_scores(batch, *broadcast_model.value)

    texts = corpus.texts.select(
        "doc_id", xxhash64("subwords").alias("digest"), "subwords"
    )
    # Salt null join keys to avoid skew. Words have an even byte length, so 9 bytes never match.
    salt = unhex(lpad(F.hex(xxhash64("doc_id", "digest")), 18, "0"))
    partial_scores = texts.mapInArrow(score_batches, PARTIAL_SCORE_SCHEMA).withColumn(
        "word", coalesce("word", salt)
    )
    count = col("n")
    log_pseudo_count = col("unseen")
    n_tokens = F.max("n_tokens")
    train_tokens = int(model.lexicon.tokens.sum())
    vocab_size = int(model.lexicon.kinds.sum())

    def sum_partials(text_metric: str, word_metric: Column) -> Column:
        return F.sum(coalesce(text_metric, word_metric)) / F.sum("copies")

    log_counts = sum_partials("log_counts", log10(count + 1))
    return (
        partial_scores.join(model.counts, "word", "left")
        .groupBy("doc_id", "digest")
        .agg(
            n_tokens.alias("n_tokens"),
            sum_partials("n_known", count.isNotNull().cast("long"))
            .cast("long")
            .alias("n_known"),
            lit(train_tokens).cast("long").alias("train_tokens"),
            (log_counts - n_tokens * np.log10(train_tokens + vocab_size + 1)).alias(
                "base_score"
            ),
            sum_partials(
                "score", coalesce(log10(count + 10**log_pseudo_count), log_pseudo_count)
            ).alias("score"),
            F.max("attention_score").alias("attention_score"),
        )
        .drop("digest")
    )
