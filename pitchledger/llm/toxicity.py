"""Toxicity detection by multiple-instance learning: train on document labels, score sentences.

A sentence's toxicity probability is logistic in the weights of its features (``cues``), which are
words and word prefixes. Documents use a noisy-OR model: a document is toxic if any sentence is, or
through a small leak term that covers label noise and unknown features. Maximizing the likelihood of
the document labels attributes them to the few sentences that explain them. A sentence without
features contributes exactly zero, so length alone does not make a clean text toxic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, log, when

from pitchledger.llm.adam import Adam
from pitchledger.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    segment_sums,
    to_lists,
)
from pitchledger.llm.samples import labelled_sample
from pitchledger.llm.tasks import BroadcastModel, slice_batches, apply_text_udf
from pitchledger.llm.words import normalize_words, hashes, split_keeping_whitespace

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 64 << 20
MAX_FEATURES = 5_000
PREFIX_LENGTHS = (4, 5, 6, 7)
NO_FEATURE = 0
SENTENCE_END_PATTERN = r"""[.!?…。！？]["'’”»)\]]*$"""
BASELINE_LOGIT = -5.0
# A feature's ``surprise`` is the log-likelihood ratio (LLR) of its toxic rate against the base rate.
# The first value is the minimum for selection. At the second, signal and noise are equally likely.
LEAST_SURPRISE, CONVINCING_SURPRISE = 5.0, 8.0
# A feature must also explain this fraction of its documents that would be clean at the base rate.
MIN_EXPLAINED = 0.1
# Noise features get this L1 penalty. A word with an informative feature is instead regularized
# towards this toxicity probability, so it is retained even when other words already explain its
# documents.
SPARSITY, PRIOR_CHANCE = 1.5, 0.3
TRAINING_STEPS = 300
PREDICTION_SCHEMA = "struct<score: double, sentences: array<struct<start: long, end: long, score: double>>>"


class _Sentences:
    """A batch of texts, split into sentences after terminal punctuation and at line breaks."""

    def __init__(self, texts: pa.Array):
        self.words = words = split_keeping_whitespace(texts)
        is_end = pc.match_substring_regex(
            words.distinct, SENTENCE_END_PATTERN
        ).to_numpy(False)
        is_start = np.append(
            pc.match_substring(words.distinct, "\n").to_numpy(False)[words.codes], 1
        )
        is_start[1:] |= is_end[words.codes]
        is_start[words.offsets] = 1
        self.word_offsets = np.flatnonzero(is_start)
        self.offsets = np.searchsorted(self.word_offsets, words.offsets)

    def cues(self) -> Iterator[np.ndarray]:
        """Yield each feature type's hashes of the distinct words (``NO_FEATURE`` if too short)."""
        normalized = normalize_words(self.words.distinct)
        lengths = pc.utf8_length(normalized).to_numpy()
        yield np.where(lengths > 0, hashes(normalized).view(np.int64), NO_FEATURE)
        for prefix_length in PREFIX_LENGTHS:
            prefixes = pc.utf8_slice_codeunits(
                normalized, 0, prefix_length
            ).dictionary_encode()
            features = hashes(prefixes.dictionary).view(np.int64) ^ prefix_length
            yield np.where(
                lengths >= prefix_length,
                features[prefixes.indices.to_numpy()],
                NO_FEATURE,
            )

    def spans(self, sentence_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of these sentences in their texts, in code points."""
        lengths = pc.utf8_length(self.words.distinct).to_numpy()
        leading_spaces = (
            lengths
            - pc.utf8_length(pc.ascii_ltrim_whitespace(self.words.distinct)).to_numpy()
        )
        char_offsets = lengths_to_offsets(lengths[self.words.codes])
        text_starts = char_offsets[
            self.words.offsets[parent_indices(self.offsets)[sentence_indices]]
        ]
        start = self.word_offsets[sentence_indices]
        end = self.word_offsets[sentence_indices + 1]
        return (
            char_offsets[start] + leading_spaces[self.words.codes[start]] - text_starts,
            char_offsets[end] - text_starts,
        )


def _hazard(evidence: np.ndarray) -> np.ndarray:
    """Return the negative log probability that a sentence is clean, additive under noisy-OR."""
    return np.logaddexp(0, BASELINE_LOGIT + evidence) - np.logaddexp(0, BASELINE_LOGIT)


def _lookup_feature_indices(features: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    return (
        pc.index_in(features, value_set=pa.array(vocabulary))
        .fill_null(len(vocabulary))
        .to_numpy()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes, their weights, and the leak term (the hazard of a text with no features)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def judge(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        """Score the texts, returning one ``PREDICTION_SCHEMA`` struct per text."""
        sentences = _Sentences(texts)
        weights = np.append(self.weights, 0.0)
        word_weights = sum(
            weights[_lookup_feature_indices(features, self.cues)]
            for features in sentences.cues()
        )
        hazards = _hazard(
            segment_sums(word_weights[sentences.words.codes], sentences.word_offsets)
        )
        probs = -np.expm1(-hazards)
        doc_indices = parent_indices(sentences.offsets)
        scores = -np.expm1(-self.leak - segment_sums(hazards, sentences.offsets))
        max_probs = np.zeros(len(texts))
        np.maximum.at(max_probs, doc_indices, probs)
        cutoffs = np.where(
            (scores >= threshold) & (max_probs > 0),
            np.minimum(max_probs, threshold),
            np.inf,
        )
        is_flagged = probs >= cutoffs[doc_indices]
        fields = [*sentences.spans(np.flatnonzero(is_flagged)), probs[is_flagged]]
        spans = pa.StructArray.from_arrays(fields, ["start", "end", "score"])
        doc_spans = to_lists(
            spans, lengths_to_offsets(segment_sums(is_flagged, sentences.offsets))
        )
        return pa.StructArray.from_arrays([scores, doc_spans], ["score", "sentences"])


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        sentences = _Sentences(batch["text"])
        labels = batch["label"].to_numpy()
        words = sentences.words
        for word_features in sentences.cues():
            features, codes = np.unique(word_features, return_inverse=True)
            pairs = pc.unique(
                parent_indices(words.offsets) << 32 | codes[words.codes]
            ).to_numpy()
            doc_indices, codes = np.divmod(pairs, 1 << 32)
            doc_counts = np.bincount(codes, minlength=len(features))
            toxic_counts = np.bincount(
                codes[labels[doc_indices] == 1], minlength=len(features)
            )
            yield pa.record_batch(
                {"cue": features, "docs": doc_counts, "toxic": toxic_counts}
            )


def _select_features(sample: DataFrame, base_rate: float) -> pa.Table:
    """Select the features that are significantly overrepresented in toxic documents."""
    counts = sample.mapInArrow(
        _count_features, "cue long, docs long, toxic long"
    ).groupBy("cue")
    doc_count = F.sum("docs")
    toxic_count = F.sum("toxic")
    llr = sum(
        when(observed > 0, observed * log(observed / (doc_count * rate))).otherwise(0)
        for observed, rate in (
            (toxic_count, base_rate),
            (doc_count - toxic_count, 1 - base_rate),
        )
    )
    min_toxic_rate = base_rate + MIN_EXPLAINED * (1 - base_rate)
    return (
        counts.agg(
            doc_count.alias("docs"), toxic_count.alias("toxic"), llr.alias("surprise")
        )
        .where(
            (col("cue") != NO_FEATURE) & (col("toxic") > col("docs") * min_toxic_rate)
        )
        .where(col("surprise") >= LEAST_SURPRISE)
        .orderBy(desc("surprise"), "cue")
        .limit(MAX_FEATURES)
        .toArrow()
    )


def _build_feature_bags(sample: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    """Collect each document's label and the sentence, word and index of each feature occurrence."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sentences = _Sentences(batch["text"])
            words, features_by_type = sentences.words, list(sentences.cues())
            feature_indices = np.stack(
                [
                    _lookup_feature_indices(features, vocabulary)
                    for features in features_by_type
                ],
                axis=1,
            )
            positions, feature_types = np.nonzero(
                (feature_indices < len(vocabulary))[words.codes]
            )
            offsets = np.searchsorted(positions, words.offsets)
            sentence_indices = parent_indices(sentences.word_offsets)[positions].astype(
                np.int32
            )
            yield (
                batch.drop_columns("text")
                .append_column("sentences", to_lists(sentence_indices, offsets))
                .append_column(
                    "words",
                    to_lists(features_by_type[0][words.codes[positions]], offsets),
                )
                .append_column(
                    "cues",
                    to_lists(
                        feature_indices[words.codes[positions], feature_types], offsets
                    ),
                )
            )

    schema = "doc_id long, label int, sentences array<int>, words array<long>, cues array<int>"
    return sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")


def _build_prior_gradient(
    bags: pa.Table, llr: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that computes the gradient of the weights' negative log prior."""
    flattened = pa.table(
        {name: pc.list_flatten(bags[name]) for name in ("words", "cues")}
    )
    pairs = flattened.group_by(flattened.column_names, use_threads=False).aggregate([])
    word_indices = np.unique(pairs["words"], return_inverse=True)[1]
    feature_indices = pairs["cues"].to_numpy()
    signal_probs = 1 / (1 + np.exp(CONVINCING_SURPRISE - llr))
    prior_strength = signal_probs / np.bincount(
        feature_indices, minlength=len(signal_probs)
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        probs = 1 / (
            1
            + np.exp(
                -BASELINE_LOGIT - np.bincount(word_indices, weights[feature_indices])
            )
        )
        residuals = np.bincount(
            feature_indices, probs[word_indices] - PRIOR_CHANCE, len(weights)
        )
        return SPARSITY * (1 - signal_probs) + prior_strength * residuals

    return compute_gradient


def _fit(bags: pa.Table, feature_stats: pa.Table) -> tuple[np.ndarray, float]:
    """Fit non-negative weights and the leak term by maximizing the noisy-OR posterior."""
    is_toxic = bags["label"].to_numpy() == 1
    feature_indices = pc.list_flatten(bags["cues"]).to_numpy()
    doc_indices = pc.list_parent_indices(bags["sentences"]).to_numpy()
    sentence_keys = doc_indices << 32 | pc.list_flatten(bags["sentences"]).to_numpy()
    sentence_keys, sentence_indices = np.unique(sentence_keys, return_inverse=True)
    sentence_to_doc = sentence_keys >> 32
    doc_counts, toxic_counts, llr = (
        feature_stats[name].to_numpy() for name in ("docs", "toxic", "surprise")
    )
    initial_weights = (
        np.log(toxic_counts / (doc_counts - toxic_counts + 2)).clip(-2, 2)
        - BASELINE_LOGIT
    )
    parameters = np.append(initial_weights, np.log(0.05))
    weights = parameters[:-1]
    optimizer = Adam(parameters)
    d_prior = _build_prior_gradient(bags, llr)
    for learning_rate in np.linspace(0.3, 0.01, TRAINING_STEPS):
        leak = np.exp(parameters[-1])
        evidence = np.bincount(sentence_indices, weights[feature_indices])
        hazards = leak + np.bincount(sentence_to_doc, _hazard(evidence), len(is_toxic))
        d_hazards = np.where(is_toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        d_evidence = d_hazards[sentence_to_doc] / (
            1 + np.exp(-BASELINE_LOGIT - evidence)
        )
        d_weights = np.bincount(
            feature_indices, d_evidence[sentence_indices], len(weights)
        ) + d_prior(weights)
        # The prior on the leak term corresponds to one unexplained label in twenty documents.
        optimizer.step(
            np.append(d_weights, leak * (d_hazards.sum() + 20) - 1), learning_rate
        )
        weights.clip(0, out=weights)
    return weights, float(np.exp(parameters[-1]))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train on at most ``max_rows`` whole labelled documents, up to ``max_bytes`` in total.

    ``labels`` has ``doc_id`` and ``label`` (1 = toxic). With no toxic examples, nothing is flagged.
    """
    sample = labelled_sample(docs, labels, max_rows, max_bytes)
    doc_count, toxic_count = sample.agg(count("*"), count_if(col("label") == 1)).first()
    feature_stats = _select_features(sample, (toxic_count + 1) / (doc_count + 2))
    features = feature_stats["cue"].to_numpy()
    weights, leak = _fit(_build_feature_bags(sample, features), feature_stats)
    return ToxicityModel(features[weights > 0], weights[weights > 0], leak)


def judge(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    into: str = "toxicity",
) -> DataFrame:
    """Add a struct column with the document ``score`` and flagged ``sentences``, without a shuffle.

    Sentences that reach ``threshold`` are flagged as code-point spans. If only the whole document
    reaches it, the highest-scoring ones are flagged. Null or empty texts score only the leak term.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: broadcast_model.value.judge(texts, threshold), PREDICTION_SCHEMA
    )
    return docs.withColumn(into, prediction)
