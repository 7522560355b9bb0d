"""Self-attention language model over subword ids, with data-parallel training.

Training makes one pass over every token of every training text, split into a few phases. In each
phase, all tasks start from the same parameters and run Adam on their own partition, and the
resulting parameters are averaged. Only parameters and two counts per id are sent to the driver.

The network predicts a token's class. Half of the classes cover word-initial subwords and half cover
continuation subwords. Frequent ids get their own class. Rarer ids share a class with ids of similar
frequency, and split its probability in proportion to their corpus counts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchledger.llm.adam import Adam
from pitchledger.llm.attention import FLOAT_DTYPE, Network, NetworkConfig
from pitchledger.llm.lexicon import SUBWORD_DTYPE
from pitchledger.llm.ragged import from_blobs, lengths_to_offsets, concat_ranges
from pitchledger.llm.tasks import BroadcastModel, slice_batches

TOKENS_PER_STEP = 8_192
REDUCE_TASKS = 8
TOTALS_SCHEMA = "totals array<double>"


def _ids_to_symbols(ids: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
    """Map ids to symbols, offsetting continuation subwords by the vocabulary size."""
    symbols = ids.astype(np.intp)
    symbols[1:] += np.where(word_ends, 0, len(word_ends)).take(symbols[:-1])
    return symbols


def _classes_by_rank(counts: np.ndarray, num_classes: int) -> np.ndarray:
    num_singletons = num_classes * 7 // 8
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    bin_edges = np.geomspace(
        num_singletons, len(counts), num_classes - num_singletons + 1
    )[1:-1]
    return np.minimum(ranks, num_singletons) + np.searchsorted(
        bin_edges, ranks, "right"
    )


@dataclass(frozen=True)
class SubwordModel:
    """Network parameters, plus each symbol's class and log10 probability within that class.

    ``word_ends`` is a mask of the ids that end a word. The last id is the end-of-text token.
    """

    shape: NetworkConfig
    word_ends: np.ndarray
    parameters: np.ndarray
    classes: np.ndarray
    within_class: np.ndarray

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, word_ends: np.ndarray, config: NetworkConfig
    ) -> "SubwordModel":
        """Initialize an untrained model from symbol frequencies."""
        probs = (counts + 0.01) / (counts + 0.01).sum()
        half_classes = config.classes // 2
        initial, continuation = (
            _classes_by_rank(part, half_classes) for part in np.split(counts, 2)
        )
        classes = np.concatenate([initial, continuation + half_classes])
        class_probs = np.bincount(classes, probs, config.classes)
        parameters = Network.untrained(config, class_probs).flat
        return cls(
            config,
            word_ends,
            parameters,
            classes,
            np.log10(probs / class_probs[classes]),
        )

    def stream(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return inputs and targets padded to whole blocks, and each symbol's position in them.

        Each text is preceded by a block of end-of-text tokens, so no attention window spans two
        texts. Padding positions have the target -1.
        """
        block_size = self.shape.block
        lengths = np.diff(offsets)
        padded_offsets = lengths_to_offsets((lengths // block_size + 2) * block_size)
        inputs = np.full(padded_offsets[-1], self.classes[len(self.word_ends) - 1])
        targets = np.full(padded_offsets[-1], -1)
        positions = concat_ranges(padded_offsets[:-1] + block_size, lengths)
        targets[positions] = inputs[1:][positions] = self.classes.take(symbols)
        return inputs, targets, positions

    def steps(self, length: int, tokens_per_step: int) -> list[tuple[slice, slice]]:
        """Return the input and target slices for each batch of windows in a stream."""
        block_size = self.shape.block
        batch_size = max(1, tokens_per_step // block_size) * block_size
        starts = range(block_size, length, batch_size)
        return [
            (slice(i - block_size, i + batch_size), slice(i, i + batch_size))
            for i in starts
        ]

    def log10_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given the preceding tokens in its window."""
        symbols = _ids_to_symbols(ids, self.word_ends)
        inputs, targets, positions = self.stream(symbols, offsets)
        network = Network(self.shape, self.parameters)
        log_probs = np.zeros(len(targets))
        for input_slice, target_slice in self.steps(len(targets), TOKENS_PER_STEP):
            log_probs[target_slice] = network.log10_probabilities(
                inputs[input_slice], targets[target_slice]
            )
        return log_probs.take(positions) + self.within_class.take(symbols)


def _to_totals_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"totals": pa.array([values], pa.list_(pa.float64()))})


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(row.values.to_numpy() for batch in batches for row in batch["totals"])
    if np.ndim(total):
        yield _to_totals_batch(total)


def _sum_task_vectors(task_vectors: DataFrame, size: int) -> np.ndarray:
    """Sum one vector per task, collecting at most ``REDUCE_TASKS`` partial sums to the driver."""
    partial_sums = (
        task_vectors.repartition(REDUCE_TASKS)
        .mapInArrow(_sum_batches, TOTALS_SCHEMA)
        .toArrow()
    )
    return sum(
        (row.values.to_numpy() for row in partial_sums["totals"]), np.zeros(size)
    )


def _count_symbols(texts: DataFrame, word_ends: np.ndarray) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * len(word_ends))
        for batch in slice_batches(batches, "subwords"):
            ids, _ = from_blobs(batch["subwords"], SUBWORD_DTYPE)
            counts += np.bincount(
                _ids_to_symbols(ids, word_ends), minlength=len(counts)
            )
        if counts.any():
            yield _to_totals_batch(counts)

    return _sum_task_vectors(
        texts.select("subwords").mapInArrow(count_partition, TOTALS_SCHEMA),
        2 * len(word_ends),
    )


def _train_phase(
    model: SubwordModel, texts: DataFrame, learning_rate: float, tokens_per_step: int
) -> SubwordModel:
    broadcast_model = BroadcastModel(texts.sparkSession, model)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_model = broadcast_model.value
        network = Network(base_model.shape, base_model.parameters.copy())
        gradient = Network(base_model.shape)
        optimizer, num_tokens = Adam(network.flat), 0
        for batch in slice_batches(batches, "subwords"):
            ids, offsets = from_blobs(batch["subwords"], SUBWORD_DTYPE)
            inputs, targets, _ = base_model.stream(
                _ids_to_symbols(ids, base_model.word_ends), offsets
            )
            for input_slice, target_slice in base_model.steps(
                len(targets), tokens_per_step
            ):
                network.differentiate(
                    inputs[input_slice], targets[target_slice], gradient
                )
                optimizer.step(gradient.flat, learning_rate)
            num_tokens += len(ids)
        if num_tokens:
            yield _to_totals_batch(np.append(network.flat, 1.0) * num_tokens)

    totals = _sum_task_vectors(
        texts.select("subwords").mapInArrow(train_partition, TOTALS_SCHEMA),
        len(model.parameters) + 1,
    )
    if not totals[-1]:
        return model
    return replace(model, parameters=(totals[:-1] / totals[-1]).astype(FLOAT_DTYPE))


def train(
    texts: DataFrame,
    word_ends: np.ndarray,
    learning_rates: Sequence[float],
    config: NetworkConfig = NetworkConfig(),
    tokens_per_step: int = TOKENS_PER_STEP,
) -> SubwordModel:
    """Train on ``subwords``, using each text in its ``phase`` at that phase's learning rate."""
    model = SubwordModel.from_counts(
        _count_symbols(texts, word_ends), word_ends, config
    )
    for phase, learning_rate in enumerate(learning_rates):
        model = _train_phase(
            model, texts.where(texts.phase == phase), learning_rate, tokens_per_step
        )
    return model
