"""A single-layer causal self-attention network in NumPy, with manual backpropagation.

Token streams are split into blocks. Each window spans two consecutive blocks, so windows overlap by
half, and only the second block is predicted. Each token is thus scored once, with at least a full
block of context. Positions are encoded as a learned relative position bias, so a token's key and
value are reused in both of its windows. The output is a hierarchical softmax over token classes.
The context must determine which half of the classes contains the next token, because the root
softmax is restricted to that half.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pitchledger.llm.ragged import lengths_to_offsets

FLOAT_DTYPE = np.float32
MAX_LOGIT = 25


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. The defaults are small enough to train on a full corpus on CPUs."""

    width: int = 8
    block: int = 8
    branching: int = 8
    depth: int = 3

    @property
    def classes(self) -> int:
        return self.branching**self.depth


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate logits in place. Clipping is cheaper than subtracting the row max."""
    return np.exp(logits.clip(-MAX_LOGIT, MAX_LOGIT, out=logits), out=logits)


class Network:
    """Attention network with all parameters in ``flat`` for optimisation, transfer and averaging."""

    def __init__(self, config: NetworkConfig, flat: np.ndarray | None = None):
        self.shape = config
        level_offsets = lengths_to_offsets(config.branching ** np.arange(config.depth))
        param_shapes = [
            (config.classes, config.width),
            (3, config.width, config.width),
            (2 * config.block,),
            (level_offsets[-1], config.branching, config.width + 1),
        ]
        param_offsets = lengths_to_offsets([math.prod(shape) for shape in param_shapes])
        self.flat = np.zeros(param_offsets[-1], FLOAT_DTYPE) if flat is None else flat
        param_views = map(
            np.reshape, np.split(self.flat, param_offsets[1:-1]), param_shapes
        )
        self.embedding, self.projections, self.distance_bias, self.tree = param_views

        distances = (
            config.block
            + np.arange(config.block)[:, None]
            - np.arange(2 * config.block)
        )
        self._visible = (distances >= 0).astype(FLOAT_DTYPE)
        self._distances = distances.clip(0)
        level_strides = config.branching ** np.arange(config.depth - 1, -1, -1)
        # Precompute the path from the root to each last-level node and each class's branch per level.
        self._paths = (
            level_offsets[:-1] + np.arange(level_strides[0])[:, None] // level_strides
        )
        self._branches = (
            np.arange(config.classes) // level_strides[:, None] % config.branching
        )
        node_half, branch_half = (
            np.arange(n) * 2 // n for n in (level_strides[0], config.branching)
        )
        self._other_half = np.where(node_half[:, None] == branch_half, 0, -1e4).astype(
            FLOAT_DTYPE
        )

    @classmethod
    def untrained(cls, config: NetworkConfig, class_priors: np.ndarray) -> "Network":
        """Initialise a network that predicts ``class_priors`` regardless of context."""
        network = cls(config)
        rng = np.random.default_rng(0)
        network.embedding[:] = rng.normal(0, 0.5, network.embedding.shape)
        network.projections[:] = rng.normal(
            0, 0.5 / config.width**0.5, network.projections.shape
        )
        network.distance_bias[:] = -0.5 * np.abs(np.arange(2 * config.block) - 1)
        levels = range(1, config.depth + 1)
        branch_priors = [
            class_priors.reshape(config.branching**level, -1).sum(axis=1)
            for level in levels
        ]
        logits = np.log(
            np.concatenate(branch_priors).reshape(-1, config.branching) + 1e-12
        )
        network.tree[:, :, -1] = logits - logits.max(axis=1, keepdims=True)
        return network

    def _windows(self, rows: np.ndarray) -> np.ndarray:
        block_size = self.shape.block
        return sliding_window_view(rows, 2 * block_size, axis=0)[::block_size].mT

    def _windows_across(self, rows: np.ndarray) -> np.ndarray:
        """Return transposed windows, laid out so that BLAS can use its small-matrix kernel."""
        return self._windows(np.asfortranarray(rows)).mT

    def _unwindowed(self, windows: np.ndarray) -> np.ndarray:
        halves = windows.reshape(len(windows), 2, -1)
        rows = np.zeros((len(windows) + 1, halves.shape[2]), windows.dtype)
        rows[1:] = halves[:, 1]
        rows[:-1] += halves[:, 0]
        return rows.reshape(-1, self.shape.width)

    def _attend(self, inputs: np.ndarray):
        """Return the hidden states for positions after the first block, and a backward function."""
        block_size = self.shape.block
        width = self.shape.width
        embedded = self.embedding.take(inputs, axis=0)
        queries, keys, values = (self.embedding @ self.projections).take(inputs, axis=1)
        queries = queries[block_size:].reshape(-1, block_size, width)
        weights = queries @ self._windows_across(keys)
        weights += self.distance_bias[self._distances]
        weights = _clipped_exp(weights)
        weights *= self._visible
        weight_rows, ones = weights.reshape(-1, 2 * block_size), np.ones(
            2 * block_size, FLOAT_DTYPE
        )
        weight_rows *= (1 / (weight_rows @ ones))[:, None]
        states = (weights @ self._windows(values)).reshape(-1, width)
        states += embedded[block_size:]

        def backward(d_states: np.ndarray, gradient: Network) -> None:
            d_context = d_states.reshape(queries.shape)
            d_scores = d_context @ self._windows_across(values)
            d_score_rows = d_scores.reshape(weight_rows.shape)
            d_score_rows -= ((d_score_rows * weight_rows) @ ones)[:, None]
            d_scores *= weights
            d_position_bias = d_scores.sum(axis=0).ravel()
            gradient.distance_bias[:] = np.bincount(
                self._distances.ravel(), d_position_bias
            )
            d_queries = (d_scores @ self._windows(keys)).reshape(-1, width)
            d_keys = self._unwindowed(d_scores.mT @ queries)
            d_values = self._unwindowed(weights.mT @ d_context)
            gradient.projections[0] = embedded[block_size:].T @ d_queries
            gradient.projections[1] = embedded.T @ d_keys
            gradient.projections[2] = embedded.T @ d_values
            d_embedded = d_keys @ self.projections[1].T
            d_embedded += d_values @ self.projections[2].T
            d_embedded[block_size:] += d_queries @ self.projections[0].T
            d_embedded[block_size:] += d_states
            for column, d_column in enumerate(d_embedded.T):
                gradient.embedding[:, column] = np.bincount(
                    inputs, d_column, self.shape.classes
                )

        return states, backward

    def _predict(self, states: np.ndarray, targets: np.ndarray):
        """Return the unmasked positions, their target probabilities, and a backward function."""
        depth = self.shape.depth
        branching = self.shape.branching
        width = self.shape.width
        nodes = (targets // branching + 1).astype(np.min_scalar_type(len(self._paths)))
        counts = np.bincount(nodes)
        positions = np.argsort(nodes, kind="stable")[counts[0] :]
        offsets = lengths_to_offsets(counts[1:]).tolist()
        groups = [
            (n, slice(start, end))
            for n, (start, end) in enumerate(zip(offsets, offsets[1:]))
            if start < end
        ]
        features = np.empty((width + 1, len(positions)), states.dtype)
        features[:width], features[width] = states.take(positions, axis=0).T, 1
        heads = self.tree[self._paths].reshape(len(self._paths), depth * branching, -1)
        heads[:, :branching, width] += self._other_half
        scores = np.empty((depth * branching, len(positions)), states.dtype)
        for node, rows in groups:
            np.matmul(heads[node], features[:, rows], out=scores[:, rows])
        level_probs = _clipped_exp(scores).reshape(depth, branching, -1)
        level_probs *= 1 / level_probs.sum(axis=1, keepdims=True)
        target_indices = (self._branches + branching * np.arange(depth)[:, None]) * len(
            positions
        )
        target_indices = target_indices.take(targets[positions], axis=1) + np.arange(
            len(positions)
        )

        def backward(gradient: Network) -> np.ndarray:
            scores.ravel()[target_indices] -= 1
            d_heads = np.zeros_like(heads)
            d_features = np.zeros((width, len(positions) + 1), states.dtype)
            for node, rows in groups:
                np.matmul(scores[:, rows], features[:, rows].T, out=d_heads[node])
                np.matmul(
                    heads[node, :, :width].T, scores[:, rows], out=d_features[:, rows]
                )
            d_path_weights = d_heads.reshape(len(heads), depth, -1)
            for level, level_offset in enumerate(self._paths[0]):
                d_level_weights = d_path_weights[:, level].reshape(
                    branching**level, -1, branching, width + 1
                )
                gradient.tree[level_offset : level_offset + len(d_level_weights)] = (
                    d_level_weights.sum(axis=1)
                )
            inverse_indices = np.full(len(states), len(positions))
            inverse_indices[positions] = np.arange(len(positions))
            return d_features.T.take(inverse_indices, axis=0)

        return (
            positions,
            scores.take(target_indices).prod(axis=0, dtype=np.float64),
            backward,
        )

    def log10_probabilities(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return each target's log10 probability, or 0 where the target is masked with -1.

        ``inputs`` starts one block earlier than ``targets``.
        """
        positions, probabilities, _ = self._predict(self._attend(inputs)[0], targets)
        log_probs = np.zeros(len(targets))
        log_probs[positions] = np.log10(probabilities)
        return log_probs

    def differentiate(
        self, inputs: np.ndarray, targets: np.ndarray, gradient: "Network"
    ) -> None:
        """Write the gradient of the targets' negative log-likelihood to ``gradient``."""
        states, attention_backward = self._attend(inputs)
        *_, softmax_backward = self._predict(states, targets)
        attention_backward(softmax_backward(gradient), gradient)
