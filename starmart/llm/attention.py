"""Gated attention over bags of instances, trained on bag-level labels.

Implements Ilse, Tomczak and Welling, "Attention-based deep multiple instance learning" (2018).
Instances are the rows of a matrix, and ``bounds`` splits them into bags, which must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starmart.llm.arrays import sizes_to_bounds, group_indices, concat_ranges

_HIDDEN, _ATTENTION = 32, 16
_STEPS, _BAGS_PER_STEP = 1200, 64
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 1e-3


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward pass outputs. The first four fields are per instance; the rest are per bag."""

    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttentionNetwork(NamedTuple):
    """Weights of the instance encoder, gated attention and output layers."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    focus: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def untrained(
        cls, num_features: int, rng: np.random.Generator
    ) -> GatedAttentionNetwork:
        """Initialize a network with a zeroed output layer, so every bag scores 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.standard_normal(shape) / np.sqrt(shape[0])

        attention = (
            init_weights(_HIDDEN, _ATTENTION),
            init_weights(_HIDDEN, _ATTENTION),
            init_weights(_ATTENTION),
        )
        output = np.zeros(_HIDDEN), np.zeros(1)
        return cls(
            init_weights(num_features, _HIDDEN), np.zeros(_HIDDEN), *attention, *output
        )

    def forward(self, instances: np.ndarray, bounds: np.ndarray) -> Activations:
        starts = bounds[:-1]
        bag_ids = group_indices(np.diff(bounds))
        hidden = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(hidden @ self.content)
        gate = _sigmoid(hidden @ self.gate)
        logits = (content * gate) @ self.focus
        weights = np.exp(logits - np.maximum.reduceat(logits, starts)[bag_ids])
        attention = weights / np.add.reduceat(weights, starts)[bag_ids]
        pooled = np.add.reduceat(attention[:, None] * hidden, starts)
        scores = _sigmoid(pooled @ self.output + self.output_bias)
        return Activations(hidden, content, gate, attention, pooled, scores)

    def gradient(
        self, instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> GatedAttentionNetwork:
        """Compute the gradient of the mean bag-level cross-entropy with respect to each weight."""
        hidden, content, gate, attention, pooled, scores = self.forward(
            instances, bounds
        )
        bag_ids = group_indices(np.diff(bounds))
        errors = (scores - labels) / len(labels)
        weighted_errors = errors[bag_ids] * attention
        grad_logits = weighted_errors * ((hidden - pooled[bag_ids]) @ self.output)
        grad_product = np.outer(grad_logits, self.focus)
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_hidden = grad_content @ self.content.T + grad_gate @ self.gate.T
        grad_preactivation = (grad_hidden + np.outer(weighted_errors, self.output)) * (
            1 - hidden**2
        )
        return GatedAttentionNetwork(
            encoder=instances.T @ grad_preactivation,
            encoder_bias=grad_preactivation.sum(axis=0),
            content=hidden.T @ grad_content,
            gate=hidden.T @ grad_gate,
            focus=grad_logits @ (content * gate),
            output=errors @ pooled,
            output_bias=errors.sum(keepdims=True),
        )


def train(
    instances: np.ndarray, bounds: np.ndarray, labels: np.ndarray, seed: int = 0
) -> GatedAttentionNetwork:
    """Train a network on bags labelled 0 or 1, using Adam on random mini-batches."""
    rng = np.random.default_rng(seed)
    network = GatedAttentionNetwork.untrained(instances.shape[1], rng)
    if not len(labels):
        return network
    feature_means = instances.mean(axis=0, dtype=np.float64)
    sizes = np.diff(bounds)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        bag_ids = rng.integers(len(labels), size=min(_BAGS_PER_STEP, len(labels)))
        batch = (
            instances[concat_ranges(bounds[bag_ids], sizes[bag_ids])] - feature_means
        )
        grads = network.gradient(
            batch, sizes_to_bounds(sizes[bag_ids]), labels[bag_ids]
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            grad = grad + _WEIGHT_DECAY * weights
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network._replace(
        encoder_bias=network.encoder_bias - feature_means @ network.encoder
    )
