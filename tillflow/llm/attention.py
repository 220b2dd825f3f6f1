"""A small neural network that scores bags of instances using gated attention.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018.
A batch of bags is a matrix with one row per instance, plus row offsets delimiting each bag. Bags must be non-empty.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

Weights = dict[str, np.ndarray]

_ENCODING_SIZE, _ATTENTION_SIZE = 24, 12
_STEPS, _BAGS_PER_STEP = 1500, 96
_LEARNING_RATE, _WEIGHT_DECAY = 0.01, 1e-4


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass
class ForwardPass:
    """Forward pass over a batch of bags, exposing per-instance ``attention`` and per-bag ``scores``."""

    weights: Weights
    instances: np.ndarray
    bounds: np.ndarray

    def __post_init__(self) -> None:
        weights, bag_starts, self._bags = (
            self.weights,
            self.bounds[:-1],
            offsets_to_row_indices(self.bounds),
        )
        self._encoded = np.tanh(
            self.instances @ weights["encoder"] + weights["encoder_bias"]
        )
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        attention_logits = (self._content * self._gate) @ weights["relevance"]
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_starts)[self._bags]
        )
        self.attention = (
            exp_logits / np.add.reduceat(exp_logits, bag_starts)[self._bags]
        )
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_starts
        )
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Compute gradients of the mean cross-entropy loss between bag scores and labels."""
        weights = self.weights
        grad_logits = (self.scores - labels) / len(labels)
        weighted_grad = grad_logits[self._bags] * self.attention
        grad_attention_logits = weighted_grad * (
            (self._encoded - self._pooled[self._bags]) @ weights["output"]
        )
        grad_gated = np.outer(grad_attention_logits, weights["relevance"])
        grad_content = grad_gated * self._gate * (1 - self._content**2)
        grad_gate = grad_gated * self._content * self._gate * (1 - self._gate)
        grad_via_attention = (
            grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
        )
        grad_encoder = (
            np.outer(weighted_grad, weights["output"]) + grad_via_attention
        ) * (1 - self._encoded**2)
        return {
            "encoder": self.instances.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": self._encoded.T @ grad_content,
            "gate": self._encoded.T @ grad_gate,
            "relevance": grad_attention_logits @ (self._content * self._gate),
            "output": grad_logits @ self._pooled,
            "output_bias": grad_logits.sum(keepdims=True),
        }


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights with a zeroed output layer, so every bag initially scores 0.5."""
    shapes = {
        "encoder": (num_features, _ENCODING_SIZE),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "relevance": (_ATTENTION_SIZE,),
    }
    zeros = {
        "encoder_bias": np.zeros(_ENCODING_SIZE),
        "output": np.zeros(_ENCODING_SIZE),
        "output_bias": np.zeros(1),
    }
    return {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    } | zeros


def fit(
    instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0
) -> Weights:
    """Train the network on bag-level labels using Adam with linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights = init_weights(instances.shape[1], rng)
    sizes = np.diff(offsets)
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, _STEPS + 1 if len(labels) else 0):
        bag_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
        batch = ForwardPass(
            weights,
            instances[concat_ranges(offsets[bag_ids], sizes[bag_ids])],
            lengths_to_offsets(sizes[bag_ids]),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / _STEPS)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for name, gradient in batch.gradients(labels[bag_ids]).items():
            gradient += _WEIGHT_DECAY * weights[name]
            first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
            second_moments[name] = 0.999 * second_moments[name] + 0.001 * gradient**2
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
