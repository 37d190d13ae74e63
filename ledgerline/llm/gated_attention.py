"""A gated attention network for multiple instance learning from bag-level labels.

Each instance is encoded, a gated attention unit weights the instances in a bag, and the weighted
mean of their encodings is scored (Ilse, Tomczak and Welling, "Attention-based deep multiple
instance learning", ICML 2018). Each bag must be a non-empty run of consecutive matrix rows.
"""

import numpy as np

from ledgerline.llm.batches import sizes_to_offsets
from ledgerline.llm.learning import Weights, minimize, sigmoid

_ENCODING_SIZE, _ATTENTION_SIZE = 16, 8
_STEPS, _RATE, _DECAY = 150, 0.03, 1e-3


class ForwardPass:
    """Computes per-instance `attention` and each bag's probability of label 1 (`chance`)."""

    def __init__(self, weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray):
        self._weights = weights
        self._instances = instances
        self._sizes = bag_sizes
        self._firsts = sizes_to_offsets(bag_sizes)[:-1]
        self._encoded = np.tanh(instances @ weights["encode"] + weights["encode_bias"])
        self._value = np.tanh(self._encoded @ weights["value"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        logits = (self._value * self._gate) @ weights["attend"]
        exp_logits = np.exp(
            logits - self._spread(np.maximum.reduceat(logits, self._firsts))
        )
        self.attention = exp_logits / self._spread(self._sum(exp_logits))
        # Scoring is linear, so the score of the weighted mean is the weighted mean of the scores.
        self._scores = self._encoded @ weights["score"]
        self._bag_scores = self._sum(self.attention * self._scores)
        self.chance = sigmoid(self._bag_scores + weights["score_bias"])

    def gradient(self, labels: np.ndarray) -> Weights:
        """Compute the gradient of the mean cross-entropy loss by backpropagation."""
        weights = self._weights
        value = self._value
        gate = self._gate
        errors = (self.chance - labels) / len(labels)
        d_scores = self._spread(errors) * self.attention
        d_logits = d_scores * (self._scores - self._spread(self._bag_scores))
        d_gated = np.outer(d_logits, weights["attend"])
        d_value = d_gated * gate * (1 - value**2)
        d_gate = d_gated * value * gate * (1 - gate)
        d_encoded = (
            np.outer(d_scores, weights["score"])
            + d_value @ weights["value"].T
            + d_gate @ weights["gate"].T
        ) * (1 - self._encoded**2)
        return {
            "encode": self._instances.T @ d_encoded,
            "encode_bias": d_encoded.sum(axis=0),
            "value": self._encoded.T @ d_value,
            "gate": self._encoded.T @ d_gate,
            "attend": d_logits @ (value * gate),
            "score": d_scores @ self._encoded,
            "score_bias": errors.sum(keepdims=True),
        }

    def _sum(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self._firsts)

    def _spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self._sizes)


def initialize_weights(n_features: int) -> Weights:
    """Return seeded random weights that predict a probability of 0.5 for every bag."""
    rng = np.random.default_rng(0)

    def sample_weights(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape, np.float32) / (2 * shape[0] ** 0.5)

    return {
        "encode": sample_weights(n_features, _ENCODING_SIZE),
        "encode_bias": np.zeros(_ENCODING_SIZE, np.float32),
        "value": sample_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": sample_weights(_ENCODING_SIZE, _ATTENTION_SIZE),
        "attend": sample_weights(_ATTENTION_SIZE),
        "score": np.zeros(_ENCODING_SIZE, np.float32),
        "score_bias": np.zeros(1, np.float32),
    }


def fit(instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray) -> Weights:
    """Jointly train the encoder, attention and scoring layers on binary bag labels."""

    def compute_gradient(weights: Weights) -> Weights:
        grads = ForwardPass(weights, instances, bag_sizes).gradient(labels)
        return {name: grad + _DECAY * weights[name] for name, grad in grads.items()}

    return minimize(
        compute_gradient, initialize_weights(instances.shape[1]), _STEPS, _RATE
    )
