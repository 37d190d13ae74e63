"""A linear-chain conditional random field (CRF) with binary labels.

`emission` holds the feature weights for label 1, and `transition[a, b]` scores a transition from
label a to label b. Training supports unlabelled positions by marginalising over them (Tsuboi et
al., "Training conditional random fields using incomplete annotations", COLING 2008).
"""

import numpy as np

from ledgerline.llm.batches import expand_ranges
from ledgerline.llm.learning import Weights, minimize

UNLABELLED = -1

# Training splits sequences into chunks of this length to process them as one vectorised batch.
_CHUNK_LENGTH = 16
_STEPS, _RATE = 60, 0.1
_LOG_ZERO = -1e4


def viterbi(scores: list[float], transition: list[list[float]]) -> list[bool]:
    """Decode the most likely label sequence from per-position scores for label 1. Ties go to 0."""
    if not scores:
        return []
    (trans_00, trans_01), (trans_10, trans_11) = transition
    best_0, best_1 = 0.0, scores[0]
    backpointers = []
    for score in scores[1:]:
        paths_0 = (best_0 + trans_00, best_1 + trans_10)
        paths_1 = (best_0 + trans_01, best_1 + trans_11)
        backpointers.append((paths_0[1] > paths_0[0], paths_1[1] > paths_1[0]))
        best_0 = max(paths_0)
        best_1 = max(paths_1) + score
    labels = [best_1 > best_0]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]


def fit(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, prior: Weights
) -> Weights:
    """Fit MAP weights to concatenated sequences of `lengths`, with a unit Gaussian at `prior`."""
    step = expand_ranges(lengths)[1] % _CHUNK_LENGTH
    chunk = np.cumsum(step == 0) - 1
    mask = np.zeros((_CHUNK_LENGTH, np.count_nonzero(step == 0)), bool)
    mask[step, chunk] = True
    label_penalty = np.zeros((*mask.shape, 2))
    label_penalty[step, chunk] = _LOG_ZERO * np.column_stack([labels == 1, labels == 0])

    def compute_gradient(weights: Weights) -> Weights:
        scores = np.zeros_like(label_penalty)
        scores[step, chunk, 1] = features @ weights["emission"]
        free_probs, free_counts = _compute_marginals(
            scores, mask, weights["transition"]
        )
        clamped_probs, clamped_counts = _compute_marginals(
            scores + label_penalty, mask, weights["transition"]
        )
        grads = {
            "emission": (free_probs - clamped_probs)[step, chunk] @ features,
            "transition": free_counts - clamped_counts,
        }
        return {name: grads[name] + weights[name] - prior[name] for name in prior}

    return minimize(compute_gradient, prior, _STEPS, _RATE)


def _compute_marginals(
    scores: np.ndarray, mask: np.ndarray, transition: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward to get label 1 marginals and expected transition counts."""
    forward = scores.copy()
    backward = np.zeros_like(scores)
    for t in range(1, len(scores)):
        incoming = np.logaddexp.reduce(forward[t - 1, :, :, None] + transition, axis=1)
        forward[t] = np.where(mask[t, :, None], incoming + scores[t], forward[t - 1])
    log_partition = np.logaddexp.reduce(forward[-1], axis=1)
    transition_counts = np.zeros((2, 2))
    for t in range(len(scores) - 1, 0, -1):
        outgoing = transition + (scores[t] + backward[t])[:, None, :]
        backward[t - 1] = np.where(
            mask[t, :, None], np.logaddexp.reduce(outgoing, axis=2), 0
        )
        log_joint = forward[t - 1, :, :, None] + outgoing - log_partition[:, None, None]
        transition_counts += np.exp(log_joint[mask[t]]).sum(axis=0)
    return np.exp((forward + backward)[:, :, 1] - log_partition), transition_counts
