"""A skip-chain conditional random field with inference by loopy belief propagation.

In addition to the edges between adjacent tokens, skip edges link distant mentions of the same token
(Sutton and McCallum, "Collective segmentation and labeling of distant entities", 2004). Edges of
the same type share one potential, which rewards matching endpoint labels. Label 0 means no entity.
"""

from typing import NamedTuple

import numpy as np

from ledgerline.llm.learning import Weights, minimize, softmax

CHAIN, SKIP = 0, 1

# A fixed iteration count keeps a document's labels independent of the others in its batch.
_INFERENCE_ITERATIONS = 6
_STEPS, _RATE, _PRIOR_VARIANCE = 80, 0.2, 10.0


class Graph(NamedTuple):
    """A CRF graph: node i has `features[:, i]`; edge j has type `kinds[j]` and links `ends[:, j]`."""

    features: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray


def compute_marginals(graph: Graph, weights: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Return node marginals (labels x nodes) and each edge's probability of matching labels."""
    unary_scores = sum(weights["node"][:, features] for features in graph.features)
    senders = graph.ends.ravel()
    receivers = graph.ends[::-1].ravel()
    n_edges = len(graph.kinds)
    coupling = np.expm1(weights["edge"])[graph.kinds]

    beliefs, messages = unary_scores, np.zeros((len(unary_scores), 2 * n_edges))
    for _ in range(_INFERENCE_ITERATIONS):
        # Cavity distribution: the sender's belief excluding the message from the receiver.
        cavity = softmax(beliefs[:, senders] - np.roll(messages, n_edges, axis=1))
        messages = np.log1p(np.tile(coupling, 2) * cavity)
        beliefs = unary_scores + [
            np.bincount(receivers, row, unary_scores.shape[1]) for row in messages
        ]
    agreement = (cavity[:, :n_edges] * cavity[:, n_edges:]).sum(axis=0)
    return softmax(beliefs), (1 + coupling) * agreement / (1 + coupling * agreement)


def fit(
    graph: Graph, labels: np.ndarray, n_labels: int, max_weights: np.ndarray
) -> Weights:
    """Fit weights that maximize the regularized likelihood of `labels`.

    Expectations come from `compute_marginals`. Feature f may favour an entity over label 0 by at
    most `max_weights[f]`.
    """
    one_hot_labels = np.eye(n_labels)[:, labels]
    labels_match = labels[graph.ends[0]] == labels[graph.ends[1]]
    features = graph.features.ravel()

    def compute_gradient(weights: Weights) -> Weights:
        node_marginals, edge_marginals = compute_marginals(graph, weights)
        errors = np.tile(node_marginals - one_hot_labels, len(graph.features))
        gradients = {
            "node": np.array(
                [np.bincount(features, row, len(max_weights)) for row in errors]
            ),
            "edge": np.bincount(graph.kinds, edge_marginals - labels_match, 2),
        }
        return {
            name: gradients[name] + weights[name] / _PRIOR_VARIANCE
            for name in gradients
        }

    def clip_weights(weights: Weights) -> Weights:
        node_weights = np.minimum(weights["node"], max_weights)
        node_weights[0] = 0
        return {"node": node_weights, "edge": np.maximum(weights["edge"], 0)}

    initial_weights = {
        "node": np.zeros((n_labels, len(max_weights))),
        "edge": np.zeros(2),
    }
    return minimize(compute_gradient, initial_weights, _STEPS, _RATE, clip_weights)
