"""A graphical model over DOM trees that labels each node as boilerplate (state 0) or content (state 1).

Each parent-child edge has a 2 x 2 pairwise potential that depends on the child's features, and each node has a unary
potential. Pairwise rows sum to one and unary potentials are weighted by the node's share of the page text, so that
a hundred reader comments do not outweigh the name of their container element.
"""

from __future__ import annotations

import numpy as np

from riskloom.llm.dom import DomForest
from riskloom.llm.page_features import NodeFeatures


def log_potentials(
    features: NodeFeatures, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log potentials ``unary[node, state]`` and ``pairwise[node, parent_state, state]``.

    The three rows of ``weights`` give the log odds of content given a boilerplate parent, given a content parent,
    and from the node's features alone.
    """
    *conditional_logits, unary_logits = (features.times(row) for row in weights)
    logits = np.stack(conditional_logits, axis=1)
    pairwise = (
        np.stack([np.zeros_like(logits), logits], axis=2)
        - np.logaddexp(0, logits)[:, :, None]
    )
    return (
        np.column_stack(
            [np.zeros_like(unary_logits), unary_logits * features.page_shares]
        ),
        pairwise,
    )


def sum_product(
    forest: DomForest, unary: np.ndarray, pairwise: np.ndarray
) -> np.ndarray:
    """Compute the exact marginals ``[node, parent_state, state]`` for all trees. A root's parent counts as content."""
    upward_beliefs = unary.copy()
    for level in reversed(forest.levels):
        log_scores = pairwise[level] + upward_beliefs[level, None, :]
        np.add.at(
            upward_beliefs,
            forest.parents[level],
            np.logaddexp(log_scores[:, :, 0], log_scores[:, :, 1]),
        )

    log_scores = pairwise + upward_beliefs[:, None, :]
    marginals = np.exp(
        log_scores - np.logaddexp(log_scores[:, :, :1], log_scores[:, :, 1:])
    )
    marginals[forest.roots, 0] = 0
    for level in forest.levels:
        marginals[level] *= marginals[forest.parents[level]].sum(axis=1)[:, :, None]
    return marginals


def content_marginals(
    forest: DomForest, features: NodeFeatures, weights: np.ndarray
) -> np.ndarray:
    """Return the probability that each node holds content."""
    return sum_product(forest, *log_potentials(features, weights))[:, :, 1].sum(axis=1)


def fit_weights(
    forest: DomForest,
    features: NodeFeatures,
    states: np.ndarray,
    steps: int,
    penalty: float = 0.05,
) -> np.ndarray:
    """Maximise the L2-penalised likelihood of the nodes' true ``states`` using Adam.

    The gradient with respect to a log potential is the observed count of its states minus the expected count.
    """
    observed = np.zeros((len(states), 2, 2))
    observed[
        np.arange(len(states)),
        np.where(forest.parents < 0, 1, states[forest.parents]),
        states,
    ] = 1
    weights, first_moment, second_moment = np.zeros((3, 3, features.width))
    for step in range(1, steps + 1):
        unary, pairwise = log_potentials(features, weights)
        residuals = observed - sum_product(forest, unary, pairwise)
        pairwise_grads = residuals[:, :, 1] - residuals.sum(axis=2) * np.exp(
            pairwise[:, :, 1]
        )
        logit_grads = (
            *pairwise_grads.T,
            residuals[:, :, 1].sum(axis=1) * features.page_shares,
        )
        gradient = (
            np.stack([features.transposed_times(grad) for grad in logit_grads])
            - penalty * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        learning_rate = 0.3 * (1 - (step - 1) / steps)
        weights += (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
    return weights
