"""A linear-chain conditional random field (Lafferty et al., 2001) with two tags: inside and outside a span.

A tag sequence's score is the sum of the bias and feature weights of each inside token, plus the transition
weight `stay` for each adjacent pair of inside tokens. Sequences are batched by concatenating their tokens into
one array, with a mask marking the start of each sequence.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Sentinel feature index for a slot in which a token has no feature.
MISSING_FEATURE = -1

_MAX_LOG_ODDS = 60.0


class LinearChainCRF(NamedTuple):
    """A fitted CRF: per-feature `weights`, the inside tag's `bias`, and the inside-to-inside transition weight `stay`."""

    weights: np.ndarray
    bias: float
    stay: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each token's emission score for the inside tag, given feature indices of shape (slots, tokens)."""
        return (self.bias + np.append(self.weights, 0.0)[features].sum(axis=0)).clip(
            -_MAX_LOG_ODDS, _MAX_LOG_ODDS
        )

    def marginals(self, features: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each token is inside a span, given its whole sequence."""
        return _forward_backward(self.log_odds(features), start_mask, self.stay)[1]


def fit_crf(
    features: np.ndarray,
    start_mask: np.ndarray,
    tags: np.ndarray,
    counts: np.ndarray,
    n_features: int,
    penalty: float,
) -> LinearChainCRF:
    """Fit a CRF by maximum likelihood with an L2 `penalty`, using `counts` as per-token frequency weights."""
    slot_idx, token_idx = np.nonzero(features != MISSING_FEATURE)
    feature_idx = features[slot_idx, token_idx]
    transitions = tags * np.roll(tags, 1) * ~start_mask
    # Precondition by scaling each parameter by how often it applies, which evens out the curvature.
    scale = (
        1
        + np.append(
            np.bincount(feature_idx, counts[token_idx], n_features),
            [counts @ tags, counts @ transitions],
        )
    ) ** -0.5
    penalties = np.append(np.full(n_features, penalty), [penalty / 1000, penalty])

    def unpack(x: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            (x * scale)[:-2],
            *map(float, (x * scale)[-2:].clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)),
        )

    def loss_and_gradient(x: np.ndarray) -> tuple[float, np.ndarray]:
        model, parameters = unpack(x), x * scale
        log_odds = model.log_odds(features)
        forward, marginals = _forward_backward(log_odds, start_mask, model.stay)
        prev_inside_odds = np.roll(forward, 1) * np.exp(model.stay) * ~start_mask
        expected_transitions = marginals * prev_inside_odds / (1 + prev_inside_odds)
        residuals = counts * (marginals - tags)
        loss = counts @ (np.log1p(forward) - tags * log_odds - transitions * model.stay)
        gradient = np.bincount(feature_idx, residuals[token_idx], n_features)
        gradient = np.append(
            gradient, [residuals.sum(), counts @ (expected_transitions - transitions)]
        )
        return (
            loss + penalties @ np.square(parameters) / 2,
            (gradient + penalties * parameters) * scale,
        )

    init_parameters = np.zeros(n_features + 2)
    init_parameters[-2] = np.log((counts @ tags + 1e-3) / (counts.sum() + 1))
    return unpack(_minimize_lbfgs(loss_and_gradient, init_parameters / scale))


def _forward_backward(
    log_odds: np.ndarray, start_mask: np.ndarray, transition_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's forward odds of being inside (given the tokens up to it) and its marginal probability."""
    odds = np.exp(log_odds)
    forward = odds * _compute_messages(odds, start_mask, np.exp(transition_weight))
    posterior_odds = (
        forward
        * _compute_messages(
            odds[::-1], np.roll(start_mask, -1)[::-1], np.exp(transition_weight)
        )[::-1]
    )
    return forward, posterior_odds / (1 + posterior_odds)


def _compute_messages(
    odds: np.ndarray, start_mask: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute each token's incoming message: the factor by which the preceding tokens scale its odds.

    The recurrence is vectorized over all tokens, then reapplied to those whose predecessor changed. Influence
    decays along the chain, so this converges in a few iterations instead of taking one step per token.
    """
    messages = np.ones(len(odds))
    has_predecessor = np.append(~start_mask, False)
    stale_idx = np.flatnonzero(has_predecessor)
    while len(stale_idx):
        prev_odds = odds[stale_idx - 1] * messages[stale_idx - 1]
        new_messages = (1 + prev_odds * coupling) / (1 + prev_odds)
        successors = (
            stale_idx[np.abs(new_messages - messages[stale_idx]) > 1e-12 * new_messages]
            + 1
        )
        messages[stale_idx] = new_messages
        stale_idx = successors[has_predecessor[successors]]
    return messages


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_steps: int = 150,
) -> np.ndarray:
    """Minimize a convex objective using limited-memory BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history = deque(maxlen=10)
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, gradient_delta in reversed(history):
            alphas.append(step @ direction / (step @ gradient_delta))
            direction = direction - alphas[-1] * gradient_delta
        if history:
            direction = (
                direction
                * (history[-1][0] @ history[-1][1])
                / (history[-1][1] @ history[-1][1])
            )
        for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - gradient_delta @ direction / (step @ gradient_delta)) * step
            )

        for n_backtracks in range(30):
            step = direction / 2**n_backtracks
            next_loss, next_gradient = objective(x + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
        if loss - next_loss <= 1e-6 * (1 + abs(loss)):
            break
        history.append((step, next_gradient - gradient))
        x = x + step
        loss = next_loss
        gradient = next_gradient
    return x
