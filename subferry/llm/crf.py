"""A linear-chain conditional random field with two states, 0 and 1 (Lafferty, McCallum and Pereira, ICML 2001).

Chains are processed in batches: each position is a row of one matrix, and ``lengths`` splits the rows into chains.
With two states, each forward or backward message is a scalar, the log odds of state 1.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from subferry.llm.batches import sizes_to_offsets

# Chains up to this length are batched, one position at a time. Each longer chain gets its own recursive prefix scan.
_MAX_BATCHED_CHAIN_LENGTH = 256


def _neighbour_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row indices of the previous, current and next position, clamped to the chain boundaries."""
    offsets = sizes_to_offsets(lengths)
    indices = np.arange(offsets[-1]) + np.array([[-1], [0], [1]])
    return np.clip(
        indices, np.repeat(offsets[:-1], lengths), np.repeat(offsets[1:] - 1, lengths)
    )


def _forward_step(log_odds: np.ndarray, potentials: np.ndarray) -> np.ndarray:
    """Advance the log odds one step. ``potentials[a, b]`` holds the log weights of moving from state a to state b."""
    log_alpha = np.logaddexp(potentials[0], log_odds + potentials[1])
    return log_alpha[1] - log_alpha[0]


def _scan_log_odds(initial: float, potentials: np.ndarray) -> np.ndarray:
    """Compute the log odds at the start of one chain and after each step by recursively merging pairs of steps."""
    log_odds = np.full(potentials.shape[2] + 1, initial)
    if len(log_odds) > 2:
        left = potentials[..., :-1:2]
        right = potentials[..., 1::2]
        combined = np.logaddexp(left[:, :1] + right[0], left[:, 1:] + right[1])
        log_odds[::2] = _scan_log_odds(initial, combined - combined[0, 0])
    log_odds[1::2] = _forward_step(log_odds[:-1:2], potentials[..., ::2])
    return log_odds


def _forward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute the log odds at each position, given the emission scores of its chain up to and including it."""
    log_odds = emissions.copy()
    starts = sizes_to_offsets(lengths)[:-1]
    is_long = lengths > _MAX_BATCHED_CHAIN_LENGTH
    for start, stop in zip(starts[is_long], (starts + lengths)[is_long]):
        potentials = transitions[..., None] + np.outer(
            [0, 1], emissions[start + 1 : stop]
        )
        log_odds[start:stop] = _scan_log_odds(emissions[start], potentials)

    indices = starts[~is_long]
    remaining = lengths[~is_long]
    while (is_active := remaining > 1).any():
        indices = indices[is_active] + 1
        remaining = remaining[is_active] - 1
        log_odds[indices] += _forward_step(
            log_odds[indices - 1], transitions[..., None]
        )
    return log_odds


def _forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the forward and backward log odds (both include the current emission) and the marginal of state 1."""
    forward = _forward(emissions, lengths, transitions)
    backward = _forward(emissions[::-1], lengths[::-1], transitions.T)[::-1]
    return forward, backward, np.exp(-np.logaddexp(0, emissions - forward - backward))


def _minimize_lbfgs(
    loss_and_grad: Callable, params: np.ndarray, iterations: int = 80
) -> np.ndarray:
    """Minimize a smooth convex loss using limited-memory BFGS with a backtracking line search."""
    loss, grad = loss_and_grad(params)
    history = deque(maxlen=10)
    scale = 1 / (1 + np.linalg.norm(grad))
    for _ in range(iterations):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )
        if -(grad @ step) < 1e-7 * (1 + loss):
            break
        while (trial := loss_and_grad(params + step))[0] > loss + 1e-4 * (grad @ step):
            step = step / 2
        grad_delta = trial[1] - grad
        history.append((step, grad_delta))
        params, (loss, grad), scale = (
            params + step,
            trial,
            step @ grad_delta / (grad_delta @ grad_delta),
        )
    return params


@dataclass(frozen=True)
class LinearChainCRF:
    """A two-state linear-chain CRF.

    ``weights`` has one row each for the features of the previous, current and next position. ``transitions`` is 2x2.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def _evidence(self, features: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        return (
            np.take_along_axis(self.weights @ features.T, neighbours, axis=1).sum(
                axis=0
            )
            + self.bias
        )

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the probability of state 1 at each position, given its whole chain."""
        return _forward_backward(
            self._evidence(features, _neighbour_indices(lengths)),
            lengths,
            self.transitions,
        )[2]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        states: np.ndarray,
        penalty: float = 1.0,
    ) -> LinearChainCRF:
        """Fit a model to ``states`` by L2-regularized maximum likelihood. Without training data, it predicts 0.5."""
        mean, scale = (
            (features.mean(axis=0), features.std(axis=0) + 0.01)
            if len(features)
            else (0.0, 1.0)
        )
        features, neighbours = (features - mean) / scale, _neighbour_indices(lengths)
        is_last = neighbours[2] == neighbours[1]
        edge_starts = np.flatnonzero(~is_last)
        pair_counts = np.bincount(
            2 * states[edge_starts] + states[edge_starts + 1], minlength=4
        )

        def build_model(params: np.ndarray) -> LinearChainCRF:
            return cls(params[5:].reshape(3, -1), params[4], params[:4].reshape(2, 2))

        def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(params)
            emissions = model._evidence(features, neighbours)
            transitions = model.transitions
            forward, backward, marginals = _forward_backward(
                emissions, lengths, transitions
            )
            alpha = forward[edge_starts]
            beta = backward[edge_starts + 1]
            log_z = (
                np.logaddexp(transitions[0, 0], alpha + transitions[1, 0]).sum()
                + np.logaddexp(0, forward[is_last]).sum()
            )
            loss = (
                log_z
                - emissions @ states
                - transitions.ravel() @ pair_counts
                + penalty * (params @ params) / 2
            )

            pair_scores = transitions.reshape(4, 1) + np.stack(
                [np.zeros(len(edge_starts)), beta, alpha, alpha + beta]
            )
            pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
            residuals = marginals - states
            weight_grads = [
                np.bincount(indices, residuals, len(residuals)) @ features
                for indices in neighbours
            ]
            grad = np.concatenate(
                [
                    (pair_scores / pair_scores.sum(axis=0)).sum(axis=1) - pair_counts,
                    [residuals.sum()],
                    *weight_grads,
                ]
            )
            return loss, grad + penalty * params

        fitted = build_model(
            _minimize_lbfgs(loss_and_grad, np.zeros(5 + 3 * features.shape[1]))
        )
        weights = fitted.weights / scale
        return cls(weights, fitted.bias - (weights * mean).sum(), fitted.transitions)
