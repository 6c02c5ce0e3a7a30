"""A binary linear-chain conditional random field (CRF) that labels tokens as inside or outside a span.

Only score differences matter, so the outside label's score is fixed at 0. That leaves one emission weight per feature
and one transition weight, ``coupling``, for consecutive inside labels; the other three transitions are absorbed into
those parameters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from keyloom.llm.logistic import log_odds

FEATURE_BITS = 20
# Clip scores to keep their exponentials far from overflow. Probabilities are effectively 0 or 1 beyond this.
MAX_SCORE = 30.0


@dataclass(frozen=True)
class SequenceBatch:
    """Concatenated token sequences, with one row of feature indices per feature type and a sequence-start mask."""

    features: np.ndarray
    is_first: np.ndarray


@dataclass(frozen=True)
class ChainCrf:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, batch: SequenceBatch) -> tuple[np.ndarray, np.ndarray]:
        """Run forward-backward and return, per token, P(inside) and P(it and the previous token are both inside)."""
        scores = sum(
            (self.weights[row] for row in batch.features), np.float64(self.bias)
        )
        odds = np.exp(np.clip(scores, -MAX_SCORE, MAX_SCORE))
        transitions = np.where(batch.is_first, 1.0, math.exp(self.coupling))
        forward = _forward_pass(odds, transitions)
        backward = _forward_pass(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
        posterior_odds = forward * backward / odds
        token_probs = posterior_odds / (1 + posterior_odds)
        prev_odds = np.roll(forward, 1) * transitions
        return token_probs, np.where(
            batch.is_first, 0.0, token_probs * prev_odds / (1 + prev_odds)
        )


def fit_crf(
    batches: Sequence[tuple[SequenceBatch, np.ndarray]],
    steps: int = 100,
    learning_rate: float = 0.7,
) -> ChainCrf:
    """Fit a CRF by maximum likelihood with AdaGrad, using one batch per step and running at least two epochs."""
    n_features = 1 << FEATURE_BITS
    params = np.zeros(n_features + 2)
    sum_sq_grad = np.ones(n_features + 2)
    params[n_features] = min(
        log_odds(np.concatenate([np.zeros(0), *(labels for _, labels in batches)])),
        -1.0,
    )
    for batch, labels in islice(cycle(batches), max(steps, 2 * len(batches))):
        token_probs, pair_probs = ChainCrf(
            params[:n_features], params[n_features], params[n_features + 1]
        ).marginals(batch)
        residuals = labels - token_probs
        grad = np.bincount(
            batch.features.ravel(),
            np.tile(residuals, len(batch.features)),
            n_features + 2,
        ).astype(float)
        grad[n_features:] = (
            residuals.sum(),
            np.sum(labels & np.roll(labels, 1) & ~batch.is_first) - pair_probs.sum(),
        )
        nonzero = np.flatnonzero(grad)
        sum_sq_grad[nonzero] += grad[nonzero] ** 2
        params[nonzero] += learning_rate * grad[nonzero] / np.sqrt(sum_sq_grad[nonzero])
    return ChainCrf(
        params[:n_features].astype(np.float32),
        float(params[n_features]),
        float(params[n_features + 1]),
    )


def _forward_pass(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the forward odds ``r[t] = odds[t] * (1 + transitions[t] * r[t - 1]) / (1 + r[t - 1])``.

    The recurrence is vectorised across equal-sized chunks of tokens. The first pass computes each chunk's 2 x 2
    transfer matrix. Composing those matrices gives the exact initial state of every chunk for the second pass.
    """
    chunk_size = math.isqrt(len(odds)) + 1
    padding = chunk_size * chunk_size - len(odds)
    steps = list(
        zip(
            *(
                np.pad(v, (0, padding), constant_values=1)
                .reshape(chunk_size, chunk_size)
                .T.copy()
                for v in (odds, transitions)
            )
        )
    )

    outside, inside = np.repeat(np.eye(2)[:, :, None], chunk_size, axis=2)
    for emission, transition in steps:
        outside, inside = outside + inside, emission * (outside + transition * inside)
        outside, inside = outside / outside[0], inside / outside[0]
    initial_states = [0.0]
    for a, b, c, d in zip(*inside.tolist(), *outside.tolist()):
        initial_states.append(
            (a + b * initial_states[-1]) / (c + d * initial_states[-1])
        )

    state = np.array(initial_states[:-1])
    result = np.empty((chunk_size, chunk_size))
    for i, (emission, transition) in enumerate(steps):
        result[i] = state = emission * (1 + transition * state) / (1 + state)
    return result.T.ravel()[: len(odds)]
