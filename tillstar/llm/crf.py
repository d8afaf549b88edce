"""Exact inference in a linear-chain conditional random field (CRF) for span tagging.

Tags are binary. The score of a tag sequence is the sum of ``emissions`` over in-span tokens, plus
``coupling`` for each adjacent pair of in-span tokens. This is equivalent to a full 2x2 transition
matrix with the redundant parameters removed. Sequences are concatenated and processed as one batch.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MAX_LOG_ODDS = 50.0


class _solve_recurrence(NamedTuple):
    """Marginal probabilities that each token is ``inside`` a span and that it ``continues`` one.

    The ``log_norms`` of a sequence sum to its log partition function.
    """

    inside: np.ndarray
    continues: np.ndarray
    log_norms: np.ndarray


def forward_backward(
    emissions: np.ndarray, sequence_ids: np.ndarray, coupling: float
) -> _solve_recurrence:
    """Compute token marginals, propagating inside-to-outside odds in both passes.

    ``sequence_ids`` identifies the sequence that each token belongs to.
    """
    odds = np.exp(np.clip(emissions, -MAX_LOG_ODDS, MAX_LOG_ODDS))
    has_prev = np.diff(sequence_ids, prepend=-1) == 0
    transitions = np.where(
        has_prev, np.exp(np.clip(coupling, -MAX_LOG_ODDS, MAX_LOG_ODDS)), 1.0
    )
    ones = np.ones(len(odds))
    forward = _recurrence(odds * transitions, odds, ones)
    backward = _recurrence((odds * np.roll(transitions, -1))[::-1], odds[::-1], ones)[
        ::-1
    ]
    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    pair_weights = prev_forward * transitions * backward
    pair_marginals = (
        has_prev * pair_weights / (1 + prev_forward + backward + pair_weights)
    )
    return _solve_recurrence(
        marginal_odds / (1 + marginal_odds), pair_marginals, np.log1p(forward)
    )


def _recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) for all t, with an initial state of 0.

    Two consecutive steps compose into one step of the same form, so the sequence can be halved
    recursively (a parallel prefix scan). This avoids a per-token loop at any sequence length.
    """
    if len(a) < 2:
        return b
    (a0, b0, c0), (a1, b1, c1) = (a[:-1:2], b[:-1:2], c[:-1:2]), (
        a[1::2],
        b[1::2],
        c[1::2],
    )
    scale = 1 / (c1 * b0 + 1)
    x = b.copy()
    composed = (
        (a1 * a0 + b1 * c0) * scale,
        (a1 * b0 + b1) * scale,
        (c1 * a0 + c0) * scale,
    )
    x[1::2] = _recurrence(*composed)
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x
