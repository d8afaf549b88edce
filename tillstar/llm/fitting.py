"""Shared classifier training utilities: labelled document sampling and an L-BFGS optimiser."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-7

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the ``doc_id``, ``text`` and ``label`` of at most ``max_rows`` labelled documents.

    Sampling is by id hash, so it is deterministic. Only the sampled ids and labels are broadcast,
    and only their text is shuffled. Null labels are ignored, and duplicate ids resolve to the
    maximum label and text.
    """
    valid_labels_df = (
        labels.groupBy("doc_id").agg(F.max(label_col).alias("label")).dropna()
    )
    sampled_labels_df = valid_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    labelled_df = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return labelled_df.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def minimise(
    objective: Objective, initial_params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise ``objective`` with L-BFGS. The objective must return its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(max_iterations):
        step = -_apply_inverse_hessian(gradient, history)
        while True:
            directional_derivative = gradient @ step
            if -directional_derivative <= TOLERANCE * (1 + abs(loss)):
                return params
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * directional_derivative:
                break
            step = step / 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction = direction - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction = direction * (step @ grad_delta) / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_delta @ direction / (step @ grad_delta)) * step
        )
    return direction
