"""Grade documents using ordinal regression on hashed text features.

A single weight vector maps each text to a latent score, and ordered thresholds bin it into grades:
P(grade >= g) = sigmoid(score - threshold of g). This is the cumulative logit model of McCullagh,
"Regression models for ordinal data", 1980.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.fitting import sample_labelled_documents, minimise, sigmoid
from tillstar.llm.texts import (
    ColumnBatch,
    Words,
    flatten_bytes,
    hash_strings,
    to_list_array,
    map_text_batches,
    mix64,
    slices_of,
    split_words,
)

NUM_BUCKETS = 1 << 16
# Added to the word count when computing feature frequencies, so very short texts carry little signal.
SMOOTHING_WORDS = 4
LONG_WORD_BYTES = 16

# Lowercase letters, uppercase letters and digits each form a class. Other ASCII bytes map to themselves.
BYTE_CLASSES = np.array(
    [
        ord(
            "a"
            if char.islower()
            else "A" if char.isupper() else "0" if char.isdigit() else char
        )
        for char in map(chr, range(128))
    ]
    + [128] * 128,
    np.uint64,
)


class OrdinalModel(NamedTuple):
    """``weights`` by hash bucket, the ascending ``grades``, and the ``thresholds`` between them."""

    weights: np.ndarray
    grades: list[float]
    thresholds: list[float]


def fit_ordinal_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_rows: int = 5000,
    penalty: float = 0.01,
    max_steps: int = 60,
) -> OrdinalModel:
    """Fit the model to ``ratings``, which holds a numeric ``grade`` for each rated ``doc_id``.

    Uses the full text of at most ``max_rows`` rated documents, and collects only their hashed
    features to the driver. ``penalty`` is the L2 regularisation strength. Null grades are ignored,
    and a document rated more than once gets its highest grade.
    """
    sample = sample_labelled_documents(documents, ratings, "grade", max_rows)
    schema = "doc_id long, label double, buckets array<int>, values array<float>"
    features = (
        map_text_batches(sample, _compute_feature_frequencies, schema)
        .toArrow()
        .sort_by("doc_id")
    )
    grades, levels = np.unique(features["label"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(np.zeros(NUM_BUCKETS), grades.tolist(), [])
    doc_indices = pc.list_parent_indices(features["buckets"]).to_numpy()
    buckets = pc.list_flatten(features["buckets"]).to_numpy().astype(np.intp)
    values = pc.list_flatten(features["values"]).to_numpy()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, gaps = np.split(parameters, [NUM_BUCKETS])
        scores = np.bincount(doc_indices, weights[buckets] * values, len(levels))
        loss, score_grad, gap_grad = _ordinal_loss(scores, levels, gaps)
        weight_grad = (
            np.bincount(buckets, score_grad[doc_indices] * values, NUM_BUCKETS)
            + penalty * weights
        )
        return loss + penalty / 2 * weights @ weights, np.concatenate(
            [weight_grad, gap_grad]
        )

    solution = minimise(objective, np.zeros(NUM_BUCKETS + len(grades) - 1), max_steps)
    return OrdinalModel(
        solution[:NUM_BUCKETS],
        grades.tolist(),
        _gaps_to_thresholds(solution[NUM_BUCKETS:]).tolist(),
    )


def with_grades(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    A document is kept if its tail probability, P(grade >= ``min_grade``), is at least
    ``min_probability``. A null or empty text has no features and is graded by the thresholds alone.
    A model fitted without ratings keeps every document and gives a null expected grade. All rows
    and columns are returned, and existing columns with those three names are overwritten.
    """

    @F.arrow_udf("double")
    def compute_latent_scores(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for batch_slice in slices_of(texts):
            words = split_words(texts[batch_slice])
            totals = words.total(
                sum(model.weights[buckets] for buckets in _hash_features(words))
            )
            scores[batch_slice] = totals / (words.counts + SMOOTHING_WORDS)
        return pa.array(scores)

    score = compute_latent_scores("text")
    tail_probs = [
        F.lit(1.0),
        *(1 / (1 + F.exp(threshold - score)) for threshold in model.thresholds),
    ]
    expected = F.lit(model.grades[0] if model.grades else None).cast("double")
    for (lower, higher), tail_prob in zip(pairwise(model.grades), tail_probs[1:]):
        expected += (higher - lower) * tail_prob
    tail_prob = [*tail_probs, F.lit(0.0)][
        sum(grade < min_grade for grade in model.grades)
    ]
    return documents.withColumns(
        {
            "expected_grade": expected,
            "tail_probability": tail_prob,
            "kept": tail_prob >= min_probability,
        }
    )


def filter_by_grade(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that ``with_grades`` marks as ``kept``, with only their original columns."""
    wrapped_df = documents.select("text", F.struct("*").alias("row"))
    return (
        with_grades(wrapped_df, model, min_grade, min_probability)
        .filter("kept")
        .select("row.*")
    )


def _hash_features(words: Words) -> list[np.ndarray]:
    """Return the hash buckets of each word's repetition, spelling, shape and length features."""
    data, offsets = flatten_bytes(words.vocabulary)
    shapes = (
        BYTE_CLASSES[data[offsets[:-1]]] << np.uint64(8)
        | BYTE_CLASSES[data[offsets[1:] - 1]]
    )
    lengths = np.minimum(np.diff(offsets), LONG_WORD_BYTES)
    repeat_flags = words.in_repeated_window(3).astype(np.uint8)
    bigram_starts = words.windows(2)
    repeat_flags[
        bigram_starts[words.ids[bigram_starts] == words.ids[bigram_starts + 1]]
    ] += 2

    def hash_to_buckets(feature_type: int, values: np.ndarray) -> np.ndarray:
        salted = values.astype(np.uint64) + np.uint64(feature_type << 20)
        return (mix64(salted) % np.uint64(NUM_BUCKETS)).astype(np.intp)

    vocab_features = enumerate(
        [hash_strings(words.vocabulary), shapes, lengths], start=1
    )
    return [
        hash_to_buckets(0, np.arange(4))[repeat_flags],
        *(hash_to_buckets(*feature)[words.ids] for feature in vocab_features),
    ]


def _compute_feature_frequencies(rows: pa.RecordBatch) -> ColumnBatch:
    words = split_words(rows["text"])
    flat_indices = np.concatenate(
        [words.owners * NUM_BUCKETS + buckets for buckets in _hash_features(words)]
    )
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    doc_indices, buckets = np.divmod(flat_indices, NUM_BUCKETS)
    sizes = np.bincount(doc_indices, minlength=len(rows))
    values = counts / (words.counts[doc_indices] + SMOOTHING_WORDS)
    return {
        "buckets": to_list_array(buckets, sizes),
        "values": to_list_array(values, sizes),
    }


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Build increasing thresholds: the first is unconstrained, and the rest add softplus gaps."""
    return np.cumsum(np.concatenate([gaps[:1], np.logaddexp(0, gaps[1:]) + 1e-9]))


def _ordinal_loss(
    scores: np.ndarray, levels: np.ndarray, gaps: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the negative log likelihood and its gradients with respect to the scores and gaps."""
    thresholds = np.concatenate([[-np.inf], _gaps_to_thresholds(gaps), [np.inf]])
    lower_margin = scores - thresholds[levels]
    upper_margin = thresholds[levels + 1] - scores
    gap_factor = -np.expm1(-lower_margin - upper_margin)
    loss = np.sum(
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    )
    lower_grad = sigmoid(-lower_margin) + 1 / gap_factor - 1
    upper_grad = sigmoid(-upper_margin) + 1 / gap_factor - 1
    threshold_grad = (
        np.bincount(levels, lower_grad, len(thresholds))
        - np.bincount(levels + 1, upper_grad, len(thresholds))
    )[1:-1]
    gap_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.concatenate(
        [[1], sigmoid(gaps[1:])]
    )
    return loss, upper_grad - lower_grad, gap_grad
