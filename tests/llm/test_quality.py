"""Tests for the ordinal quality model on held-out documents with deliberately injected noise."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, create_documents_df, words
from tests.rows import collect_sorted
from tillstar.llm.quality import (
    _ordinal_loss,
    fit_ordinal_model,
    filter_by_grade,
    with_grades,
)


def create_ratings_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, grade int")


def make_graded_text(rng, grade, num_words=200):
    noise_rate = {1: 0.9, 2: 0.6, 4: 0.3, 5: 0.0}[grade]
    return " ".join(
        word + "###" * (rng.random() < noise_rate) for word in words(rng, num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    grades = rng.choices([1, 2, 4, 5], k=400)
    docs_df = create_documents_df(
        spark, enumerate(make_graded_text(rng, grade) for grade in grades)
    )
    return fit_ordinal_model(
        docs_df, create_ratings_df(spark, [*enumerate(grades), (0, None)]), max_rows=300
    )


def test_loss_gradient_matches_finite_differences():
    point = np.random.default_rng(1).normal(size=11)
    levels = np.arange(8) % 4
    _, *gradient = _ordinal_loss(point[:8], levels, point[8:])
    losses = [
        _ordinal_loss(x[:8], levels, x[8:])[0]
        for x in (point, *point + 1e-6 * np.eye(11))
    ]
    assert np.concatenate(gradient) == pytest.approx(
        (losses[1:] - losses[0]) / 1e-6, abs=1e-4
    )


def test_predicts_grades_for_held_out_documents(spark, model):
    rng, grades = Random(2), [1, 2, 4, 5] * 25
    docs_df = create_documents_df(
        spark, enumerate(make_graded_text(rng, grade) for grade in grades)
    )
    assert model.grades == [1, 2, 4, 5] and model.thresholds == sorted(model.thresholds)
    predictions = collect_by_doc_id(with_grades(docs_df, model, 3), "expected_grade")
    assert (
        np.mean([abs(predictions[i] - grade) for i, grade in enumerate(grades)]) < 0.1
    )
    filtered_df = filter_by_grade(docs_df, model, 3)
    assert filtered_df.columns == docs_df.columns
    assert collect_by_doc_id(filtered_df, "kept") == {
        i: "extra" for i, grade in enumerate(grades) if grade >= 3
    }


def test_edge_case_texts_are_graded_without_truncation(spark, model):
    rng = Random(3)
    noisy_tail_text = (
        f"{make_graded_text(rng, 5, 5000)} {make_graded_text(rng, 1, 300_000)}"
    )
    docs_df = create_documents_df(
        spark, [(1, None), (2, ""), (3, noisy_tail_text), (3, noisy_tail_text)]
    )
    graded = collect_sorted(
        with_grades(docs_df, model, 2), "doc_id", "tail_probability", "kept"
    )
    assert graded[0][1:] == graded[1][1:] and 0 < graded[0][1] < 1
    assert graded[2] == graded[3] and not graded[2][2]


@pytest.mark.parametrize(
    "ratings, result", [([], (None, True)), ([(1, 1)], (1, False))]
)
def test_prediction_is_constant_with_fewer_than_two_grades(spark, ratings, result):
    docs_df = create_documents_df(spark, [(1, None)])
    model = fit_ordinal_model(docs_df, create_ratings_df(spark, ratings))
    assert collect_sorted(with_grades(docs_df, model, 2), "expected_grade", "kept") == [
        result
    ]
    assert with_grades(create_documents_df(spark, []), model, 2).isEmpty()
