"""Tests for the span tagger against brute-force enumeration and on unseen texts. Toxic words are synthetic."""

from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, create_documents_df, random_text
from tests.rows import collect_sorted
from tillstar.llm.crf import forward_backward
from tillstar.llm.toxicity import (
    SPANS_FIELD,
    fit_from_documents,
    fit_tagger,
    tag_toxicity,
)


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def test_marginals_match_brute_force_enumeration():
    chain_ids = np.repeat([0, 1, 3, 4], [7, 1, 2, 5])
    emissions = np.random.default_rng(1).normal(0, 3, len(chain_ids))
    marginals = forward_backward(emissions, chain_ids, coupling=1.5)
    for mask in (chain_ids == chain_id for chain_id in set(chain_ids)):
        tags = np.array(list(product([0, 1], repeat=mask.sum())))
        pairs = tags[:, 1:] * tags[:, :-1]
        weights = np.exp(tags @ emissions[mask] + 1.5 * pairs.sum(axis=1))
        assert marginals.inside[mask] == pytest.approx(weights @ tags / weights.sum())
        assert marginals.continues[mask] == pytest.approx(
            [0, *weights @ pairs / weights.sum()]
        )
        assert marginals.log_norms[mask].sum() == pytest.approx(np.log(weights.sum()))


def test_learns_spans_from_document_labels_and_generalises_to_unseen_forms(spark):
    rng = Random(2)
    insults = [
        rng.choice(["zorg", "Blech"]) + random_text(rng, 1) for _ in range(60)
    ] + [""] * 400
    texts = [
        f"{random_text(rng, 40)} {insult} {random_text(rng, 40)}" for insult in insults
    ]
    labels_df = create_labels_df(
        spark, [*enumerate(int(bool(insult)) for insult in insults), (999, None)]
    )
    tagger = fit_from_documents(create_documents_df(spark, enumerate(texts)), labels_df)
    long_text = random_text(rng, 400_000)
    unseen_texts = [
        None,
        "",
        "é 🙂 ZORGly, blechs! bade «zorg»",
        f"{long_text} zorgs",
        random_text(rng, 500),
    ]
    tagged_df = tag_toxicity(
        create_documents_df(spark, [*enumerate(unseen_texts), (0, None)]), tagger
    )
    predictions = {
        row.doc_id: (round(row.score), row.spans) for row in tagged_df.collect()
    }
    assert predictions == {
        0: (0, []),
        1: (0, []),
        2: (1, [(4, 18), (25, 31)]),
        3: (1, [(len(long_text) + 1, len(long_text) + 6)]),
        4: (0, []),
    }
    assert tagged_df.count() == 6


def test_shared_prefixes_and_label_noise_cause_no_false_positives(spark):
    rng = Random(3)
    last_words = ["zorgon"] * 60 + ["quill"] * 2 + [""] * 400
    texts = [f"{random_text(rng, 80)} {word}" for word in last_words]
    labels_df = create_labels_df(
        spark, enumerate(int(bool(word)) for word in last_words)
    )
    tagger = fit_from_documents(create_documents_df(spark, enumerate(texts)), labels_df)
    unseen_df = create_documents_df(spark, enumerate(["zorgons", "zorba", "quill"]))
    scores = collect_by_doc_id(tag_toxicity(unseen_df, tagger), "score")
    assert {doc_id: round(score) for doc_id, score in scores.items()} == {
        0: 1,
        1: 0,
        2: 0,
    }


def test_ambiguous_words_score_as_toxic_only_when_repeated(spark):
    rng = Random(4)

    def make_text(num_ambiguous):
        return " zorg".join(random_text(rng, 20) for _ in range(num_ambiguous + 1))

    counts = [4] * 60 + [1] * 40 + [0] * 400
    labels_df = create_labels_df(spark, enumerate(int(count > 1) for count in counts))
    tagger = fit_from_documents(
        create_documents_df(spark, enumerate(map(make_text, counts))), labels_df
    )
    unseen_df = create_documents_df(
        spark, [(count, make_text(count)) for count in (0, 1, 5)]
    )
    scores = collect_by_doc_id(tag_toxicity(unseen_df, tagger), "score")
    assert scores[0] < scores[1] < 0.5 < scores[5]


def test_training_on_texts_without_words_gives_zero_scores(spark):
    documents_df = create_documents_df(spark, [(1, None), (2, ""), (3, "?!")])
    tagger = fit_from_documents(
        documents_df, create_labels_df(spark, [(1, 1), (2, 1), (3, 0)])
    )
    assert collect_by_doc_id(tag_toxicity(documents_df, tagger), "score") == {
        1: 0,
        2: 0,
        3: 0,
    }


def test_ambiguous_word_is_tagged_only_next_to_toxic_span(spark):
    rows = [("ba de zorg face fi", [(6, 15)])] * 30 + [("ba face de go fi", [])] * 25
    tagger = fit_tagger(
        spark.createDataFrame([*rows, (None, None)], f"text string, {SPANS_FIELD}")
    )
    tagged_df = tag_toxicity(
        create_documents_df(spark, enumerate(["hu face ja", "hu zorg face"])), tagger
    )
    assert collect_by_doc_id(tagged_df, "spans") == {0: [], 1: [(3, 12)]}


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)]], ids=["no labels", "no toxic document"]
)
def test_training_without_positive_examples_gives_zero_scores(spark, labels):
    documents_df = create_documents_df(spark, [(1, "zorg ba")])
    tagger = fit_from_documents(documents_df, create_labels_df(spark, labels))
    assert collect_sorted(tag_toxicity(documents_df, tagger), "score") == [
        (pytest.approx(0, abs=1e-6),)
    ]
    assert tag_toxicity(create_documents_df(spark, []), tagger).isEmpty()
