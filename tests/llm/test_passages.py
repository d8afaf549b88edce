"""Tests for shared passage detection against a brute-force sliding window. All texts are synthetic."""

import re
from collections import defaultdict
from random import Random

import pytest

from tests.llm.corpus import collect_by_doc_id, create_documents_df, random_text, words
from tillstar.llm.passages import _windows_of_runs, find_shared_passages
from tillstar.llm.queries import repeats_removed
from tillstar.llm.repeats import remove_repeats


def brute_force_passages(texts, width):
    occurrences = []
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in enumerate(texts):
        matches = [*re.finditer(rb"[^\x20\x09-\x0D]+", (text or "").encode())]
        for i in range(len(matches) - width + 1):
            window = b" ".join(word[0] for word in matches[i : i + width])
            occurrences.append(
                (doc_id, window, matches[i].start(), matches[i + width - 1].end())
            )
            doc_ids_by_window[window].add(doc_id)
    passages = defaultdict(list)
    for doc_id, window, start, end in occurrences:
        if len(doc_ids_by_window[window]) > 1:
            spans = passages[doc_id]
            spans.append(
                (spans.pop()[0] if spans and start < spans[-1][1] else start, end)
            )
    return passages


def collect_shared_passages(spark, texts, width):
    docs_df = create_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    return collect_by_doc_id(find_shared_passages(docs_df, width), "passages")


def test_query_reports_passages_too_short_to_remove(spark, tmp_path):
    text_51_words = " ".join(f"w{i}" for i in range(51))
    text_50_words = " ".join(f"v{i}" for i in range(50))
    long_text = random_text(Random(1), 90)
    texts = [
        f"é {text_51_words} a",
        text_51_words.replace(" ", "\n"),
        f"b {text_50_words}",
        f"c {text_50_words}",
        long_text,
        long_text,
        None,
    ]
    rows = [*enumerate(texts), (2, texts[2])]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_by_doc_id(
        repeats_removed(spark, str(tmp_path)), "n_removed", "n_passages", "passages"
    )
    num_bytes = len(long_text.encode())
    assert actual == {
        0: (0, 1, [(3, 3 + len(text_51_words))]),
        1: (0, 1, [(0, len(text_51_words))]),
        **dict.fromkeys([4, 5], (num_bytes, 1, [(0, num_bytes)])),
        **dict.fromkeys([2, 3, 6], (0, 0, [])),
    }


@pytest.mark.parametrize("width", [51, 6, 1])
def test_shared_passages_match_brute_force(spark, width):
    rng = Random(width)
    word_pool = words(rng, 40 * width)
    duplicate_text = random_text(rng, 4 * width)
    repeated_part = random_text(rng, 2 * width)
    texts = [
        None,
        "",
        " \n",
        duplicate_text,
        duplicate_text,
        f"{repeated_part} | {repeated_part}",
        "la " * width,
        "la " * 9 * width,
    ]
    for _ in range(40):
        starts = rng.choices(range(len(word_pool)), k=3)
        sampled_words = [
            word
            for start in starts
            for word in word_pool[start : start + rng.randint(1, 2 * width)]
        ]
        texts.append(
            "".join(word + rng.choice([" ", "\r\n", "\t "]) for word in sampled_words)
        )
    split_passage = words(rng, width)
    texts += [
        " ".join(part)
        for part in (
            split_passage,
            split_passage[: width // 2],
            split_passage[width // 2 :],
        )
    ]
    assert collect_shared_passages(spark, texts, width) == brute_force_passages(
        texts, width
    )


def test_finds_partial_repeat_of_shared_passage_in_same_document(spark):
    rng = Random(2)
    texts = []
    for quoting_index in [0, 1] * 10:
        passage = words(rng, 200)
        pair = [" ".join(passage)] * 2
        pair[quoting_index] += f" ( {' '.join(passage[70:121])} )"
        texts += pair
    actual = collect_shared_passages(spark, texts, 51)
    assert actual == brute_force_passages(texts, 51)
    assert sum(map(len, actual.values())) == 60


def test_reads_only_two_copies_of_frequent_passage(spark, as_if_large, monkeypatch):
    read_doc_ids = []

    def spy_windows_of_runs(texts_df, runs_df, width):
        read_doc_ids.extend(row.doc_id for row in runs_df.collect())
        return _windows_of_runs(texts_df, runs_df, width)

    monkeypatch.setattr("tillstar.llm.passages._windows_of_runs", spy_windows_of_runs)
    passage = words(Random(3), 80)
    texts = [*[" ".join(passage)] * 4_000, " ".join(passage[15:66])]
    assert collect_shared_passages(spark, texts, 51) == brute_force_passages(texts, 51)
    assert sorted(read_doc_ids) == [0, 3_999, 4_000]


@pytest.mark.parametrize("texts", [[], [None, ""], ["too short", "too short"]])
def test_texts_shorter_than_window_have_no_passages(spark, texts):
    assert collect_shared_passages(spark, texts, 51) == {}


def test_rejects_zero_passage_words(spark):
    with pytest.raises(ValueError, match="one word"):
        remove_repeats(create_documents_df(spark, []), passage_words=0)
