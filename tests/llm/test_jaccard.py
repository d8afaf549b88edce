"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

from tests.llm.corpus import create_documents_df, random_text, words
from tests.rows import collect_row_counts, collect_sorted
from tillstar.llm import regions
from tillstar.llm.jaccard import drop_near_duplicates, find_similarity_groups
from tillstar.llm.texts import WORD_PATTERN


def shingles(text, width):
    tokens = re.findall(WORD_PATTERN, (text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_groups(rows, width, threshold):
    shingle_sets = [shingles(text, width) for _, text in rows]
    group_ids, degrees = [doc_id for doc_id, _ in rows], Counter()
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            degrees.update([i, j])
            min_id, max_id = sorted([group_ids[i], group_ids[j]])
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return Counter(
        (row[0], len(shingle_sets[i]), group_ids[i], degrees[i])
        for i, row in enumerate(rows)
    )


def apply_random_edits(rng, original_words, num_edits):
    edited_words = list(original_words)
    for i in rng.sample(range(len(edited_words)), num_edits):
        (edited_words[i],) = words(rng, 1)
    return " ".join(edited_words)


def test_recursive_region_splits_do_not_drop_or_duplicate_edges(spark, monkeypatch):
    rng = Random(1)
    word_pool = words(rng, 700)
    base_words = words(rng, 200)
    sliding_texts = [" ".join(word_pool[i : i + 100]) for i in range(0, 600, 4)]
    near_duplicates = [
        apply_random_edits(rng, base_words, rng.randint(0, 4)) for _ in range(80)
    ]
    rows = list(
        enumerate(
            rng.sample(
                sliding_texts + near_duplicates,
                len(sliding_texts) + len(near_duplicates),
            )
        )
    )
    split_calls = []
    original_split = regions._split
    monkeypatch.setattr(
        regions, "_split", lambda *args: split_calls.append(1) or original_split(*args)
    )
    groups_df = find_similarity_groups(
        create_documents_df(spark, rows), 4, 0.85, tile_load=5000
    )
    assert collect_row_counts(groups_df) == brute_force_groups(
        rows, 4, Fraction(85, 100)
    )
    assert len(split_calls) > 1


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = Random(2)
    short_doc = words(rng, 23)
    long_doc = words(rng, 400_000)
    texts = [
        None,
        None,
        "",
        " \n\t",
        "One two",
        "ONE\ttwo\n",
        "one two three",
        "É",
        "é",
        "a b",
    ]
    texts += [" ".join(short_doc[:size]) for size in (23, 20, 17)]
    texts += [
        " ".join(long_doc),
        apply_random_edits(rng, long_doc, 50),
        "la " * 500,
        "la " * 4,
        random_text(rng, 9),
    ]
    rows = [*enumerate(texts), (len(texts) - 1, texts[-1])]
    actual = collect_row_counts(
        find_similarity_groups(create_documents_df(spark, rows), 4, 0.85)
    )
    assert actual == brute_force_groups(rows, 4, Fraction(85, 100))
    assert {(10, 20, 10, 1), (11, 17, 10, 1), (12, 14, 12, 0)} <= set(actual)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = Random(3)
    base_words = words(rng, 300)
    rows = [
        (7, apply_random_edits(rng, base_words, 1)),
        *[(5, " ".join(base_words))] * 2,
        (8, None),
        (9, None),
    ]
    docs_df = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "row") == [
        (5, "extra"),
        (8, "extra"),
        (9, "extra"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_similarity_groups(create_documents_df(spark, [])).isEmpty()
