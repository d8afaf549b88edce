"""Tests for suffix sorting (against ``sorted``) and substring deduplication (against brute force)."""

import re
from collections import Counter
from hashlib import sha256
from itertools import takewhile
from os.path import commonprefix
from random import Random

import pytest

from tests.llm.corpus import collect_by_doc_id, create_documents_df, random_text
from tillstar.llm.phrases import PhraseChunker, Run
from tillstar.llm.queries import repeats_removed
from tillstar.llm.repeats import (
    RUNS_SCHEMA,
    _batch_runs,
    _single_windows,
    _unique_windows,
    remove_repeats,
)
from tillstar.llm.suffixes import find_longest_matches, suffix_ranks
from tillstar.llm.texts import slices_of
from tillstar.llm.workspace import BATCH_BYTES, BATCH_SETTING
from tillstar.operators.skew import estimate_salt_buckets


def brute_force_remove_repeats(texts, length):
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)]
        for text in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for text, doc_windows in zip(encoded_texts, windows):
        removal_mask = bytearray(len(text))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def make_strings_and_prefixes(spark, rng, depth):
    """Return a DataFrame of two-symbol strings and each suffix's prefix of up to ``depth`` symbols.

    Some positions are randomly omitted from the strings.
    """
    positions = [
        (doc_id, offset)
        for doc_id in range(8)
        for offset in range(doc_id * 13)
        if rng.random() > 0.02
    ]
    symbols = {pos: int(rng.random() > 0.85) for pos in positions}
    lookahead = {
        (doc_id, offset): [(doc_id, offset + step) for step in range(depth)]
        for doc_id, offset in positions
    }
    prefixes = {
        pos: [*map(symbols.get, takewhile(symbols.__contains__, lookahead[pos]))]
        for pos in positions
    }
    rows = [(*pos, symbol) for pos, symbol in symbols.items()]
    return (
        spark.createDataFrame(rows, "doc_id long, position int, symbol long"),
        prefixes,
    )


def test_sorts_suffixes_across_three_levels(spark):
    strings_df, prefixes = make_strings_and_prefixes(spark, Random(1), depth=27)
    ranked = suffix_ranks(strings_df, depth=27).orderBy("rank").collect()
    assert [row.rank for row in ranked] == list(range(1, len(prefixes) + 1))
    assert [prefixes[row[:2]] for row in ranked] == sorted(prefixes.values())


def test_longest_matches_equal_brute_force_common_prefix_lengths(spark):
    strings_df, prefixes = make_strings_and_prefixes(spark, Random(2), depth=3)
    actual = {
        row[:2]: row.shared
        for row in find_longest_matches(strings_df, depth=3).collect()
    }
    assert actual == {
        pos: max(
            len(commonprefix([prefix, other]))
            for other_pos, other in prefixes.items()
            if other_pos != pos
        )
        for pos, prefix in prefixes.items()
    }


@pytest.mark.parametrize("length", [400, 50])
def test_removed_bytes_match_brute_force(spark, length):
    rng = Random(length)
    pool = re.sub("[éö]", "x", random_text(rng, 3 * length))
    texts = [
        None,
        "",
        "short",
        "short",
        "a" * length,
        "b" * (length + 1),
        "dé " * length,
    ]
    for size in (length - 1, length, length + 1):
        passage = rng.randbytes(length).hex()[:size]
        texts += [
            f"{random_text(rng, 30)}({passage}){random_text(rng, 30)}",
            f"[{passage}]",
        ]
    for _ in range(40):
        starts = rng.choices(range(len(pool)), k=2)
        parts = (
            pool[start : start + rng.randint(length // 2, 3 * length)]
            for start in starts
        )
        texts.append(random_text(rng, rng.randint(0, 3)).join(parts))
    duplicate_text = random_text(rng, length)
    repeated_part = random_text(rng, length // 2)
    mid = len(repeated_part) // 2
    texts += [
        duplicate_text,
        duplicate_text,
        f"{repeated_part} | {repeated_part}",
        repeated_part[mid - 20 : mid],
        repeated_part[mid : mid + 20],
    ]
    texts.append(
        f"{random_text(rng, 10_000)}{pool[: 2 * length]}{random_text(rng, 10_000)}"
    )
    rows = [*enumerate(texts), (4, texts[4])]
    actual = collect_by_doc_id(
        remove_repeats(create_documents_df(spark, rows), length),
        "n_bytes",
        "spans",
        "kept",
    )
    assert actual == dict(enumerate(brute_force_remove_repeats(texts, length)))


def test_duplicates_are_sorted_once_and_proven_runs_read_at_most_once(
    spark, monkeypatch
):
    suffix_counts, compared_runs = [], []

    def spy_suffix_ranks(strings_df, *args):
        suffix_counts.append(strings_df.count())
        return suffix_ranks(strings_df, *args)

    def spy_unique_windows(runs_df, length):
        compared_runs.extend(runs_df.collect())
        return _unique_windows(runs_df, length)

    monkeypatch.setattr("tillstar.llm.suffixes.suffix_ranks", spy_suffix_ranks)
    monkeypatch.setattr("tillstar.llm.repeats._unique_windows", spy_unique_windows)
    passage = random_text(Random(3), 2_000)
    texts = [f"{marker}{passage}{marker}" for marker in "ABCDEFGHIJ"]
    actual = collect_by_doc_id(
        remove_repeats(create_documents_df(spark, enumerate(texts))),
        "n_bytes",
        "spans",
        "kept",
    )
    assert actual == dict(enumerate(brute_force_remove_repeats(texts, 400)))
    assert suffix_counts[0] == len(PhraseChunker(400).cuts(passage.encode())) - 1
    proven_runs = [run for run in compared_runs if run.proven]
    assert len({run.content for run in proven_runs}) == len(proven_runs) > 0
    assert {run.anchor for run in proven_runs} <= {
        run.anchor for run in compared_runs if not run.proven
    }


def test_frequent_passage_boundaries_are_exact_under_skew(
    spark, as_if_large, monkeypatch
):
    skew_detected = []

    def spy_unique_windows(runs_df, length):
        skew_detected.append(estimate_salt_buckets(runs_df, ["anchor"]) is not None)
        return _unique_windows(runs_df, length)

    monkeypatch.setattr("tillstar.llm.repeats._unique_windows", spy_unique_windows)
    monkeypatch.setattr("tillstar.llm.suffixes.BLOCK_RANKS", 2)
    rng = Random(4)
    passage = random_text(rng, 70)
    texts = [
        f"{random_text(rng, 2)} {passage} {random_text(rng, 8)}" for _ in range(4_000)
    ]
    actual = collect_by_doc_id(
        remove_repeats(create_documents_df(spark, enumerate(texts))),
        "n_bytes",
        "spans",
        "kept",
    )
    assert actual == dict(enumerate(brute_force_remove_repeats(texts, 400)))
    assert skew_detected == [True]


def test_compressible_runs_are_distributed_across_all_partitions(
    spark, configure, monkeypatch
):
    partition_counts = []

    def spy_single_windows(runs_df, length):
        partition_counts.append(
            len({*runs_df.selectExpr("spark_partition_id()").collect()})
        )
        return _single_windows(runs_df, length)

    monkeypatch.setattr("tillstar.llm.repeats._single_windows", spy_single_windows)
    configure("spark.sql.shuffle.partitions", 4)
    rows = [
        (doc_id, 0, 4, False, doc_id % 2 * doc_id, bytes([doc_id]) + b"\xff" * 402)
        for doc_id in range(200)
    ]
    unique_windows_df = _unique_windows(spark.createDataFrame(rows, RUNS_SCHEMA), 400)
    assert collect_by_doc_id(unique_windows_df, "alone") == dict.fromkeys(
        range(200), [0]
    )
    assert partition_counts == [4, 4]


def test_python_input_batches_stay_within_size_limit(spark, configure, monkeypatch):
    def slice_with_size_check(texts):
        if texts.nbytes > 2 * BATCH_BYTES:
            raise MemoryError(f"{texts.nbytes} bytes in one batch")
        return slices_of(texts)

    monkeypatch.setattr("tillstar.llm.texts.slices_of", slice_with_size_check)
    configure("spark.sql.shuffle.partitions", 1)
    configure(BATCH_SETTING, "64m")
    # Synthetic random hex strings. The first text and the second doc_id are both duplicated.
    texts = [Random(seed).randbytes(20_000).hex() for seed in range(150)]
    rows = [*enumerate([*texts, texts[0]]), (1, ""), (1, None)]
    result_df = remove_repeats(create_documents_df(spark, rows).coalesce(1))
    remaining_texts = {row.doc_id: row.kept.decode() for row in result_df.collect()}
    assert remaining_texts == dict(enumerate(["", *texts[1:], ""]))
    assert spark.conf.get(BATCH_SETTING) == "64m"


def test_python_output_batches_stay_within_size_limit_for_long_text():
    runs = [Run(65 * i, 65, True, i, b"x" * 464) for i in range(10_000)]
    batches = [*_batch_runs((7, run) for run in runs)]
    assert [row for batch in batches for row in batch] == [(7, *run) for run in runs]
    assert max(sum(len(row[-1]) for row in batch) for batch in batches) <= BATCH_BYTES


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(create_documents_df(spark, [])).isEmpty()


def test_query_returns_remaining_text(spark, tmp_path):
    rng = Random(7)
    passage = random_text(rng, 80)
    unique_text = random_text(rng, 90)
    short_passage = " ".join(f"w{i}" for i in range(60))
    # Synthetic texts. "é" and "ö" share their first UTF-8 byte, so removal splits both characters.
    texts = [
        f"one:{passage}é",
        f"two;{passage}ö",
        unique_text,
        f"a {short_passage}",
        f"b {short_passage}",
        None,
    ]
    create_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    result_df = repeats_removed(spark, str(tmp_path))
    expected_texts = ["one:\ufffd", "two;\ufffd", *texts[2:5], ""]
    assert collect_by_doc_id(result_df, "text") == dict(enumerate(expected_texts))
    expected_stats = (
        (
            num_bytes,
            num_bytes - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for num_bytes, spans, remaining in brute_force_remove_repeats(texts, 400)
    )
    columns = "n_bytes", "n_removed", "n_spans", "kept_sha256"
    assert collect_by_doc_id(result_df, *columns) == dict(enumerate(expected_stats))
