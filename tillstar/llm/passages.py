"""Find passages shared verbatim between documents, ignoring whitespace and line wrapping.

A *window* is a fixed number of consecutive words. Its *anchor* is the minimum hash of its n-grams,
so equal windows have equal anchors. Adjacent windows with the same anchor form a *run*. Most runs
are pruned by anchor or confirmed by digest, and only the rest are compared window by window.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.texts import (
    ColumnBatch,
    flatten_bytes,
    hash_strings,
    map_text_batches,
    mix64,
    split_words,
)
from tillstar.llm.workspace import workspace
from tillstar.operators.joins import join_unique
from tillstar.sources.scratch import stage

SPAN_COLUMNS = ["doc_id", "start", "end"]
WINDOWS_SCHEMA = "doc_id long, start long, end long, digest long"
RUNS_SCHEMA = f"{WINDOWS_SCHEMA}, anchor long"


class Windows(NamedTuple):
    """Sliding word windows in text order, with byte offsets into the texts indexed by ``owners``."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    digests: np.ndarray
    anchors: np.ndarray

    def run_bounds(self) -> np.ndarray:
        """Return the index of each run's first window, followed by the total window count."""
        is_boundary = np.ones(len(self.owners) + 1, bool)
        is_boundary[1:-1] = (np.diff(self.owners) != 0) | (np.diff(self.anchors) != 0)
        return np.flatnonzero(is_boundary)


def find_shared_passages(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the shared ``passages`` of ``text`` for each ``doc_id`` that has any.

    A word is part of a passage if it lies within ``min_words`` consecutive words that also occur in
    another document. Passages are sorted, end-exclusive byte spans, merged where they overlap.
    Ids must be unique. Words are compared by 64-bit hash, without checking for collisions.
    """

    def extract_runs(batch: pa.RecordBatch) -> ColumnBatch:
        windows = _build_windows(batch["text"], min_words)
        bounds = windows.run_bounds()
        first_windows = bounds[:-1]
        return {
            "doc_id": batch["doc_id"].take(windows.owners[first_windows]),
            "start": windows.starts[first_windows],
            "end": windows.ends[bounds[1:] - 1],
            "digest": np.add.reduceat(windows.digests, first_windows),
            "anchor": windows.anchors[first_windows],
        }

    with workspace(texts.sparkSession) as persist_result:
        runs = stage(
            _filter_shared_keys(
                stage(map_text_batches(texts, extract_runs, RUNS_SCHEMA)), "anchor"
            )
        )
        matched_runs = _filter_shared_keys(runs, "digest")
        windows = stage(
            _windows_of_runs(texts, _select_runs_to_compare(runs), min_words)
        )
        matched_windows = _filter_shared_keys(windows, "digest")
        return persist_result(
            _merge_overlapping_spans(
                matched_runs.select(SPAN_COLUMNS).union(
                    matched_windows.select(SPAN_COLUMNS)
                )
            )
        )


def _build_windows(texts: pa.Array, width: int) -> Windows:
    words, (_, offsets) = split_words(texts), flatten_bytes(texts)
    ngram_size = -(-width // 4)
    ngram_hashes = _sliding_reduce(
        hash_strings(words.vocabulary)[words.ids], ngram_size, _combine_hashes
    )
    first_words = words.windows(width)
    digests, anchors = (
        _sliding_reduce(ngram_hashes, width - ngram_size + 1, combine)[
            first_words
        ].view(np.int64)
        for combine in (_combine_hashes, np.minimum)
    )
    doc_indices = words.owners[first_words]
    starts = words.starts[first_words]
    ends = words.ends[first_words + width - 1]
    return Windows(
        doc_indices,
        starts - offsets[doc_indices],
        ends - offsets[doc_indices],
        digests,
        anchors,
    )


def _sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining two halves that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    return mix64(mix64(earlier) + later)


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in more than one document. Expects a staged input."""
    key_flags = df.groupBy(key).agg(F.expr("min(doc_id) < max(doc_id) AS several"))
    return join_unique(
        df, stage(key_flags.filter("several").select(key)), [key], "semi"
    )


def _select_runs_to_compare(runs: DataFrame) -> DataFrame:
    """Return, per document, the ``starts`` of the runs that need a window-level comparison.

    A run found in only one document is compared against all runs with the same anchor. For a run
    already matched by digest, copies from two documents are enough, since at least one of them is
    outside any given document.
    """
    distinct_runs = stage(
        runs.groupBy("anchor", "digest").agg(
            F.min("doc_id").alias("least"), F.max("doc_id").alias("greatest")
        )
    )
    unresolved_anchors = stage(
        distinct_runs.filter("least = greatest").select("anchor").distinct()
    )
    candidate_runs = stage(
        join_unique(distinct_runs, unresolved_anchors, ["anchor"], "semi")
    )
    return (
        join_unique(runs, candidate_runs, ["anchor", "digest"], "inner")
        .filter("doc_id IN (least, greatest)")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _windows_of_runs(
    texts: DataFrame, selected_runs: DataFrame, width: int
) -> DataFrame:
    def extract_windows(batch: pa.RecordBatch) -> ColumnBatch:
        windows = _build_windows(batch["text"], width)
        starts = batch["starts"]
        bounds = windows.run_bounds()
        first_windows = bounds[:-1]
        doc_indices = np.repeat(
            np.arange(len(starts)), starts.value_lengths().to_numpy()
        )
        run_keys = windows.owners[first_windows] << 32 | windows.starts[first_windows]
        run_mask = np.isin(run_keys, doc_indices << 32 | starts.flatten().to_numpy())
        window_mask = np.repeat(run_mask, np.diff(bounds))
        return {
            "doc_id": batch["doc_id"].take(windows.owners[window_mask]),
            "start": windows.starts[window_mask],
            "end": windows.ends[window_mask],
            "digest": windows.digests[window_mask],
        }

    return map_text_batches(
        texts.join(selected_runs, "doc_id"), extract_windows, WINDOWS_SCHEMA
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("passage", F.count_if("opens").over(doc_window))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("passages"))
    )
