"""Remove long repeated substrings from a corpus using a suffix array.

The suffix array is built over phrases of roughly a dozen bytes instead of single bytes, after
filtering out phrases that occur only once. Comparing adjacent suffixes locates each repeat to within
one phrase. Exact byte boundaries are then resolved by comparing the few unverified windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillstar.llm.passages import find_shared_passages
from tillstar.llm.phrases import Phrases, PhraseChunker, Run, symbols_of
from tillstar.llm.suffixes import find_matches_by_document
from tillstar.llm.texts import (
    ColumnBatch,
    counts_to_offsets,
    to_list_array,
    map_text_batches,
)
from tillstar.llm.workspace import BATCH_BYTES, small_batches, workspace
from tillstar.operators.constraints import find_duplicate_keys
from tillstar.operators.joins import join_unique
from tillstar.operators.skew import estimate_salt_buckets
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage

SPANS_FIELD = "spans array<struct<start: long, end: long>>"
PASSAGES_FIELD = "passages array<struct<start: long, end: long>>"
PHRASES_SCHEMA = "doc_id long, n_bytes int, cuts array<int>, symbols array<long>"
RUN_SUMMARIES_TYPE = "array<struct<start: int, windows: int, proven: boolean, anchor: long, digest: long>>"
RUNS_SCHEMA = (
    "doc_id long, start int, windows int, proven boolean, anchor long, content binary"
)


def remove_repeats(
    documents: DataFrame, min_bytes: int = 400, passage_words: int | None = None
) -> DataFrame:
    """Remove repeated substrings, returning ``n_bytes``, ``spans`` and ``kept`` per ``doc_id``.

    A byte is removed if it is part of a ``min_bytes``-long substring that also occurs at another
    position, including overlapping matches and matches in the same document. Every occurrence is
    removed, and ``kept`` holds the remaining bytes. ``spans`` lists the removed ranges as maximal,
    end-exclusive UTF-8 byte ranges, which may split a multi-byte character.

    Byte matching misses quotations that have short words or different line wrapping. Setting
    ``passage_words`` appends a ``passages`` column with the input spans of at least that many words
    that also occur in another document. These are informational and do not affect what is removed.

    Null text is treated as empty. Rows are deduplicated by ``doc_id``, keeping the maximum text.
    Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage has at least one word")
    spark = documents.sparkSession
    with workspace(spark) as stage_result, small_batches(spark):
        texts = _deduplicate_by_doc_id(documents)
        spans = _find_repeated_spans(
            texts.where(F.length("text") >= min_bytes), PhraseChunker(min_bytes)
        )
        ddl = f"doc_id long, n_bytes long, {SPANS_FIELD}, kept binary"
        annotated = texts.join(spans, "doc_id", "left")
        if passage_words:
            annotated = annotated.join(
                find_shared_passages(texts, passage_words), "doc_id", "left"
            )
            annotated = annotated.withColumn(
                "passages", F.coalesce("passages", F.array())
            )
            ddl = f"{ddl}, {PASSAGES_FIELD}"
        return stage_result(map_text_batches(annotated, _remove_spans, ddl))


def _deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return the maximum text per id as binary, shuffling and sorting only duplicate ids' texts."""
    key = ["doc_id"]
    texts = documents.where("doc_id IS NOT NULL").select(*key, "text")
    duplicate_ids = stage(find_duplicate_keys(texts, key))
    if not duplicate_ids.isEmpty():
        unique, duplicates = (
            join_unique(texts, duplicate_ids, key, how) for how in ("anti", "semi")
        )
        texts = unique.unionByName(
            duplicates.groupBy(key).agg(F.max("text").alias("text"))
        )
    return texts.withColumn("text", F.coalesce("text", F.lit("")).cast("binary"))


def _find_repeated_spans(texts: DataFrame, chunker: PhraseChunker) -> DataFrame:
    def merge_runs(rows: pa.Array) -> pa.Array:
        spans = [
            _runs_to_spans(*map(_numbers, fields), chunker.length)
            for fields in zip(*rows.flatten())
        ]
        return pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        )

    with workspace(texts.sparkSession) as stage_result:
        summaries = _summarise_runs(texts, chunker)
        unique_starts = _unique_windows(
            _select_runs_to_compare(texts, summaries, chunker.length), chunker.length
        )
        udf_input = F.struct("runs.start", "runs.windows", "alone")
        spans = F.arrow_udf(merge_runs, SPANS_FIELD.removeprefix("spans "))(udf_input)
        return stage_result(
            summaries.join(unique_starts, "doc_id", "left").select(
                "doc_id", spans.alias("spans")
            )
        )


def _summarise_runs(texts: DataFrame, chunker: PhraseChunker) -> DataFrame:
    """Return documents that may contain repeats, with the ``runs`` inferred from phrase matches."""

    def chunk_batch(rows: pa.RecordBatch) -> ColumnBatch:
        batch_texts = rows["text"].to_pylist()
        boundaries = [chunker.cuts(text).astype(np.int32) for text in batch_texts]
        symbols = [*map(symbols_of, batch_texts, boundaries)]
        return {
            "n_bytes": [*map(len, batch_texts)],
            "cuts": boundaries,
            "symbols": symbols,
        }

    def compute_runs(rows: pa.Array) -> pa.Array:
        counts, runs = chunker.runs(_concat_phrases(*rows.flatten()))
        return to_list_array(pa.record_batch(runs).to_struct_array(), counts)

    with workspace(texts.sparkSession) as stage_result:
        chunked = stage(map_text_batches(texts, chunk_batch, PHRASES_SCHEMA))
        phrases = chunked.select(
            "doc_id", F.posexplode("symbols").alias("position", "symbol")
        )
        duplicate_symbols = stage(find_duplicate_keys(phrases, ["symbol"]))
        repeated_phrases = join_unique(phrases, duplicate_symbols, ["symbol"], "semi")
        matched = chunked.join(
            find_matches_by_document(repeated_phrases, chunker.depth), "doc_id", "left"
        )
        udf_input = F.struct("n_bytes", "cuts", "symbols", "positions", "shared")
        runs = F.arrow_udf(compute_runs, RUN_SUMMARIES_TYPE)(udf_input)
        return stage_result(matched.select("doc_id", runs.alias("runs"))).where(
            "size(runs.start) > 0"
        )


def _concat_phrases(
    sizes: pa.Array,
    boundaries: pa.Array,
    symbols: pa.Array,
    positions: pa.Array,
    match_lengths: pa.Array,
) -> Phrases:
    """Concatenate per-document sizes and phrase arrays into a single ``Phrases`` batch."""
    offsets = counts_to_offsets(sizes.to_numpy())
    counts = boundaries.value_lengths().to_numpy()
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    flat_symbols, flat_match_lengths = np.zeros((2, len(doc_indices)), np.int64)
    flat_symbols[np.flatnonzero(doc_indices[:-1] == doc_indices[1:])] = (
        symbols.flatten().to_numpy()
    )
    base_indices = np.repeat(
        counts_to_offsets(counts)[:-1],
        positions.value_lengths().fill_null(0).to_numpy(),
    )
    flat_match_lengths[base_indices + positions.flatten().to_numpy()] = (
        match_lengths.flatten().to_numpy()
    )
    return Phrases(
        offsets,
        offsets[doc_indices] + boundaries.flatten().to_numpy(),
        flat_symbols,
        flat_match_lengths,
    )


def _select_runs_to_compare(
    texts: DataFrame, summaries: DataFrame, length: int
) -> DataFrame:
    """Return the unverified runs with their content.

    An unverified window may match a window in a proven run, so proven runs with the same anchor
    are also included, deduplicated by digest.
    """
    schema = StructType.fromDDL(RUNS_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_runs = (
            (row["doc_id"], _read_run(row["text"], length, **run))
            for rows in batches
            for row in rows.to_pylist()
            for run in row["runs"]
        )
        for runs in _batch_runs(doc_runs):
            yield pa.record_batch([*zip(*runs)], schema=arrow_schema)

    with workspace(texts.sparkSession) as stage_result:
        runs = summaries.select("doc_id", F.inline("runs"))
        unverified_runs = runs.where("NOT proven")
        anchors = stage(unverified_runs.select("anchor").distinct())
        reference_runs = (
            join_unique(runs.where("proven"), anchors, ["anchor"], "semi")
            .groupBy("anchor", "digest", "windows", "proven")
            .agg(
                F.min("doc_id").alias("doc_id"),
                F.min_by("start", "doc_id").alias("start"),
            )
        )
        runs_agg = F.collect_list(
            F.struct("start", "windows", "proven", "anchor")
        ).alias("runs")
        runs_by_doc = (
            unverified_runs.unionByName(reference_runs).groupBy("doc_id").agg(runs_agg)
        )
        return stage_result(
            texts.join(runs_by_doc, "doc_id").mapInArrow(read_runs, schema)
        )


def _read_run(
    text: bytes, length: int, start: int, windows: int, proven: bool, anchor: int
) -> Run:
    return Run(
        start, windows, proven, anchor, text[start : start + windows + length - 1]
    )


def _batch_runs(doc_runs: Iterable[tuple[int, Run]]) -> Iterator[list[tuple]]:
    """Yield runs as rows, in batches of about ``BATCH_BYTES``.

    Runs overlap, so for repeated text their total size can be several times that of the input.
    """
    rows, batch_bytes = [], 0
    for doc_id, run in doc_runs:
        rows.append((doc_id, *run))
        batch_bytes += 8 * len(run) + len(run.content)
        if batch_bytes >= BATCH_BYTES:
            yield rows
            rows, batch_bytes = [], 0
    if rows:
        yield rows


def _unique_windows(runs: DataFrame, length: int) -> DataFrame:
    """Return the start offsets of unverified windows that occur only once, as ``alone`` per document.

    Runs are partitioned by anchor so their windows can be compared without another shuffle.
    Individual windows are shuffled only when the anchor is skewed or missing.
    """
    salt_buckets = estimate_salt_buckets(runs, ["anchor"])
    needs_shuffle = (F.col("anchor") == 0) | (
        F.lit(False) if salt_buckets is None else salt_buckets > 1
    )
    # Runs are much smaller than their exploded windows, so pin the partition count to prevent coalescing.
    num_partitions = get_shuffle_partitions(runs.sparkSession)
    by_anchor = _deduplicate_runs(
        runs.where(~needs_shuffle).repartition(num_partitions, "anchor")
    )
    by_content = _deduplicate_runs(runs.where(needs_shuffle)).repartition(
        num_partitions, "content"
    )
    return (
        _single_windows(by_anchor, length)
        .unionByName(_single_windows(by_content, length))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("alone"))
    )


def _deduplicate_runs(runs: DataFrame) -> DataFrame:
    """Deduplicate runs by content, with a null ``doc_id`` for known repeats (proven or duplicated)."""
    return runs.groupBy("anchor", "windows", "content").agg(
        F.expr("if(count(*) > 1 OR any(proven), NULL, max(doc_id)) AS doc_id"),
        F.max("start").alias("start"),
    )


def _single_windows(runs: DataFrame, length: int) -> DataFrame:
    return (
        runs.selectExpr("*", "explode(sequence(0, windows - 1)) AS shift")
        .groupBy("anchor", F.expr(f"xxhash64(substr(content, shift + 1, {length}))"))
        .agg(
            F.count("*").alias("occurrences"),
            F.max("doc_id").alias("doc_id"),
            F.max(F.expr("start + shift")).alias("start"),
        )
        .where("occurrences = 1 AND doc_id IS NOT NULL")
        .select("doc_id", "start")
    )


def _numbers(listed: pa.ListScalar) -> np.ndarray:
    return listed.values.to_numpy() if listed.is_valid else np.empty(0, np.int64)


def _runs_to_spans(
    run_starts: np.ndarray,
    window_counts: np.ndarray,
    unique_starts: np.ndarray,
    length: int,
) -> list[tuple[int, int]]:
    """Merge the runs' windows into byte spans, excluding windows that occur only once."""
    starts = np.sort(np.concatenate((run_starts, unique_starts + 1)))
    stops = np.sort(np.concatenate((run_starts + window_counts, unique_starts)))
    is_nonempty = starts < stops
    starts = starts[is_nonempty]
    ends = stops[is_nonempty] + (length - 1)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return list(zip(starts[has_gap[:-1]].tolist(), ends[has_gap[1:]].tolist()))


def _remove_spans(rows: pa.RecordBatch) -> ColumnBatch:
    texts = rows["text"].to_pylist()
    spans = [doc_spans or [] for doc_spans in rows["spans"].to_pylist()]
    cleaned_texts = []
    for text, doc_spans in zip(texts, spans):
        offsets = [
            0,
            *(offset for span in doc_spans for offset in span.values()),
            len(text),
        ]
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
        )
    return {"n_bytes": [*map(len, texts)], "spans": spans, "kept": cleaned_texts}
