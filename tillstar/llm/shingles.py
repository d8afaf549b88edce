"""Build word shingle sets and partition them into regions that contain all similar pairs.

Almost all document pairs have Jaccard distance 1, where the triangle inequality cannot prune
anything. Two lossless prefix filters therefore partition the sets before pivot-based pruning.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.texts import (
    ColumnBatch,
    counts_to_offsets,
    hash_strings,
    to_list_array,
    map_text_batches,
    mix64,
    split_words,
)
from tillstar.llm.workspace import workspace
from tillstar.operators.graph import connected_components
from tillstar.operators.joins import join_unique
from tillstar.sources.scratch import stage

# A sketch holds as many shingles as a similar set may lack, plus one per SKETCH_STEP in the set.
SKETCH_STEP = 10


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each ASCII-lowercased text's ``width``-word shingles.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    padded = np.zeros(len(words.ids) + (len(texts) + 1) * width, np.uint64)
    positions = np.arange(len(words.ids)) + words.owners * width
    padded[positions] = hash_strings(words.vocabulary)[words.ids]
    hashes = np.uint64(0)
    for offset in range(width):
        hashes = mix64(hashes + padded[offset : offset - width])
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingle_sets = []
    for start, count in zip(
        counts_to_offsets(words.counts + width).tolist(), counts.tolist()
    ):
        ordered = np.sort(hashes[start : start + count].view(np.int64))
        shingle_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return shingle_sets


def with_shingles(
    documents: DataFrame, width: int, sketch_for: Fraction | None = None
) -> DataFrame:
    """Return the ``shingles``, their count ``n_shingles`` and their ``digest`` for each ``doc_id``.

    If ``sketch_for`` is a similarity threshold, ``shingles`` holds only the smallest hashes: the
    sketch that ``filter_link_candidates`` needs.
    """

    def get_sketch_size(set_size: int) -> int:
        return (
            set_size
            - math.ceil(sketch_for * set_size)
            + math.ceil(set_size / SKETCH_STEP)
        )

    def shingle_batch(batch: pa.RecordBatch) -> ColumnBatch:
        shingle_sets = compute_shingle_sets(batch["text"], width)
        output_sets = (
            [hashes[: get_sketch_size(len(hashes))] for hashes in shingle_sets]
            if sketch_for
            else shingle_sets
        )
        return {
            "n_shingles": [*map(len, shingle_sets)],
            "digest": [*map(xxhash.xxh3_128_digest, shingle_sets)],
            "shingles": to_list_array(
                np.concatenate(output_sets), [*map(len, output_sets)]
            ),
        }

    ddl = "doc_id long, n_shingles long, digest binary, shingles array<long>"
    return map_text_batches(documents.select("doc_id", "text"), shingle_batch, ddl)


def filter_link_candidates(sketches: DataFrame, threshold: Fraction) -> DataFrame:
    """Keep sets whose sketches share enough shingles with other sketches to possibly match.

    ``sketches`` must be staged, with one row per distinct set, keyed by ``set_id``. The smallest
    shingles common to two similar sets appear in both sketches, at least one per ``SKETCH_STEP``
    of their minimum overlap. This prunes most sets using only a quarter of the data.
    """
    unshared_counts = (
        sketches.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("holders"), F.min("set_id").alias("set_id"))
        .filter("holders = 1")
        .groupBy("set_id")
        .count()
    )
    sketch_counts = sketches.withColumn("shingles", F.size("shingles")).join(
        unshared_counts, "set_id", "left"
    )
    shared_count = F.col("shingles") - F.zeroifnull("count")
    return sketch_counts.filter(
        shared_count * SKETCH_STEP >= _min_overlap(threshold)
    ).drop("shingles", "count")


def assign_regions(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign a ``region`` to each ``set_id`` in the staged input that has candidate neighbours.

    Two similar sets share at least ``min_overlap`` shingles, so they still share one after each
    drops its ``min_overlap - 1`` most frequent. Regions are the connected components over the
    remaining rare shingles, so similar sets are always in the same region.
    """
    with workspace(shingle_sets.sparkSession) as stage_result:
        postings = shingle_sets.select(
            "set_id", "n_shingles", F.explode("shingles").alias("shingle")
        )
        shared_shingles = stage(postings.groupBy("shingle").count().filter("count > 1"))
        frequency_window = Window.partitionBy("set_id").orderBy(
            F.desc("count"), "shingle"
        )
        rare_postings = stage(
            join_unique(postings, shared_shingles, ["shingle"], "inner")
            .withColumn("place", F.row_number().over(frequency_window))
            .filter(F.col("place") >= _min_overlap(threshold))
            .select("set_id", "shingle")
        )
        min_set_ids = rare_postings.groupBy("shingle").agg(F.min("set_id").alias("a"))
        joined = join_unique(
            rare_postings, min_set_ids, ["shingle"], sized_like=rare_postings
        )
        edges = joined.selectExpr("a", "set_id AS b")
        return stage_result(
            connected_components(edges.filter("a != b").distinct()).toDF(
                "set_id", "region"
            )
        )


def _min_overlap(threshold: Fraction) -> Column:
    numerator, denominator = threshold.as_integer_ratio()
    return F.expr(f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}")
