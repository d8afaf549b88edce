"""An exact edit-distance self-join that avoids a cross join.

If a string is split into k + 1 segments, k edits leave at least one segment unchanged and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", 2011), so only strings that share a segment
are compared. When many strings share one, such as a common address, that segment is removed and the
remainders are bucketed recursively until every bucket is small.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.joins import join_unique
from tillstar.sources.scratch import stage

# A bucket is compared pairwise once its smaller side has at most this many strings.
SMALL_SIDE_THRESHOLD = 64
# The larger side is unbounded, so it is salted into chunks of roughly this many strings.
PIECE_TEXTS = 2048


def find_similar_pairs(
    texts: DataFrame, max_edits: int, small_side_threshold: int = SMALL_SIDE_THRESHOLD
) -> DataFrame:
    """Return all pairs (``id_a``, ``id_b``) within ``max_edits``, with their edit ``distance``.

    ``texts`` must be staged and have ``id`` and ``text`` columns, each with unique values.
    """
    # Each string is indexed once (is_cut) and probes once per equal or shorter length it can match.
    roles = ["struct(true AS is_cut, 0 AS surplus)"]
    roles += (
        f"struct(false AS is_cut, {length_diff} AS surplus)"
        for length_diff in range(max_edits + 1)
    )
    entries = (
        texts.selectExpr("id", "text AS rest", f"inline(array({', '.join(roles)}))")
        .filter("length(rest) >= surplus")
        .withColumn("bucket", F.expr("bigint(length(rest) - surplus)"))
    )
    pair_dfs = []
    while True:
        bucketed = _bucket_by_segment(entries, max_edits)
        buckets = stage(
            _find_candidate_buckets(bucketed, max_edits, small_side_threshold)
        )
        small_buckets = buckets.filter("NOT crowded").drop("crowded")
        large_buckets = buckets.filter("crowded").select("bucket")
        candidates = join_unique(
            bucketed.select("bucket", "is_cut", "id"),
            small_buckets,
            ["bucket"],
            "inner",
        )
        pair_dfs.append(
            _find_pairs_within_distance(stage(candidates.join(texts, "id")), max_edits)
        )
        if large_buckets.isEmpty():
            break
        entries = stage(
            join_unique(bucketed, large_buckets, ["bucket"], "semi").distinct()
        )
    return reduce(DataFrame.union, pair_dfs).distinct()


def _bucket_by_segment(entries: DataFrame, max_edits: int) -> DataFrame:
    """Assign each entry to one sub-bucket per segment, removing that segment from ``rest``.

    Some unchanged segment has no more edits before it than segments before it, and likewise after
    it. This bounds the offsets that the probe side has to check.
    """
    num_segments = max_edits + 1
    segment_shifts = ", ".join(
        f"struct({segment} AS part, {shift} AS shift)"
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    )
    return (
        entries.selectExpr(
            "*", "length(rest) - surplus AS size", f"inline(array({segment_shifts}))"
        )
        .filter(f"if(is_cut, shift = 0, abs(surplus - shift) <= {max_edits} - part)")
        .withColumns(
            {
                "start": F.expr(f"int(size * part DIV {num_segments}) + shift"),
                "stop": F.expr(f"int(size * (part + 1) DIV {num_segments}) + shift"),
            }
        )
        .filter("start >= 0 AND stop <= size + surplus")
        .selectExpr(
            "xxhash64(bucket, part, substr(rest, start + 1, stop - start)) AS bucket",
            "concat(left(rest, start), substr(rest, stop + 1)) AS rest",
            "id",
            "is_cut",
            "surplus",
        )
    )


def _find_candidate_buckets(
    entries: DataFrame, max_edits: int, small_side_threshold: int
) -> DataFrame:
    """Return buckets with candidate pairs, flagging those too large to compare as ``crowded``.

    Strings with at most ``max_edits`` characters left all match, so splitting them would not help.
    """
    return (
        entries.groupBy("bucket")
        .agg(
            F.count_if("is_cut").alias("cut"),
            F.count_if(~F.col("is_cut")).alias("searched"),
            F.min(F.length("rest")).alias("left_over"),
        )
        # An indexed string always matches its own probe, so a pair needs at least two probes.
        .filter("cut > 0 AND searched > 1")
        .selectExpr(
            "bucket",
            f"least(cut, searched) > {small_side_threshold} AND left_over > {max_edits} AS crowded",
            f"ceil(greatest(cut, searched) / {PIECE_TEXTS}) AS pieces",
            "cut > searched AS cut_is_larger",
        )
    )


def _find_pairs_within_distance(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Check the edit distance within each bucket, so only true matches are shuffled downstream."""
    salt_expr = "if(is_cut = cut_is_larger, array(pmod(hash(id), pieces)), sequence(0, pieces - 1))"
    salted = candidates.withColumn("piece", F.explode(F.expr(salt_expr)))
    indexed = salted.filter("is_cut").selectExpr(
        "bucket", "piece", "id AS one", "text AS one_text"
    )
    probes = salted.filter("NOT is_cut").selectExpr(
        "bucket", "piece", "id AS other", "text"
    )
    # Equal-length strings match in both directions, so keep only one of them.
    return (
        indexed.join(probes, ["bucket", "piece"])
        .filter("one < other OR length(one_text) < length(text)")
        .select(
            F.least("one", "other").alias("id_a"),
            F.greatest("one", "other").alias("id_b"),
            F.levenshtein("one_text", "text", max_edits).alias("distance"),
        )
        .filter("distance >= 0")
    )
