"""Distributed suffix sorting over many strings, using the difference cover {1, 2} modulo 3.

Implements DC3 (Kärkkäinen, Sanders and Burkhardt, "Linear work suffix array construction", 2006),
with a range shuffle for each sort. Strings are rows of ``doc_id``, ``position`` and a 64-bit
``symbol``. A gap in positions ends a string, so symbols that cannot match may be omitted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstar.llm.workspace import workspace
from tillstar.operators.joins import join_unique
from tillstar.operators.ordering import (
    number_rows,
    running_max,
    with_running_aggregates,
)
from tillstar.sources.scratch import stage

SUFFIX_KEY = ["doc_id", "position"]
TRIPLE_COLUMNS = ["symbol", "second", "third"]
END_SENTINEL = -(1 << 63)
# Number of consecutive ranks per window partition when comparing adjacent suffixes.
BLOCK_RANKS = 256


def suffix_ranks(strings: DataFrame, depth: int, stride: int = 1) -> DataFrame:
    """Return each suffix's 1-based ``rank``, ordered by at least its first ``depth`` symbols.

    Suffixes at two out of every three positions are ranked by their leading triple. Those ranks,
    read at three times the ``stride``, form shorter strings that are sorted recursively. The
    remaining suffixes are then merged in. Equal suffixes are spread across tasks, avoiding skew.
    """
    with workspace(strings.sparkSession) as stage_result:
        triples = stage(
            _with_lane(strings, stride).select(
                *SUFFIX_KEY,
                "symbol",
                F.coalesce(_lookahead("symbol", 1, stride), F.lit(END_SENTINEL)).alias(
                    "second"
                ),
                F.coalesce(_lookahead("symbol", 2, stride), F.lit(END_SENTINEL)).alias(
                    "third"
                ),
                F.expr(f"position div {stride} % 3 AS phase"),
            )
        )
        sampled = triples.filter("phase != 0")
        triple_ranks = number_rows(
            sampled.select(TRIPLE_COLUMNS).distinct(), TRIPLE_COLUMNS, "rank"
        )
        ranks = join_unique(sampled, triple_ranks.rows, TRIPLE_COLUMNS, "inner").select(
            *SUFFIX_KEY, "rank"
        )
        if 3 * stride < depth and len(triple_ranks.numbers) < sampled.count():
            ranks = suffix_ranks(
                ranks.withColumnRenamed("rank", "symbol"), depth, 3 * stride
            )
        return stage_result(
            _merge_suffix_ranks(triples.join(ranks, SUFFIX_KEY, "left"), stride)
        )


def find_longest_matches(strings: DataFrame, depth: int) -> DataFrame:
    """Add ``shared``, each suffix's longest common prefix (LCP) length with any other, up to ``depth``.

    ``strings`` must be staged. The longest match is always adjacent in sorted order, so only
    neighbours are compared. Each block's first and last rows are replicated to the adjacent blocks.
    """
    prefix = F.array(
        "symbol", *(_lookahead("symbol", steps, 1) for steps in range(1, depth))
    )
    blocks_expr = (
        f"explode(sequence((rank - 1) div {BLOCK_RANKS}, (rank + 1) div {BLOCK_RANKS}))"
    )
    rank_window = Window.partitionBy("block").orderBy("rank")
    mismatch_cases = (
        f"WHEN (prefix[{i}] = other[{i}]) IS NOT TRUE THEN {i}" for i in range(depth)
    )
    return (
        _with_lane(strings, 1)
        .select(*strings.columns, prefix.alias("prefix"))
        .join(suffix_ranks(strings, depth), SUFFIX_KEY)
        .withColumn("block", F.expr(blocks_expr))
        .withColumn("other", F.lag("prefix").over(rank_window))
        .withColumn(
            "common", F.expr(f"CASE {' '.join(mismatch_cases)} ELSE {depth} END")
        )
        .withColumn("shared", F.greatest("common", F.lead("common").over(rank_window)))
        .filter(f"block = rank div {BLOCK_RANKS}")
        .select(*strings.columns, "shared")
    )


def find_matches_by_document(strings: DataFrame, depth: int) -> DataFrame:
    """Collect ``find_longest_matches`` results into ``positions`` and ``shared`` arrays per document.

    Identical strings are deduplicated before sorting, since their suffixes match in full.
    """
    position_window = Window.partitionBy("doc_id").orderBy("position")
    sorted_entries = F.sort_array(F.collect_list(F.struct("position", "symbol")))
    with workspace(strings.sparkSession) as stage_result:
        sequences = stage(
            strings.withColumn(
                "string", F.col("position") - F.row_number().over(position_window)
            )
            .groupBy("doc_id", "string")
            .agg(
                F.min("position").alias("first"),
                sorted_entries["symbol"].alias("symbols"),
            )
            .selectExpr("doc_id", "first", "symbols", "xxhash64(symbols) AS digest")
        )
        distinct_strings = stage(
            sequences.groupBy("digest", "symbols")
            .agg(F.expr("if(count(*) > 1, size(symbols), 0) AS copied"))
            .selectExpr(
                "digest AS doc_id",
                "copied",
                "posexplode(symbols) AS (position, symbol)",
            )
        )
        match_length = F.expr(
            f"greatest(shared, least(copied - position, {depth})) AS shared"
        )
        matches = stage(
            find_longest_matches(distinct_strings, depth)
            .groupBy(F.col("doc_id").alias("digest"))
            .agg(
                F.sort_array(F.collect_list(F.struct("position", match_length))).alias(
                    "matches"
                )
            )
            .select("digest", "matches.shared")
        )
        positions = F.expr("sequence(first, first + size(shared) - 1) AS positions")
        return stage_result(
            join_unique(sequences.drop("symbols"), matches, ["digest"], "inner")
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct(positions, "shared")).alias("strings"))
            .selectExpr(
                "doc_id",
                "flatten(strings.positions) AS positions",
                "flatten(strings.shared) AS shared",
            )
        )


def _lookahead(column: str, steps: int, stride: int) -> Column:
    """Return the value of ``column`` ``steps`` symbols ahead, or null past the end of the string."""
    lane_window = Window.partitionBy("doc_id").orderBy("lane", "position")
    position, value = (
        F.lead(name, steps).over(lane_window) for name in ("position", column)
    )
    return F.when(position == F.col("position") + steps * stride, value)


def _with_lane(strings: DataFrame, stride: int) -> DataFrame:
    """Add the ``lane`` sort key as a column so that all ``_lookahead`` calls share a single sort."""
    return strings.withColumn("lane", F.col("position") % stride)


def _merge_suffix_ranks(suffixes: DataFrame, stride: int) -> DataFrame:
    """Rank all suffixes, given the ``rank`` of those in phases 1 and 2.

    Phases 0 and 1 both have a known rank one step ahead, and phases 0 and 2 two steps ahead. Each
    phase 0 suffix is therefore sorted against both phases and placed after the highest preceding rank.
    """
    keyed = stage(
        _with_lane(suffixes, stride)
        .withColumns(
            {f"rank_{steps}": _lookahead("rank", steps, stride) for steps in (1, 2)}
        )
        .selectExpr("*", "explode(if(phase = 0, array(1, 2), array(phase))) AS steps")
        .selectExpr(
            *(*SUFFIX_KEY, "rank", "steps", "symbol"),
            "if(steps = 2, second, NULL) AS second",
            "if(steps = 1, rank_1, rank_2) AS rest",
        )
    )
    sort_cols = ["symbol", "second", "rest"]
    merge_positions = (
        with_running_aggregates(
            keyed, ["steps"], sort_cols, preceding=running_max(F.col("rank"))
        )
        .groupBy(*SUFFIX_KEY, "symbol", F.isnull("rank").alias("merged"))
        .agg(
            F.max(F.coalesce("rank", "preceding")).alias("place"),
            F.max(F.when(F.col("steps") == 1, F.col("rest"))).alias("rest"),
        )
    )
    ranked = number_rows(
        merge_positions, ["place", "merged", "symbol", "rest", *SUFFIX_KEY], "rank"
    )
    return ranked.rows.select(*SUFFIX_KEY, "rank")
