"""Row numbering and running aggregates that avoid sending a whole table or hot key to one task.

Rows are range-partitioned into ordered slices. Each task processes one slice, and the aggregate of
the preceding slices is merged in afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstar.operators.sizes import is_tiny
from tillstar.operators.skew import estimate_salt_buckets
from tillstar.session import get_shuffle_partitions
from tillstar.sources.scratch import stage

SLICE = "_slice"
GROUP = "_group"
ORIGIN = "_origin"
POSITION = "_position"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
POSITION_MASK = (1 << 33) - 1


class NumberedRows(NamedTuple):
    """Numbered rows and the range of ``numbers`` assigned to them."""

    rows: DataFrame
    numbers: range


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    output_col: str,
    after: int = 0,
    row_count: int | None = None,
) -> NumberedRows:
    """Add consecutive row numbers in ``order`` as ``output_col``, starting at ``after`` + 1.

    ``order`` must have no ties, which makes the result independent of input partitioning and
    cluster size. Pass ``row_count`` if the rows are already staged and counted.
    """
    staged = stage(rows) if row_count is None else rows
    position = F.monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    if is_tiny(staged):
        coalesced = staged.coalesce(1)
        numbered = coalesced.sortWithinPartitions(*order).withColumn(
            output_col, position + after + 1
        )
        row_count = coalesced.count() if row_count is None else row_count
        return NumberedRows(numbered, range(after + 1, after + 1 + row_count))
    partitioned = stage(
        staged.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({SLICE: F.spark_partition_id(), POSITION: position})
    )
    sizes = dict(partitioned.groupBy(SLICE).count().collect())
    preceding_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=after + 1)
    )
    numbered = partitioned.withColumn(
        output_col, F.expr(f"array({offsets})[{SLICE}] + {POSITION}")
    )
    numbers = range(after + 1, after + 1 + sum(sizes.values()))
    return NumberedRows(numbered.drop(SLICE, POSITION), numbers)


class RunningAggregate(NamedTuple):
    """An aggregate over ``value``, with a ``merge`` function for two nullable partial results."""

    value: Column
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column | str, Column | str], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda a, b: F.coalesce(F.try_add(a, b), a, b)
    )


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add each measure, aggregated over the preceding rows in ``order`` with the same ``keys``.

    Measures are null on a group's first row. With no keys, all rows form one group. Hot keys are
    range-partitioned and the rest use a plain window. This reads ``rows`` more than once, so it
    should be stored or staged.
    """
    if not keys:
        return _accumulate_by_slice(rows, keys, order, measures)
    salt_buckets = estimate_salt_buckets(rows, keys)
    if salt_buckets is None:
        return _accumulate_by_group(rows, keys, order, measures)
    unskewed = _accumulate_by_group(
        rows.filter(salt_buckets == 1), keys, order, measures
    )
    return unskewed.unionByName(
        _accumulate_by_slice(rows.filter(salt_buckets > 1), keys, order, measures)
    )


def rank_within(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 in ``order``. Tied rows get consecutive numbers."""
    counted = with_running_aggregates(
        rows, keys, order, **{output_col: running_sum(F.lit(1))}
    )
    return counted.withColumn(output_col, F.zeroifnull(output_col) + 1)


def _preceding_rows_window(
    keys: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _accumulate_by_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window(keys, order)
    return rows.withColumns(
        {
            name: measure.aggregate(measure.value).over(window)
            for name, measure in measures.items()
        }
    )


def _accumulate_by_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    # A struct key makes the join null-safe. The input partition ID lets duplicate rows span slices.
    # Duplicates compress so well that AQE would coalesce those slices unless their count is fixed.
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    partitioned = stage(
        rows.withColumn(ORIGIN, F.spark_partition_id())
        .repartitionByRange(num_partitions, *keys, *order, ORIGIN)
        .withColumns({GROUP: F.struct(F.lit(0), *keys), SLICE: F.spark_partition_id()})
    )
    partial_aggs = partitioned.groupBy(GROUP, SLICE).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    preceding_slices = _preceding_rows_window([GROUP], [SLICE])
    prefix_aggs = partial_aggs.select(
        GROUP,
        SLICE,
        *(
            measure.aggregate(name).over(preceding_slices).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ),
    )
    # Partition by ID, since hash partitioning would send several slices to the same task.
    repartitioned = partitioned.repartitionById(num_partitions, SLICE)
    within_slice = _accumulate_by_group(repartitioned, [GROUP, SLICE], order, measures)
    # Safe to broadcast: one row per slice and hot key, at most 3x the shuffle partition count.
    joined = within_slice.join(F.broadcast(prefix_aggs), [GROUP, SLICE])
    merged_cols = (
        measure.merge(f"_carried_{name}", name).alias(name)
        for name, measure in measures.items()
    )
    return joined.select(*rows.columns, *merged_cols)
