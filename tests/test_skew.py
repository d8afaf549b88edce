"""Skew tests: with a third of the rows on one key, results match plain Spark and stay balanced."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.rows import collect_row_counts, collect_sorted, make_merchant_record
from tillstar.operators.joins import (
    in_id_ranges,
    join_unique,
    joined_often,
    prune_history_if_large,
    filter_by_ids,
)
from tillstar.operators.ordering import (
    number_rows,
    rank_within,
    running_max,
    running_min,
    running_sum,
    with_running_aggregates,
)
from tillstar.operators.sizes import TINY_SETTING
from tillstar.operators.validity import join_as_of
from tillstar.reports.identity import near_duplicates
from tillstar.schema import Scd2Dimension
from tillstar.sources.scratch import stage

NUM_ROWS = 24_000

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module", params=["0", "NULL"], ids=["hot key", "hot null"])
def rows(spark, request):
    key_expr = f"if(id % 3 = 0, {request.param}, id % 1000) AS key"
    value_expr = "if(id % 7 = 0, NULL, hash(id) % 100) AS value"
    return stage(
        spark.range(NUM_ROWS, numPartitions=8).selectExpr(key_expr, "id", value_expr)
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    with_partition_df = df.withColumn("partition", F.spark_partition_id())
    sizes = [
        row["count"]
        for row in stage(with_partition_df).groupBy("partition").count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS label")
    expected_df = rows.join(lookup_df, "key", how)
    assert collect_row_counts(
        join_unique(rows, lookup_df, ["key"], how)
    ) == collect_row_counts(expected_df)


def test_salted_join_distributes_identical_rows(spark, rows):
    keys_df = rows.select("key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS label")
    assert max_partition_fraction(keys_df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_fraction(join_unique(keys_df, lookup_df, ["key"])) < 1 / 4


def test_as_of_join_avoids_fanout_and_skew_with_overlapping_versions(spark, rows):
    def random_date_expr(seed):
        return f"date_from_unix_date(pmod(hash(id, {seed}), 30))"

    facts_df = rows.selectExpr("key", "id", f"{random_date_expr(0)} AS day")
    versions_df = spark.range(3000).selectExpr(
        "if(id < 50, 0, id % 900) AS key",
        "id AS pk",
        f"{random_date_expr(1)} AS from_date",
        f"{random_date_expr(2)} AS to_date",
    )
    result_df = join_as_of(facts_df, versions_df, Scd2Dimension("key", "pk", ()), "day")
    join_condition = F.expr("key = member AND day BETWEEN from_date AND to_date")
    expected_df = (
        facts_df.join(
            versions_df.withColumnRenamed("key", "member"), join_condition, "left"
        )
        .groupBy(*facts_df.columns)
        .agg(F.nullifzero(F.count("pk")), F.max("pk"))
    )
    assert collect_row_counts(
        result_df.select(*facts_df.columns, "matches", "version")
    ) == collect_row_counts(expected_df)
    assert max_partition_fraction(result_df) < 1 / 4


def test_as_of_join_prunes_large_dimension_for_small_batch(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    validity_exprs = ("DATE'2024-01-01' AS from_date", "DATE'2024-01-31' AS to_date")
    versions_df = stage(
        spark.range(NUM_ROWS).selectExpr("id AS key", "-id AS pk", *validity_exprs)
    )
    batch_df = spark.range(-1, 2).selectExpr("id AS key", "DATE'2024-01-05' AS day")
    result_df = join_as_of(batch_df, versions_df, Scd2Dimension("key", "pk", ()), "day")
    assert collect_sorted(result_df, "key", "version") == [(-1, None), (0, 0), (1, -1)]
    assert "LeftSemi" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "room, join", [(1 << 22, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_as_of_join_uses_sort_merge_only_above_hash_limit(
    spark, rows, monkeypatch, room, join
):
    monkeypatch.setattr("tillstar.operators.sizes.HASHED_BYTES_PER_TASK", room)
    validity_exprs = ("DATE'2024-01-01' AS from_date", "DATE'2024-01-31' AS to_date")
    versions_df = stage(
        spark.range(1000).selectExpr("id AS key", "-id AS pk", *validity_exprs)
    )
    facts_df = rows.selectExpr("key", "DATE'2024-01-05' AS day")
    result_df = join_as_of(facts_df, versions_df, Scd2Dimension("key", "pk", ()), "day")
    assert collect_row_counts(result_df.select("key", "version")) == collect_row_counts(
        rows.selectExpr("key", "-key")
    )
    assert join in result_df._jdf.queryExecution().executedPlan().toString()


def test_cached_join_is_reusable(spark, rows):
    with joined_often(rows, ["key"]) as join:
        for step in (1, 5):
            lookup_df = spark.range(0, 1000, step).selectExpr(
                "id AS key", "-id AS label"
            )
            assert collect_row_counts(join(lookup_df)) == collect_row_counts(
                rows.join(lookup_df, "key")
            )


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_plain_window(rows, keys):
    value = F.col("value")
    aggregates = {
        "sum": running_sum(value),
        "max": running_max(value),
        "min": running_min(value),
    }
    result_df = with_running_aggregates(rows, keys, [F.desc("id")], **aggregates)
    window = Window.partitionBy(*keys).orderBy(F.desc("id"))
    window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = rows.select(
        "*", *(agg_fn(value).over(window) for agg_fn in (F.sum, F.max, F.min))
    )
    assert collect_row_counts(result_df) == collect_row_counts(expected_df)
    assert max_partition_fraction(result_df) < 1 / 4


def test_hot_key_stays_distributed_with_aqe_partition_coalescing(rows, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "true")
    ranked_df = rank_within(
        rows.select("key", F.lit(1).alias("order")), ["key"], ["order"], "rank"
    )
    hot_key_df = ranked_df.filter("rank > 100")
    assert max_partition_fraction(hot_key_df) < 1 / 3


def test_identical_rows_are_ranked_consecutively(rows):
    keys_df = rows.select("key", F.lit(1).alias("order"))
    ranked_df = rank_within(keys_df, ["key"], ["order"], "rank")
    expected_df = keys_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy("key").orderBy("order"))
    )
    assert collect_row_counts(ranked_df) == collect_row_counts(expected_df)
    assert max_partition_fraction(ranked_df) < 1 / 4


@pytest.mark.parametrize("tiny", [0, 10**6], ids=["in slices", "in one task"])
@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_do_not_depend_on_partitioning(spark, configure, partitions, tiny):
    configure(TINY_SETTING, tiny)
    names_df = spark.range(500, numPartitions=partitions).selectExpr(
        "string(id) AS name"
    )
    numbered = number_rows(names_df, ["name"], "number", after=40)
    assert numbered.numbers == range(41, 541)
    expected = list(enumerate(sorted(map(str, range(500))), 41))
    assert collect_sorted(numbered.rows, "number", "name") == expected


@pytest.mark.parametrize("threshold", ["-1", "8k"], ids=["by range", "by blocks"])
def test_filter_by_ids_matches_semi_join(spark, configure, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    extreme_ids_df = spark.sql(
        f"SELECT explode(array({-(2**63)}L, {2**63 - 1}L)) AS id"
    )
    history_df = stage(
        spark.range(-90_000, 90_000).union(spark.range(100)).union(extreme_ids_df)
    )
    for ids_df in (
        spark.range(-5000, 5000, 2),
        spark.range(-4096, 4096).union(extreme_ids_df),
    ):
        result_df = filter_by_ids(history_df, stage(ids_df), "id")
        assert collect_row_counts(result_df) == collect_row_counts(
            history_df.join(ids_df, "id", "semi")
        )


def test_sequential_ids_prune_most_history_rows(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "8k")
    history_df = stage(spark.range(200_000))
    ids_df = stage(spark.range(5000, 5100).union(spark.range(190_000, 190_100)))
    assert 200 <= prune_history_if_large(history_df, ids_df, "id").count() <= 4096


def test_outlier_id_does_not_widen_range_scan(spark):
    history_df = stage(spark.range(200_000))
    pruned_df = in_id_ranges(
        history_df, spark.range(190_000, 190_100).union(spark.range(7, 8)), "id"
    )
    assert pruned_df.count() == 101
    assert (
        "PushedFilters: [Or("
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )


def test_as_of_join_scales_to_100k_nested_versions(spark):
    versions_df = spark.range(100_000).selectExpr(
        "0 AS key",
        "id AS pk",
        "date_from_unix_date(int(id - 100000)) AS from_date",
        "date_from_unix_date(int(100000 - id)) AS to_date",
    )
    day_expr = "date_from_unix_date(int(id)) AS day"
    facts_df = spark.range(-100_000, 100_001).selectExpr("0 AS key", "id", day_expr)
    result_df = join_as_of(facts_df, versions_df, Scd2Dimension("key", "pk", ()), "day")
    is_expected = "version = least(100000 - abs(id), 99999) AND matches = version + 1"
    assert result_df.filter(is_expected).count() == 200_001


def test_near_duplicate_pairs_for_one_name_are_distributed(export_of):
    export = export_of(
        merchants=[
            make_merchant_record(f"m{n}", 1, "The very same name") for n in range(2000)
        ]
    )
    pairs_df = near_duplicates(export)
    assert pairs_df.count() == 2000 * 1999 // 2
    assert max_partition_fraction(pairs_df) < 1 / 4
