"""Write tables as Parquet in their declared layout and validate the sort order of the files."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.dates import moment
from tillstar.schema import Table

MAX_ROWS_PER_FILE = 20_000_000


def with_defaults(df: DataFrame, table: Table, run_time: datetime) -> DataFrame:
    """Add any of the table's audit timestamp columns that are missing, set to ``run_time``."""
    columns = set(df.columns)
    missing = (
        field for field in table.fields if field.stamped and field.name not in columns
    )
    defaults = {field.name: moment(run_time).cast(field.data_type) for field in missing}
    return df.withColumns(defaults)


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the table's columns in schema order. A NOT NULL violation fails the job."""
    exprs = []
    for field in table.fields:
        expr = field.name
        if table.forbids_null(field):
            expr = f"coalesce({expr}, raise_error('{table.name}.{field.name} must not be null'))"
        exprs.append(f"CAST({expr} AS {field.data_type}) AS {field.name}")
    return df.selectExpr(*exprs)


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    null_exprs = (
        f"CAST(NULL AS {field.data_type}) AS {field.name}" for field in table.fields
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")


def write_clustered(df: DataFrame, table: Table, folder: str) -> None:
    """Write to a new folder using the table's date partitioning, distribution and sort keys.

    Skewed dates or distribution keys are split across tasks, while small ones share a task.
    """
    partition_cols = [table.day_column] if table.day_column else []
    if table.distribute_by:
        tie_breakers = (*table.unique, F.spark_partition_id())
        df = df.repartitionByRange(*partition_cols, *table.distribute_by, *tie_breakers)
    elif partition_cols:
        df = df.hint("rebalance", *partition_cols)
    if table.sort_by:
        df = df.sortWithinPartitions(
            *partition_cols, *table.sort_by, *table.distribute_by
        )
    df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE).partitionBy(
        *partition_cols
    ).parquet(folder)


def check_file_sort_order(scan_df: DataFrame, table: Table) -> DataFrame:
    """Count the ``files`` and ``unsorted_files`` in each date partition of a file scan.

    A file is sorted if all rows for each sort key precede those for the next. Comparing only the
    first and last row positions means just one row per file and sort key is shuffled.
    """
    # An empty table has no input files, so the _metadata column is unavailable.
    metadata = (
        "_metadata"
        if scan_df.inputFiles()
        else "struct('' AS file_path, 0 AS row_index)"
    )
    row_ranges_df = (
        scan_df.selectExpr(
            "*", f"{metadata}.file_path AS file", f"{metadata}.row_index AS position"
        )
        .groupBy(table.day_column, "file", *table.sort_by)
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    sort_window = Window.partitionBy(table.day_column, "file").orderBy(*table.sort_by)
    return (
        row_ranges_df.withColumn(
            "misplaced", F.lag("last", default=-1).over(sort_window) > F.col("first")
        )
        .groupBy(table.day_column, "file")
        .agg(F.bool_or("misplaced").alias("unsorted"))
        .groupBy(table.day_column)
        .agg(
            F.count_if("unsorted").alias("unsorted_files"), F.count("*").alias("files")
        )
    )
