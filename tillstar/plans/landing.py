"""Land delivered CSV files in the typed mirror tables."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions.records import any_null
from tillstar.operators.joins import join_unique
from tillstar.plans.quarantine import REASON, malformed_table
from tillstar.schema import AMENDMENTS, PAYMENTS, QUARANTINE, Field, Table
from tillstar.session import run_concurrently
from tillstar.sources.delivery import read_delivery
from tillstar.sources.scratch import stage
from tillstar.sources.warehouse import Draft

FILE_NAME = Field("file_name", "string")

# The payments mirror plus each row's source file name. Loads read it like the regular mirror.
PAYMENTS_WITH_FILE_NAME = replace(PAYMENTS, fields=(*PAYMENTS.fields, FILE_NAME))
REFUSED_FILES = Table(
    "refused_files", QUARANTINE, (FILE_NAME, REASON, Field("cases", "bigint"))
)

FILE_ERROR_TYPES = ("malformed", "incomplete", "repeated_ids")


def land(draft: Draft, mirror: Table, path: str, multiline: bool = False) -> None:
    """Overwrite the mirror table with the well-formed CSV rows and quarantine the rest."""
    parsed = read_delivery(draft.spark, path, mirror, multiline)
    if mirror == PAYMENTS:
        draft.forget(AMENDMENTS)
    run_concurrently(
        draft.spark,
        partial(draft.replace, mirror, parsed.filter("reason IS NULL")),
        partial(
            draft.replace, malformed_table(mirror), parsed.filter("reason IS NOT NULL")
        ),
    )


def validate_files(parsed: DataFrame, file_names: DataFrame) -> DataFrame:
    """Return ``data_lines``, error counts and an ``accepted`` flag for each payments file.

    ``file_names`` lists all delivered files, because header-only files have no rows in ``parsed``.
    """
    is_well_formed = F.isnull("reason")
    per_id = parsed.groupBy(
        "file_name", F.when(is_well_formed, F.col("payment_id")).alias("id")
    ).agg(
        F.count("*").alias("lines"),
        F.count("reason").alias("malformed"),
        F.count_if(is_well_formed & any_null(PAYMENTS.required_columns)).alias(
            "incomplete"
        ),
    )
    per_file = per_id.groupBy("file_name").agg(
        F.sum("lines").alias("data_lines"),
        F.sum("malformed").alias("malformed"),
        F.sum("incomplete").alias("incomplete"),
        F.count_if(F.expr("id IS NOT NULL AND lines > 1")).alias("repeated_ids"),
    )
    return (
        file_names.distinct()
        .join(per_file, "file_name", "left")
        .fillna(0)
        .withColumn("accepted", F.greatest(*FILE_ERROR_TYPES) == 0)
    )


def land_valid_files(
    draft: Draft, parsed: DataFrame, file_names: DataFrame
) -> DataFrame:
    """Land only the payments files in which every row passes validation.

    Rejected files are recorded with one row per error type. Returns each file's validation result.
    """
    file_results = stage(validate_files(parsed, file_names))
    accepted_files = file_results.filter("accepted").select("file_name")
    accepted_rows = join_unique(parsed, accepted_files, ["file_name"], "semi")
    error_counts = file_results.unpivot(
        "file_name", list(FILE_ERROR_TYPES), "reason", "cases"
    )
    draft.forget(AMENDMENTS)
    run_concurrently(
        draft.spark,
        partial(draft.replace, PAYMENTS_WITH_FILE_NAME, accepted_rows),
        partial(draft.replace, REFUSED_FILES, error_counts.filter("cases > 0")),
    )
    return file_results
