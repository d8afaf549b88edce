"""Individual steps of the dimension load, for debugging a merchant's SCD2 versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import day_before, format_validity_dates
from tillstar.functions.records import row_hash
from tillstar.operators.history import (
    deduplicate_daily_records,
    expire_versions,
    version_window,
    build_new_versions,
)
from tillstar.operators.keys import get_distinct_names, with_merchant_key
from tillstar.operators.validity import build_placeholders
from tillstar.plans.dimensions import (
    append_lookup_names,
    add_placeholders,
    assign_version_keys,
    merge_merchants,
)
from tillstar.plans.watermark import read_new_payments
from tillstar.queries.periods import EXTRACT_RUN
from tillstar.reports.history import ranked_records, shown_versions
from tillstar.reports.serving import get_known_merchant_ids
from tillstar.schema import (
    CORE_TABLES,
    DIM_MERCHANT,
    LOOKUPS,
    MERCHANT_SCD2,
    MERCHANT_DAY_KEY,
    MERCHANTS,
    METHOD_LOOKUP,
    PAYMENTS,
    STATUS_LOOKUP,
    LookupDimension,
)
from tillstar.sources.export import Export


def _read_daily_records(export: Export) -> DataFrame:
    return deduplicate_daily_records(export.read(MERCHANTS), MERCHANT_SCD2)


def _build_new_merchant_versions(export: Export) -> DataFrame:
    return build_new_versions(
        export.read(DIM_MERCHANT), _read_daily_records(export), MERCHANT_SCD2
    )


def _extend_lookup(export: Export, lookup: LookupDimension) -> DataFrame:
    warehouse = export.working_copy(*CORE_TABLES)
    with warehouse.transaction() as draft:
        append_lookup_names(draft, [lookup], read_new_payments(draft), EXTRACT_RUN)
    return warehouse.release().read(lookup.table)


def distinct_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct methods and statuses in the new payments."""
    new_payments = read_new_payments(Export(spark, folder))
    methods, statuses = (
        get_distinct_names(new_payments, lookup)
        .toDF("name")
        .select(F.lit(lookup.source), "name")
        for lookup in LOOKUPS
    )
    return methods.union(statuses).toDF("dimension", "member_name")


def dim_payment_method_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append unseen methods from the new payments and return the updated lookup table."""
    return _extend_lookup(Export(spark, folder), METHOD_LOOKUP)


def dim_payment_status_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append unseen statuses from the new payments and return the updated lookup table."""
    return _extend_lookup(Export(spark, folder), STATUS_LOOKUP)


def row_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Count each merchant's records and distinct row hashes, with and without null-safe hashing."""
    records = Export(spark, folder).read(MERCHANTS)
    return records.groupBy("merchant_id").agg(
        F.count("*").alias("records"),
        F.count_distinct(row_hash(MERCHANT_SCD2.attributes)).alias("complete_variants"),
        F.count_distinct(row_hash(MERCHANT_SCD2.attributes, null_safe=True)).alias(
            "variants"
        ),
    )


def rank_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each merchant's records from newest to oldest."""
    return ranked_records(Export(spark, folder))


def scd2_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD2 merge input: one record per merchant and day, with its row hash."""
    records = _read_daily_records(Export(spark, folder))
    return records.withColumn("details", row_hash(MERCHANT_SCD2.attributes))


def date_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each daily record's start date and the day before the merchant's next record."""
    last_day = day_before(
        F.lead("from_date").over(version_window(MERCHANT_SCD2))
    ).alias("last_day")
    return _read_daily_records(Export(spark, folder)).select(
        "merchant_id", "from_date", last_day
    )


def new_members_anti_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source merchant IDs that are not in the dimension."""
    export = Export(spark, folder)
    source_ids = export.read(MERCHANTS).select("merchant_id").dropna().distinct()
    return source_ids.join(get_known_merchant_ids(export), "merchant_id", "anti")


def changed_members_semi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing merchants for which the merge would insert a new version."""
    export = Export(spark, folder)
    return get_known_merchant_ids(export).join(
        _build_new_merchant_versions(export), "merchant_id", "semi"
    )


def scd2_insert_new(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions that the merge would insert for new merchants."""
    export = Export(spark, folder)
    return shown_versions(
        _build_new_merchant_versions(export).join(
            get_known_merchant_ids(export), "merchant_id", "anti"
        )
    )


def scd2_insert_changed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the versions that the merge would insert for existing merchants."""
    export = Export(spark, folder)
    return shown_versions(
        _build_new_merchant_versions(export).join(
            get_known_merchant_ids(export), "merchant_id", "semi"
        )
    )


def surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key that would be assigned to each new version."""
    export = Export(spark, folder)
    keyed = assign_version_keys(
        _build_new_merchant_versions(export), export.read(DIM_MERCHANT), EXTRACT_RUN
    )
    return keyed.rows.select("merchant_pk", "merchant_id", "from_date")


def scd2_expire(spark: SparkSession, folder: str) -> DataFrame:
    """Return the existing versions that the merge would expire, with their new end dates."""
    export = Export(spark, folder)
    versions = expire_versions(
        export.read(DIM_MERCHANT), _build_new_merchant_versions(export), MERCHANT_SCD2
    )
    return shown_versions(versions.filter("expired").select(*DIM_MERCHANT.columns))


def scd2_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run only the merchant SCD2 merge and return the dimension with its audit timestamps."""
    warehouse = Export(spark, folder).working_copy(MERCHANTS, DIM_MERCHANT)
    with warehouse.transaction() as draft:
        merge_merchants(draft, EXTRACT_RUN)
    return warehouse.release().read(DIM_MERCHANT).withColumns(format_validity_dates())


def date_span_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return each merchant's first and last payment dates that have no valid version."""
    export = Export(spark, folder)
    payments = export.read(PAYMENTS).select(*MERCHANT_DAY_KEY).dropna()
    unmatched = with_merchant_key(payments, export).filter("merchant_fk IS NULL")
    return unmatched.groupBy("merchant_id").agg(
        F.min("payment_date").alias("first_date"),
        F.max("payment_date").alias("last_date"),
    )


def late_arriving_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return the placeholder versions needed to cover the full extract, ignoring the watermark."""
    export = Export(spark, folder)
    versions = export.read(DIM_MERCHANT)
    placeholders = build_placeholders(
        export.read(PAYMENTS), versions, MERCHANT_SCD2, "payment_date"
    )
    return shown_versions(
        placeholders.select("merchant_id", "from_date", "to_date", "row_count")
    )


def append_with_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Append placeholders stamped with the run time, then count versions by audit timestamp."""
    export = Export(spark, folder)
    warehouse = export.working_copy(DIM_MERCHANT)
    with warehouse.transaction() as draft:
        add_placeholders(draft, export.read(PAYMENTS), EXTRACT_RUN)
    versions = warehouse.release().read(DIM_MERCHANT)
    return versions.groupBy("date_created", "data_modified").agg(
        F.count("*").alias("versions")
    )


def date_casts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each version's dates as ISO strings, and the days from its start to its creation."""
    created_date = F.col("date_created").cast("date")
    versions = Export(spark, folder).read(DIM_MERCHANT)
    delay_days = F.datediff(created_date, "from_date").alias("stored_after_days")
    return shown_versions(
        versions.select("merchant_pk", "from_date", "to_date", delay_days)
    )
