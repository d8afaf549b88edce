"""The streaming jobs, fed with an export in waves and restarted between them."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.dates import format_validity_dates
from tillstar.functions.figures import total
from tillstar.operators.keys import with_lookup_names
from tillstar.plans.landing import PAYMENTS_WITH_FILE_NAME
from tillstar.queries.periods import EXTRACT_AS_OF, EXTRACT_RUN
from tillstar.schema import (
    DIMENSIONS,
    FACT_PAYMENTS,
    KPI_REQUESTS,
    MERCHANTS,
    PAYMENTS,
    PAYMENTS_CSV,
    STAR_TABLES,
)
from tillstar.sources.export import Export
from tillstar.streaming import merchants, payments, requests
from tillstar.streaming.replay import create_delivery_feed, create_table_feed, replay


def stream_payment_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest payment files as they arrive; return totals by file and payment date."""
    export = Export(spark, folder)
    warehouse = export.working_copy()
    feed = create_delivery_feed(export.read(PAYMENTS_CSV))
    replay(lambda: payments.start_landing(feed.inbox, warehouse), feed)
    landed_df = warehouse.release().read(PAYMENTS_WITH_FILE_NAME)
    return landed_df.groupBy("file_name", "payment_date").agg(
        F.count("*").alias("landed_rows"),
        F.count_distinct("payment_id").alias("payment_ids"),
        total("payment_amount").alias("amount"),
    )


def stream_fact_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed payments and corrections into an empty fact table; return its final rows."""
    export = Export(spark, folder)
    warehouse = export.working_copy(*DIMENSIONS)
    feed, stream = create_table_feed(export, PAYMENTS)
    replay(
        lambda: payments.start_fact_upsert(stream, warehouse, lambda: EXTRACT_RUN), feed
    )
    release = warehouse.release()
    return with_lookup_names(release.read(FACT_PAYMENTS), release).select(
        "payment_id",
        "merchant_fk",
        "payment_method",
        "status",
        "payment_date",
        "payment_amount",
    )


def stream_trailing_kpis(
    spark: SparkSession, folder: str, as_of: date = EXTRACT_AS_OF
) -> DataFrame:
    """Update the trailing KPIs from the payment stream; return their final state."""
    export = Export(spark, folder)
    warehouse = export.working_copy()
    feed, stream = create_table_feed(export, PAYMENTS)
    replay(lambda: payments.start_live_kpis(stream, warehouse, lambda: as_of), feed)
    return warehouse.release().read(payments.LIVE_KPIS)


def stream_merchant_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the merchant records out of order; return the resulting SCD2 history."""
    export = Export(spark, folder)
    warehouse = export.working_copy()
    feed, stream = create_table_feed(export, MERCHANTS)
    replay(lambda: merchants.start_history(stream, warehouse), feed)
    return merchants.read_merchant_history(warehouse.release()).withColumns(
        format_validity_dates()
    )


def stream_late_merchant_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match the payment and merchant streams; return payments with a late or missing merchant."""
    export = Export(spark, folder)
    warehouse = export.working_copy()
    feeds, streams = zip(
        create_table_feed(export, PAYMENTS), create_table_feed(export, MERCHANTS)
    )
    replay(lambda: merchants.start_matching(*streams, warehouse), *feeds)
    return merchants.compute_payment_wait_times(warehouse.release())


def stream_request_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Process the logged KPI requests as a stream; return the stored responses."""
    export = Export(spark, folder)
    warehouse = export.working_copy(*STAR_TABLES)
    feed, stream = create_table_feed(export, KPI_REQUESTS)
    replay(lambda: requests.start_answering(stream, warehouse), feed)
    return warehouse.release().read(requests.ANSWERS)
