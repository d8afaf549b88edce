"""CTEs and SQL fragments shared by the DuckDB reference queries."""

DETAILS = "merchant_name, address, phone_number, email"
OPEN_END = "DATE '2999-12-31'"
RUN_TIME = "TIMESTAMP '2024-04-01 02:00:00'"
TO_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
IS_PLACEHOLDER = (
    f"coalesce([{DETAILS}] = ['unknown', 'unknown', 'unknown', 'unknown'], false)"
)
IS_COMPLETE = """(merchant_id IS NOT NULL AND payment_amount IS NOT NULL
    AND payment_method IS NOT NULL AND status IS NOT NULL AND payment_date IS NOT NULL)"""


def cast_money(amount: str) -> str:
    return f"CAST(coalesce({amount}, 0) AS DECIMAL(20, 2))"


def kpis(condition: str = "true") -> str:
    """Build the four KPI aggregate expressions over rows matching ``condition``."""
    is_rejected = f"{condition} AND status = 'Rejected'"
    return f"""
        count(payment_amount) FILTER ({condition}) AS payments_count,
        {cast_money(f"sum(payment_amount) FILTER ({condition})")} AS payments_amount,
        count(payment_amount) FILTER ({is_rejected}) AS rejected_payments_count,
        {cast_money(f"sum(payment_amount) FILTER ({is_rejected})")} AS rejected_payments_amount"""


def latest_payments_sql(
    source: str = "payments", where: str = "true", partition_by: str = "payment_id"
) -> str:
    """Build a subquery that selects the latest complete record for each payment."""
    return f"""(
        SELECT * FROM {source} WHERE {IS_COMPLETE} AND {where}
        QUALIFY 1 = row_number() OVER (PARTITION BY {partition_by} ORDER BY
            ingestion_date DESC NULLS LAST, merchant_id DESC, payment_amount DESC,
            payment_method DESC, status DESC, payment_date DESC, customer_id DESC NULLS LAST))"""


def daily_records_sql(source: str = "merchants") -> str:
    """Build a subquery that deduplicates records by merchant and ingestion date."""
    return f"""(
        SELECT * FROM {source} WHERE merchant_id IS NOT NULL AND ingestion_date IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY merchant_id, ingestion_date ORDER BY
            merchant_name DESC NULLS LAST, address DESC NULLS LAST,
            phone_number DESC NULLS LAST, email DESC NULLS LAST))"""


def as_of_key_sql(payment_alias: str) -> str:
    """Build a subquery for the surrogate key of the merchant version valid on the payment date."""
    return f"""(
        SELECT max(v.merchant_pk) FROM dim_merchant v WHERE v.merchant_id = {payment_alias}.merchant_id
        AND {payment_alias}.payment_date BETWEEN v.from_date AND v.to_date)"""


VOLUME = (
    f"count(payment_amount) AS facts, {cast_money('sum(payment_amount)')} AS amount"
)
LOOKUP_KEYS = """
    (SELECT min(payment_method_pk) FROM dim_payment_method
        WHERE payment_method_name = payment_method) AS payment_method_fk,
    (SELECT min(payment_status_pk) FROM dim_payment_status
        WHERE payment_status_name = status) AS payment_status_fk"""
WATERMARK = """(
    SELECT coalesce(max(to_ts)::DATE, DATE '2000-01-01') FROM manage_sources
    WHERE table_name = 'merchants.payments')"""
LATEST_PAYMENTS_CTE = f"kept AS {latest_payments_sql()}"
LOADED_PAYMENTS_CTE = f"""loaded AS (
    SELECT * FROM kept
    WHERE payment_date IN (SELECT payment_date FROM kept WHERE ingestion_date > {WATERMARK}))"""
DAILY_RECORDS_CTE = f"records AS {daily_records_sql()}"
CURRENT_VERSION_CTE = f"""current_version AS (
    SELECT * FROM dim_merchant WHERE to_date = {OPEN_END}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY merchant_id ORDER BY from_date DESC, merchant_pk DESC))"""
LATEST_NAME_CTE = """latest_name AS (
    SELECT merchant_id, merchant_name FROM dim_merchant
    QUALIFY 1 = row_number() OVER (
        PARTITION BY merchant_id ORDER BY to_date DESC, from_date DESC, merchant_pk DESC))"""
VERSIONS_CTE = f"""versions AS (
    SELECT merchant_id, {DETAILS}, ingestion_date AS from_date,
        coalesce(lead(ingestion_date) OVER (PARTITION BY merchant_id ORDER BY ingestion_date) - 1,
            {OPEN_END}) AS to_date
    FROM (
        SELECT * FROM records QUALIFY [{DETAILS}] IS DISTINCT FROM
            lag([{DETAILS}]) OVER (PARTITION BY merchant_id ORDER BY ingestion_date)))"""

# ``named`` joins every fact to its dimensions; ``owned`` keeps the facts with a matching merchant.
FACTS_CTE = """named AS (
    SELECT f.*, d.merchant_id, payment_method_name AS payment_method, payment_status_name AS status
    FROM fact_payments f
    LEFT JOIN dim_merchant d ON merchant_pk = merchant_fk
    LEFT JOIN dim_payment_method ON payment_method_pk = payment_method_fk
    LEFT JOIN dim_payment_status ON payment_status_pk = payment_status_fk
), owned AS (SELECT * FROM named WHERE merchant_id IS NOT NULL)"""
