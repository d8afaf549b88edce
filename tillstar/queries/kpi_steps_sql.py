"""DuckDB SQL equivalents of the ``kpi_steps`` queries."""

from tillstar.queries.common_sql import DETAILS, FACTS_CTE, VOLUME
from tillstar.queries.kpis_sql import IN_WEEK, MERCHANT_KPIS

FOUND_MERCHANTS = """
SELECT merchant_id, request_id,
    EXISTS (SELECT 1 FROM dim_merchant d WHERE d.merchant_id = r.merchant_id) AS found
FROM kpi_requests r"""

FIRST_ISSUED_VERSIONS = f"""
SELECT merchant_id, merchant_pk, {DETAILS} FROM dim_merchant
QUALIFY merchant_pk = min(merchant_pk) OVER (PARTITION BY merchant_id)"""

REJECTED_FACTS = """
SELECT * FROM fact_payments WHERE payment_status_fk IN (
    SELECT payment_status_pk FROM dim_payment_status WHERE payment_status_name = 'Rejected')"""

RECENT_FACTS = f"SELECT * FROM fact_payments WHERE {IN_WEEK}"

DAILY_COUNTS = f"""
WITH {FACTS_CTE}
SELECT payment_date, count(*) AS facts, count(*) FILTER (status = 'Rejected') AS rejected_facts
FROM named WHERE {IN_WEEK} GROUP BY payment_date"""

DAILY_AMOUNTS = f"""
WITH {FACTS_CTE}
SELECT payment_date, sum(payment_amount)::DECIMAL(20, 2) AS amount,
    (sum(payment_amount) FILTER (status = 'Rejected'))::DECIMAL(20, 2) AS rejected_amount
FROM named WHERE {IN_WEEK} GROUP BY payment_date"""

AMOUNT_TEXTS = f"""
SELECT merchant_id, if(payments_count = 0, '0', payments_amount::VARCHAR) AS payments_amount,
    if(rejected_payments_count = 0, '0', rejected_payments_amount::VARCHAR)
        AS rejected_payments_amount
FROM ({MERCHANT_KPIS})"""

PAYMENT_COUNTS = f"SELECT merchant_id, payments_count FROM ({MERCHANT_KPIS})"

PAYMENT_AMOUNTS = f"SELECT merchant_id, payments_amount FROM ({MERCHANT_KPIS})"

REJECTED_COUNTS = f"SELECT merchant_id, rejected_payments_count FROM ({MERCHANT_KPIS})"

REJECTED_AMOUNTS = (
    f"SELECT merchant_id, rejected_payments_amount FROM ({MERCHANT_KPIS})"
)

MEMBER_VOLUMES = " UNION ALL ".join(
    f"""SELECT {dim}_pk AS member_pk, 'dim_{dim}' AS dimension, {VOLUME}
    FROM dim_{dim} LEFT JOIN fact_payments ON {dim}_fk = {dim}_pk GROUP BY {dim}_pk"""
    for dim in ("merchant", "payment_method", "payment_status")
)
