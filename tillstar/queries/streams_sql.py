"""DuckDB SQL equivalents of the queries in ``streams``, treating all input as a single batch."""

from tillstar.queries.common_sql import (
    DETAILS,
    LATEST_PAYMENTS_CTE,
    DAILY_RECORDS_CTE,
    VERSIONS_CTE,
    as_of_key_sql,
    kpis,
    cast_money,
)
from tillstar.queries.kpis_sql import REQUEST_KPIS_CTE
from tillstar.queries.landing_sql import parsed_delivery_sql
from tillstar.schema import PAYMENTS

LANDED_BY_FILE = f"""
WITH {parsed_delivery_sql(PAYMENTS)}
SELECT file_name, payment_date, count(*) AS landed_rows, count(DISTINCT payment_id) AS payment_ids,
    {cast_money("sum(payment_amount)")} AS amount
FROM sound_payments GROUP BY ALL"""

UPSERTED_FACTS = f"""
WITH {LATEST_PAYMENTS_CTE}
SELECT payment_id, coalesce({as_of_key_sql("p")}, -1) AS merchant_fk, payment_method, status,
    payment_date, payment_amount
FROM kept p"""

LIVE_KPIS = f"""
WITH {LATEST_PAYMENTS_CTE}
SELECT merchant_id, {kpis()} FROM kept WHERE payment_date >= DATE '2024-03-24' GROUP BY ALL"""

STREAMED_HISTORY = f"""
WITH {DAILY_RECORDS_CTE}, {VERSIONS_CTE}
SELECT merchant_id, from_date::VARCHAR AS from_date, to_date::VARCHAR AS to_date, {DETAILS}
FROM versions"""

PAYMENT_WAITS = """
SELECT payment_id, merchant_id, received_on, known_on, (known_on - received_on)::INT AS waited_days,
    if(known_on IS NULL, 'waiting', 'released') AS state
FROM (SELECT payment_id, merchant_id, min(ingestion_date) AS received_on FROM payments GROUP BY ALL)
LEFT JOIN (SELECT merchant_id, min(ingestion_date) AS known_on FROM merchants GROUP BY ALL)
    USING (merchant_id)
WHERE merchant_id IS NOT NULL AND received_on IS NOT NULL
    AND (known_on IS NULL OR known_on > received_on)"""

REQUEST_KPIS = f"""
WITH {REQUEST_KPIS_CTE} SELECT * EXCLUDE (endpoint, merchant_id, requested_at) FROM asked"""
