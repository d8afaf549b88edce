"""DuckDB SQL equivalents of the ``fact_steps`` queries."""

from tillstar.queries.common_sql import (
    LATEST_PAYMENTS_CTE,
    LOADED_PAYMENTS_CTE,
    LOOKUP_KEYS,
    RUN_TIME,
    VERSIONS_CTE,
    VOLUME,
    WATERMARK,
    as_of_key_sql,
    daily_records_sql,
)
from tillstar.queries.loads_sql import DELIVERY_CTES, IS_REPLACED, LOAD_COUNTS
from tillstar.schema import METHOD_LOOKUP, STATUS_LOOKUP, LookupDimension

_IS_NEW = f"ingestion_date > {WATERMARK}"
_IS_NEW_ON_INITIAL_LOAD = "ingestion_date > DATE '2000-01-01'"

SEEDED_CONTROL = f"""
SELECT 1::BIGINT AS table_id, 'merchants.payments' AS table_name,
    TIMESTAMP '2000-01-01' AS from_ts, TIMESTAMP '2000-01-01' AS to_ts,
    {RUN_TIME} AS sys_loading_date, count(*) AS new_rows
FROM payments WHERE {_IS_NEW_ON_INITIAL_LOAD}"""

WATERMARK_ROW_COUNTS = f"""
SELECT {WATERMARK} AS watermark, count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new IS NULL) AS undated_rows
FROM (SELECT {_IS_NEW} AS is_new FROM payments)"""

NEW_ROWS = f"SELECT * FROM payments WHERE {_IS_NEW}"

HIGH_WATERMARK = f"SELECT max(ingestion_date) AS high_mark FROM ({NEW_ROWS})"

CHANGED_DATES = f"""
SELECT payment_date, count(*) AS new_rows FROM ({NEW_ROWS})
WHERE payment_date IS NOT NULL GROUP BY payment_date"""

ROWS_OF_CHANGED_DATES = (
    f"SELECT * FROM payments SEMI JOIN ({CHANGED_DATES}) USING (payment_date)"
)

LATEST_PAYMENTS = f"WITH {LATEST_PAYMENTS_CTE} SELECT * EXCLUDE customer_id FROM kept"

PAYMENT_LOOKUP_KEYS = (
    f"SELECT payment_id, payment_method, status, {LOOKUP_KEYS} FROM payments"
)

ROWS_WITH_MERCHANT_KEY = f"""
SELECT payment_id, merchant_id, payment_date, {as_of_key_sql("p")} AS merchant_pk FROM payments p"""

MATCHED_ROWS = f"SELECT * FROM ({ROWS_WITH_MERCHANT_KEY}) WHERE merchant_pk IS NOT NULL"

ROWS_BY_KEY = f"""
SELECT coalesce(merchant_pk, -1) AS merchant_fk, count(*) AS row_count
FROM ({ROWS_WITH_MERCHANT_KEY}) GROUP BY ALL"""

STAGED_FACTS = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}
SELECT payment_id, merchant_id, payment_date, payment_amount,
    coalesce({as_of_key_sql("p")}, -1) AS merchant_fk, {LOOKUP_KEYS}
FROM loaded p"""

UNMATCHED_PAYMENTS = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}
SELECT payment_id, merchant_id, payment_date, payment_amount
FROM loaded p WHERE {as_of_key_sql("p")} IS NULL"""


def _extended_keys_sql(lookup: LookupDimension) -> str:
    """Build SQL for the name-to-key mapping, extended with new names from matched payments."""
    table_name = lookup.table.name
    return f"""(
    SELECT {lookup.label} AS {lookup.source}, min({lookup.key}) AS {lookup.foreign_key}
    FROM {table_name} GROUP BY ALL
    UNION ALL
    SELECT name,
        (SELECT coalesce(max({lookup.key}), 0) FROM {table_name}) + row_number() OVER (ORDER BY name)
    FROM (SELECT {lookup.source} AS name FROM covered EXCEPT SELECT {lookup.label} FROM {table_name}))"""


PROJECTED_FACTS = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}, covered AS (
    SELECT * FROM (SELECT *, {as_of_key_sql("p")} AS merchant_fk FROM loaded p)
    WHERE merchant_fk IS NOT NULL)
SELECT payment_id, merchant_fk, payment_method_fk, payment_status_fk, payment_date, payment_amount,
    {RUN_TIME}::DATE AS ingestion_date, {RUN_TIME} AS sys_loading_date
FROM covered JOIN {_extended_keys_sql(METHOD_LOOKUP)} USING (payment_method)
JOIN {_extended_keys_sql(STATUS_LOOKUP)} USING (status)"""

RETAINED_FACTS = f"WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE} SELECT * FROM fact_payments WHERE NOT {IS_REPLACED}"

REBUILT_DATES = f"WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE} SELECT payment_date, {VOLUME} FROM loaded GROUP BY ALL"

ADVANCED_CONTROL = f"""
SELECT table_id, table_name, if(mark IS NULL, from_ts, to_ts) AS from_ts,
    coalesce(mark, to_ts) AS to_ts, sys_loading_date
FROM (
    SELECT *, if(table_name = 'merchants.payments', ({HIGH_WATERMARK})::TIMESTAMP, NULL) AS mark
    FROM manage_sources)"""

WRITTEN_ROWS = f"""
SELECT unnest(['dim_payment_method', 'dim_payment_status', 'fact_payments', 'fact_payments'])
        AS table_name,
    unnest(['insert', 'insert', 'delete', 'insert']) AS action,
    unnest([methods_added, statuses_added, facts_deleted, facts_inserted]) AS row_count
FROM ({LOAD_COUNTS})"""

TABLE_SIZES = f"""
WITH {DELIVERY_CTES}, records AS {daily_records_sql("sound_merchants")}, {VERSIONS_CTE}, loaded AS (
    SELECT * FROM kept
    WHERE payment_date IN (SELECT payment_date FROM kept WHERE {_IS_NEW_ON_INITIAL_LOAD})
), named AS (SELECT * FROM loaded UNION ALL SELECT * FROM sound_payments WHERE {_IS_NEW_ON_INITIAL_LOAD})
SELECT 'merchants' AS table_name, count(*) AS row_count FROM sound_merchants
UNION ALL SELECT 'payments', count(*) FROM sound_payments
UNION ALL SELECT 'manage_sources', 1
UNION ALL SELECT 'dim_payment_method', count(DISTINCT payment_method) FROM named
UNION ALL SELECT 'dim_payment_status', count(DISTINCT status) FROM named
UNION ALL SELECT 'fact_payments', count(*) FROM loaded
UNION ALL SELECT 'dim_merchant', (SELECT count(*) FROM versions) + count(DISTINCT merchant_id)
FROM loaded p ANTI JOIN versions v ON v.merchant_id = p.merchant_id AND from_date <= payment_date"""
