"""DuckDB reference queries for ``audits``."""

from tillstar.queries.common_sql import (
    DETAILS,
    LATEST_PAYMENTS_CTE,
    LOOKUP_KEYS,
    OPEN_END,
    TO_LOWER,
    WATERMARK,
    latest_payments_sql,
    cast_money,
)
from tillstar.queries.landing_sql import parsed_delivery_sql
from tillstar.schema import MERCHANTS, PAYMENTS

_MIRROR_FIELDS = [
    (table.name, field) for table in (PAYMENTS, MERCHANTS) for field in table.fields
]

COLUMN_VIOLATIONS = (
    f"WITH {parsed_delivery_sql(PAYMENTS)}, {parsed_delivery_sql(MERCHANTS)} "
    + " UNION ALL ".join(
        f"""SELECT '{table}' AS source, '{field.name}' AS column_name, {field.required} AS required,
        count(*) AS checked, count(*) - count({field.name}_text) AS "nulls",
        count({field.name}_text) - count({field.name}) AS invalid,
        invalid + if(required, "nulls", 0) AS violations
    FROM split_{table}"""
        for table, field in _MIRROR_FIELDS
    )
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{key}' AS column_name, {key}::VARCHAR AS key_value,
        count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows
    FROM {table} whole_row GROUP BY {key} HAVING count(*) > 1"""
    for table, key in (
        ("payments", "payment_id"),
        ("fact_payments", "payment_id"),
        ("dim_merchant", "merchant_pk"),
        ("dim_payment_method", "payment_method_pk"),
        ("dim_payment_method", "payment_method_name"),
        ("dim_payment_status", "payment_status_pk"),
        ("dim_payment_status", "payment_status_name"),
        ("manage_sources", "table_id"),
    )
)

ORPHANED_FACTS = " UNION ALL ".join(
    f"""SELECT payment_id, payment_date, payment_amount,
        '{name}_fk' AS fk_column, {name}_fk AS fk_value
    FROM fact_payments WHERE {name}_fk NOT IN (SELECT {name}_pk FROM dim_{name})"""
    for name in ("merchant", "payment_method", "payment_status")
)

COLUMN_PROFILES = " UNION ALL ".join(
    f"""(WITH texts AS (SELECT {field.name}::VARCHAR AS text FROM {table}), top AS (
        SELECT text, count(*) AS uses FROM texts WHERE text IS NOT NULL
        GROUP BY text ORDER BY uses DESC, text LIMIT 1)
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
        count(*) - count(text) AS "nulls", count(DISTINCT text) AS distinct_values,
        max(length(text))::INT AS max_length, (SELECT text FROM top) AS top_value,
        coalesce((SELECT uses FROM top), 0) AS top_count
    FROM texts)""" for table, field in _MIRROR_FIELDS
)

HISTORY_FINDINGS = f"""
WITH compared AS (
    SELECT *,
        max(to_date) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
        [{DETAILS}] IS NOT DISTINCT FROM lag([{DETAILS}]) OVER history AS repeats,
        bool_or(to_date = {OPEN_END})
            OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later_open
    FROM dim_merchant WHERE from_date <= to_date
    WINDOW history AS (PARTITION BY merchant_id ORDER BY from_date, merchant_pk))
SELECT merchant_pk, 'empty' AS finding, merchant_id, NULL::INT AS days
FROM dim_merchant WHERE to_date < from_date
UNION ALL
SELECT merchant_pk, 'overlap', merchant_id, (least(to_date, reach) - from_date + 1)::INT
FROM compared WHERE from_date <= reach
UNION ALL
SELECT merchant_pk, 'gap', merchant_id, (from_date - reach - 1)::INT
FROM compared WHERE from_date > reach + 1
UNION ALL
SELECT merchant_pk, 'unchanged', merchant_id, NULL FROM compared WHERE repeats
UNION ALL
SELECT merchant_pk, 'extra_open', merchant_id, NULL
FROM compared WHERE to_date = {OPEN_END} AND later_open"""

RESOLVED_KEYS = f"""
SELECT payment_id, merchant_id, payment_date, coalesce(highest, -1) AS merchant_fk, matches,
    {LOOKUP_KEYS}
FROM payments p, LATERAL (
    SELECT max(merchant_pk) AS highest, count(*) AS matches FROM dim_merchant d
    WHERE d.merchant_id = p.merchant_id AND payment_date BETWEEN from_date AND to_date)"""

RELOAD_PREVIEW = f"""
WITH lost AS (SELECT * FROM fact_payments ANTI JOIN payments USING (payment_id))
SELECT payment_date, count(*) AS delta_rows, max(ingestion_date) AS high_mark,
    (SELECT count(*) FROM payments o WHERE o.payment_date = p.payment_date) AS extract_rows,
    (SELECT count(*) FROM fact_payments o WHERE o.payment_date = p.payment_date) AS stored_facts,
    (SELECT count(*) FROM lost o WHERE o.payment_date = p.payment_date) AS lost_facts,
    (SELECT {cast_money("sum(o.payment_amount)")} FROM lost o WHERE o.payment_date = p.payment_date)
        AS lost_amount
FROM payments p WHERE ingestion_date > {WATERMARK} AND payment_date IS NOT NULL
GROUP BY payment_date"""

SKIPPED_PAYMENTS = f"""
WITH {LATEST_PAYMENTS_CTE}
SELECT payment_id, merchant_id, payment_date, payment_amount, ingestion_date,
    if(ingestion_date IS NULL, 'no_ingestion_date', 'behind_watermark') AS reason
FROM kept
WHERE payment_date NOT IN (SELECT payment_date FROM kept WHERE ingestion_date > {WATERMARK})
    AND payment_id NOT IN (SELECT payment_id FROM fact_payments)"""

RECONCILIATION = f"""
WITH stored AS (
    SELECT payment_date, payment_id, count(*) AS copies, sum(payment_amount) AS amount
    FROM fact_payments GROUP BY ALL)
SELECT payment_date,
    count(payment_amount) AS source_rows, {cast_money("sum(payment_amount)")} AS source_amount,
    coalesce(sum(copies), 0)::BIGINT AS fact_rows, {cast_money("sum(amount)")} AS fact_amount,
    count(*) FILTER (copies IS NULL) AS missing_ids,
    count(*) FILTER (payment_amount IS NULL) AS extra_ids,
    count(payment_amount) FILTER (copies > 1 OR amount != payment_amount) AS differing_ids,
    missing_ids + extra_ids + differing_ids = 0 AS balanced
FROM {latest_payments_sql(where=f"ingestion_date <= {WATERMARK}")}
FULL JOIN stored USING (payment_date, payment_id)
GROUP BY payment_date"""

SPELLING_VARIANTS = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {column} AS variant,
        first_value({column}) OVER (
            PARTITION BY translate(trim({column}, ' '), {TO_LOWER})
            ORDER BY count(*) DESC, {column}) AS usual,
        count(*) AS row_count, {cast_money("sum(payment_amount)")} AS amount
    FROM payments GROUP BY {column} QUALIFY variant != usual"""
    for column in ("merchant_id", "payment_method", "status")
)
