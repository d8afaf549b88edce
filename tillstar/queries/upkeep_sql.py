"""DuckDB SQL equivalents of the ``upkeep`` queries."""

from tillstar.queries.common_sql import (
    CURRENT_VERSION_CTE,
    DETAILS,
    FACTS_CTE,
    IS_PLACEHOLDER,
    DAILY_RECORDS_CTE,
    VERSIONS_CTE,
    as_of_key_sql,
    cast_money,
)

REBUILT_HISTORY = f"""
WITH {DAILY_RECORDS_CTE}, {VERSIONS_CTE}
SELECT row_number() OVER (ORDER BY merchant_id, v.from_date) AS merchant_pk, merchant_id, {DETAILS},
    from_date::VARCHAR AS from_date, to_date::VARCHAR AS to_date
FROM versions v"""

CLEAN_TIMELINE = f"""
WITH stretches AS (
    SELECT merchant_id, first_day,
        lead(first_day) OVER (PARTITION BY merchant_id ORDER BY first_day) - 1 AS last_day
    FROM (
        SELECT merchant_id, from_date AS first_day FROM dim_merchant
        UNION SELECT merchant_id, to_date + 1 FROM dim_merchant)
), governed AS (
    SELECT s.*, merchant_pk, {DETAILS} FROM stretches s JOIN dim_merchant d
        ON d.merchant_id = s.merchant_id AND first_day BETWEEN from_date AND to_date
    QUALIFY 1 = row_number() OVER (
        PARTITION BY s.merchant_id, first_day ORDER BY {IS_PLACEHOLDER}, merchant_pk DESC)
), runs AS (
    SELECT *, last_day - sum(last_day - first_day + 1)
        OVER (PARTITION BY merchant_id, {DETAILS} ORDER BY first_day)::INT AS run
    FROM governed)
SELECT merchant_id, min(first_day)::VARCHAR AS from_date, max(last_day)::VARCHAR AS to_date,
    {DETAILS}, arg_min(merchant_pk, first_day) AS source_pk
FROM runs GROUP BY merchant_id, {DETAILS}, run"""

FILLED_PLACEHOLDERS = f"""
WITH {DAILY_RECORDS_CTE}
SELECT merchant_pk, p.merchant_id,
    if(ingestion_date IS NULL, 'unknown', r.merchant_name) AS merchant_name,
    if(ingestion_date IS NULL, 'unknown', r.address) AS address,
    if(ingestion_date IS NULL, 'unknown', r.phone_number) AS phone_number,
    if(ingestion_date IS NULL, 'unknown', r.email) AS email,
    ingestion_date AS record_date,
    (SELECT count(*) FROM fact_payments WHERE merchant_fk = merchant_pk) AS facts
FROM (SELECT * FROM dim_merchant WHERE {IS_PLACEHOLDER}) p
LEFT JOIN records r ON r.merchant_id = p.merchant_id
QUALIFY 1 = row_number() OVER (PARTITION BY merchant_pk ORDER BY
    if(ingestion_date >= from_date, ingestion_date, NULL) NULLS LAST, ingestion_date DESC)"""

CURRENT_MERCHANTS = f"""
WITH {DAILY_RECORDS_CTE}, {CURRENT_VERSION_CTE}, newest AS (
    SELECT * FROM records
    QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY merchant_id)
), written AS (
    SELECT n.merchant_id, n.merchant_name, n.address, n.phone_number, n.email,
        ingestion_date AS since_date, if(from_date IS NULL, 'insert', 'update') AS action
    FROM newest n LEFT JOIN current_version c ON c.merchant_id = n.merchant_id
    WHERE from_date IS NULL OR ingestion_date >= from_date
        AND [n.merchant_name, n.address, n.phone_number, n.email]
        IS DISTINCT FROM [c.merchant_name, c.address, c.phone_number, c.email])
SELECT * FROM written
UNION ALL
SELECT merchant_id, {DETAILS}, from_date, 'keep'
FROM current_version ANTI JOIN written USING (merchant_id)"""

MISKEYED_FACTS = f"""
WITH {FACTS_CTE}
SELECT * FROM (
    SELECT payment_id, payment_date, merchant_id, merchant_fk AS old_merchant_fk,
        {as_of_key_sql("f")} AS new_merchant_fk
    FROM owned f)
WHERE new_merchant_fk IS DISTINCT FROM old_merchant_fk"""

DEDUPLICATED_FACTS = f"""
SELECT payment_id, merchant_fk, payment_method_fk, payment_status_fk, payment_date, payment_amount,
    count(*) OVER copies - 1 AS removed_rows,
    {cast_money("sum(payment_amount) OVER copies - payment_amount")} AS removed_amount
FROM fact_payments
WINDOW copies AS (PARTITION BY payment_id)
QUALIFY 1 = row_number() OVER (copies ORDER BY
    sys_loading_date DESC, payment_date DESC, merchant_fk DESC, payment_method_fk DESC,
    payment_status_fk DESC, payment_amount DESC, ingestion_date DESC)"""
