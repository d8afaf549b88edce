"""DuckDB SQL equivalents of the queries in ``loads``."""

from tillstar.queries.common_sql import (
    CURRENT_VERSION_CTE,
    DETAILS,
    FACTS_CTE,
    IS_COMPLETE,
    LATEST_PAYMENTS_CTE,
    LOADED_PAYMENTS_CTE,
    OPEN_END,
    DAILY_RECORDS_CTE,
    VERSIONS_CTE,
    VOLUME,
    WATERMARK,
    as_of_key_sql,
    daily_records_sql,
    kpis,
    latest_payments_sql,
    cast_money,
)
from tillstar.queries.landing_sql import parsed_delivery_sql
from tillstar.schema import LOOKUPS, MERCHANTS, PAYMENTS, LookupDimension

DELIVERY_CTES = f"{parsed_delivery_sql(PAYMENTS)}, {parsed_delivery_sql(MERCHANTS)}, kept AS {latest_payments_sql('sound_payments')}"
IS_REPLACED = """(payment_date IN (SELECT payment_date FROM loaded)
    OR payment_id IN (SELECT payment_id FROM loaded))"""
_MAX_MERCHANT_KEY = "(SELECT coalesce(max(merchant_pk), 0) FROM dim_merchant)"

NIGHTLY_FACTS = f"""
WITH {DELIVERY_CTES}, {LOADED_PAYMENTS_CTE}
SELECT payment_id, merchant_id, payment_method, status, payment_date, payment_amount,
    {as_of_key_sql("p")} IS NULL AND (
        merchant_id IN (SELECT merchant_id FROM dim_merchant WHERE to_date = {OPEN_END})
        OR NOT EXISTS (
            SELECT 1 FROM sound_merchants m
            WHERE m.merchant_id = p.merchant_id AND m.ingestion_date <= p.payment_date)
    ) AS inferred
FROM loaded p"""

FIRST_LOAD_FACTS = f"""
WITH {DELIVERY_CTES}, records AS {daily_records_sql("sound_merchants")}
SELECT payment_id, p.merchant_id,
    if(r.merchant_id IS NULL, 'unknown', merchant_name) AS merchant_name,
    if(r.merchant_id IS NULL, 'unknown', address) AS address,
    if(r.merchant_id IS NULL, 'unknown', phone_number) AS phone_number,
    if(r.merchant_id IS NULL, 'unknown', email) AS email,
    payment_method, status, payment_date, payment_amount
FROM kept p
ASOF LEFT JOIN records r ON r.merchant_id = p.merchant_id AND p.payment_date >= r.ingestion_date
WHERE payment_date IN (SELECT payment_date FROM kept WHERE ingestion_date > DATE '2000-01-01')"""

FACTS_BY_DATE_AFTER_LOAD = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}
SELECT payment_date, {VOLUME},
    greatest({WATERMARK}, (SELECT max(ingestion_date) FROM kept)) AS watermark
FROM (
    SELECT payment_date, payment_amount FROM loaded UNION ALL
    SELECT payment_date, payment_amount FROM fact_payments WHERE NOT {IS_REPLACED})
GROUP BY payment_date"""

# ``opened`` holds the new SCD2 versions; ``merged`` holds existing ones, closed where superseded.
MERGE_CTES = f"""{DAILY_RECORDS_CTE}, {CURRENT_VERSION_CTE}, changes AS (
    SELECT r.* FROM records r LEFT JOIN current_version c USING (merchant_id)
    WHERE c.from_date IS NULL OR r.ingestion_date >= c.from_date
    QUALIFY [r.merchant_name, r.address, r.phone_number, r.email] IS DISTINCT FROM coalesce(
        lag([r.merchant_name, r.address, r.phone_number, r.email])
            OVER (PARTITION BY merchant_id ORDER BY ingestion_date),
        if(c.from_date IS NULL, NULL, [c.merchant_name, c.address, c.phone_number, c.email]))
), opened AS (
    SELECT {_MAX_MERCHANT_KEY} + row_number() OVER (ORDER BY merchant_id, ingestion_date) AS merchant_pk,
        merchant_id, {DETAILS}, ingestion_date::VARCHAR AS from_date,
        coalesce(lead(ingestion_date) OVER (PARTITION BY merchant_id ORDER BY ingestion_date) - 1,
            {OPEN_END})::VARCHAR AS to_date
    FROM changes
), merged AS (
    SELECT merchant_pk, merchant_id, {DETAILS}, from_date::VARCHAR AS from_date,
        least(to_date, (
            SELECT min(ingestion_date) - 1 FROM changes c WHERE c.merchant_id = d.merchant_id
        ))::VARCHAR AS to_date
    FROM dim_merchant d)"""

MERGED_HISTORY = (
    f"WITH {MERGE_CTES} SELECT * FROM merged UNION ALL SELECT * FROM opened"
)


def extended_lookup(lookup: LookupDimension) -> str:
    table_name = lookup.table.name
    return f"""
    SELECT '{lookup.source}' AS dimension, {lookup.key} AS member_pk,
        {lookup.label} AS member_name, false AS added
    FROM {table_name}
    UNION ALL
    SELECT '{lookup.source}',
        (SELECT coalesce(max({lookup.key}), 0) FROM {table_name}) + row_number() OVER (ORDER BY name),
        name, true
    FROM (
        SELECT {lookup.source} AS name FROM payments
        WHERE ingestion_date > {WATERMARK} AND {lookup.source} IS NOT NULL
        EXCEPT SELECT {lookup.label} FROM {table_name})"""


EXTENDED_LOOKUPS = " UNION ALL ".join(map(extended_lookup, LOOKUPS))


def placeholders_sql(date_predicate: str) -> str:
    """Build SQL for placeholder merchant versions for unmatched payments on the selected dates."""
    return f"""
WITH uncovered AS (
    SELECT merchant_id, payment_date, count(*) AS payment_rows,
        lag(payment_date) OVER (PARTITION BY merchant_id ORDER BY payment_date) AS previous
    FROM payments p
    WHERE merchant_id IS NOT NULL AND {as_of_key_sql("p")} IS NULL
        AND {date_predicate}
    GROUP BY merchant_id, payment_date
), split AS (
    SELECT *, EXISTS (
        SELECT 1 FROM dim_merchant d WHERE d.merchant_id = u.merchant_id AND from_date <= to_date
        AND from_date < payment_date AND to_date > previous) AS after_version
    FROM uncovered u
), gaps AS (
    SELECT *, sum(after_version::INT) OVER (PARTITION BY merchant_id ORDER BY payment_date) AS gap
    FROM split)
SELECT {_MAX_MERCHANT_KEY} + row_number() OVER (ORDER BY merchant_id, gap) AS merchant_pk, merchant_id,
    'unknown' AS merchant_name, 'unknown' AS address, 'unknown' AS phone_number, 'unknown' AS email,
    min(payment_date)::VARCHAR AS from_date, max(payment_date)::VARCHAR AS to_date,
    sum(payment_rows)::BIGINT AS payment_rows
FROM gaps GROUP BY merchant_id, gap"""


NEW_PLACEHOLDERS = placeholders_sql(
    f"payment_date IN (SELECT payment_date FROM payments WHERE ingestion_date > {WATERMARK})"
)

FACTS_AFTER_LOAD = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}, {FACTS_CTE}
SELECT payment_id, coalesce({as_of_key_sql("p")}, -1) AS merchant_fk, payment_method, status,
    payment_date, payment_amount, DATE '2024-04-01' AS ingestion_date
FROM loaded p
UNION ALL
SELECT payment_id, merchant_fk, payment_method, status, payment_date, payment_amount, ingestion_date
FROM named WHERE NOT {IS_REPLACED}"""

LOAD_COUNTS = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}
SELECT (SELECT count(*) FROM payments WHERE NOT {IS_COMPLETE}) AS rows_quarantined,
    count(DISTINCT payment_method) FILTER (
        payment_method NOT IN (SELECT payment_method_name FROM dim_payment_method)
    ) AS methods_added,
    count(DISTINCT status) FILTER (
        status NOT IN (SELECT payment_status_name FROM dim_payment_status)) AS statuses_added,
    count(DISTINCT payment_date) AS dates_reloaded,
    (SELECT count(*) FROM fact_payments WHERE {IS_REPLACED}) AS facts_deleted,
    count(*) AS facts_inserted,
    {WATERMARK} AS watermark_before,
    greatest({WATERMARK}, max(ingestion_date)) AS watermark_after
FROM loaded"""


def _weekly_run_ctes(run: int) -> str:
    cutoff = f"DATE '2024-02-25' + {7 * run}"
    prev_watermark = f"(SELECT watermark FROM report{run - 1})"
    return f"""kept{run} AS {latest_payments_sql(where=f"ingestion_date <= {cutoff}")},
    loaded{run} AS (
        SELECT payment_id, payment_date, payment_amount, ingestion_date FROM kept{run}
        WHERE payment_date IN (SELECT payment_date FROM kept{run} WHERE ingestion_date > {prev_watermark})
    ), left{run} AS (
        SELECT * FROM facts{run - 1}
        WHERE payment_date NOT IN (SELECT payment_date FROM loaded{run})
            AND payment_id NOT IN (SELECT payment_id FROM loaded{run})
    ), facts{run} AS MATERIALIZED (
        SELECT * FROM left{run} UNION ALL SELECT * EXCLUDE ingestion_date FROM loaded{run}
    ), report{run} AS MATERIALIZED (
        SELECT {cutoff} AS cutoff, greatest({prev_watermark}, max(ingestion_date)) AS watermark,
            count(DISTINCT payment_date) AS dates_reloaded,
            (SELECT count(*) FROM facts{run - 1}) - (SELECT count(*) FROM left{run})
                AS facts_deleted,
            count(*) AS facts_inserted, (SELECT count(*) FROM facts{run}) AS facts,
            (SELECT {cast_money("sum(payment_amount)")} FROM facts{run}) AS amount
        FROM loaded{run})"""


WEEKLY_RUNS = f"""
WITH facts0 AS (SELECT payment_id, payment_date, payment_amount FROM payments WHERE false),
    report0 AS (SELECT DATE '2000-01-01' AS watermark),
    {", ".join(_weekly_run_ctes(run) for run in range(1, 6))}
{" UNION ALL ".join(f"SELECT * FROM report{run}" for run in range(1, 6))}"""

BACKFILLED_DATES = f"""
WITH {LATEST_PAYMENTS_CTE}, loaded AS (
    SELECT * FROM kept WHERE payment_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-14'
), fates AS (
    SELECT payment_date, payment_amount, 'inserted' AS fate FROM loaded
    UNION ALL
    SELECT payment_date, payment_amount, if(
        payment_date BETWEEN DATE '2024-02-01' AND DATE '2024-02-14'
        OR payment_id IN (SELECT payment_id FROM loaded), 'deleted', 'kept')
    FROM fact_payments)
SELECT payment_date, count(*) FILTER (fate = 'deleted') AS facts_deleted,
    count(*) FILTER (fate = 'inserted') AS facts_inserted,
    {cast_money("sum(payment_amount) FILTER (fate != 'inserted')")} AS amount_before,
    {cast_money("sum(payment_amount) FILTER (fate != 'deleted')")} AS amount_after
FROM fates GROUP BY payment_date HAVING facts_deleted + facts_inserted > 0"""

FACT_CHANGE_FEED = f"""
WITH {LATEST_PAYMENTS_CTE}, {FACTS_CTE}
SELECT k.payment_id,
    CASE WHEN count(f.payment_id) = 0 THEN 'insert'
        WHEN count(*) = 1 AND bool_and(
            f.payment_date = k.payment_date AND f.payment_amount = k.payment_amount
            AND f.merchant_id = k.merchant_id AND f.payment_method = k.payment_method
            AND f.status = k.status) THEN 'unchanged'
        ELSE 'update' END AS action,
    k.payment_date, k.payment_amount, count(f.payment_id) AS stored_facts,
    {cast_money("sum(f.payment_amount)")} AS stored_amount
FROM kept k LEFT JOIN named f ON f.payment_id = k.payment_id
GROUP BY k.payment_id, k.payment_date, k.payment_amount"""

DAILY_SUMMARY = f"WITH {LATEST_PAYMENTS_CTE} SELECT merchant_id, payment_date, {kpis()} FROM kept GROUP BY ALL"

EXTRACT_KPIS = f"""
WITH {LATEST_PAYMENTS_CTE}, {DAILY_RECORDS_CTE}, {VERSIONS_CTE}, figures AS (
    SELECT merchant_id, {kpis("payment_date >= DATE '2024-03-24'")}
    FROM kept FULL JOIN (SELECT DISTINCT merchant_id FROM records) USING (merchant_id)
    GROUP BY ALL)
SELECT f.merchant_id, if(v.merchant_id IS NULL, 'unknown', v.merchant_name) AS merchant_name,
    (SELECT count(*) FROM versions o WHERE o.merchant_id = f.merchant_id) AS versions,
    f.* EXCLUDE merchant_id
FROM figures f LEFT JOIN versions v ON v.merchant_id = f.merchant_id AND to_date = {OPEN_END}"""

NET_FACT_CHANGES = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}
SELECT payment_id, payment_date, payment_amount, sum(sign)::BIGINT AS change
FROM (
    SELECT payment_id, payment_date, payment_amount, 1 AS sign FROM loaded
    UNION ALL
    SELECT payment_id, payment_date, payment_amount, -1 FROM fact_payments WHERE {IS_REPLACED})
GROUP BY ALL HAVING change != 0"""
