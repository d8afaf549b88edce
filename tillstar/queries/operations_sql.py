"""DuckDB SQL equivalents of the queries in ``operations``."""

from tillstar.queries.common_sql import (
    FACTS_CTE,
    LATEST_PAYMENTS_CTE,
    LOADED_PAYMENTS_CTE,
    LOOKUP_KEYS,
    VOLUME,
    as_of_key_sql,
    kpis,
    latest_payments_sql,
    cast_money,
)
from tillstar.queries.landing_sql import parsed_delivery_sql
from tillstar.queries.loads_sql import IS_REPLACED
from tillstar.schema import PAYMENTS

_AFTER_LOAD_CTES = f"""{LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}, after_load AS (
    SELECT payment_id, payment_date, payment_amount, true AS is_new FROM loaded UNION ALL
    SELECT payment_id, payment_date, payment_amount, false FROM fact_payments
    WHERE NOT {IS_REPLACED})"""

GUARDED_DATES = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}, dates AS (
    SELECT payment_date, count(payment_id) AS stored_facts, any_value(coming) AS coming,
        count(payment_id) FILTER (payment_id NOT IN (SELECT payment_id FROM loaded)) AS lost_facts
    FROM (SELECT payment_date, count(*) AS coming FROM loaded GROUP BY ALL)
    LEFT JOIN fact_payments USING (payment_date) GROUP BY payment_date)
SELECT payment_date, stored_facts, lost_facts, 2 * lost_facts > stored_facts AS blocking,
    NOT bool_or(blocking) OVER () AS published,
    if(published, coming, stored_facts) AS facts_after, coming AS facts_forced
FROM dates"""

DATES_AFTER_MIXED_DELIVERIES = f"""
WITH {_AFTER_LOAD_CTES}, {parsed_delivery_sql(PAYMENTS)}, merged AS {latest_payments_sql("sound_payments")}
SELECT payment_date, {VOLUME}, facts AS summary_facts, amount AS summary_amount
FROM (
    SELECT payment_date, payment_amount FROM merged UNION ALL
    SELECT payment_date, payment_amount FROM after_load ANTI JOIN merged USING (payment_id))
GROUP BY payment_date"""

FACTS_BY_STAGE = f"""
WITH {_AFTER_LOAD_CTES}
SELECT 'empty' AS stage, {VOLUME}, count(*) AS stamped_facts FROM fact_payments WHERE false
UNION ALL SELECT 'imported', {VOLUME}, count(*) FROM fact_payments
UNION ALL SELECT 'loaded', {VOLUME}, count(*) FILTER (is_new) FROM after_load"""

SINGLE_MERCHANT_KPIS = f"""
WITH {LATEST_PAYMENTS_CTE}, {LOADED_PAYMENTS_CTE}, {FACTS_CTE}, asked AS (
    SELECT merchant_id, count(*) AS n FROM kpi_requests WHERE merchant_id IS NOT NULL GROUP BY ALL
), ids AS (
    SELECT 'nobody' AS merchant_id
    UNION (SELECT merchant_id FROM asked ORDER BY n DESC, merchant_id LIMIT 1)
    UNION (SELECT merchant_id FROM asked ORDER BY n, merchant_id LIMIT 1)
), figures AS (
    SELECT merchant_id, {kpis("payment_date >= DATE '2024-03-24'")}
    FROM (
        SELECT merchant_id, status, payment_date, payment_amount FROM loaded UNION ALL
        SELECT merchant_id, status, payment_date, payment_amount FROM owned WHERE NOT {IS_REPLACED}
        UNION ALL SELECT merchant_id, NULL, NULL, NULL FROM dim_merchant)
    GROUP BY merchant_id)
SELECT merchant_id, payments_count IS NOT NULL AS found, figures.* EXCLUDE merchant_id
FROM ids LEFT JOIN figures USING (merchant_id)"""

REPAIRED_ORPHANS = f"""
WITH {LATEST_PAYMENTS_CTE}, {FACTS_CTE}, sourced AS (
    SELECT f AS fact, f.payment_date, k.merchant_id, k.payment_method, k.status
    FROM named f LEFT JOIN kept k USING (payment_id)
    WHERE f.merchant_id IS NULL OR f.payment_method IS NULL OR f.status IS NULL
), mended AS (
    SELECT fact, [
        if(fact.merchant_id IS NULL, merchant_fk, fact.merchant_fk),
        if(fact.payment_method IS NULL, payment_method_fk, fact.payment_method_fk),
        if(fact.status IS NULL, payment_status_fk, fact.payment_status_fk)] AS keys,
        list_count(keys) = 3 AS whole
    FROM (SELECT fact, {as_of_key_sql("s")} AS merchant_fk, {LOOKUP_KEYS} FROM sourced s))
SELECT fact.payment_id, fact.payment_date, fact.payment_amount,
    if(whole, keys[1], fact.merchant_fk) AS merchant_fk,
    if(whole, keys[2], fact.payment_method_fk) AS payment_method_fk,
    if(whole, keys[3], fact.payment_status_fk) AS payment_status_fk,
    if(whole, 'repaired', 'quarantined') AS action
FROM mended"""

_IS_RETAINED = "payment_date >= DATE '2024-02-01'"

ARCHIVED_VERSIONS = f"""
SELECT merchant_pk, merchant_id,
    to_date < DATE '2024-02-01' AND count(*) FILTER ({_IS_RETAINED}) = 0
        AND merchant_pk < max(merchant_pk) OVER (PARTITION BY merchant_id) AS archived,
    count(*) FILTER ({_IS_RETAINED}) AS live_facts,
    {cast_money(f"sum(payment_amount) FILTER ({_IS_RETAINED})")} AS live_amount,
    count(*) FILTER (NOT {_IS_RETAINED}) AS archived_facts,
    {cast_money(f"sum(payment_amount) FILTER (NOT {_IS_RETAINED})")} AS archived_amount
FROM dim_merchant LEFT JOIN fact_payments ON merchant_fk = merchant_pk
GROUP BY merchant_pk, merchant_id, to_date"""
