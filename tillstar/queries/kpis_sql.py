"""DuckDB SQL equivalents of the ``kpis`` queries."""

from tillstar.queries.common_sql import FACTS_CTE, kpis, latest_payments_sql, cast_money

IN_WEEK = "payment_date >= DATE '2024-02-22'"

MERCHANT_KPIS = f"""
WITH {FACTS_CTE}
SELECT merchant_id, {kpis(IN_WEEK)}
FROM (SELECT DISTINCT merchant_id FROM dim_merchant) LEFT JOIN owned USING (merchant_id)
GROUP BY merchant_id"""

# The ``asked`` CTE holds every request with a ``found`` flag and the KPIs for its date window.
REQUEST_KPIS_CTE = f"""{FACTS_CTE}, windows AS (
    SELECT w.merchant_id, w.asked_on, {kpis()}
    FROM (SELECT DISTINCT merchant_id, requested_at::DATE AS asked_on FROM kpi_requests) w
    LEFT JOIN owned f ON f.merchant_id = w.merchant_id AND payment_date >= asked_on - 7
    WHERE w.merchant_id IN (SELECT merchant_id FROM dim_merchant)
    GROUP BY ALL
), asked AS (
    SELECT r.*, w.merchant_id IS NOT NULL AS found, w.* EXCLUDE (merchant_id, asked_on)
    FROM kpi_requests r
    LEFT JOIN windows w ON w.merchant_id = r.merchant_id AND asked_on = requested_at::DATE)"""

_BODY = """'{"' || kpi || '":' || CASE kpi
    WHEN 'payments_count' THEN payments_count::VARCHAR
    WHEN 'rejected_payments_count' THEN rejected_payments_count::VARCHAR
    WHEN 'payments_amount' THEN '"' || if(payments_count = 0, '0', payments_amount::VARCHAR) || '"'
    ELSE '"' || if(rejected_payments_count = 0, '0', rejected_payments_amount::VARCHAR) || '"'
    END || '}'"""

REQUEST_RESPONSES = f"""
WITH {REQUEST_KPIS_CTE}
SELECT request_id,
    CASE WHEN kpi IS NULL OR merchant_id IS NULL THEN 'bad_request'
        WHEN found THEN 'ok' ELSE 'not_found' END AS outcome,
    CASE WHEN outcome = 'ok' THEN {_BODY} END AS body
FROM (
    SELECT *, CASE endpoint
        WHEN 'get_merchant_payments_7_lastdays' THEN 'payments_count'
        WHEN 'get_merchant_payments_amount_7_lastdays' THEN 'payments_amount'
        WHEN 'get_merchant_rejected_payments_7_lastdays' THEN 'rejected_payments_count'
        WHEN 'get_merchant_rejected_payments_amount_7_lastdays' THEN 'rejected_payments_amount'
        END AS kpi
    FROM asked)"""

KPI_DOCUMENTS = f"""
SELECT merchant_id, kpi, {_BODY} AS body
FROM (
    SELECT *, unnest(['payments_count', 'payments_amount',
        'rejected_payments_count', 'rejected_payments_amount']) AS kpi
    FROM ({MERCHANT_KPIS}))"""

FIRST_VERSION_GAP = f"""
WITH {FACTS_CTE}
SELECT merchant_id, first_pk, {kpis(f"{IN_WEEK} AND merchant_fk = first_pk")},
    count(*) FILTER ({IN_WEEK} AND merchant_fk != first_pk) AS missed_count,
    {cast_money(f"sum(payment_amount) FILTER ({IN_WEEK} AND merchant_fk != first_pk)")} AS missed_amount
FROM (SELECT merchant_id, min(merchant_pk) AS first_pk FROM dim_merchant GROUP BY merchant_id)
LEFT JOIN owned USING (merchant_id)
GROUP BY merchant_id, first_pk"""

ROLLING_KPIS = f"""
WITH {FACTS_CTE}
SELECT merchant_id, as_of, {kpis()}
FROM (SELECT DATE '2024-01-01' + range::INT AS as_of FROM range(60))
JOIN owned ON payment_date BETWEEN as_of - 7 AND as_of
GROUP BY merchant_id, as_of"""

LATE_DATA_DRIFT = f"""
SELECT merchant_id,
    count(*) FILTER (early) AS count_then, count(*) FILTER (NOT early) AS count_now,
    {cast_money("sum(payment_amount) FILTER (early)")} AS amount_then,
    {cast_money("sum(payment_amount) FILTER (NOT early)")} AS amount_now,
    count(*) FILTER (early AND status = 'Rejected') AS rejected_then,
    count(*) FILTER (NOT early AND status = 'Rejected') AS rejected_now
FROM (
    SELECT *, true AS early FROM {latest_payments_sql(where="ingestion_date <= DATE '2024-02-29'")}
    UNION ALL SELECT *, false FROM {latest_payments_sql()})
WHERE payment_date BETWEEN DATE '2024-02-22' AND DATE '2024-02-29'
GROUP BY merchant_id"""

REJECTION_SPIKES = f"""
WITH {FACTS_CTE}
SELECT merchant_id,
    count(*) FILTER ({IN_WEEK}) AS recent_count,
    count(*) FILTER ({IN_WEEK} AND status = 'Rejected') AS recent_rejected,
    recent_rejected / recent_count AS recent_rate,
    count(*) FILTER (NOT {IN_WEEK}) AS base_count,
    count(*) FILTER (NOT {IN_WEEK} AND status = 'Rejected') AS base_rejected,
    base_rejected / nullif(base_count, 0) AS base_rate,
    base_count > 0 AND recent_rejected >= 5
        AND recent_rejected * base_count >= 2 * base_rejected * recent_count AS alert
FROM owned WHERE payment_date >= DATE '2024-02-22' - 28
GROUP BY merchant_id HAVING recent_count > 0"""
