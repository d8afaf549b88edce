"""DuckDB SQL equivalents of the queries in ``payments``."""

from tillstar.queries.common_sql import (
    FACTS_CTE,
    LATEST_PAYMENTS_CTE,
    LATEST_NAME_CTE,
    VOLUME,
    cast_money,
)

PAYMENT_VIEW = f"""
WITH {LATEST_NAME_CTE}
SELECT payment_id, payment_date, payment_amount, merchant_id, d.merchant_name, address,
    phone_number, email, payment_method_name AS payment_method, payment_status_name AS status,
    l.merchant_name AS latest_merchant_name
FROM fact_payments
JOIN dim_merchant d ON merchant_pk = merchant_fk
JOIN dim_payment_method ON payment_method_pk = payment_method_fk
JOIN dim_payment_status ON payment_status_pk = payment_status_fk
JOIN latest_name l USING (merchant_id)"""

PAYMENT_MIX = f"""
WITH {FACTS_CTE}
SELECT grouping(month_start, payment_method, status)::INT AS rolled_up,
    month_start, payment_method, status, {VOLUME}, count(DISTINCT merchant_id) AS merchants
FROM (SELECT *, date_trunc('month', payment_date)::DATE AS month_start FROM named)
GROUP BY CUBE (month_start, payment_method, status) HAVING facts > 0"""

INGESTION_LAGS = """
WITH arrivals AS (
    SELECT payment_date, (min(ingestion_date) - payment_date)::INT AS late FROM payments
    WHERE payment_date IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY payment_id, payment_date)
SELECT payment_date, count(*) AS arrivals, min(late) AS min_lag,
    list(late ORDER BY late)[(count(*) + 1) // 2] AS median_lag,
    list(late ORDER BY late)[(count(*) * 95 + 99) // 100] AS p95_lag,
    max(late) AS max_lag, avg((late <= 1)::INT) AS next_day_share,
    count(*) FILTER (late > 7) AS after_window
FROM arrivals GROUP BY payment_date"""

STATUS_TRANSITIONS = """
WITH sent AS (
    SELECT payment_id, ingestion_date, max(status) AS status FROM payments
    WHERE status IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL
), stays AS (
    SELECT * FROM sent QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY payment_id ORDER BY ingestion_date)
), moves AS (
    SELECT payment_id, status AS from_status, lead(status) OVER history AS to_status,
        lead(ingestion_date) OVER history - ingestion_date AS took
    FROM stays WINDOW history AS (PARTITION BY payment_id ORDER BY ingestion_date))
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT payment_id) AS payments,
    avg(took) AS mean_days, max(took)::INT AS max_days
FROM moves WHERE to_status IS NOT NULL GROUP BY ALL"""

DUPLICATE_CHARGES = f"""
WITH {LATEST_PAYMENTS_CTE}
SELECT payment_id, min(payment_id) OVER purchase AS original_payment_id, merchant_id, customer_id,
    payment_date, payment_amount, count(*) OVER purchase AS charges
FROM kept WHERE status = 'Approved' AND payment_amount > 0 AND customer_id IS NOT NULL
WINDOW purchase AS (
    PARTITION BY merchant_id, customer_id, payment_date, payment_method, payment_amount)
QUALIFY payment_id != original_payment_id"""

RECOVERIES = f"""
WITH {LATEST_PAYMENTS_CTE}
SELECT r.payment_id, r.merchant_id, r.payment_date, r.payment_amount,
    a.payment_id AS recovery_payment_id, (a.payment_date - r.payment_date)::INT AS days_to_recover
FROM kept r LEFT JOIN kept a
    ON a.status = 'Approved' AND a.merchant_id = r.merchant_id AND a.customer_id = r.customer_id
    AND a.payment_amount = r.payment_amount AND a.payment_date <= r.payment_date + 7
    AND (a.payment_date, a.payment_id) > (r.payment_date, r.payment_id)
WHERE r.status = 'Rejected'
QUALIFY 1 = row_number() OVER (PARTITION BY r.payment_id ORDER BY a.payment_date, a.payment_id)"""

AMOUNT_OUTLIERS = f"""
WITH {FACTS_CTE}, centres AS (
    SELECT merchant_id,
        list(payment_amount ORDER BY payment_amount)[(count(*) + 1) // 2] AS median_amount
    FROM owned GROUP BY merchant_id HAVING count(*) >= 20
), measured AS (
    SELECT *, abs(payment_amount::DECIMAL(20, 2) - median_amount) AS distance
    FROM owned JOIN centres USING (merchant_id)
), spreads AS (
    SELECT merchant_id, list(distance ORDER BY distance)[(count(*) + 1) // 2] AS spread
    FROM measured GROUP BY merchant_id)
SELECT payment_id, merchant_id, payment_date, payment_amount, median_amount,
    {cast_money("spread")} AS deviation
FROM measured JOIN spreads USING (merchant_id) WHERE spread > 0 AND distance > 10 * spread"""

AUDIT_SAMPLE = f"""
WITH {FACTS_CTE}, members AS (
    SELECT DISTINCT merchant_id, status IS NOT DISTINCT FROM 'Rejected' AS rejected, payment_id
    FROM owned)
SELECT merchant_id, rejected,
    (row_number() OVER (stratum ORDER BY md5(payment_id::VARCHAR), payment_id))::INT AS draw,
    payment_id, count(*) OVER stratum AS stratum_size,
    stratum_size / least(stratum_size, 5) AS weight
FROM members WINDOW stratum AS (PARTITION BY merchant_id, rejected)
QUALIFY draw <= 5"""
