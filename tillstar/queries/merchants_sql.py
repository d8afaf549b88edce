"""DuckDB SQL equivalents of the queries in ``merchants``."""

from tillstar.queries.common_sql import (
    DETAILS,
    FACTS_CTE,
    LATEST_NAME_CTE,
    DAILY_RECORDS_CTE,
    TO_LOWER,
    VOLUME,
    cast_money,
)

_WEEK = "date_trunc('week', payment_date)::DATE"

FINGERPRINT = f"""if(list_count([{DETAILS}]) = 4,
    md5(format('({{}})', concat_ws(',|,', {DETAILS}))), NULL)"""

STAGED_RECORDS = f"""
SELECT merchant_id,
    row_number() OVER (PARTITION BY merchant_id ORDER BY
        ingestion_date DESC NULLS LAST, merchant_name DESC NULLS LAST, address DESC NULLS LAST,
        phone_number DESC NULLS LAST, email DESC NULLS LAST) AS rn,
    {DETAILS}, ingestion_date AS from_date, {FINGERPRINT} AS details
FROM merchants"""

CHANGE_LOG = f"""
WITH {DAILY_RECORDS_CTE}, sent AS (
    SELECT merchant_id, ingestion_date AS changed_on, attribute,
        lag(new_value) OVER history AS old_value, new_value, row_number() OVER history AS place
    FROM records UNPIVOT INCLUDE NULLS (new_value FOR attribute IN ({DETAILS}))
    WINDOW history AS (PARTITION BY merchant_id, attribute ORDER BY ingestion_date))
SELECT * EXCLUDE place,
    (changed_on - lag(changed_on) OVER (PARTITION BY merchant_id, attribute ORDER BY place))::INT
        AS days_held,
    EXISTS (
        SELECT 1 FROM sent o WHERE o.merchant_id = s.merchant_id AND o.attribute = s.attribute
        AND o.place < s.place AND o.new_value IS NOT DISTINCT FROM s.new_value) AS reverted
FROM sent s WHERE place = 1 OR old_value IS DISTINCT FROM new_value
QUALIFY place > 1"""

MONTH_END_SNAPSHOTS = f"""
WITH {FACTS_CTE}, in_force AS (
    SELECT merchant_id, month_end, merchant_pk, {DETAILS}
    FROM (SELECT last_day(DATE '2023-09-01' + to_months(range::INT)) AS month_end FROM range(6))
    JOIN dim_merchant ON month_end BETWEEN from_date AND to_date
    QUALIFY merchant_pk = max(merchant_pk) OVER (PARTITION BY merchant_id, month_end))
SELECT v.*, {VOLUME}
FROM in_force v
LEFT JOIN owned f ON f.merchant_id = v.merchant_id AND last_day(payment_date) = month_end
GROUP BY ALL"""

TOP_REJECTED = f"""
WITH {FACTS_CTE}, {LATEST_NAME_CTE}, weekly AS (
    SELECT {_WEEK} AS week_start, merchant_id, {VOLUME} FROM owned WHERE status = 'Rejected'
    GROUP BY ALL)
SELECT week_start,
    (row_number() OVER (PARTITION BY week_start ORDER BY amount DESC, merchant_id))::INT AS place,
    merchant_id, merchant_name, facts AS rejected_count, amount AS rejected_amount,
    {cast_money("sum(amount) OVER (PARTITION BY week_start)")} AS week_rejected_amount
FROM weekly JOIN latest_name USING (merchant_id)
QUALIFY place <= 10"""

WEEKLY_TREND = f"""
WITH {FACTS_CTE}, weeks AS (
    SELECT merchant_id,
        unnest(generate_series(min({_WEEK}), max({_WEEK}), INTERVAL 7 DAY))::DATE AS week_start
    FROM owned GROUP BY merchant_id
), weekly AS (
    SELECT w.merchant_id, week_start, {VOLUME}
    FROM weeks w LEFT JOIN owned f ON f.merchant_id = w.merchant_id AND {_WEEK} = week_start
    GROUP BY ALL)
SELECT *, lag(amount) OVER history AS previous_amount,
    if(previous_amount > 0, (amount - previous_amount) / previous_amount, NULL)::DOUBLE AS growth,
    {cast_money("sum(amount) OVER history")} AS running_amount
FROM weekly WINDOW history AS (PARTITION BY merchant_id ORDER BY week_start)"""

CONCENTRATION = f"""
WITH {FACTS_CTE}, totals AS (SELECT merchant_id, {VOLUME} FROM owned GROUP BY ALL), ranked AS (
    SELECT merchant_id, row_number() OVER ranking AS place, amount,
        {cast_money("sum(amount) OVER ranking")} AS cumulative_amount, sum(amount) OVER () AS whole
    FROM totals WHERE amount > 0 WINDOW ranking AS (ORDER BY amount DESC, merchant_id))
SELECT * EXCLUDE whole, cumulative_amount::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN cumulative_amount - amount < 0.8 * whole THEN 'A'
        WHEN cumulative_amount - amount < 0.95 * whole THEN 'B' ELSE 'C' END AS tier
FROM ranked"""

COHORT_RETENTION = f"""
WITH {FACTS_CTE}, members AS (
    SELECT merchant_id, min({_WEEK}) AS cohort_week,
        count(*) OVER (PARTITION BY min({_WEEK})) AS cohort_size
    FROM owned GROUP BY merchant_id)
SELECT cohort_week, (({_WEEK} - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT merchant_id) AS active_merchants, {cast_money("sum(payment_amount)")} AS amount,
    active_merchants / cohort_size AS retention
FROM owned JOIN members USING (merchant_id)
GROUP BY cohort_week, weeks_since, cohort_size"""

ACTIVITY_SPELLS = f"""
WITH {FACTS_CTE}, active AS (SELECT DISTINCT merchant_id, payment_date FROM owned), starts AS (
    SELECT merchant_id, payment_date AS first_date,
        (payment_date - lag(payment_date) OVER history - 1)::INT AS idle_days_before
    FROM active WINDOW history AS (PARTITION BY merchant_id ORDER BY payment_date)
    QUALIFY idle_days_before IS NULL OR idle_days_before >= 7)
SELECT s.merchant_id, first_date, max(payment_date) AS last_date,
    count(DISTINCT payment_date) AS active_days, {VOLUME}, idle_days_before,
    first_date = max(first_date) OVER (PARTITION BY s.merchant_id)
        AND last_date < DATE '2024-02-22' AS dormant
FROM owned f ASOF JOIN starts s ON s.merchant_id = f.merchant_id AND payment_date >= first_date
GROUP BY s.merchant_id, first_date, idle_days_before"""

IDENTITY_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT merchant_id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS contact FROM merchants
    WHERE length(contact) >= 7 AND trim(contact, '0') != ''
    UNION
    SELECT merchant_id, translate(trim(email, ' '), {TO_LOWER}) FROM merchants
    WHERE contains(email, '@')
), reached(merchant_id, other) AS (
    SELECT DISTINCT merchant_id, merchant_id FROM merchants WHERE merchant_id IS NOT NULL
    UNION
    SELECT b.merchant_id, other FROM (
        SELECT DISTINCT contact, other FROM reached JOIN contacts USING (merchant_id)
    ) JOIN contacts b USING (contact) WHERE other < b.merchant_id)
SELECT merchant_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size
FROM reached GROUP BY merchant_id"""
