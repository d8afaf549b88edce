"""DuckDB reference queries for ``estimates``: exact results and model baselines."""

from tillstar.queries.common_sql import FACTS_CTE, LATEST_PAYMENTS_CTE

TRAILING_CUSTOMERS = """
SELECT merchant_id, days, count(DISTINCT payment_date), count(DISTINCT customer_id)
FROM (SELECT *, unnest([7, 30, 90]) AS days FROM payments)
WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL
    AND payment_date >= DATE '2024-03-31' - days
GROUP BY merchant_id, days"""

METHOD_RATES = f"""
WITH {LATEST_PAYMENTS_CTE}, history AS (
    SELECT payment_method, (status = 'Rejected')::INT AS label FROM kept
    WHERE payment_date < DATE '2024-03-11')
SELECT payment_id, coalesce(rate, (SELECT avg(label) FROM history))
FROM kept LEFT JOIN (SELECT payment_method, avg(label) AS rate FROM history GROUP BY ALL)
    USING (payment_method)
WHERE payment_date >= DATE '2024-03-11'
"""

TRAINING_MEANS = f"""
WITH {FACTS_CTE}
SELECT merchant_id, count(*) / 42 FROM owned
WHERE payment_date BETWEEN DATE '2024-01-01' AND DATE '2024-02-11' GROUP BY merchant_id"""

DOMINANT_KEYS = """
SELECT column_name, key_value, count(*) AS estimated_rows,
    (SELECT count(*) FROM payments) AS total_rows
FROM payments UNPIVOT (key_value FOR column_name IN (merchant_id, customer_id))
GROUP BY column_name, key_value HAVING count(*) * 200 >= (SELECT count(*) FROM payments)"""


def _propagation_step_sql(iteration: int) -> str:
    return f"""scores{iteration} AS MATERIALIZED (
        SELECT merchant_id, count(*) AS customers, avg(troubled) AS base_risk,
            (avg(troubled) + avg(standing)) / 2 AS risk
        FROM links JOIN (
            SELECT customer_id, avg(risk) AS standing
            FROM links JOIN scores{iteration - 1} USING (merchant_id) GROUP BY customer_id
        ) USING (customer_id)
        GROUP BY merchant_id)"""


PROPAGATED_RISK = f"""
WITH links AS MATERIALIZED (
    SELECT merchant_id, customer_id, max((status IS NOT DISTINCT FROM 'Rejected')::INT) AS troubled
    FROM payments WHERE merchant_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL
), scores0 AS (SELECT merchant_id, avg(troubled) AS risk FROM links GROUP BY merchant_id),
{", ".join(_propagation_step_sql(iteration) for iteration in range(1, 11))}
SELECT * FROM scores10"""
