"""DuckDB reference queries for ``dimension_steps``."""

from tillstar.queries.common_sql import (
    DETAILS,
    DAILY_RECORDS_CTE,
    RUN_TIME,
    WATERMARK,
    as_of_key_sql,
)
from tillstar.queries.loads_sql import MERGE_CTES, extended_lookup, placeholders_sql
from tillstar.queries.merchants_sql import FINGERPRINT, STAGED_RECORDS
from tillstar.schema import METHOD_LOOKUP, STATUS_LOOKUP, LookupDimension

_IS_KNOWN = "merchant_id IN (SELECT merchant_id FROM dim_merchant)"

NAMES_IN_USE = f"""
SELECT DISTINCT dimension, member_name
FROM payments UNPIVOT (member_name FOR dimension IN (payment_method, status))
WHERE ingestion_date > {WATERMARK}"""


def _lookup_rows_sql(lookup: LookupDimension) -> str:
    return f"""
    SELECT member_pk AS {lookup.key}, member_name AS {lookup.label},
        coalesce(sys_loading_date, {RUN_TIME}) AS sys_loading_date
    FROM ({extended_lookup(lookup)})
    LEFT JOIN {lookup.table.name} s ON s.{lookup.key} = member_pk"""


EXTENDED_METHODS = _lookup_rows_sql(METHOD_LOOKUP)

EXTENDED_STATUSES = _lookup_rows_sql(STATUS_LOOKUP)

RECORD_VARIANTS = f"""
SELECT merchant_id, count(*) AS records, count(DISTINCT {FINGERPRINT}) AS complete_variants,
    count(DISTINCT [{DETAILS}]) AS variants
FROM merchants GROUP BY merchant_id"""

RANKED_RECORDS = f"""
SELECT merchant_id, {DETAILS}, from_date AS ingestion_date, rn FROM ({STAGED_RECORDS})"""

DAILY_RECORDS = f"""
WITH {DAILY_RECORDS_CTE}
SELECT merchant_id, ingestion_date AS from_date, {DETAILS}, {FINGERPRINT} AS details FROM records"""

RECORD_PERIODS = f"""
WITH {DAILY_RECORDS_CTE}
SELECT merchant_id, ingestion_date AS from_date,
    lead(ingestion_date) OVER (PARTITION BY merchant_id ORDER BY ingestion_date) - 1 AS last_day
FROM records"""

NEW_MERCHANTS = f"""
SELECT DISTINCT merchant_id FROM merchants WHERE merchant_id IS NOT NULL AND NOT {_IS_KNOWN}"""

CHANGED_MERCHANTS = (
    f"WITH {MERGE_CTES} SELECT DISTINCT merchant_id FROM opened WHERE {_IS_KNOWN}"
)

NEW_MERCHANT_VERSIONS = (
    f"WITH {MERGE_CTES} SELECT * EXCLUDE merchant_pk FROM opened WHERE NOT {_IS_KNOWN}"
)

CHANGED_MERCHANT_VERSIONS = (
    f"WITH {MERGE_CTES} SELECT * EXCLUDE merchant_pk FROM opened WHERE {_IS_KNOWN}"
)

ASSIGNED_SURROGATE_KEYS = f"""
WITH {MERGE_CTES} SELECT merchant_pk, merchant_id, from_date::DATE AS from_date FROM opened"""

CLOSED_VERSIONS = f"""
WITH {MERGE_CTES}
SELECT m.* FROM merged m JOIN dim_merchant d USING (merchant_pk)
WHERE m.to_date::DATE != d.to_date"""

HISTORY_WITH_AUDIT_TIMES = f"""
WITH {MERGE_CTES}
SELECT m.*, date_created,
    if(m.to_date::DATE = d.to_date, data_modified, {RUN_TIME}) AS data_modified
FROM merged m JOIN dim_merchant d USING (merchant_pk)
UNION ALL SELECT *, {RUN_TIME}, {RUN_TIME} FROM opened"""

UNCOVERED_SPANS = f"""
SELECT merchant_id, min(payment_date) AS first_date, max(payment_date) AS last_date FROM payments p
WHERE merchant_id IS NOT NULL AND payment_date IS NOT NULL AND {as_of_key_sql("p")} IS NULL
GROUP BY merchant_id"""

NEEDED_PLACEHOLDERS = f"""
SELECT merchant_id, from_date, to_date, payment_rows AS row_count
FROM ({placeholders_sql("payment_date IS NOT NULL")})"""

VERSIONS_BY_AUDIT_TIME = f"""
SELECT *, count(*) AS versions
FROM (
    SELECT date_created, data_modified FROM dim_merchant
    UNION ALL SELECT {RUN_TIME}, {RUN_TIME} FROM ({NEEDED_PLACEHOLDERS}))
GROUP BY date_created, data_modified"""

VERSION_DATES = """
SELECT merchant_pk, from_date::VARCHAR AS from_date, to_date::VARCHAR AS to_date,
    (date_created::DATE - d.from_date)::INT AS stored_after_days
FROM dim_merchant d"""
