"""DuckDB SQL equivalents of the ``landing_steps`` queries."""

from tillstar.queries.landing_sql import parsed_delivery_sql, table_columns_sql
from tillstar.schema import MERCHANTS, MIRROR_TABLES, PAYMENTS, STAR_TABLES

MIRROR_COLUMNS = table_columns_sql(MIRROR_TABLES)

STAR_COLUMNS = table_columns_sql(STAR_TABLES)

TYPED_LINES = f"WITH {parsed_delivery_sql(PAYMENTS)} SELECT * FROM sound_payments"

RESOLVED_FIELDS = f"""
WITH {parsed_delivery_sql(MERCHANTS)}
SELECT file_name, line_no, {", ".join(f"{name}_text AS {name}" for name in MERCHANTS.columns)}
FROM split_merchants"""

DATE_FORMAT_VARIANTS = f"""
WITH {parsed_delivery_sql(PAYMENTS)}
SELECT payment_date_text AS written, count(*) AS lines, payment_date FROM split_payments
WHERE payment_date_text IS NOT NULL GROUP BY ALL"""

REFRESHED_RECORDS = f"""
WITH {parsed_delivery_sql(MERCHANTS)}
SELECT ingestion_date, count(*) AS records FROM sound_merchants GROUP BY ALL"""

MIRRORED_PAYMENTS = "SELECT * FROM payments"

STORED_VERSIONS = """
SELECT * REPLACE (from_date::VARCHAR AS from_date, to_date::VARCHAR AS to_date) FROM dim_merchant"""
