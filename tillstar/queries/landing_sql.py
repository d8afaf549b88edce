"""DuckDB SQL equivalents of the ``landing`` queries."""

from tillstar.queries.common_sql import DETAILS, IS_COMPLETE, VOLUME
from tillstar.schema import (
    CORE_TABLES,
    MANAGE_SOURCES,
    MERCHANTS,
    PAYMENTS,
    Field,
    Table,
)

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_DATE_PATTERNS = {
    "%Y-%m-%d": r"\d{4}-\d{2}-\d{2}",
    "%Y%m%d": r"\d{8}",
    "%m/%d/%Y": r"\d{1,2}/\d{1,2}/\d{4}",
    "%Y/%m/%d": r"\d{4}/\d{1,2}/\d{1,2}",
    "%d-%b-%Y": r"\d{1,2}-[A-Za-z]{3}-\d{4}",
    "%Y-%m-%d %H:%M:%S": r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}",
}


def _cast_field(field: Field) -> str:
    text_col = f"{field.name}_text"
    if field.data_type == "string":
        return f"CASE WHEN length({text_col}) <= {field.max_length} THEN {text_col} END"
    if field.data_type == "date":
        branches = " ".join(
            f"WHEN regexp_full_match({text_col}, '{regex}') THEN try_strptime({text_col}, '{fmt}')"
            for fmt, regex in _DATE_PATTERNS.items()
        )
        return f"(CASE {branches} END)::DATE"
    regex = r"-?\d+" if field.data_type == "bigint" else r"-?\d{1,8}(\.\d{1,2})?"
    cast_expr = f"TRY_CAST({text_col} AS {field.data_type})"
    return f"CASE WHEN regexp_full_match({text_col}, '{regex}') THEN {cast_expr} END"


def parsed_delivery_sql(table: Table) -> str:
    """Build the CTEs ``split_<table>`` (parsable CSV lines) and ``sound_<table>`` (valid rows)."""
    row_regex = ",".join([_CSV_FIELD_PATTERN] * len(table.fields))
    text_exprs = ", ".join(
        f"""nullif(nullif(CASE WHEN raw.{name} LIKE '"%'
            THEN replace(substr(raw.{name}, 2, length(raw.{name}) - 2), '""', '"')
            ELSE raw.{name} END, ''), 'NULL') AS {name}_text"""
        for name in table.columns
    )
    cast_exprs = ", ".join(
        f"{_cast_field(field)} AS {field.name}" for field in table.fields
    )
    checks = [f"({name}_text IS NULL OR {name} IS NOT NULL)" for name in table.columns]
    checks += [f"{name} IS NOT NULL" for name in table.unique]
    return f"""split_{table.name} AS (
        SELECT *, {cast_exprs} FROM (SELECT file_name, line_no, {text_exprs} FROM (
            SELECT *, regexp_extract(raw_line, '^{row_regex}$', {table.columns}) AS raw
            FROM {table.name}_csv WHERE line_no > 1 AND regexp_full_match(raw_line, '{row_regex}')))
    ), sound_{table.name} AS (
        SELECT file_name, {", ".join(table.columns)} FROM split_{table.name}
        WHERE {" AND ".join(checks)})"""


def table_columns_sql(tables: tuple[Table, ...]) -> str:
    """Build SQL listing each table's columns and row count in a newly populated warehouse."""
    return " UNION ALL ".join(f"""SELECT '{table.name}' AS table_name, column_name,
            replace(replace(lower(column_type), 'varchar', 'string'), 'timestamp', 'timestamp_ntz')
                AS data_type,
            {"1::BIGINT" if table == MANAGE_SOURCES else f"(SELECT count(*) FROM {table.name})"}
                AS table_rows
        FROM (DESCRIBE {table.name})""" for table in tables)


WAREHOUSE_COLUMNS = table_columns_sql(CORE_TABLES)

LANDED_PAYMENTS = f"WITH {parsed_delivery_sql(PAYMENTS)} SELECT * EXCLUDE file_name FROM sound_payments"

LANDED_MERCHANTS = f"WITH {parsed_delivery_sql(MERCHANTS)} SELECT * EXCLUDE file_name FROM sound_merchants"

FILE_VALIDATION_RESULTS = f"""
WITH {parsed_delivery_sql(PAYMENTS)}, counted AS (
    SELECT file_name, data_lines,
        data_lines - (SELECT count(*) FROM sound_payments s WHERE s.file_name = f.file_name)
            AS malformed,
        (SELECT count(*) FROM sound_payments s
            WHERE s.file_name = f.file_name AND NOT {IS_COMPLETE}) AS incomplete,
        (SELECT count(*) FROM (
            SELECT payment_id FROM sound_payments s WHERE s.file_name = f.file_name
            GROUP BY payment_id HAVING count(*) > 1)) AS repeated_ids
    FROM (
        SELECT file_name, count(*) FILTER (line_no > 1) AS data_lines
        FROM payments_csv GROUP BY file_name) f)
SELECT *, malformed + incomplete + repeated_ids = 0 AS accepted,
    CASE WHEN accepted THEN data_lines ELSE 0 END AS landed_rows
FROM counted"""

# Omits the file count, which depends on the cluster.
CLUSTERED_DATES = f"""
SELECT payment_date, {VOLUME}, count(DISTINCT merchant_fk) AS merchant_keys,
    0::BIGINT AS unsorted_files
FROM fact_payments GROUP BY payment_date"""

VERSION_VOLUMES = f"""
SELECT merchant_pk, merchant_id, {DETAILS},
    from_date::VARCHAR AS from_date, to_date::VARCHAR AS to_date, {VOLUME}
FROM dim_merchant LEFT JOIN fact_payments ON merchant_fk = merchant_pk
GROUP BY ALL"""
