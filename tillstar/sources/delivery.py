"""Read delivered CSV files: a header, then one record per line, with columns mapped by position.

Files are read as text and then parsed, because every line must be either parsed or quarantined.
Spark's CSV source would silently skip empty lines and repair malformed quoting. Files remain
splittable, so large ones are read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillstar.functions.parsing import matches_pattern, parse_field, nullify_markers
from tillstar.operators.sizes import coalesce_if_tiny
from tillstar.schema import Table
from tillstar.sources.archive import original_file_name
from tillstar.sources.scratch import stage

# Matches one RFC 4180 field. Possessive quantifiers prevent backtracking on long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Matches a field and trailing comma in a correctly quoted line. The group excludes outer quotes.
FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read all lines under ``path``, including headers, as input for ``validate_scanned_lines``."""
    return reader.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start = 0 AS in_first_split",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line",
    )


def split_fields(lines: DataFrame, table: Table) -> DataFrame:
    """Add ``text``, a struct of the line's fields with null markers converted to null.

    The struct is null if the quoting is malformed or the field count does not match the schema.
    """
    fields = (
        nullify_markers(F.get("text", index)).alias(name)
        for index, name in enumerate(table.columns)
    )
    tokenized = lines.withColumn("text", _extract_raw_fields(F.col("raw_line")))
    return tokenized.withColumn(
        "text", F.when(F.size("text") == len(table.fields), F.struct(*fields))
    )


def parse_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Add ``text``, the table's typed columns, and a rejection ``reason`` (null if valid)."""
    parsed = split_fields(lines, table).withColumns(
        {
            field.name: parse_field(F.col(f"text.{field.name}"), field)
            for field in table.fields
        }
    )
    reason = F.coalesce(
        F.when(F.isnull("text"), _malformed_line_reason(F.col("raw_line"))),
        *(F.when(is_invalid(name), f"invalid {name}") for name in table.columns),
        *(F.when(F.isnull(name), f"missing {name}") for name in table.unique),
    )
    return parsed.withColumn("reason", reason)


def is_invalid(column: str) -> Column:
    """Check whether the column has a non-null raw value that failed to parse."""
    return F.expr(f"text.{column} IS NOT NULL AND {column} IS NULL")


def validate_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Parse the lines once and stage the result. Only invalid lines keep their ``raw_line``."""
    invalid_line = F.when(F.isnotnull("reason"), F.col("raw_line"))
    return stage(
        parse_lines(lines, table).drop("text").withColumn("raw_line", invalid_line)
    )


def validate_scanned_lines(lines: DataFrame, table: Table) -> DataFrame:
    """Run ``validate_lines`` on scanned files, always dropping each file's first line as a header.

    Spark has no per-file line numbers, but it reads a file's first split in order from the start.
    Positions are staged with the lines, so they remain stable across task retries.
    """
    validated = validate_lines(
        lines.withColumn("position", F.monotonically_increasing_id()), table
    )
    first_split_lines = validated.filter("in_first_split").select(
        "file_path", "position"
    )
    headers = (
        coalesce_if_tiny(first_split_lines).groupBy("file_path").agg(F.min("position"))
    )
    # Safe to collect: one number per file is smaller than the file listing Spark already holds.
    header_positions = ", ".join(
        f"{position}L" for (position,) in headers.drop("file_path").collect()
    )
    return (
        validated.filter(f"position NOT IN ({header_positions or -1})")
        .withColumn("file_name", original_file_name(F.col("file_path")))
        .drop("position", "file_path", "in_first_split")
    )


def scan_records(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read CSV files whose quoted fields may contain line breaks, one ``raw_line`` per record.

    Multiline files are not splittable, so each is read by a single task. Spark's CSV source parses
    the records, which are re-serialized with every field quoted so the same validation applies.
    """
    schema = ", ".join(f"{name} string" for name in (*table.columns, "raw_line"))
    records = spark.read.schema(schema).csv(
        path,
        header=True,
        multiLine=True,
        escape='"',
        columnNameOfCorruptRecord="raw_line",
        recursiveFileLookup=True,
    )
    escaped_fields = (
        F.expr(f"""replace(coalesce({name}, ''), '"', '""')""")
        for name in table.columns
    )
    quoted_line = F.concat(F.lit('"'), F.concat_ws('","', *escaped_fields), F.lit('"'))
    return records.select(
        original_file_name(F.col("_metadata.file_path")).alias("file_name"),
        F.coalesce("raw_line", quoted_line).alias("raw_line"),
    )


def read_delivery(
    spark: SparkSession, path: str, table: Table, multiline: bool = False
) -> DataFrame:
    """Read and validate the data lines from a CSV file, folder or glob pattern."""
    if multiline:
        return validate_lines(scan_records(spark, path, table), table)
    return validate_scanned_lines(scan_lines(spark.read, path), table)


def _is_well_quoted(line: Column) -> Column:
    return matches_pattern(line, rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+")


def _extract_raw_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed.

    ``transform`` also separates splitting from type conversion in Spark's generated code. In a
    single method they exceed the JVM's JIT compilation size limit and run several times slower.
    """
    escaped_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(FIELD_CONTENT_PATTERN)
    )
    fields = F.transform(
        escaped_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        _is_well_quoted(line), fields
    )


def _malformed_line_reason(line: Column) -> Column:
    return (
        F.when(line == "", "empty line")
        .when(_is_well_quoted(line), "wrong number of fields")
        .otherwise("broken quoting")
    )
