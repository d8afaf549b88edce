"""Tests for reading CSV deliveries. The lines are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import re
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.rows import collect_sorted
from tillstar.plans.landing import REFUSED_FILES, land_valid_files
from tillstar.schema import MERCHANTS, PAYMENTS, PAYMENTS_CSV
from tillstar.sources.archive import drop_header_lines, restore_delivery
from tillstar.sources.delivery import (
    validate_lines,
    parse_lines,
    read_delivery,
    scan_lines,
)
from tillstar.sources.scratch import create_small_df


def make_csv_line(payment_id="1", amount="1", status="Approved", on="2024-03-05"):
    return f"{payment_id},m1,{amount},Card,{status},{on},c1,2024-03-06"


def parse_and_collect(spark, lines, table, *columns):
    lines_df = create_small_df(spark, enumerate(lines), "number int, raw_line string")
    return [
        row[1:]
        for row in collect_sorted(parse_lines(lines_df, table), "number", *columns)
    ]


def test_parses_all_supported_date_formats(spark):
    date_strings = [
        "2024-03-05",
        "20240305",
        "3/5/2024",
        "03/05/2024",
        "2024/3/5",
        "5-Mar-2024",
    ]
    lines = [
        make_csv_line(on=text) for text in (*date_strings, '"2024-03-05 23:59:59"')
    ]
    parsed_rows = parse_and_collect(spark, lines, PAYMENTS, "payment_date", "reason")
    assert set(parsed_rows) == {(date(2024, 3, 5), None)}


def test_accepts_boundary_values(spark):
    lines = [
        make_csv_line("-9223372036854775808", "-99999999.99", "\U0001f33f" * 20),
        make_csv_line("007", "0.5"),
    ]
    assert parse_and_collect(
        spark, lines, PAYMENTS, "payment_id", "payment_amount", "reason"
    ) == [
        (-(2**63), Decimal("-99999999.99"), None),
        (7, Decimal("0.50"), None),
    ]


def test_null_markers_require_exact_match(spark):
    lines = [
        make_csv_line(status=text)
        for text in ("NULL", "", '""', '"NULL"', " ", "null", '""""')
    ]
    statuses = [
        status for (status,) in parse_and_collect(spark, lines, PAYMENTS, "status")
    ]
    assert statuses == [None, None, None, None, " ", "null", '"']


def test_reports_rejection_reason_for_each_malformed_line(spark):
    bad_dates = [
        "2023-02-29",
        "14/4/2024",
        "2024-3-5",
        "2024-03-05 24:00:00",
        "0000-01-01",
        "x",
    ]
    reason_by_line = {
        "": "empty line",
        make_csv_line() + ",": "wrong number of fields",
        "1,m1": "wrong number of fields",
        make_csv_line(status='"open'): "broken quoting",
        make_csv_line(status='a"b'): "broken quoting",
        make_csv_line(status='"a"b'): "broken quoting",
        make_csv_line(status='"' + 'a""' * 50_000): "broken quoting",
        make_csv_line(status="x" * 21): "invalid status",
        make_csv_line("NULL"): "missing payment_id",
        **{
            make_csv_line(text): "invalid payment_id"
            for text in (str(2**63), "+1", " 1", "1.0", "١")
        },
        **{
            make_csv_line(amount=text): "invalid payment_amount"
            for text in ("100000000", "1.234", ".5", "1e2")
        },
        **{make_csv_line(on=text): "invalid payment_date" for text in bad_dates},
    }
    reasons = [
        reason
        for (reason,) in parse_and_collect(spark, reason_by_line, PAYMENTS, "reason")
    ]
    assert dict(zip(reason_by_line, reasons)) == reason_by_line


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.text('a ,"\\#\t\0\ufeffé', max_size=6)] * 5), min_size=40)
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer, quoting=quoting).writerows(
            (*fields, "") for fields in records
        )
    actual = parse_and_collect(
        spark, buffer.getvalue().splitlines(), MERCHANTS, *MERCHANTS.columns, "reason"
    )
    assert (
        actual
        == [(*(field or None for field in fields), None, None) for fields in records]
        * 2
    )


def test_parser_codegen_stays_under_jit_method_size_limit(spark, tmp_path):
    (tmp_path / "payments.csv").write_text(make_csv_line())
    parsed_df = parse_lines(scan_lines(spark.read, str(tmp_path)), PAYMENTS).drop(
        "text"
    )
    with redirect_stdout(io.StringIO()) as explain_output:
        parsed_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain_output.getvalue())
    assert max(map(int, method_sizes)) < 8000


def test_skips_only_first_line_of_each_file(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    (tmp_path / "split.csv").write_text(
        "".join(f"{make_csv_line(n // 2)}\n" for n in range(61))
    )
    (tmp_path / "a b+c.csv").write_bytes(f"\r\n{make_csv_line(70)}\r\n".encode())
    (tmp_path / "packed.csv.gz").write_bytes(
        gzip.compress(f"id\n{make_csv_line(80)}".encode())
    )
    (tmp_path / "header.csv").write_text("id\n")
    validated_df = read_delivery(spark, str(tmp_path), PAYMENTS)
    assert collect_sorted(validated_df, "payment_id", "file_name", "reason") == [
        *((n // 2, "split.csv", None) for n in range(1, 61)),
        (70, "a b+c.csv", None),
        (80, "packed.csv.gz", None),
    ]


def test_multiline_option_allows_newlines_in_fields(spark, tmp_path):
    records = ['m1,"A ""B""","1 Road\nTown",NULL,,3/5/2024', "m2,,,,,never", "m3,short"]
    (tmp_path / "m.csv").write_text("\n".join(["header", *records]))
    validated_df = read_delivery(spark, str(tmp_path), MERCHANTS, multiline=True)
    assert collect_sorted(
        validated_df.filter("reason IS NULL"), *MERCHANTS.columns
    ) == [("m1", 'A "B"', "1 Road\nTown", None, None, date(2024, 3, 5))]
    assert collect_sorted(
        validated_df.filter("reason IS NOT NULL"), "file_name", "reason"
    ) == [
        ("m.csv", "invalid ingestion_date"),
        ("m.csv", "wrong number of fields"),
    ]


@pytest.mark.parametrize(
    "joins", [True, False], ids=["joined from parts", "written whole"]
)
def test_restores_large_file_with_long_name_as_single_file(
    spark, export_of, monkeypatch, joins
):
    if not joins:
        monkeypatch.setattr(
            "tillstar.sources.files.Files.can_concatenate", lambda *_: False
        )
    file_name = "é" * 125 + ".csv"
    lines = [make_csv_line(payment_id) for payment_id in range(1, 126)]
    rows = [
        (file_name, line_number, text) for line_number, text in enumerate(lines, 1)
    ][::-1]
    archive = export_of(
        payments_csv=[*rows, ("short.csv", 1, "id"), ("short.csv", 2, "")]
    )
    restored_dir = restore_delivery(archive.read(PAYMENTS_CSV), part_lines=10)
    file_contents = sorted(
        path.read_text().splitlines() for path in Path(restored_dir).rglob("part-*")
    )
    assert file_contents == [lines, ["id", ""]]
    assert collect_sorted(
        read_delivery(spark, restored_dir, PAYMENTS), "file_name", "payment_id"
    ) == [
        ("short.csv", None),
        *((file_name, payment_id) for payment_id in range(2, 126)),
    ]


def test_strict_landing_accepts_only_valid_files(export_of):
    lines_by_file = {
        "good": [make_csv_line(1), make_csv_line(2)],
        "empty": [],
        "twice": [make_csv_line("1"), make_csv_line("01")],
        "faulty": [make_csv_line(3), "", make_csv_line(4, amount="")],
    }
    export = export_of(
        payments_csv=[
            (file_name, line_number, text)
            for file_name, lines in lines_by_file.items()
            for line_number, text in enumerate(["id", *lines], 1)
        ]
    )
    archived_df = export.read(PAYMENTS_CSV)
    with export.working_copy().transaction() as txn:
        validated_df = validate_lines(drop_header_lines(archived_df), PAYMENTS)
        file_status_df = land_valid_files(
            txn, validated_df, archived_df.select("file_name")
        )
    assert collect_sorted(file_status_df.filter("accepted"), "file_name") == [
        ("empty",),
        ("good",),
    ]
    assert collect_sorted(txn.read(PAYMENTS), "payment_id") == [(1,), (2,)]
    assert collect_sorted(txn.read(REFUSED_FILES), "file_name", "reason") == [
        ("faulty", "incomplete"),
        ("faulty", "malformed"),
        ("twice", "repeated_ids"),
    ]
