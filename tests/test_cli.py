"""End-to-end CLI tests covering the initial load, reports and repairs."""

import json

import pytest

from tests.rows import make_fact, collect_sorted
from tillstar.cli import main
from tillstar.plans.ledger import DAILY_SUMMARY
from tillstar.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_cli(*args):
        main([str(tmp_path / "warehouse"), *map(str, args)])
        return capsys.readouterr().out

    return run_cli


def test_load_query_upsert_and_restore(spark, run, tmp_path):
    # Synthetic input files.
    merchants_path = tmp_path / "merchants.csv"
    payments_path = tmp_path / "payments.csv"
    merchants_path.write_text("header\nm1,Acme,,,,2024-01-01\n")
    payments_path.write_text(
        "header\n1,m1,12.3,Card,Rejected,2024-01-05,c1,2024-01-06\n"
    )
    report = json.loads(
        run(
            "load",
            "--strict",
            "--merchants",
            merchants_path,
            "--payments",
            payments_path,
        )
    )
    assert (report["facts_inserted"], report["watermark_after"]) == (1, "2024-01-06")
    assert json.loads(run("resume"))["facts_inserted"] == 0
    query_args = ("merchant", "m1", "--as-of", "2024-01-10")
    assert '{"rejected_payments_amount":"12.30"}' in run(*query_args)
    load_release, *changed_tables = run("releases", "--last", 1).split()
    assert changed_tables == ["fact_payments", "manage_sources"]

    payments_path.write_text("header\n2,m1,1,Cash,Approved,2024-01-05,c1,2024-01-06\n")
    run("upsert", "--payments", payments_path)
    assert '{"payments_count":2}' in run(*query_args)
    run("backfill", "2024-01-05", "2024-01-05")
    assert '{"payments_amount":"13.30"}' in run(*query_args)
    run("changes", load_release, "--out", tmp_path / "changes")
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    assert collect_sorted(changes_df, "payment_id", "change") == [(2, 1)]
    run("restore", load_release)
    assert '{"payments_amount":"12.30"}' in run(*query_args)
    assert "fact_payments" in run("unused", "--keep", 1)
    with pytest.raises(SystemExit, match="no merchant"):
        run("merchant", "m2")


def test_init_from_export_and_deduplicate(spark, run, export_of, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        run("report", "kpis")
    run(
        "init",
        "--from-export",
        export_of(fact_payments=[make_fact(77, 1), make_fact(77, 2)]).folder,
    )
    assert "77" in run("report", "repeated-keys")
    run("repair", "deduplicate")
    run("report", "repeated-keys", "--out", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).isEmpty()


def test_streaming_ingestion_and_daily_summary(spark, run, tmp_path):
    # Synthetic input file.
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(
        "header\n1,m1,12.3,Card,Rejected,2024-01-05,c1,2024-01-06\n"
    )
    with pytest.raises(SystemExit, match="2 folder"):
        run("stream", "matching", input_dir)
    run("stream", "landing", input_dir)
    assert "12.30" in run(
        "sql", "SELECT sum(payment_amount) FROM mrr_merchants.payments"
    )
    run("summarise", "--of-mirror")
    summary_df = (
        Warehouse(spark, str(tmp_path / "warehouse")).release().read(DAILY_SUMMARY)
    )
    assert collect_sorted(summary_df, "merchant_id", "rejected_payments_count") == [
        ("m1", 1)
    ]
