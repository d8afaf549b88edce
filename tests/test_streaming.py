"""Tests for streaming jobs, covering crash recovery and late or out-of-order data."""

from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.rows import (
    RUN_TIME,
    jan,
    collect_sorted,
    make_payment,
    make_merchant_record,
    make_merchant_version,
    write_parquet,
)
from tillstar.functions.dates import OPEN_END_DATE
from tillstar.plans.quarantine import incomplete_table
from tillstar.schema import DIM_MERCHANT, FACT_PAYMENTS, MERCHANTS, PAYMENTS
from tillstar.sources.warehouse import Warehouse
from tillstar.streaming import merchants, payments
from tillstar.streaming.batches import read_inbox, start_foreach_batch


class StreamInputDir:
    def __init__(self, spark, folder, table):
        self._folder = folder
        self._table = table
        self._numbers = count()
        self.stream = read_inbox(spark, str(folder), table)

    def deliver(self, *rows):
        write_parquet(
            self._folder / f"{next(self._numbers)}.parquet", self._table, rows
        )


@pytest.fixture
def sent(spark, tmp_path_factory):
    return StreamInputDir(spark, tmp_path_factory.mktemp("payments"), PAYMENTS)


@pytest.fixture
def records(spark, tmp_path_factory):
    return StreamInputDir(spark, tmp_path_factory.mktemp("records"), MERCHANTS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_crashed_batch_is_applied_exactly_once(sent, warehouse, published):
    def append(draft, batch_df):
        draft.append(PAYMENTS, batch_df)

    def append_and_crash(draft, batch_df):
        append(draft, batch_df)
        if published:
            draft.batches["job"] = 0
            draft.publish()
        raise RuntimeError("crashed")

    sent.deliver(make_payment(1, 1, 1))
    with pytest.raises(StreamingQueryException):
        start_foreach_batch(
            sent.stream, warehouse, "job", append_and_crash
        ).awaitTermination()
    sent.deliver(make_payment(2, 1, 1))
    start_foreach_batch(sent.stream, warehouse, "job", append).awaitTermination()
    assert collect_sorted(warehouse.release().read(PAYMENTS), "payment_id") == [
        (1,),
        (2,),
    ]
    with pytest.raises(ValueError, match="streaming job"):
        warehouse.restore(1)


def test_job_fails_to_start_when_checkpoint_is_missing(sent, warehouse):
    with warehouse.transaction() as draft:
        draft.batches["live_kpis"] = 4
    with pytest.raises(FileNotFoundError):
        payments.start_live_kpis(sent.stream, warehouse)


def test_fact_upsert_applies_corrections_and_ignores_stale_rows(sent, export_of):
    warehouse = export_of(
        dim_merchant=[make_merchant_version(1, "m1", 3)]
    ).working_copy(DIM_MERCHANT)
    for batch in (
        [
            make_payment(1, on=1, sent=1),
            make_payment(2, on=2, sent=9),
            make_payment(3, None, 1),
        ],
        [make_payment(1, on=4, sent=5), make_payment(2, on=7, sent=7)],
    ):
        sent.deliver(*batch)
        payments.start_fact_upsert(
            sent.stream, warehouse, lambda: RUN_TIME
        ).awaitTermination()
    release = warehouse.release()
    facts = collect_sorted(
        release.read(FACT_PAYMENTS), "payment_id", "payment_date", "merchant_fk"
    )
    assert facts == [(1, jan(4), 1), (2, jan(2), -1)]
    quarantined_df = release.read(incomplete_table(PAYMENTS))
    assert collect_sorted(quarantined_df, "payment_id", "reason") == [
        (3, "missing payment_date")
    ]


def test_live_kpis_apply_corrections_and_expire_old_payments(sent, warehouse):
    def run_and_collect_kpis(today, *batch):
        sent.deliver(*batch)
        payments.start_live_kpis(
            sent.stream, warehouse, lambda: jan(today)
        ).awaitTermination()
        kpis_df = warehouse.release().read(payments.LIVE_KPIS)
        return collect_sorted(
            kpis_df, "merchant_id", "payments_count", "rejected_payments_amount"
        )

    assert run_and_collect_kpis(
        10, make_payment(1, 3, 3), make_payment(2, 9, 9, status="Rejected")
    ) == [("m1", 2, 10)]
    assert run_and_collect_kpis(11, make_payment(2, 9, 11, merchant="m2")) == [
        ("m2", 1, 0)
    ]


def test_late_record_turns_resent_record_into_new_version(records, warehouse):
    for batch in (
        [
            make_merchant_record("m1", 1, "A"),
            make_merchant_record("m1", 9, "A"),
            make_merchant_record("m2", 1, "Z"),
        ],
        [make_merchant_record("m1", 5, "B"), make_merchant_record(None, 5, "B")],
    ):
        records.deliver(*batch)
        merchants.start_history(records.stream, warehouse).awaitTermination()
    history_df = merchants.read_merchant_history(warehouse.release())
    assert collect_sorted(
        history_df, "merchant_id", "from_date", "to_date", "merchant_name"
    ) == [
        ("m1", jan(1), jan(4), "A"),
        ("m1", jan(5), jan(8), "B"),
        ("m1", jan(9), OPEN_END_DATE, "A"),
        ("m2", jan(1), OPEN_END_DATE, "Z"),
    ]


def test_payments_stay_pending_until_merchant_arrives(sent, records, warehouse):
    def run_and_collect_wait_times():
        merchants.start_matching(
            sent.stream, records.stream, warehouse
        ).awaitTermination()
        return collect_sorted(
            merchants.compute_payment_wait_times(warehouse.release()),
            "payment_id",
            "state",
            "waited_days",
        )

    sent.deliver(make_payment(1, 2, 2), make_payment(2, 6, 6))
    assert run_and_collect_wait_times() == [(1, "waiting", None), (2, "waiting", None)]
    records.deliver(make_merchant_record("m1", 9, "A"))
    assert run_and_collect_wait_times() == [(1, "released", 7), (2, "released", 3)]
    assert merchants.get_pending_payments(warehouse.release()).isEmpty()
    records.deliver(make_merchant_record("m1", 5, "A"))
    sent.deliver(make_payment(1, 2, 1))
    assert run_and_collect_wait_times() == [(1, "released", 4)]


@pytest.mark.parametrize("job", ["facts", "history", "matching"])
def test_small_batch_does_not_rewrite_large_state(
    sent, records, warehouse, tmp_path, job
):
    start_job = {
        "facts": lambda: payments.start_fact_upsert(sent.stream, warehouse),
        "history": lambda: merchants.start_history(records.stream, warehouse),
        "matching": lambda: merchants.start_matching(
            sent.stream, records.stream, warehouse
        ),
    }[job]

    def run_and_count_written_rows(ids):
        existing_files = set(tmp_path.rglob("*.parquet"))
        sent.deliver(*(make_payment(i, 5, 5, merchant=f"late{i}") for i in ids))
        records.deliver(*(make_merchant_record(f"m{i}", 1, "A") for i in ids))
        start_job().awaitTermination()
        new_files = set(tmp_path.rglob("*.parquet")) - existing_files
        return sum(pq.read_metadata(path).num_rows for path in new_files)

    assert run_and_count_written_rows(range(5000)) >= 10_000
    assert run_and_count_written_rows(range(5000, 5010)) == 20
