"""Generate a small synthetic export with a high rate of edge cases.

Values are drawn from low-cardinality domains, so ties, duplicates, nulls, overlaps and orphaned
foreign keys occur in most combinations. The CSV lines are deliberately corrupted.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.rows import STORED_AT, make_control_row, jan
from tillstar.functions.dates import OPEN_END_DATE
from tillstar.reports.serving import ENDPOINTS

# The last two sort differently by code point than by UTF-16 code unit.
MERCHANT_IDS = [
    "m1",
    "m1",
    "m1",
    "M1",
    "m1 ",
    "",
    "m2",
    "m3",
    "o'x\\",
    "～",
    "\U0001f33f",
]
NAMES = ["Acme", "Acme", "acme", 'Say "hi", Ltd', "unknown", " ", None]
AMOUNTS = ["10.00"] * 5 + [
    "9.99",
    "10.50",
    "12",
    "0.00",
    "-10",
    "99999999.99",
    "-99999999.99",
]
METHOD_NAMES = ["Card", "Card", "Card", "card", "Cash", "Chèque", " Card"]
STATUS_NAMES = [
    "Approved",
    "Approved",
    "Rejected",
    "Rejected",
    "rejected",
    "Pending",
    "Rejected ",
]
DAYS = [
    *map(jan, (1, 9, 31, 32, 40, 45, 46, 52, 53, 60, 61, 70, 83, 84, 91)),
    date(1970, 1, 1),
]
DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y%m%d",
    "%m/%d/%Y",
    "%Y/%m/%d",
    "%d-%b-%Y",
    "%Y-%m-%d 23:59:59",
]
MALFORMED_FIELDS = [
    '"',
    'a"b',
    "a,b",
    "2024-02-30",
    " 1",
    "1e3",
    "1.234",
    "9" * 19,
    "x" * 201,
    '""',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    payments = [_random_payment(rng) for _ in range(700)]
    merchants = [_random_merchant_record(rng) for _ in range(120)]
    facts = [_random_fact(rng) for _ in range(400)]
    return {
        "payments": payments + payments[:40],
        "merchants": merchants + merchants[:10],
        "payments_csv": _make_csv_lines(
            rng, [_random_payment(rng) for _ in range(300)]
        ),
        "merchants_csv": _make_csv_lines(
            rng, [_random_merchant_record(rng) for _ in range(60)]
        ),
        "dim_merchant": [
            _random_merchant_version(rng, key) for key in rng.sample(range(1, 70), 60)
        ],
        "dim_payment_method": [(1, "Card", STORED_AT), (5, "Cash", STORED_AT)],
        "dim_payment_status": [
            (key, name, STORED_AT) for key, name in enumerate(STATUS_NAMES[1:5], 1)
        ],
        "fact_payments": facts + facts[:30],
        "manage_sources": [
            make_control_row(60),
            make_control_row(40, table_id=2),
            make_control_row(80, "other", 7),
        ],
        "kpi_requests": [_random_request(rng, request_id) for request_id in range(150)],
    }


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.05 else value


def _random_merchant_id(rng: Random) -> str:
    return (
        rng.choice(MERCHANT_IDS) if rng.random() < 0.8 else f"rare{rng.randrange(30)}"
    )


def _random_payment(rng: Random) -> tuple:
    payment_date = rng.choice(DAYS)
    values = (
        _random_merchant_id(rng),
        Decimal(rng.choice(AMOUNTS)),
        rng.choice(METHOD_NAMES),
        rng.choice(STATUS_NAMES),
        payment_date,
        rng.choice(["guest", "guest", "", f"c{rng.randrange(40)}"]),
        payment_date + timedelta(rng.choice([-1, 0, 0, 1, 8, 15])),
    )
    return (rng.randrange(-5, 500), *(_maybe_null(rng, value) for value in values))


def _random_merchant_details(rng: Random) -> tuple:
    if rng.random() < 0.2:
        return ("unknown",) * 4
    if rng.random() < 0.6:
        return (rng.choice(NAMES), "1 Long Road, Far Town", None, None)
    phone = rng.choice(["0000000", "12345", f"+1 555-01{rng.randrange(40):02}"])
    email = rng.choice(["n/a", f" A{rng.randrange(30)}@x.example", "a1@x.example"])
    return (
        rng.choice(NAMES),
        rng.choice(["2 Long Road, Far Town", None]),
        phone,
        email,
    )


def _random_merchant_record(rng: Random) -> tuple:
    ingestion_date = _maybe_null(rng, rng.choice(DAYS))
    return (
        _maybe_null(rng, _random_merchant_id(rng)),
        *_random_merchant_details(rng),
        ingestion_date,
    )


def _random_merchant_version(rng: Random, surrogate_key: int) -> tuple:
    from_date = rng.choice(DAYS)
    to_date = rng.choice(
        [OPEN_END_DATE, *(from_date + timedelta(days) for days in (-1, 0, 6, 7, 30))]
    )
    return (
        surrogate_key,
        _random_merchant_id(rng),
        *_random_merchant_details(rng),
        from_date,
        to_date,
        STORED_AT,
        STORED_AT,
    )


def _random_fact(rng: Random) -> tuple:
    foreign_keys = (
        rng.randrange(-1, 75),
        rng.choice([1, 1, 5, 6, 99]),
        rng.randrange(1, 7),
    )
    loaded_at = STORED_AT + timedelta(rng.randrange(2))
    values = (
        rng.choice(DAYS),
        Decimal(rng.choice(AMOUNTS)),
        loaded_at.date(),
        loaded_at,
    )
    return (rng.randrange(600), *foreign_keys, *values)


def _random_request(rng: Random, request_id: int) -> tuple:
    endpoint = rng.choice([*ENDPOINTS, "get_merchant", None])
    requested_at = datetime.combine(rng.choice(DAYS), datetime.max.time())
    return (
        request_id,
        endpoint,
        _maybe_null(rng, _random_merchant_id(rng)),
        requested_at,
    )


def _format_csv_field(rng: Random, value: object) -> str:
    if rng.random() < 0.02:
        return rng.choice(MALFORMED_FIELDS)
    if value is None:
        value = rng.choice(["", "NULL"])
    text = (
        value.strftime(rng.choice(DATE_FORMATS))
        if isinstance(value, date)
        else str(value)
    )
    should_quote = '"' in text or "," in text or rng.random() < 0.2
    return '"' + text.replace('"', '""') + '"' if should_quote else text


def _make_csv_lines(rng: Random, rows: list[tuple]) -> list[tuple]:
    """Format rows as CSV lines. Each file's first line looks like data but must be skipped as the header."""
    rows_by_file = {
        "only head.csv": rows[:1],
        "a/b=ü%20.csv": rows[1:4],
        "": rows[4:20],
        "_7": rows[20:],
    }
    return [
        (
            file_name,
            line_number,
            ",".join(_format_csv_field(rng, value) for value in row),
        )
        for file_name, file_rows in rows_by_file.items()
        for line_number, row in enumerate(file_rows, 1)
    ]
