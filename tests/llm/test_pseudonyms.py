"""Tests for PII pseudonymisation. The key and all personal data are synthetic."""

import re
from datetime import date, datetime
from ipaddress import IPv4Address

import pytest

from tests.llm.corpus import collect_by_doc_id, create_documents_df
from tests.rows import collect_row_counts
from tillstar.llm.feistel import FeistelPermutation
from tillstar.llm.pseudonyms import pseudonymise

KEY = b"made-up key"
VALID_PII = {
    "card": "4111111111111111",
    "spaced card": "4111 1111 1111 1111",
    "iban": "GB82 WEST 1234 5698 7654 32",
    "ssn": "078-05-1120",
    "phone": "+1 (555) 555-0134",
    "local phone": "555.555.0134",
    "foreign phone": "+44 20 7946 0958",
    "address": "192.0.2.17",
    "date": "1999-12-31",
    "dotted date": "31.12.1999",
    "us date": "12/31/1999",
    "email": "Zoé.doe7@mail3.example.com",
    "secret": "0123456789abcdef" * 2,
}
INVALID_PII = "4111111111111112 GB00WEST12345698765432 666-05-1120 300.1.2.3 1.2.3.4.5 2023-02-30 v2.0"


def shape(value):
    return re.sub(
        r"\d", "9", re.sub(r"[^\W\d]", lambda match: "aA"[match[0].isupper()], value)
    )


@pytest.fixture(scope="module")
def replaced(spark):
    rows = enumerate(f"see {value}, twice: ({value})" for value in VALID_PII.values())
    results = collect_by_doc_id(
        pseudonymise(create_documents_df(spark, rows), KEY), "text", "n_pseudonyms"
    )
    assert {count for _, count in results.values()} == {2}
    pattern = r"see (.*), twice: \(\1\)"
    return {
        pii_type: re.fullmatch(pattern, results[i][0])[1]
        for i, pii_type in enumerate(VALID_PII)
    }


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_bijective_and_move_has_no_fixed_points(size):
    permutation = FeistelPermutation(KEY, "test", size)
    numbers = list(range(size))
    assert [
        permutation.backward(permutation.forward(number)) for number in numbers
    ] == numbers
    permuted = [permutation.move(number, 1) for number in numbers]
    assert sorted(permuted) == numbers
    assert size == 1 or not any(map(int.__eq__, permuted, numbers))


def test_pseudonyms_change_values_and_preserve_format(replaced):
    for pii_type, value in VALID_PII.items():
        assert replaced[pii_type] != value
        assert pii_type == "secret" or shape(replaced[pii_type]) == shape(value)
    assert re.fullmatch("[0-9a-f]{32}", replaced["secret"])


def test_pseudonyms_are_valid(replaced):
    luhn_digits = "".join(
        str(int(digit) * (2 - i % 2)) for i, digit in enumerate(replaced["card"])
    )
    assert sum(map(int, luhn_digits)) % 10 == 0
    iban = replaced["iban"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(replaced["address"])


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert replaced["spaced card"].replace(" ", "") == replaced["card"]
    assert re.findall(r"\d+", replaced["phone"])[1:] == replaced["local phone"].split(
        "."
    )
    dotted_date = datetime.strptime(replaced["dotted date"], "%d.%m.%Y").date()
    assert dotted_date == date.fromisoformat(replaced["date"])


def test_detects_pii_next_to_other_text(spark):
    cases = [
        ("{} EUR", "BE68 5390 0754 7034"),
        ("{} BANK", "ES9121000418450200051332"),
        ("卡号{}有效", VALID_PII["card"]),
        ("card_{}_copy", VALID_PII["card"]),
        ("電話は{}です", VALID_PII["phone"]),
        ("<{}>", "Иван.δοκιμη@пример.example"),
    ]
    texts = [
        text for template, value in cases for text in (value, template.format(value))
    ]
    docs_df = create_documents_df(spark, enumerate([*texts, f"id{VALID_PII['card']}"]))
    pseudonymised_df = pseudonymise(docs_df, KEY)
    actual = collect_by_doc_id(pseudonymised_df, "text")
    for i, (template, value) in enumerate(cases):
        assert actual[2 * i] != value and shape(actual[2 * i]) == shape(value)
        assert actual[2 * i + 1] == template.format(actual[2 * i])
    assert actual[len(texts)] == f"id{VALID_PII['card']}"
    assert collect_by_doc_id(
        pseudonymise(pseudonymised_df, KEY, undo=True), "text"
    ) == collect_by_doc_id(docs_df, "text")


def test_round_trip_requires_same_key_and_preserves_edge_case_rows(spark):
    text = "é " * 1_000_000 + " and ".join(VALID_PII.values())
    docs_df = create_documents_df(
        spark, [(1, text), (1, text), (2, None), (3, ""), (4, INVALID_PII)]
    )
    pseudonymised_df = pseudonymise(docs_df, KEY)
    assert collect_row_counts(pseudonymised_df.select("doc_id", "n_pseudonyms")) == {
        (1, len(VALID_PII)): 2,
        **{(doc_id, 0): 1 for doc_id in (2, 3, 4)},
    }
    assert collect_row_counts(
        pseudonymise(pseudonymised_df, KEY, undo=True).drop("n_pseudonyms")
    ) == collect_row_counts(docs_df)
    assert (
        collect_by_doc_id(
            pseudonymise(pseudonymised_df, b"another key", undo=True), "text"
        )[1]
        != text
    )
    assert pseudonymise(create_documents_df(spark, []), KEY).isEmpty()
