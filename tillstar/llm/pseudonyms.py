"""Replace personal data (PII) with keyed, format-preserving pseudonyms.

Each value is validated, ranked among all values of its format, and mapped through a Feistel
permutation. Equal values therefore get the same pseudonym across documents and runs without a lookup
table or a shuffle, distinct values never collide, and anyone with the key can reverse the mapping.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.feistel import FeistelPermutation

# Each character is replaced with one from the same alphabet.
ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдеёжзийклмнопрстуфхцчшщъыьэюя",
)
HEX_DIGITS = "0123456789abcdef"
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Valid area, group and serial numbers for US social security numbers.
SSN_PARTS = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
# Countries whose IBAN ends with a full group of four, keyed by the number of account groups.
# Without these, an uppercase word after the IBAN would be matched as an extra group.
IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    7: "LC",
}
# A letter or digit that makes an adjacent match part of a longer word. Thai, Japanese, Chinese and
# Korean letters are excluded because those scripts don't put spaces around numbers.
WORD_CHAR_PATTERN = r"[^\W_\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff\uac00-\ud7af]"

# Takes a tweak, the values and each value's choices. Raises ValueError if a value is not in its choices.
Cipher = Callable[[str, Sequence, Sequence[Sequence]], list]


def pseudonymise(documents: DataFrame, key: bytes, *, undo: bool = False) -> DataFrame:
    """Replace the PII in ``text``, and count the replacements in ``n_pseudonyms``.

    Card numbers and IBANs with valid check digits, social security and phone numbers, IPv4
    addresses, valid dates from 1900 to 2099, email addresses and hexadecimal secrets are each
    replaced with another valid value of the same type. A value gets the same pseudonym regardless
    of punctuation, and values that fail validation are left unchanged. ``undo`` reverses the
    mapping, though dates may come back zero-padded.

    Null and empty texts are unchanged. All rows, including duplicates, are returned with their
    other columns. An existing ``n_pseudonyms`` column is overwritten.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    swap = partial(_apply_cipher, key, -1 if undo else 1)

    @F.arrow_udf("text string, n_pseudonyms long")
    def pseudonymise_batch(texts: pa.Array) -> pa.Array:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").fill_null(False)
        results = [
            _replace_pii(text, swap)
            for text in texts.filter(candidate_mask).to_pylist()
        ]
        columns = [texts, pa.repeat(0, len(texts))]
        for index, values in enumerate(zip(*results)):
            replacements = pa.array(values, columns[index].type)
            columns[index] = pc.replace_with_mask(
                columns[index], candidate_mask, replacements
            )
        return pa.StructArray.from_arrays(columns, ["text", "n_pseudonyms"])

    result = pseudonymise_batch("text")
    return documents.withColumns(
        {"text": result["text"], "n_pseudonyms": result["n_pseudonyms"]}
    )


def _replace_pii(text: str, swap: Cipher) -> tuple[str, int]:
    parts, last_end, position = [], 0, 0
    while match := PII_CANDIDATE_RE.search(text, position):
        try:
            pseudonym = PII_FORMATS[match.lastgroup][1](match[0], swap)
        except ValueError:
            position = match.start() + 1
        else:
            parts.append(text[last_end : match.start()] + pseudonym)
            last_end = position = match.end()
    return "".join(parts) + text[last_end:], len(parts)


def _apply_cipher(
    key: bytes, steps: int, tweak: str, values: Sequence, choices: Sequence[Sequence]
) -> list:
    rank = 0
    for value, domain in zip(values, choices, strict=True):
        rank = rank * len(domain) + domain.index(value)
    rank = FeistelPermutation(key, tweak, math.prod(map(len, choices))).move(
        rank, steps
    )
    permuted = []
    for domain in reversed(choices):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _substitute_chars(text: str, tweak: str, swap: Cipher) -> str:
    """Substitute digits and letters, preserving alphabet and case. Other characters are unchanged."""
    lowered = [char.lower() for char in text]
    choices = [
        next((alphabet for alphabet in ALPHABETS if char in alphabet), [char])
        for char in lowered
    ]
    return "".join(
        old if new == old.lower() else new.upper() if old.isupper() else new
        for old, new in zip(text, swap(tweak, lowered, choices))
    )


def _strip_separators(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _restore_separators(value: str, stripped: str) -> str:
    chars = iter(stripped)
    return "".join(next(chars) if old.isalnum() else old for old in value)


def _append_luhn_digit(digits: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return f"{digits}{-sum(sum(divmod(value, 10)) for value in weighted) % 10}"


def _pseudonymise_card(value: str, swap: Cipher) -> str:
    digits = _strip_separators(value)
    if digits != _append_luhn_digit(digits[:-1]):
        raise ValueError("wrong check digit")
    account = _substitute_chars(digits[1:-1], f"card {digits[0]}", swap)
    return _restore_separators(value, _append_luhn_digit(digits[0] + account))


def _build_iban(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02}{account}"


def _pseudonymise_iban(value: str, swap: Cipher) -> str:
    country = value[:2]
    account = _strip_separators(value)[4:]
    if _strip_separators(value) != _build_iban(country, account):
        raise ValueError("wrong check digits")
    account = _substitute_chars(account, f"iban {country}", swap)
    return _restore_separators(value, _build_iban(country, account))


def _build_iban_pattern() -> str:
    group = "(?: ?[A-Z0-9]{4})"
    fixed_length = (
        rf"(?:{countries})\d\d{group}{{{count}}}"
        for count, countries in IBAN_GROUPS.items()
    )
    fallback = rf".{{4}}{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?"
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(fixed_length)}|{fallback})"


def _pseudonymise_ssn(value: str, swap: Cipher) -> str:
    return "{:03}-{:02}-{:04}".format(
        *swap("ssn", [*map(int, value.split("-"))], SSN_PARTS)
    )


def _pseudonymise_phone(value: str, swap: Cipher) -> str:
    digits = _strip_separators(value)
    country_code_len = max(len(digits) - 10, value.startswith("+"))
    number = _substitute_chars(digits[country_code_len:], "phone", swap)
    return _restore_separators(value, digits[:country_code_len] + number)


def _pseudonymise_ipv4(value: str, swap: Cipher) -> str:
    octets = value.split(".")
    choices = [OCTETS_BY_WIDTH[len(octet)] for octet in octets]
    return ".".join(map(str, swap("ipv4", [*map(int, octets)], choices)))


def _pseudonymise_date(value: str, swap: Cipher) -> str:
    separator = value.lstrip(string.digits)[0]
    fields = value.split(separator)
    order = "ymd" if len(fields[0]) == 4 else "mdy" if separator == "/" else "dmy"
    if order == "mdy" and int(fields[0]) > 12:
        fields[:2] = fields[1::-1]
    original_parts = dict(zip(order, fields, strict=True))
    parsed = date(*(int(original_parts[part]) for part in "ymd"))
    new_parts = dict(
        zip(
            "ymd",
            date.fromordinal(
                *swap("date", [parsed.toordinal()], [DATE_ORDINALS])
            ).timetuple(),
        )
    )
    return separator.join(
        str(new_parts[part]).zfill(min(map(len, fields))) for part in order
    )


def _pseudonymise_email(value: str, swap: Cipher) -> str:
    local_part, domain = value.split("@")
    host, tld = domain.rsplit(".", 1)
    local_part = _substitute_chars(local_part, "email", swap)
    return f"{local_part}@{_substitute_chars(host, 'domain', swap)}.{tld}"


def _pseudonymise_secret(value: str, swap: Cipher) -> str:
    pseudonym = "".join(swap("secret", value.lower(), [HEX_DIGITS] * len(value)))
    return pseudonym.upper() if value.isupper() else pseudonym


# Maps each PII type to its regex and the function that validates and replaces a match.
PII_FORMATS = {
    "email": (
        r"[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymise_email,
    ),
    "iban": (_build_iban_pattern(), _pseudonymise_iban),
    "secret": (
        r"(?=[a-fA-F]*+\d)(?=\d*+[a-fA-F])[0-9a-fA-F]{32,128}",
        _pseudonymise_secret,
    ),
    "ipv4": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ipv4),
    "date": (r"\d{4}[-/]\d\d?[-/]\d\d?|\d\d?[-./]\d\d?[-./]\d{4}", _pseudonymise_date),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ .()-]{0,2}\d){7,14}",
        _pseudonymise_phone,
    ),
    "card": (
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
}
PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_FORMATS.items()
)
PII_CANDIDATE_RE = re.compile(
    rf"(?<!{WORD_CHAR_PATTERN})(?:{PII_PATTERN})(?:(?!{WORD_CHAR_PATTERN})|(?=T\d\d:))"
)
