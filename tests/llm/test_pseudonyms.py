"""Tests for pseudonymization. All PII values are synthetic or published test numbers."""

import re
from datetime import datetime
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    documents,
)
from tests.support import assert_rows_equal, collect_rows
from windlake.llm.feistel import FeistelCipher
from windlake.llm.pseudonyms import (
    PII_FORMATS,
    pseudonym_report,
    pseudonymize,
    depseudonymize,
)
from windlake.sources.scratch import create_literal_df

KEY = "made-up key"
VALUES = {
    "José.Ng_77@mail.example.org": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "078-05-1120": "ssn",
    "192.0.2.44": "ipv4",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
}
INVALID = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-05-1120",
    "1985-02-29",
    "1850-01-01",
    "192.0.2.256",
    "1.192.0.2.44",
    "x4111111111111111",
    "0.4111111111111111",
    "user@localhost",
]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return [(c.isdigit(), c.islower(), c.isupper(), c.isalnum() or c) for c in text]


@pytest.fixture(scope="module")
def report(spark):
    values = [*VALUES, *INVALID]
    docs = documents(spark, [(n, f"see {value}.") for n, value in enumerate(values)])
    return {values[row.doc_id]: row for row in pseudonym_report(docs, KEY).collect()}


@pytest.fixture(scope="module")
def pseudonyms(report):
    return {value: row.text[4:-1] for value, row in report.items()}


def test_replaces_only_valid_values_and_preserves_format(report, pseudonyms):
    for value, row in report.items():
        assert [row[f"n_{kind}"] for kind in PII_FORMATS] == [
            k == VALUES.get(value) for k in PII_FORMATS
        ]
        assert (pseudonyms[value] != value) == (value in VALUES)
        assert shape(pseudonyms[value]) == shape(value)


def test_pseudonyms_pass_checksum_and_format_validation(pseudonyms):
    card_digits = [
        int(digit)
        for digit in reversed(extract_digits(pseudonyms["3782 822463 10005"]))
    ]
    assert (
        sum(
            card_digits[::2]
            + [sum(divmod(2 * digit, 10)) for digit in card_digits[1::2]]
        )
        % 10
        == 0
    )
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    assert IPv4Address(pseudonyms["192.0.2.44"])


def test_pseudonyms_are_consistent_across_notations(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202-555-0143"]
    )
    date = datetime.fromisoformat(pseudonyms["1984-02-29"])
    assert pseudonyms["02/29/1984"] == f"{date:%m/%d/%Y}"
    assert pseudonyms["29.02.1984"] == f"{date:%d.%m.%Y}"


def test_depseudonymize_round_trips_every_row(spark, pseudonyms):
    pii_text = f"{LONG_TEXT} {', '.join([*VALUES, *INVALID])}\n2001-03-04T05:06"
    docs = documents(spark, [(1, pii_text), *EDGE_CASE_ROWS])
    pseudonymized = pseudonymize(docs.repartition(1), KEY)
    assert_no_python_udfs(pseudonymized)
    rows = collect_rows(pseudonymized)
    (text,) = [text for doc_id, text, *_ in rows if doc_id == 1]
    assert ", ".join(pseudonyms[value] for value in [*VALUES, *INVALID]) in text
    assert "2001-03-04" not in text
    assert_rows_equal(
        depseudonymize(create_literal_df(spark, rows, pseudonymized.schema), KEY),
        collect_rows(docs),
    )
    assert pseudonymize(documents(spark, []), KEY).isEmpty()


def test_feistel_cipher_is_key_dependent_permutation(spark):
    domain = sorted(map(list, product(range(7), range(1), range(10), range(3))))
    numbers = create_literal_df(
        spark, [[number] for number in domain], "number array<int>"
    )
    permuted_cols = (
        FeistelCipher(key).permute(col("number"), lit([7, 1, 10, 3]), "test")
        for key in "ab"
    )
    first, second = zip(*collect_rows(numbers, *permuted_cols), strict=True)
    assert sorted(first) == sorted(second) == domain
    assert sum(a == b for a, b in zip(first, second, strict=True)) < 30
