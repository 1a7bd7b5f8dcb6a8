"""Tests for Feistel-based PII pseudonymisation. The key and all personal data are synthetic."""

import re
from datetime import date
from ipaddress import IPv4Address

import pytest
from hypothesis import given
from hypothesis import strategies as st

from perigee.llm.corpus import read_table
from perigee.llm.feistel import derange, permute
from perigee.llm.pii import pseudonymise, pseudonymise_text
from perigee.llm.queries import get_pseudonym_key, pseudonymised_documents
from tests.compare import assert_rows, collect_rows
from tests.llm.samples import documents, edge_case_rows, random_text

KEY = b"made-up key"

PII_SAMPLES = [
    ("email", "Jo.Doe+9@mail0.example.com"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("card", "4111 1111 1111 1111"),
    ("card", "378282246310005"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (202) 555-0143"),
    ("phone", "202.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("date", "1984-02-29"),
    ("date", "02/29/1984"),
    ("date", "29.02.1984"),
]


def pseudonym(text, key=KEY):
    return pseudonymise_text(text, key)[0]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 101, 1000])
def test_feistel_network_is_an_invertible_permutation(size):
    for mapping in (permute, derange):
        outputs = [mapping(value, size, KEY, "t") for value in range(size)]
        assert [
            mapping(output, size, KEY, "t", inverse=True) for output in outputs
        ] == [*range(size)]
    assert size == 1 or all(output != value for value, output in enumerate(outputs))


@pytest.mark.parametrize(("kind", "value"), PII_SAMPLES)
def test_pseudonyms_are_format_preserving_valid_and_reversible(kind, value):
    text = f"Write ({value}), then {value}."
    pseudonymised, counts = pseudonymise_text(text, KEY)
    assert (
        counts == {kind: 2}
        and value not in pseudonymised
        and shape(pseudonymised) == shape(text)
    )
    assert pseudonymised == f"Write ({pseudonym(value)}), then {pseudonym(value)}."
    assert pseudonymise_text(pseudonymised, KEY, inverse=True) == (text, counts)
    assert pseudonym(text, b"another made-up key") != pseudonymised


@given(st.ip_addresses(v=4), st.dates(date(1900, 1, 1), date(2099, 12, 31)))
def test_ip_and_date_pseudonyms_are_valid_and_consistent_across_formats(address, day):
    assert IPv4Address(pseudonym(str(address))) != address
    mapped = date.fromisoformat(pseudonym(day.isoformat()))
    assert (
        pseudonym(f"{day:%B} {day.day}, {day.year}")
        == f"{mapped:%B} {mapped.day}, {mapped.year}"
    )
    assert (
        pseudonym(f"{day:%d.%m.%Y} {day}T10:00") == f"{mapped:%d.%m.%Y} {mapped}T10:00"
    )


def test_card_and_phone_pseudonyms_are_consistent_across_formats():
    assert pseudonym("4111-1111-1111-1111").replace("-", "") == pseudonym(
        "4111111111111111"
    )
    assert (
        re.sub(r"\D", "", pseudonym("(202) 555-0143")) == pseudonym("+12025550143")[2:]
    )


def test_adjacent_values_are_replaced_independently():
    values = [
        "+1 (208) 555-1177",
        "4111111111111111",
        "10.1.2.3",
        "a@example.org",
        "10.1.2.4",
    ]
    assert pseudonym(" ".join(values)) == " ".join(map(pseudonym, values))


def test_invalid_values_are_unchanged():
    text = (
        "4111111111111112, GB83WEST12345698765432, 666-12-3456, 256.1.1.1, 1.2.3.4.5, 2023-02-29,"
        " version 2.0, 12345, x4111111111111111, user@host"
    )
    assert pseudonymise_text(text, KEY) == (text, {})


def test_preserves_edge_case_rows_and_replaces_pii_at_end_of_long_text(spark):
    long_text = random_text(50_000, seed=1)
    docs = documents(spark, [*edge_case_rows(), (1, f"{long_text} 078-05-1120")])
    pseudonymised = pseudonymise(docs, KEY)
    assert pseudonymised.columns == [*docs.columns, "pii"]
    expected = [
        *((*row, 0) for row in edge_case_rows()),
        (1, f"{long_text} {pseudonym('078-05-1120')}", 1),
    ]
    assert_rows(pseudonymised.select("doc_id", "text", "pii.ssn"), expected)
    assert pseudonymise(documents(spark, []), KEY).isEmpty()


def test_corpus_pseudonymisation_round_trips(spark, extracts):
    pseudonymised = pseudonymised_documents(spark, extracts)
    assert pseudonymised.filter("n_email > 0 AND n_replaced > 1").count() > 0
    restored = pseudonymise(
        pseudonymised, get_pseudonym_key(spark), inverse=True
    ).select("doc_id", "text")
    original = read_table(spark, extracts, "documents").select("doc_id", "text")
    assert_rows(restored, collect_rows(original))
