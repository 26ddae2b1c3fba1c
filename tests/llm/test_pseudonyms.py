"""Tests that pseudonymization is format-preserving, consistent and reversible. All PII is synthetic."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, get_physical_plan
from tests.rows import collect_records, values
from wardlens.llm import queries
from wardlens.llm.feistel import Permutation
from wardlens.llm.pseudonyms import pseudonymize, restore, rewrite_text

KEY = b"made-up key"
FORWARD = Permutation(KEY)
BACKWARD = Permutation(KEY, backward=True)

PII_SAMPLES = {
    "Jo.Müller+7@mail.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111 1111 1111 1111": "card",
    "4111111111111112": "card",
    "378282246310005": "card",
    "203.0.113.42": "ip_address",
    "123-45-6789": "ssn",
    "2024-02-29": "date",
    "31/12/1999": "date",
    "12-25-1990": "date",
    "+1 (212) 555-0123": "phone",
    "212.555.0123": "phone",
    "+44 20 7946 0958": "phone",
}


def pseudonym(value: str) -> str:
    return rewrite_text(value, FORWARD)[0]


def shape(text: str) -> list:
    return [(c.isdigit(), c.islower(), c.isascii()) if c.isalnum() else c for c in text]


@pytest.mark.parametrize("size", [2, 3, 10, 97, 1000])
def test_permutation_is_bijective_with_no_fixed_points(size):
    permuted = [FORWARD.number(value, size, "") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    assert all(output != value for value, output in enumerate(permuted))
    assert [BACKWARD.number(output, size, "") for output in permuted] == list(
        range(size)
    )


@pytest.mark.parametrize(("value", "kind"), PII_SAMPLES.items())
def test_pseudonym_preserves_format_and_depends_on_key(value, kind):
    text = f"😀 see\n{value}, or not."
    rewritten, spans = rewrite_text(text, FORWARD)
    assert spans == [(kind, 6, 6 + len(value))]
    assert value not in rewritten and shape(rewritten) == shape(text)
    assert rewrite_text(rewritten, BACKWARD) == (text, spans)
    assert rewrite_text(text, Permutation(b"another key"))[0] != rewritten


def test_pseudonyms_have_valid_check_digits():
    digits = [int(digit) for digit in reversed(pseudonym("4111111111111111"))]
    assert (sum(digits[::2]) + sum(2 * d - 9 * (d > 4) for d in digits[1::2])) % 10 == 0
    iban = pseudonym("DE89370400440532013000")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


def test_pseudonym_is_consistent_across_formats():
    phones = ["+1 (212) 555-0123", "212-555-0123", "+12125550123"]
    assert len({re.sub(r"\D", "", pseudonym(phone))[-10:] for phone in phones}) == 1
    mapped_date = date.fromisoformat(pseudonym("1985-03-07"))
    assert pseudonym("07.03.1985 03/07/1985") == f"{mapped_date:%d.%m.%Y %m/%d/%Y}"
    assert pseudonym("ANN@EXAMPLE.ORG").lower() == pseudonym("ann@example.org")


@pytest.mark.parametrize("notation", ["%d %B %Y", "%B %d, %Y", "%b %d %Y", "%d-%b-%Y"])
def test_textual_date_preserves_format_and_matches_numeric_date(notation):
    for original_date in (
        date(1985, month, 17) for month in range(1, 13) if month != 5
    ):
        formatted = original_date.strftime(notation)
        mapped_date = date.fromisoformat(pseudonym(original_date.isoformat()))
        assert pseudonym(f"on {formatted}.") == f"on {mapped_date.strftime(notation)}."
        with_full_month = original_date.strftime(notation.replace("%b", "%B"))
        restored, _ = rewrite_text(pseudonym(formatted), BACKWARD)
        assert restored == (with_full_month if mapped_date.month == 5 else formatted)


@pytest.mark.parametrize(
    "text",
    [
        "2023-02-29",
        "13-13-2020",
        "February 30, 2020",
        "7 March 1785",
        "300.1.2.3",
        "1.2.3.4.5",
        "000-12-3456",
        "123-456-7890",
        "1700000000001",
        "DE88370400440532013000",
        "ab4111111111111111",
        "version 2.0, page 1234",
    ],
)
def test_invalid_values_are_unchanged(text):
    assert rewrite_text(text, FORWARD) == (text, [])


@settings(database=None, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from([*PII_SAMPLES, "é", "word", "7"])),
    st.sampled_from([", ", "\n", " x "]),
)
def test_any_combination_of_values_round_trips(parts, separator):
    text = separator.join(parts)
    assert rewrite_text(pseudonym(text), BACKWARD)[0] == text


def test_pseudonym_is_consistent_across_documents_and_partitions(spark):
    docs = documents(spark, [f"n{n} 203.0.113.42" for n in range(20)]).repartition(4)
    assert (
        len({text.split()[1] for (text,) in values(pseudonymize(docs, KEY), "text")})
        == 1
    )


def test_edge_case_documents_pass_through_without_shuffle(odd_docs):
    result = pseudonymize(odd_docs, KEY)
    assert result.columns == [
        *odd_docs.columns,
        "pseudonyms",
    ] and "Exchange" not in get_physical_plan(result)
    assert values(result, "doc_id", "text") == values(odd_docs, "doc_id", "text")
    assert pseudonymize(odd_docs.limit(0), KEY).count() == 0


def test_query_replaces_all_pii_and_is_reversible(spark, data_dir):
    session = spark.newSession()
    session.conf.set(queries.PSEUDONYM_KEY_SETTING, KEY.decode())
    result = queries.pseudonymized_documents(session, data_dir)
    original_rows = values(queries.read_documents(spark, data_dir), "doc_id", "text")
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    for (_, text), row in zip(
        original_rows, collect_records(result, "doc_id"), strict=True
    ):
        matches = pii_pattern.findall(text)
        assert len(matches) == row["n_pseudonyms"] and not any(
            v in row["text"] for v in matches
        )
    assert values(restore(result, KEY), "doc_id", "text") == original_rows
