"""The key and all PII in this module are synthetic test data."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv6Address

import pytest

from martflow.llm import plans
from martflow.llm.feistel import FeistelCipher
from martflow.llm.pseudonyms import pseudonymize, depseudonymize
from tests.compare import collect_sorted_rows
from tests.llm.builders import make_corpus, generate_text, make_dirty_corpus

KEY = b"a key made up for the tests"
VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "+1 (212) 555-0123": "phone",
    "212.555.0123": "phone",
    "+44 20 7946 0958": "phone",
    "219-09-9999": "ssn",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "February 29, 1984": "date",
    "29/02/1984": "date",
    "Jo.Doe42@example.com": "email",
    "jo.doe42@EXAMPLE.com": "email",
}
INVALID = [
    "4111111111111112",
    "666-09-9999",
    "1.2.3.256",
    "1.2.3.4.5",
    "1983-02-29",
    "29/02/1983",
    "Feb 29, 1983",
    "2020:12:30",
    "2001::db8::1",
    "GB83WEST12345698765432",
]


def shape(value):
    return re.sub(r"\d", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", value)))


def passes_luhn(number):
    weighted = "".join(
        str(int(digit) << i % 2) for i, digit in enumerate(reversed(number))
    )
    return sum(map(int, weighted)) % 10 == 0


def pseudonymize_values(values, key=KEY):
    rows = collect_sorted_rows(
        pseudonymize(
            make_corpus({n: f"é {value}." for n, value in enumerate(values)}), key
        )
    )
    return {values[n]: (text[2:-1], spans) for n, text, spans in rows}


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(size):
    encrypted = [FeistelCipher(KEY).permute(value, size, "t") for value in range(size)]
    decrypted = [
        FeistelCipher(KEY, inverse=True).permute(value, size, "t")
        for value in encrypted
    ]
    assert decrypted == list(range(size))


def test_rejects_short_key_and_omits_key_from_repr():
    with pytest.raises(ValueError, match="16 to 64"):
        FeistelCipher(b"short")
    assert "made up" not in repr(FeistelCipher(KEY))


def test_pseudonyms_preserve_format_and_are_consistent_across_formats():
    results = pseudonymize_values(list(VALID_PII))
    pseudonyms = {value: pseudonym for value, (pseudonym, _) in results.items()}
    for value, pii_type in VALID_PII.items():
        assert pseudonyms[value] != value
        assert results[value][1] == [(pii_type, 2, 2 + len(pseudonyms[value]))]
        assert shape(value) == shape(pseudonyms[value]) or value.startswith("February")
    assert passes_luhn(pseudonyms["4111111111111111"])
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.sub(r"\D", "", pseudonyms["+1 (212) 555-0123"]) == "1" + pseudonyms[
        "212.555.0123"
    ].replace(".", "")
    assert (
        pseudonyms["Jo.Doe42@example.com"].lower()
        == pseudonyms["jo.doe42@EXAMPLE.com"].lower()
    )
    for date_str, date_format in (
        ("02/29/1984", "%m/%d/%Y"),
        ("February 29, 1984", "%B %d, %Y"),
    ):
        assert datetime.strptime(
            pseudonyms[date_str], date_format
        ).date() == date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        len(
            {
                IPv6Address(pseudonyms[value])
                for value, pii_type in VALID_PII.items()
                if pii_type == "ipv6"
            }
        )
        == 1
    )
    other_key_results = pseudonymize_values(list(VALID_PII), KEY.upper())
    assert all(other_key_results[value][0] != pseudonyms[value] for value in VALID_PII)


@pytest.mark.parametrize("layout", ["%b %d, %Y", "%d %b %Y", "%d/%m/%Y"])
def test_abbreviated_month_and_day_first_dates_stay_distinct_and_round_trip(layout):
    days = [
        day for n in range(366) if (day := date(1984, 1, 1) + timedelta(n)).day > 12
    ]
    pseudonymized_df = pseudonymize(
        make_corpus({n: day.strftime(layout) for n, day in enumerate(days)}), KEY
    )

    def parse_dates(docs_df):
        texts = (text for _, text in collect_sorted_rows(docs_df, "doc_id", "text"))
        abbreviated = (re.sub(r"([A-Z][a-z]{2})[a-z]+", r"\1", text) for text in texts)
        return [datetime.strptime(text, layout).date() for text in abbreviated]

    new_days = parse_dates(pseudonymized_df)
    assert len(set(new_days)) == len(days) and all(
        a != b for a, b in zip(new_days, days, strict=True)
    )
    assert parse_dates(depseudonymize(pseudonymized_df, KEY)) == days


def test_leaves_invalid_values_unchanged():
    assert pseudonymize_values(INVALID) == {value: (value, []) for value in INVALID}


def test_pseudonymization_round_trips_dirty_corpus():
    all_values = "; ".join([*VALID_PII, *INVALID])
    texts = {
        1: all_values,
        2: None,
        3: "",
        4: f"{generate_text(4, 60_000)} {'7' * 50_000} {all_values}",
    }
    docs_df = make_dirty_corpus(texts, "pseudonyms", "spans")
    pseudonymized_df = pseudonymize(docs_df, KEY)
    assert not any(
        value in (text or "")
        for (text,) in collect_sorted_rows(pseudonymized_df, "text")
        for value in VALID_PII
    )
    columns = ("doc_id", "text", "spans")
    assert collect_sorted_rows(
        depseudonymize(pseudonymized_df, KEY), *columns
    ) == collect_sorted_rows(docs_df, *columns)
    assert pseudonymize(make_corpus({}), KEY).collect() == []


def test_replaces_only_pii_in_corpus(spark, corpus_tables, texts):
    pii_pattern = re.compile(
        r"\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b\d+\.\d+\.\d+\.\d+|[a-z]{3,}\.\d+@"
    )
    for doc_id, text, count, _ in collect_sorted_rows(
        plans.pii_pseudonyms(spark, corpus_tables, "made up")
    ):
        for value in pii_pattern.findall(texts[doc_id]):
            assert (value in text) == (value.isdigit() and not passes_luhn(value))
        assert len(text) == len(texts[doc_id]) and (count or text == texts[doc_id])
