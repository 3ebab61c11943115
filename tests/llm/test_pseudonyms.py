import ipaddress
import random
import re
import unicodedata
from contextlib import suppress
from datetime import date
from itertools import combinations_with_replacement

import pyarrow.compute as pc
import pytest

from plumbline.llm import queries
from plumbline.llm.feistel import FeistelCipher
from plumbline.llm.identifiers import FORMATS, PREFILTER_PATTERN, find_identifiers
from plumbline.llm.pseudonyms import pseudonymize, depseudonymize
from plumbline.llm.queries import read_table
from tests.comparison import assert_rows_equal, data_dir, collect_rows
from tests.llm import corpora

# The keys and all identifiers in this file are synthetic test data.
KEY = b"made up for the test"
OTHER_KEY = b"another made-up key"
VALID_PII = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "GB82WEST12345698765432": "iban",
    "GB82 WEST 1234 5698 7654 32": "spaced_iban",
    "BE68 5390 0754 7034": "spaced_iban",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S": "spaced_iban",
    "+1 (202) 555-0143": "american_phone",
    "202.555.0143": "american_phone",
    "+44 20 7946 0958": "international_phone",
    "+49 30 901820": "other_phone",
    "202 555 0143": "american_phone",
    "123-45-6789": "ssn",
    "192.0.2.17": "ipv4",
    "2024-02-29": "year_first_date",
    "02/29/2024": "month_first_date",
    "29/02/2024": "day_first_date",
    "3/7/1985": "month_first_date",
    "1985-03-07": "year_first_date",
    "Jo.Doe+7@mail.example.com": "email",
    "josé@example.com": "email",
    "Ёлка@münchen.example": "email",
}
PII_LOOKALIKES = [
    "4111111111111112",
    "GB83WEST12345698765432",
    "666-45-6789",
    "192.0.2.256",
    "1.2.3.4.5",
    "2023-02-29",
    "0.4111111111111111",
    "ab4111111111111111cd",
    "version 4.0 of 2024",
]


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict:
    docs = corpora.create_df(
        spark, [(value, f"😀 ({value}).") for value in VALID_PII], "value text"
    )
    return {
        value: text[3:-2]
        for value, text in collect_rows(pseudonymize(docs, KEY), "value", "text")
    }


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1_000])
def test_cipher_is_an_invertible_permutation(size):
    cipher = FeistelCipher(KEY)
    permuted = [cipher.permute(value, size, "tweak") for value in range(size)]
    assert sorted(permuted) == list(range(size))
    restored = [
        cipher.permute(value, size, "tweak", backward=True) for value in permuted
    ]
    assert restored == list(range(size))


def test_permutation_depends_on_key_and_tweak():
    key_tweak_pairs = (KEY, "a"), (KEY, "b"), (OTHER_KEY, "a")
    assert (
        len(
            {
                FeistelCipher(key).permute(1, 10**12, tweak)
                for key, tweak in key_tweak_pairs
            }
        )
        == 3
    )
    with pytest.raises(ValueError, match="key"):
        FeistelCipher(b"short")


def test_detects_only_valid_identifiers():
    for value, name in VALID_PII.items():
        assert list(find_identifiers(f"at {value}, then")) == [(name, 3, len(value))]
    assert not list(find_identifiers(" or ".join(PII_LOOKALIKES)))
    assert [name for name, _, _ in find_identifiers(" ".join(VALID_PII))].count(
        "card"
    ) == 3


def test_pseudonyms_differ_from_originals_and_preserve_format(pseudonyms):
    def get_char_classes(value):
        return [
            (c.isascii(), unicodedata.category(c)) if c.isalnum() else c for c in value
        ]

    assert all(
        new != old and get_char_classes(new) == get_char_classes(old)
        for old, new in pseudonyms.items()
    )
    card = pseudonyms["4111111111111111"]
    iban = pseudonyms["GB82WEST12345698765432"]
    doubled = "".join(str(2 * int(digit)) for digit in card[::2])
    assert card[0] == "4" and sum(map(int, doubled + card[1::2])) % 10 == 0
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    ipaddress.ip_address(pseudonyms["192.0.2.17"])


def test_pseudonym_is_consistent_across_formats(pseudonyms):
    normalized = {old: re.sub(r"\W", "", new) for old, new in pseudonyms.items()}
    assert normalized["4111111111111111"] == normalized["4111-1111-1111-1111"]
    assert (
        normalized["GB82WEST12345698765432"]
        == normalized["GB82 WEST 1234 5698 7654 32"]
    )
    assert normalized["+1 (202) 555-0143"] == "1" + normalized["202.555.0143"]
    day = date.fromisoformat(pseudonyms["2024-02-29"])
    assert (normalized["02/29/2024"], normalized["29/02/2024"]) == (
        f"{day:%m%d%Y}",
        f"{day:%d%m%Y}",
    )
    day = date.fromisoformat(pseudonyms["1985-03-07"])
    assert pseudonyms["3/7/1985"] == f"{day.month}/{day.day}/{day.year}"


@pytest.mark.parametrize(
    "neighbour", ["100 euros", "2024", "24 hours", "EUR", "NEXT WEEK", "7"]
)
def test_adjacent_numbers_and_uppercase_words_do_not_affect_detection(neighbour):
    for value, name in VALID_PII.items():
        # Skip variable-length phone numbers, whose end boundary is ambiguous.
        if name != "other_phone":
            matches = find_identifiers(f"{neighbour} {value} {neighbour}")
            assert list(matches) == [(name, len(neighbour) + 1, len(value))]


def test_every_valid_identifier_span_overlaps_a_match():
    def is_valid(candidate: str) -> bool:
        for _, pattern, parse in FORMATS.values():
            with suppress(ValueError):
                if pattern.fullmatch(candidate) and parse(candidate):
                    return True
        return False

    rng = random.Random(3)
    fragments = [*VALID_PII, *PII_LOOKALIKES, *["12", "345", "2024", "EUR", "so"] * 5]
    for _ in range(1_000):
        text = " ".join(rng.choices(fragments, k=4))
        matched_offsets = {
            pos
            for _, start, n in find_identifiers(text)
            for pos in range(start, start + n)
        }
        assert (
            not matched_offsets
            or pc.match_substring_regex(text, PREFILTER_PATTERN).as_py()
        )
        for first, last in combinations_with_replacement(re.finditer(r"\S+", text), 2):
            span = range(first.start(), last.end())
            assert matched_offsets.intersection(span) or not is_valid(
                text[span.start : span.stop]
            )


def test_pseudonymized_documents_query_requires_key(spark, monkeypatch):
    monkeypatch.delenv("PLUMBLINE_PSEUDONYM_KEY", raising=False)
    with pytest.raises(KeyError, match="PLUMBLINE_PSEUDONYM_KEY"):
        queries.pseudonymized_documents(spark, data_dir("sf0.01"))
    actual = queries.pseudonymized_documents(spark, data_dir("sf0.01"), KEY)
    texts = ((row["doc_id"], row["text"] or "") for row in corpora.load_sample_rows())
    expected = [(doc_id, len(list(find_identifiers(text)))) for doc_id, text in texts]
    assert_rows_equal(collect_rows(actual, "doc_id", "n_replaced"), expected)


def test_sample_corpus_round_trips_exactly(spark):
    docs = read_table(spark, data_dir("sf0.01")).select("doc_id", "text")
    pseudonymized_df = pseudonymize(docs, KEY)
    originals = dict(collect_rows(docs))
    outcomes = {
        (text != originals[doc_id], bool(spans))
        for doc_id, text, spans in collect_rows(pseudonymized_df)
    }
    assert outcomes == {(True, True), (False, False)}
    assert dict(collect_rows(depseudonymize(pseudonymized_df, KEY))) == originals


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    pii_free_texts = [*corpora.EDGE_CASE_TEXTS, "1" * 50_000, "a." * 20_000 + "@"]
    rows = [
        *enumerate(pii_free_texts),
        *[(None, "x " * 50_000 + " and ".join(VALID_PII))] * 2,
    ]
    docs = corpora.with_conflicting_columns(
        corpora.create_df(spark, rows), "c0 pii_spans"
    )
    pseudonymized_df = pseudonymize(docs, KEY)
    actual = collect_rows(pseudonymized_df, "doc_id", "text", "pii_spans", "c0")
    assert_rows_equal(
        [row for row in actual if not row[2]], [(*row, [], "c0") for row in rows[:-2]]
    )
    assert [len(row[2]) for row in actual if row[0] is None] == [len(VALID_PII)] * 2
    assert_rows_equal(
        collect_rows(depseudonymize(pseudonymized_df, KEY), "doc_id", "text"), rows
    )
    assert pseudonymize(docs.limit(0), KEY).isEmpty()
