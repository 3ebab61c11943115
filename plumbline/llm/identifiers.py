"""Personal identifier (PII) formats: detection, validation and ranking of their values."""

import math
import re
import string
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import cache, partial
from typing import NamedTuple

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

# IBAN length by country. Unlisted countries accept any length from 15 to 34.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO",
        16: "BE",
        18: "DK FI NL",
        19: "SI",
        20: "AT EE LT LU",
        21: "CH HR LI LV",
        22: "BG DE GB IE RS",
        23: "AE IL",
        24: "CZ ES RO SA SE SK",
        25: "PT",
        26: "IS TR",
        27: "FR GR IT MC",
        28: "CY HU PL",
        29: "BR UA",
        31: "MT",
    }.items()
    for country in countries.split()
}
# Standard digit count, including the calling code, for numbering plans that have one.
_PHONE_LENGTHS = {
    code: length
    for length, codes in {
        10: "45 47 65",
        11: "1 7 27 31 33 34 41 48 61",
        12: "30 44 52 90 91",
    }.items()
    for code in codes.split()
}
# Unicode ranges for accented Latin, Greek and Cyrillic letters, and combining accents.
_LETTERS = r"\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0300-\u036f\u0386\u0388-\u03ce\u0400-\u0481"


class RankedValue(NamedTuple):
    """A valid value, represented as its `rank` in a domain of `size` values.

    `spell` converts any rank in the domain to a string with the original value's layout.
    """

    rank: int
    size: int
    spell: Callable[[int], str]


class IdentifierFormat(NamedTuple):
    """An identifier's regex and parser.

    Formats of the same `kind` rank values the same way. `read` raises `ValueError` if invalid.
    """

    kind: str
    pattern: re.Pattern
    read: Callable[[str], RankedValue]


def _choices(
    values: Sequence, domains: Sequence[Sequence], formatter: Callable[[list], str]
) -> RankedValue:
    """Rank a sequence of independent values, each from its own domain, as a mixed-radix number."""
    rank = 0
    for value, domain in zip(values, domains, strict=True):
        rank = rank * len(domain) + domain.index(value)

    def unrank(rank: int) -> str:
        parts = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            parts.append(domain[index])
        return formatter(parts[::-1])

    return RankedValue(rank, math.prod(map(len, domains)), unrank)


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _replace_alphanumeric(text: str, replacements: str) -> str:
    """Replace the letters and digits of `text` in order, preserving its punctuation."""
    replacement_iter = iter(replacements)
    return "".join(next(replacement_iter) if char.isalnum() else char for char in text)


def _rank_characters(characters: str, formatter: Callable[[str], str]) -> RankedValue:
    """Rank a string among those with the same character class and case at each position."""
    normalized = [char.lower() if char.isascii() else char for char in characters]

    def format_with_case(parts: list[str]) -> str:
        triples = zip(characters, normalized, parts)
        return formatter(
            "".join(new if old == lower else new.upper() for old, lower, new in triples)
        )

    return _choices(
        normalized, list(map(_character_class, normalized)), format_with_case
    )


@cache
def _character_class(character: str) -> str:
    """Return the characters that may substitute for `character`.

    For non-ASCII input, these are the letters of its Unicode category in its 128-code-point block.
    """
    if character.isascii():
        return string.digits if character.isdigit() else string.ascii_lowercase
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    letters = re.findall(
        f"[{_LETTERS}]", "".join(map(chr, range(block_start, block_start + 128)))
    )
    return "".join(
        letter for letter in letters if unicodedata.category(letter) == category
    )


def _parse_card(text: str) -> RankedValue:
    """Parse a card number, preserving the network digit and recomputing the Luhn check digit."""

    def append_check_digit(body: str) -> str:
        products = (int(digit) * (2 - i % 2) for i, digit in enumerate(reversed(body)))
        return body + str(-sum(sum(divmod(product, 10)) for product in products) % 10)

    digits = _strip_non_alphanumeric(text)
    if append_check_digit(digits[:-1]) != digits:
        raise ValueError("wrong check digit")
    return _rank_characters(
        digits[1:-1],
        lambda body: _replace_alphanumeric(text, append_check_digit(digits[0] + body)),
    )


def _parse_iban(text: str) -> RankedValue:
    """Parse an IBAN, preserving the country code and recomputing the two mod-97 check digits."""
    characters = _strip_non_alphanumeric(text)
    country, account = characters[:2], characters[4:]

    def build_iban(account: str) -> str:
        number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
        return f"{country}{98 - number % 97:02d}{account}"

    expected_length = _IBAN_LENGTHS.get(country, min(max(len(characters), 15), 34))
    if len(characters) != expected_length or build_iban(account) != characters:
        raise ValueError("wrong length or check digits")
    return _rank_characters(
        account, lambda account: _replace_alphanumeric(text, build_iban(account))
    )


def _parse_phone(text: str) -> RankedValue:
    """Parse a phone number, preserving a leading +1 or the first two digits after any other +."""
    digits = _strip_non_alphanumeric(text)
    if not 8 <= len(digits) <= 15:
        raise ValueError("wrong length")
    prefix_length = 1 if text.startswith("+1") else 2 if text.startswith("+") else 0
    return _rank_characters(
        digits[prefix_length:],
        lambda suffix: _replace_alphanumeric(text, digits[:prefix_length] + suffix),
    )


def _parse_phone_strict(text: str) -> RankedValue:
    """Parse a phone number only if it has its country's standard length.

    The length check separates the number from unrelated digits that follow it.
    """
    digits = _strip_non_alphanumeric(text)
    if len(digits) not in (
        _PHONE_LENGTHS.get(digits[:1]),
        _PHONE_LENGTHS.get(digits[:2]),
    ):
        raise ValueError("not the usual length")
    return _parse_phone(text)


def _parse_ssn(text: str) -> RankedValue:
    valid_ranges = [*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000)
    parts = [int(part) for part in text.split("-")]
    return _choices(
        parts, valid_ranges, lambda parts: "{:03d}-{:02d}-{:04d}".format(*parts)
    )


def _parse_ip_address(text: str) -> RankedValue:
    """Parse an IPv4 address, preserving the number of digits in each octet."""
    ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    octets = text.split(".")
    domains = [ranges_by_width[len(octet)] for octet in octets]
    return _choices(
        list(map(int, octets)), domains, lambda parts: ".".join(map(str, parts))
    )


def _parse_date(text: str, fields: Sequence[str]) -> RankedValue:
    """Parse a date whose components appear in the order given by `fields`.

    A month or day below 10 stays below 10, so the pseudonym also fits layouts without zero padding.
    """
    raw_fields = dict(zip(fields, re.findall(r"\d+", text)))
    parsed_date = date(**{field: int(digits) for field, digits in raw_fields.items()})
    if not FIRST_DATE <= parsed_date <= LAST_DATE:
        raise ValueError("too early or too late")
    dates = _dates_by_digit_count(parsed_date.month < 10, parsed_date.day < 10)

    def unrank(rank: int) -> str:
        parts = (
            str(getattr(dates[rank], field)).zfill(len(raw_fields[field]))
            for field in fields
        )
        return _replace_alphanumeric(text, "".join(parts))

    return RankedValue(bisect_left(dates, parsed_date), len(dates), unrank)


@cache
def _dates_by_digit_count(*are_short: bool) -> list[date]:
    """Return the supported dates for which `(month < 10, day < 10)` equals `are_short`."""
    dates = map(
        date.fromordinal, range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)
    )
    return [day for day in dates if (day.month < 10, day.day < 10) == are_short]


def _parse_email(text: str) -> RankedValue:
    """Parse an email address, preserving the domain."""
    local_part, domain = text.split("@")
    return _rank_characters(
        _strip_non_alphanumeric(local_part),
        lambda chars: f"{_replace_alphanumeric(local_part, chars)}@{domain}",
    )


def _build_format(
    kind: str, pattern: str, parser: Callable[[str], RankedValue]
) -> IdentifierFormat:
    # A match can't be a prefix of a longer word or decimal number, but a time may follow a date.
    bounded_pattern = rf"(?:{pattern})(?:(?![^\W_]|\.\d)|(?=T\d\d:))"
    return IdentifierFormat(kind, re.compile(bounded_pattern, re.ASCII), parser)


_EMAIL_PATTERN = (
    rf"[\w.%+{_LETTERS}-]{{1,64}}@(?:[\w{_LETTERS}-]{{1,63}}\.){{1,8}}[A-Za-z]{{2,24}}"
)
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+\d{8,15}|\+\d{1,3}[ -](?:\(\d{1,4}\)|\d{1,12})(?:[ -]\d{2,8}){0,4}"
)

# Order matters: if several formats match at the same position, the first that validates is used.
FORMATS = {
    "email": _build_format("email", _EMAIL_PATTERN, _parse_email),
    "iban": _build_format("iban", r"[A-Z]{2}\d\d[A-Z\d]{11,30}", _parse_iban),
    "spaced_iban": _build_format(
        "iban", r"[A-Z]{2}\d\d(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?", _parse_iban
    ),
    "card": _build_format(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _parse_card,
    ),
    "american_phone": _build_format(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _parse_phone,
    ),
    "international_phone": _build_format(
        "phone", _INTERNATIONAL_PHONE_PATTERN, _parse_phone_strict
    ),
    "other_phone": _build_format("phone", _INTERNATIONAL_PHONE_PATTERN, _parse_phone),
    "ssn": _build_format("ssn", r"\d{3}-\d\d-\d{4}", _parse_ssn),
    "ipv4": _build_format("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _parse_ip_address),
    "year_first_date": _build_format(
        "date",
        r"\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d",
        partial(_parse_date, fields=("year", "month", "day")),
    ),
    "month_first_date": _build_format(
        "date",
        r"\d\d?/\d\d?/\d{4}",
        partial(_parse_date, fields=("month", "day", "year")),
    ),
    "day_first_date": _build_format(
        "date",
        r"\d\d?[./-]\d\d?[./-]\d{4}",
        partial(_parse_date, fields=("day", "month", "year")),
    ),
}

# Matches part of every identifier, but not years, prices or counts.
PREFILTER_PATTERN = r"\S@\S|[A-Z]{2}\d\d|\d\.\d+\.\d+\.\d|(?:\d[ ()./-]{0,2}){6}"

_ANY_PATTERN = "|".join(fmt.pattern.pattern for fmt in FORMATS.values())
_ANY_FORMAT_REGEX = re.compile(
    rf"(?:(?<![^\W_])(?<!\d\.)|(?=[+(]))(?:{_ANY_PATTERN})", re.ASCII
)


def find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the format name, start offset and length of each valid identifier, left to right."""
    position = 0
    while candidate := _ANY_FORMAT_REGEX.search(text, position):
        start = candidate.start()
        position = candidate.start() + 1
        for name, fmt in FORMATS.items():
            if length := _longest_valid_match(fmt, text, start):
                yield name, start, length
                position = start + length
                break


def _longest_valid_match(fmt: IdentifierFormat, text: str, start: int) -> int:
    """Return the length of the longest valid match at `start`, or 0 if there is none.

    Trailing text can look like another group of the identifier, so shorter matches are also tried.
    """
    end = len(text)
    while end > start and (match := fmt.pattern.match(text, start, end)):
        try:
            fmt.read(match[0])
            return len(match[0])
        except ValueError:
            end = max(text.rfind(separator, start, match.end()) for separator in " -")
    return 0
