"""Pseudonymize PII (identifiers, dates and addresses) with format-preserving encryption.

Each PII type validates a candidate match and permutes it within that type's valid values. Card
numbers still pass the Luhn check, dates remain valid, and equal values get equal pseudonyms across
documents and formats. There is no lookup table, so no shuffle is needed.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from datetime import date
from functools import partial
from ipaddress import IPv6Address

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.feistel import FeistelCipher
from martflow.llm.texts import TextBatch, make_text_udf

# Range of dates treated as PII, as ordinals.
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
MONTHS = "January February March April May June July August September October November December".split()
# Valid area, group and serial numbers of a US Social Security number.
SSN_PART_RANGES = (
    tuple(area for area in range(1, 900) if area != 666),
    range(1, 100),
    range(1, 10_000),
)
# Valid IPv4 octet values, keyed by number of digits.
OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# IPv6 digits are permuted within these classes. Zeros are preserved because they can be omitted.
HEX_CLASSES = ("0", "123456789", "abcdef")

_MONTH_PATTERN = "|".join(MONTHS)
_SHORT_MONTHS = [month[:3] for month in MONTHS]
_SHORT_MONTH_PATTERN = "|".join(_SHORT_MONTHS)
# Slash-separated dates are parsed month-first unless the first number is greater than 12.
_DAY_FIRST_PATTERN = r"(?P<d>1[3-9]|[23]\d)/(?P<m>\d\d?)/(?P<y>\d{4})"
# Supported date formats: maps each parsing regex to its output format string.
DATE_FORMATS = {
    r"(?P<y>\d{4})-(?P<m>\d\d)-(?P<d>\d\d)": "{y}-{m:02}-{d:02}",
    r"(?P<y>\d{4})/(?P<m>\d\d)/(?P<d>\d\d)": "{y}/{m:02}/{d:02}",
    _DAY_FIRST_PATTERN: "{d}/{m:02}/{y}",
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})": "{m:02}/{d:02}/{y}",
    r"(?P<d>\d\d?)\.(?P<m>\d\d?)\.(?P<y>\d{4})": "{d:02}.{m:02}.{y}",
    rf"(?P<m>{_MONTH_PATTERN}) (?P<d>\d\d?), (?P<y>\d{{4}})": "{month} {d}, {y}",
    rf"(?P<d>\d\d?) (?P<m>{_MONTH_PATTERN}) (?P<y>\d{{4}})": "{d} {month} {y}",
    rf"(?P<m>{_SHORT_MONTH_PATTERN}) (?P<d>\d\d?), (?P<y>\d{{4}})": "{month:.3} {d}, {y}",
    rf"(?P<d>\d\d?) (?P<m>{_SHORT_MONTH_PATTERN}) (?P<y>\d{{4}})": "{d} {month:.3} {y}",
}

_RESULT_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` and add ``pseudonyms``: each one's kind and output code point span.

    ``key`` is a secret of 16 to 64 bytes. Candidates that fail validation are left unchanged, as
    are null and empty texts. If candidates overlap, the leftmost valid one is used. Rows are
    processed independently, regardless of id, and other columns pass through.
    """
    return _apply_cipher(docs, FeistelCipher(key))


def depseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize``. Only date formatting may differ from the original.

    A date may gain or lose leading zeros, and an abbreviated month is restored as the full name if
    its pseudonym fell in May.
    """
    return _apply_cipher(docs, FeistelCipher(key, inverse=True))


def _apply_cipher(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    result = make_text_udf(partial(_rewrite_batch, cipher), _RESULT_SCHEMA)("text")
    return docs.withColumn("pseudonyms", result).withColumns(
        {
            "text": F.coalesce("pseudonyms.text", "text"),
            "pseudonyms": F.col("pseudonyms.spans"),
        }
    )


def _rewrite_batch(cipher: FeistelCipher, texts: TextBatch) -> list[tuple]:
    return [
        (
            _rewrite_text(cipher, text.decode(errors="replace"))
            if has_candidate
            else (None, [])
        )
        for text, has_candidate in zip(texts, texts.matching("[0-9@]"), strict=True)
    ]


def _rewrite_text(cipher: FeistelCipher, text: str) -> tuple[str | None, list[tuple]]:
    segments, spans = [], []
    search_pos = input_pos = output_pos = 0
    while match := _CANDIDATE_PATTERN.search(text, search_pos):
        try:
            pseudonym = PII_TYPES[match.lastgroup][1](cipher, match[0])
        except ValueError:
            search_pos = match.start() + 1
            continue
        segments += [text[input_pos : match.start()], pseudonym]
        start = output_pos + match.start() - input_pos
        output_pos = start + len(pseudonym)
        spans.append((match.lastgroup, start, output_pos))
        search_pos = input_pos = match.end()
    return "".join([*segments, text[input_pos:]]) if spans else None, spans


def _extract_alphanumeric(value: str) -> str:
    return "".join(filter(str.isalnum, value))


def _laid_out(chars: str, template: str) -> str:
    """Replace the letters and digits of ``template`` with ``chars``, preserving case."""
    replacements = iter(chars)
    return "".join(
        (
            char
            if not char.isalnum()
            else next(replacements).upper() if char.isupper() else next(replacements)
        )
        for char in template
    )


def _permute_alphanumeric(cipher: FeistelCipher, chars: str, tweak: str) -> str:
    """Permute ``chars``, mapping digits to digits and letters to lowercase letters."""
    choices = [
        string.digits if char.isdigit() else string.ascii_lowercase for char in chars
    ]
    return "".join(cipher.permute_choices(chars.lower(), choices, tweak))


def _luhn_check_digit(digits: str) -> str:
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[::-2])
    return str(-(doubled_sum + sum(map(int, digits[-2::-2]))) % 10)


def _iban_check_digits(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _permute_email(cipher: FeistelCipher, value: str) -> str:
    local_part, domain = value.split("@")
    return f"{_laid_out(_permute_alphanumeric(cipher, _extract_alphanumeric(local_part), domain.lower()), local_part)}@{domain}"


def _permute_iban(cipher: FeistelCipher, value: str) -> str:
    chars = _extract_alphanumeric(value)
    country = chars[:2]
    check_digits = chars[2:4]
    account = chars[4:]
    if check_digits != _iban_check_digits(country, account):
        raise ValueError("wrong check digits")
    account = _permute_alphanumeric(cipher, account, f"iban {country}")
    return _laid_out(country + _iban_check_digits(country, account) + account, value)


def _permute_card(cipher: FeistelCipher, value: str) -> str:
    """Permute a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_alphanumeric(value)
    if digits[-1] != _luhn_check_digit(digits[:-1]):
        raise ValueError("wrong check digit")
    number = digits[0] + _permute_alphanumeric(
        cipher, digits[1:-1], f"card {digits[0]}"
    )
    return _laid_out(number + _luhn_check_digit(number), value)


def _permute_ipv4(cipher: FeistelCipher, value: str) -> str:
    octets = value.split(".")
    choices = [OCTET_RANGES[len(octet)] for octet in octets]
    return ".".join(
        map(str, cipher.permute_choices(list(map(int, octets)), choices, "ipv4"))
    )


def _permute_ipv6(cipher: FeistelCipher, value: str) -> str:
    """Permute an IPv6 address, preserving the first digit, which marks it as global unicast."""
    IPv6Address(value)
    first_digit, *digits = _extract_alphanumeric(value).lower()
    choices = [
        next(hex_class for hex_class in HEX_CLASSES if digit in hex_class)
        for digit in digits
    ]
    return _laid_out(
        first_digit + "".join(cipher.permute_choices(digits, choices, "ipv6")), value
    )


def _permute_ssn(cipher: FeistelCipher, value: str) -> str:
    parts = cipher.permute_choices(
        list(map(int, value.split("-"))), SSN_PART_RANGES, "ssn"
    )
    return "{:03}-{:02}-{:04}".format(*parts)


def _permute_date(cipher: FeistelCipher, value: str) -> str:
    """Permute a date, cycle-walking DD/MM/YYYY dates until they cannot be parsed month-first.

    Such a date always gets the same pseudonym, but it may differ from the pseudonym of the same
    date in other formats.
    """
    match = next(
        filter(None, (re.fullmatch(pattern, value) for pattern in DATE_FORMATS))
    )
    month = (
        int(match["m"])
        if match["m"].isdigit()
        else _SHORT_MONTHS.index(match["m"][:3]) + 1
    )
    dt = date(int(match["y"]), month, int(match["d"]))
    while True:
        dt = date.fromordinal(
            *cipher.permute_choices([dt.toordinal()], [DATE_ORDINALS], "date")
        )
        if match.re.pattern != _DAY_FIRST_PATTERN or dt.day > len(MONTHS):
            break
    output_format = DATE_FORMATS[match.re.pattern]
    return output_format.format(
        y=dt.year, m=dt.month, d=dt.day, month=MONTHS[dt.month - 1]
    )


def _permute_phone(cipher: FeistelCipher, value: str) -> str:
    """Permute a phone number, preserving +1 or the first two digits of any other country prefix."""
    digits = _extract_alphanumeric(value)
    prefix_length = 1 if value.startswith("+1") else 2 if value.startswith("+") else 0
    return _laid_out(
        digits[:prefix_length]
        + _permute_alphanumeric(cipher, digits[prefix_length:], "phone"),
        value,
    )


# Maps each PII type to its candidate regex and a function that returns the pseudonym, or raises
# ValueError if the candidate is invalid.
PII_TYPES: dict[str, tuple[str, Callable[[FeistelCipher, str], str]]] = {
    "email": (
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _permute_email,
    ),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d[A-Z\d]{0,2})?)",
        _permute_iban,
    ),
    "card": (r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})", _permute_card),
    "ipv4": (r"\d{1,3}(?:\.\d{1,3}){3}", _permute_ipv4),
    "ipv6": (r"[23][\dA-Fa-f]{3}(?:::?[\dA-Fa-f]{1,4}){2,7}", _permute_ipv6),
    "ssn": (r"\d{3}-\d\d-\d{4}", _permute_ssn),
    "date": (
        "|".join(re.sub(r"\?P<\w>", "?:", pattern) for pattern in DATE_FORMATS),
        _permute_date,
    ),
    "phone": (
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+[1-9](?:[ ().-]{0,2}\d){7,14}",
        _permute_phone,
    ),
}

# A candidate must not be part of a longer word or dotted number, but an ISO 8601 time may follow.
_CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z0-9])(?<!\d\.)(?:"
    + "|".join(f"(?P<{kind}>{pattern})" for kind, (pattern, _) in PII_TYPES.items())
    + r")(?:(?![A-Za-z0-9]|\.\d)|(?=T\d\d:))",
    re.ASCII,
)
