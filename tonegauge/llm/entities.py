"""Detection of personally identifiable information (PII) in text."""

import ipaddress
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import datetime
from typing import NamedTuple

import regex

from tonegauge.llm.addresses import STREET_ADDRESS_PATTERN
from tonegauge.llm.names import (
    INTRODUCTIONS,
    NAME_SEPARATOR_PATTERN,
    NAME_WORD_PATTERN,
    PARTICLES,
    POOL_BY_NAME,
    TITLES,
    stem_length,
)

# Supported date formats. The first match wins, so ambiguous slash-separated dates are parsed month first.
_DATE_FORMATS = (
    "%Y-%m-%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d %B %Y",
    "%B %d, %Y",
    "%d %b %Y",
    "%b %d, %Y",
)


class Mention(NamedTuple):
    """A PII span in code points, end exclusive. All spellings of an entity share the same `kind` and `value`."""

    start: int
    end: int
    kind: str
    value: str


def luhn_remainder(number: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 if the card number has a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(number))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 if the IBAN has valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def detect_date_format(text: str) -> str | None:
    """Return the first supported date format that parses `text`, or None if none does."""
    for date_format in _DATE_FORMATS:
        with suppress(ValueError):
            datetime.strptime(text, date_format)
            return date_format
    return None


def _normalise_date(text: str) -> str | None:
    date_format = detect_date_format(text)
    return date_format and f"{datetime.strptime(text, date_format):%Y-%m-%d}"


def _normalise_mac(text: str) -> str | None:
    """Normalise a MAC address. Reject all-digit matches, which are more likely to be timestamps."""
    address = regex.sub("[:-]", "", text.lower())
    return None if address.isdecimal() else address


def _extract_digits(text: str) -> str:
    return regex.sub("[^0-9]", "", text)


def _normalise_card_number(text: str) -> str | None:
    """Return the digits if they pass the Luhn check. Always accept 16 digits, as a mistyped card number is still PII."""
    number = _extract_digits(text)
    return number if len(number) == 16 or luhn_remainder(number) == 0 else None


def _normalise_iban(text: str) -> str | None:
    iban = text.replace(" ", "").lower()
    return iban if iban_remainder(iban) == 1 else None


def _normalise_ipv6(text: str) -> str | None:
    try:
        return (
            ipaddress.IPv6Address(text).compressed
            if regex.search("[0-9][0-9A-Fa-f]", text)
            else None
        )
    except ValueError:
        return None


_OCTET_PATTERN = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_MAC_PATTERN = "[0-9A-Fa-f]{2}(?:(?::[0-9A-Fa-f]{2}){5}|(?:-[0-9A-Fa-f]{2}){5})"
# Phone numbers vary in length, so a match must not consume the leading digits of a MAC or street address.
_PHONE_SEPARATOR_PATTERN = f"(?:-| (?!{_MAC_PATTERN}|{STREET_ADDRESS_PATTERN}))?"
_PHONE_DIGIT_PATTERN = rf"(?:{_PHONE_SEPARATOR_PATTERN}\(?[0-9]\)?)"
_BIRTH_DATE_PREFIX_PATTERN = (
    "(?i:born(?: on)?|date of birth|dob|geboren am|née? le|nacid[oa] el):? "
)
_YEAR_PATTERN = "(?:18|19|20)[0-9]{2}"
_DAY_AND_MONTH_PATTERN = "[0-9]{1,2}[./][0-9]{1,2}[./]|[0-9]{1,2} [A-Z][a-z]{2,8} |[A-Z][a-z]{2,8} [0-9]{1,2}, "
# (entity kind, pattern, normaliser). A normaliser returns None to reject a match. The first rule wins on equal spans.
_PII_RULES: tuple[tuple[str, str, Callable[[str], str | None]], ...] = (
    ("email", r"(?<![\w.%+-])[\w.%+-]++@[\w-]++(?:\.[\w-]++)+", str.lower),
    (
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        _normalise_iban,
    ),
    (
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _normalise_ipv6,
    ),
    (
        "mac",
        rf"\b(?<![0-9A-Fa-f]{{2}}[:-][0-9A-Fa-f]{{2}}[:-]){_MAC_PATTERN}(?![:-]?\w)",
        _normalise_mac,
    ),
    (
        "ipv4",
        rf"\b(?<![0-9]\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}\b(?!\.[0-9])",
        str,
    ),
    (
        "card",
        r"\b(?:[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))\b",
        _normalise_card_number,
    ),
    ("ssn", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b", _extract_digits),
    (
        "phone",
        r"(?:\+1[ .-]?|\b1[ .-]|(?<![\w+]))(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        lambda text: "1" + _extract_digits(text)[-10:],
    ),
    (
        "phone",
        rf"(?<![\w+])\+(?:1{_PHONE_DIGIT_PATTERN}{{9}}|[2-9]{_PHONE_DIGIT_PATTERN}{{6,13}}){_PHONE_SEPARATOR_PATTERN}[0-9]\b(?![.-][0-9])",
        _extract_digits,
    ),
    (
        "birth_date",
        rf"\b{_BIRTH_DATE_PREFIX_PATTERN}\K(?:{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}|(?:{_DAY_AND_MONTH_PATTERN}){_YEAR_PATTERN})\b",
        _normalise_date,
    ),
)
_COMPILED_PII_RULES = [
    (kind, regex.compile(pattern), normalise) for kind, pattern, normalise in _PII_RULES
]
_STREET_ADDRESS_REGEX = regex.compile(STREET_ADDRESS_PATTERN)

_TITLE = "|".join(TITLES)
_GIVEN = "|".join(POOL_BY_NAME)
_PARTICLE = "|".join(PARTICLES)
_INTRODUCTION_PATTERN = "|".join(
    f"[{phrase[0]}{phrase[0].lower()}]{phrase[1:]}" for phrase in INTRODUCTIONS
)
_NAME_PREFIX_PATTERN = rf"(?:{_TITLE})\.?|{_INTRODUCTION_PATTERN}"
_PERSON_NAME_REGEX = regex.compile(
    rf"\b(?:{_NAME_PREFIX_PATTERN}|(?P<part>{_GIVEN}))(?:{NAME_SEPARATOR_PATTERN}(?!(?:{_TITLE})\b)(?P<part>{NAME_WORD_PATTERN})){{1,4}}"
)
_CAPITALISED_WORD_REGEX = regex.compile(rf"\b{NAME_WORD_PATTERN}")


def _find_formatted_mentions(text: str) -> Iterator[Mention]:
    # No pattern spans lines, so scan only the few lines that contain a digit or an at sign.
    for line in regex.finditer(r"(?m)^[^\n0-9@]*+[0-9@].*", text):
        candidates = (
            Mention(*match.span(), kind, value)
            for kind, pattern, normalise in _COMPILED_PII_RULES
            for match in pattern.finditer(text, *line.span(), overlapped=True)
            if (value := normalise(match[0]))
        )
        # The street address pattern is the least specific, so apply it only to the gaps between other matches.
        last_end = line.start()
        for mention in _resolve_overlaps(candidates):
            yield from _find_street_addresses(text, last_end, mention.start)
            yield mention
            last_end = mention.end
        yield from _find_street_addresses(text, last_end, line.end())


def _find_street_addresses(text: str, start: int, end: int) -> Iterator[Mention]:
    return (
        Mention(*match.span(), "address", match[0].lower())
        for match in _STREET_ADDRESS_REGEX.finditer(text, start, end)
    )


def _find_name_mentions(text: str) -> Iterator[Mention]:
    """Detect names by a title, introduction or known given name, then yield every occurrence of their parts."""
    name_parts = {
        part
        for match in _PERSON_NAME_REGEX.finditer(text)
        for part in match.captures("part")
    }
    for word in _CAPITALISED_WORD_REGEX.finditer(text):
        if word[0] in POOL_BY_NAME and word[0] in name_parts:
            yield Mention(*word.span(), "given_name", word[0])
        elif word[0] in name_parts:
            stem = word[0][: stem_length(word[0])]
            yield Mention(
                word.start(), word.start() + len(stem), "surname", stem.lower()
            )


Detector = Callable[[str], Iterator[Mention]]

# Maps each detector to a cheap, column-level RE2 prefilter. A detector finds nothing in text that fails its prefilter.
DETECTORS: dict[Detector, str] = {
    _find_formatted_mentions: "[0-9@]",
    _find_name_mentions: rf"(?:{_NAME_PREFIX_PATTERN}|{_GIVEN}) (?:(?:{_PARTICLE}) )*[^ a-z]",
}


def find_mentions(
    text: str, detectors: Iterable[Detector] = tuple(DETECTORS)
) -> Iterator[Mention]:
    """Yield PII mentions from left to right, resolving overlaps by earliest start and then longest span."""
    return _resolve_overlaps(
        mention for detect in detectors for mention in detect(text)
    )


def _resolve_overlaps(mentions: Iterable[Mention]) -> Iterator[Mention]:
    last_end = 0
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if mention.start >= last_end:
            last_end = mention.end
            yield mention
