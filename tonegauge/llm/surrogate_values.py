"""Generate surrogate values for entities and format them to match the original mentions."""

import hmac
import unicodedata
from collections.abc import Sequence
from datetime import date
from functools import lru_cache
from itertools import count
from string import digits

import regex

from tonegauge.llm.addresses import IDENTIFYING_PART_REGEX
from tonegauge.llm.entities import detect_date_format, iban_remainder, luhn_remainder
from tonegauge.llm.names import (
    POOL_BY_NAME,
    VOWELS_AND_CONSONANTS,
    is_neutral_stem,
    get_unicode_script,
    stem_length,
)

# From this attempt on, each retry adds one character so that collisions cannot exhaust a format's value space.
MAX_FORMAT_PRESERVING_ATTEMPTS = 6
# Low-cardinality kinds where a corpus may contain every possible value, so values are permuted instead.
PERMUTED_KINDS = ("given_name", "birth_date")

_FORMATTED_KINDS = ("card", "iban", "mac", "phone", "ssn")
_MAILBOX_PART = regex.compile(r"(?P<word>\p{L}{3,})|.")


class _KeyedRandom:
    """A keyed PRNG (HMAC-SHA-256 in counter mode) whose output cannot be predicted or reproduced without the key."""

    def __init__(self, key: bytes, *context: object):
        self._key = hmac.digest(key, repr(context).encode(), "sha256")
        self._counter = count()

    def pick(self, options: Sequence):
        digest = hmac.digest(
            self._key, next(self._counter).to_bytes(8, "big"), "sha256"
        )
        return options[int.from_bytes(digest[:8], "big") % len(options)]

    def imitate(self, text: str) -> str:
        """Randomize digits and letters, preserving script and vowel/consonant class. Other characters are unchanged."""
        return "".join(self.pick(_same_class_chars(char)) for char in text)


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate of the same kind and format. The result varies by attempt, except for `PERMUTED_KINDS`."""
    rng = _KeyedRandom(key, kind, value, attempt)
    n_extra = max(attempt - MAX_FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    match kind:
        case "given_name":
            return _keyed_cyclic_permutation(key, tuple(POOL_BY_NAME[value]))[value]
        case "birth_date":
            birth_date = date.fromisoformat(value)
            decade = range(
                *(
                    date(birth_date.year // 10 * 10 + n_years, 1, 1).toordinal()
                    for n_years in (0, 10)
                )
            )
            return date.fromordinal(
                _keyed_cyclic_permutation(key, decade)[birth_date.toordinal()]
            ).isoformat()
        case "surname":
            return next(
                filter(
                    is_neutral_stem,
                    (rng.imitate(value + ("ab" * n_extra)[:n_extra]) for _ in count()),
                )
            )
        case "address":
            padded = regex.sub("(?<![0-9])(?=[0-9])", "0" * n_extra, value)
            address = IDENTIFYING_PART_REGEX.sub(
                lambda part: rng.imitate(part[0]), padded
            )
            return regex.sub("(?<![0-9])0", rng.pick(digits[1:]), address)
        case "mac":
            return "".join(
                rng.pick(digits if char in digits else "abcdef")
                for char in value + "0" * n_extra
            )
        case "email":
            mailbox, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            mailbox = (
                rng.imitate(mailbox + "0" * n_extra)
                if attempt
                else _pseudonymize_mailbox(key, mailbox, rng)
            )
            return f"{mailbox}@{_KeyedRandom(key, domain).imitate(host)}.{tld}"
        case "phone":
            prefix_len = 1 if value[0] in "17" else 2
            return (
                value[:prefix_len]
                + rng.pick(digits[2:])
                + rng.imitate(value[prefix_len + 1 :] + "0" * n_extra)
            )
        case "card":
            body = value[0] + rng.imitate(value[1:-1] + "0" * n_extra)
            return body + str((luhn_remainder(value) - luhn_remainder(body + "0")) % 10)
        case "iban":
            account = rng.imitate(value[4:] + "0" * n_extra)
            return f"{value[:2]}{98 - iban_remainder(f'{value[:2]}00{account}'):02}{account}"
        case "ipv4":
            ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
            octets = (
                rng.pick(range(256) if n_extra else ranges_by_width[len(octet)])
                for octet in value.split(".")
            )
            return ".".join(map(str, octets)) + rng.imitate(
                "0" * (n_extra - MAX_FORMAT_PRESERVING_ATTEMPTS)
            )
        case "ipv6":
            template = ":".join(["ffff"] * 8) if n_extra else value
            return regex.sub(
                "[0-9a-f]", lambda _: rng.pick("123456789abcdef"), template
            )
    return rng.imitate(value + "0" * n_extra)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the separators and letter case of the original mention."""
    if kind in _FORMATTED_KINDS:
        n_alnum = sum(map(str.isalnum, mention))
        lacks_country_code = (
            kind == "phone" and n_alnum == 10 and not mention.startswith("+")
        )
        chars = iter(surrogate[lacks_country_code:])
        surrogate = "".join(
            next(chars) if char.isalnum() else char for char in mention
        ) + "".join(chars)
    if kind == "given_name":
        return surrogate
    if kind == "birth_date":
        formatted = date.fromisoformat(surrogate).strftime(detect_date_format(mention))
        is_padded = regex.search(r"\b0", mention) or not regex.search(
            r"\b[0-9]\b|\p{L}", mention
        )
        return formatted if is_padded else regex.sub(r"\b0", "", formatted)
    if mention.isupper():
        return surrogate.upper()
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(mention.ljust(len(surrogate)), surrogate)
    )


@lru_cache(maxsize=64)
def _keyed_cyclic_permutation(key: bytes, pool: Sequence) -> dict:
    """Map each value to its predecessor in a keyed shuffle of `pool`, giving a bijection with no fixed points."""
    cycle = sorted(
        pool, key=lambda value: hmac.digest(key, str(value).encode(), "sha256")
    )
    return dict(zip(cycle, [cycle[-1], *cycle]))


def _pseudonymize_mailbox(key: bytes, mailbox: str, rng: _KeyedRandom) -> str:
    """Replace words in an email's local part with name surrogates, so the address still matches its owner's name."""
    is_full_name = len(regex.findall(r"\p{L}+", mailbox)) > 1

    def replace_part(part: regex.Match) -> str:
        word = part["word"]
        if word is None:
            return rng.imitate(part[0])
        if is_full_name and word.title() in POOL_BY_NAME:
            name = generate_surrogate(key, "given_name", word.title(), 0).lower()
            return (
                unicodedata.normalize("NFD", name).encode("ascii", "ignore").decode()
                if word.isascii()
                else name
            )
        return (
            generate_surrogate(key, "surname", word[: stem_length(word)], 0)
            + word[stem_length(word) :]
        )

    return _MAILBOX_PART.sub(replace_part, mailbox)


def _same_class_chars(char: str) -> Sequence[str]:
    if char in digits:
        return digits
    if not char.isalnum():
        return char
    script = get_unicode_script(char)
    if script in VOWELS_AND_CONSONANTS:
        vowels, consonants = VOWELS_AND_CONSONANTS[script]
        return vowels if unicodedata.normalize("NFD", char)[0] in vowels else consonants
    block = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
    category = unicodedata.category(char)
    return [
        other
        for other in block
        if get_unicode_script(other) == script
        and unicodedata.category(other) == category
    ]
