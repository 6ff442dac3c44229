"""Regex patterns for English, French, German and Spanish street addresses."""

import regex

from tonegauge.llm.names import NAME_SEPARATOR_PATTERN, NAME_WORD_PATTERN, PARTICLES

# Street types are grouped by language, which determines their position in an address.
_ENGLISH_STREET_TYPES = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St|Terrace"
_FRENCH_STREET_TYPES = "avenue|boulevard|impasse|quai|rue"
_GERMAN_STREET_TYPES = "allee|gasse|straße|strasse|str"
_SPANISH_STREET_TYPES = "Avenida|Calle|Paseo"

_HOUSE_NUMBER_PATTERN = r"[1-9][0-9]{0,4}[A-Za-z]?"
_STREET_NAME_PATTERN = rf"(?:{NAME_SEPARATOR_PATTERN}{NAME_WORD_PATTERN}(?<!{_GERMAN_STREET_TYPES}|{_SPANISH_STREET_TYPES})){{1,3}}"

STREET_ADDRESS_PATTERN = (
    rf"\b(?:(?<![0-9][-.,:]){_HOUSE_NUMBER_PATTERN}(?:{_STREET_NAME_PATTERN} (?:{_ENGLISH_STREET_TYPES})|,? (?:{_FRENCH_STREET_TYPES}){_STREET_NAME_PATTERN})"
    rf"|(?:\p{{Lu}}\p{{Ll}}{{2,30}}[ -]?(?i:{_GERMAN_STREET_TYPES})(?:(?<=r)\.)?|(?:{_SPANISH_STREET_TYPES}){_STREET_NAME_PATTERN},?) {_HOUSE_NUMBER_PATTERN})\b"
)

# Matches the house number and name words of a lower-cased address, excluding generic street types and particles.
IDENTIFYING_PART_REGEX = regex.compile(
    rf"\b(?!(?:{'|'.join([_ENGLISH_STREET_TYPES, _FRENCH_STREET_TYPES, _GERMAN_STREET_TYPES, _SPANISH_STREET_TYPES, *PARTICLES]).lower()})\b)\w+?(?=(?:{_GERMAN_STREET_TYPES})?\b)"
)
