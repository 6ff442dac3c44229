"""Text cleaning, tokenisation and feature hashing for posts."""

import re
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    call_function,
    concat,
    expr,
    get,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    when,
)

DEFAULT_NUM_FEATURES = 1 << 20

# Patterns removed from lower-cased posts. Saved models depend on their exact behaviour, including quirks:
# the retweet pattern has no word boundary, so "airport was" becomes "airpowas", and URL query strings are kept.
RETWEET_PATTERN = r"rt\s+"
MENTION_PATTERN = r"(?<!\s)\s*+@\w+"
HASHTAG_PATTERN = r"(?<!\s)\s*+#\w+"
URL_PATTERN = r"htt(?:ps?)?://[\w/%.-]+"
URL_WITHOUT_COLON_PATTERN = r"htt(?:ps?)?//[\w/%.-]+"

_WORD_PATTERN = r"(?<![\w@#])[a-z]+(?!\w)"


def _remove_patterns(text: Column, *patterns: str) -> Column:
    return reduce(lambda acc, pattern: regexp_replace(acc, pattern, ""), patterns, text)


def strip_newlines(text: Column) -> Column:
    """Remove line feeds without inserting a space."""
    return replace(text, lit("\n"))


def strip_repost_marks(text: Column) -> Column:
    """Remove `rt` and the whitespace after it, even at the end of a longer word."""
    return _remove_patterns(text, RETWEET_PATTERN)


def strip_mentions(text: Column) -> Column:
    """Remove each `@name` and its leading whitespace."""
    return _remove_patterns(text, MENTION_PATTERN)


def strip_hashtags(text: Column) -> Column:
    """Remove each `#tag` and its leading whitespace."""
    return _remove_patterns(text, HASHTAG_PATTERN)


def strip_links(text: Column) -> Column:
    """Remove URLs, including those missing the colon after the scheme."""
    return _remove_patterns(
        text,
        URL_PATTERN,
        URL_PATTERN + r"\s+",
        URL_WITHOUT_COLON_PATTERN + r"\s+",
        URL_WITHOUT_COLON_PATTERN,
    )


CLEANING_STEPS: dict[str, Callable[[Column], Column]] = {
    "lower_cased": lower,
    "without_newlines": strip_newlines,
    "without_repost_marks": strip_repost_marks,
    "without_mentions": strip_mentions,
    "without_hashtags": strip_hashtags,
    "without_links": strip_links,
}


def split_words(text: Column) -> Column:
    """Extract runs of ASCII word characters that contain only a-z, skipping mentions and hashtags."""
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def words(text: Column) -> Column:
    """Return the words left after all `CLEANING_STEPS`, preserving order, duplicates and stop words.

    `split_words` already skips mentions and hashtags. Removing them first only matters when that can
    extend a URL, so texts without a slash (about 90%) skip six regex passes.
    """
    normalized = strip_repost_marks(strip_newlines(lower(text)))
    cleaned = strip_links(strip_hashtags(strip_mentions(normalized)))
    return split_words(when(text.contains("/"), cleaned).otherwise(normalized))


def filter_valid_words(word_list: Iterable[str]) -> tuple[str, ...]:
    """Return the sorted, distinct entries that are valid tokens. Entries are not trimmed or lower-cased."""
    return tuple(sorted({word for word in word_list if re.fullmatch("[a-z]+", word)}))


def _filter_by_list(tokens: Column, word_list: Iterable[str], operator: str) -> Column:
    # A single SQL lambda avoids one JVM call per word. The words contain only letters, so need no escaping.
    sql_values = "', '".join(filter_valid_words(word_list))
    return call_function(
        "filter", tokens, expr(f"token -> token {operator} ('{sql_values}')")
    )


def remove_words(tokens: Column, word_list: Iterable[str]) -> Column:
    """Remove the tokens in `word_list`, preserving order and duplicates."""
    return _filter_by_list(tokens, word_list, "NOT IN")


def keep_words(tokens: Column, word_list: Iterable[str]) -> Column:
    """Keep only the tokens in `word_list`, preserving order and duplicates."""
    return _filter_by_list(tokens, word_list, "IN")


def tokenize(text: Column, stop_words: Iterable[str]) -> Column:
    """Split a post into tokens, dropping retweet markers, mentions, hashtags, URLs and stop words."""
    return remove_words(words(text), stop_words)


def word_pairs(tokens: Column) -> Column:
    """Build space-separated bigrams from consecutive tokens."""
    return array_compact(
        transform(tokens, lambda token, i: concat(token, lit(" "), get(tokens, i + 1)))
    )


def slot_of(token: Column, n_slots: int = DEFAULT_NUM_FEATURES) -> Column:
    """Hash a token to its feature index, matching the JVM's `mllib.feature.HashingTF`."""
    return pmod(F.hash(token), lit(n_slots))


def hash_tokens(tokens: Column, n_slots: int = DEFAULT_NUM_FEATURES) -> Column:
    """Hash every token occurrence to its feature index."""
    return transform(tokens, lambda token: slot_of(token, n_slots))


def extract_tags(text: Column, prefixes: str = "@#") -> Column:
    """Extract the distinct lower-cased tags that start with one of `prefixes`, anywhere in the text."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(f"[{prefixes}][a-z0-9_]+"), 0)
    )
