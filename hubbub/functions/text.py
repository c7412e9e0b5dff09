"""Chat text expressions. Only ASCII whitespace separates words; case, punctuation and Unicode forms are preserved."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    contains,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    split,
    substr,
    substring_index,
    trim,
    when,
)

# All forms of whitespace between words other than a single space.
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")
# Prefixes that identify mentions and URLs.
_MENTION_AND_URL_PREFIXES = ("@", "http://", "https://")
_MENTION_PATTERN = r"(?<!\S)@([A-Za-z0-9_]+)"
_LINK_HOST_PATTERN = r"(?i)(?<!\S)https?://(?:[^\s/?#@]*@)?([^\s/?#@:]+)"


def normalize_whitespace(content: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends.

    Most messages are already normalized, and checking for that is much cheaper than running the regex.
    """
    has_irregular_whitespace = reduce(
        or_,
        [contains(content, lit(whitespace)) for whitespace in _IRREGULAR_WHITESPACE],
    )
    return when(
        has_irregular_whitespace, trim(regexp_replace(content, r"\s+", " "))
    ).otherwise(trim(content))


def word_count(normalized: Column | str) -> Column:
    """Count the words in normalized text. Return 1 for an empty string and null for null input."""
    return octet_length(normalized) - octet_length(replace(normalized, lit(" "))) + 1


def split_on_spaces(normalized: Column | str) -> Column:
    """Split normalized text on spaces. An empty string yields one empty token."""
    return split(normalized, " ")


def mentions(content: Column | str) -> Column:
    """Extract the username after each '@' that starts a word, preserving case. Return null if the text has no '@'."""
    return when(
        contains(content, lit("@")),
        regexp_extract_all(content, lit(_MENTION_PATTERN), 1),
    )


def link_hosts(content: Column | str) -> Column:
    """Extract the host of each URL that starts a word, preserving case. Return null if the text has no '://'."""
    return when(
        contains(content, lit("://")),
        regexp_extract_all(content, lit(_LINK_HOST_PATTERN), 1),
    )


def command(normalized: Column | str, prefix: str) -> Column:
    """Return the lowercased name of the bot command at the start of normalized text, or null if there is none."""
    first_word = substring_index(normalized, " ", 1)
    name = substr(first_word, lit(len(prefix) + 1))
    return when(first_word.startswith(prefix) & name.rlike(r"\A\w+\z"), lower(name))


def term(word: Column | str) -> Column:
    """Lowercase a word and strip trailing punctuation for use in models. Return null for mentions and URLs."""
    lowercased = lower(word)
    is_mention_or_url = reduce(
        or_, [lowercased.startswith(prefix) for prefix in _MENTION_AND_URL_PREFIXES]
    )
    return when(~is_mention_or_url, nullif(rtrim(lowercased, lit(".,!?")), lit("")))
