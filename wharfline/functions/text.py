"""Text tokenization and whitespace normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    transform,
)

WHITESPACE = " \t\r\n"

_TERM = r"[\p{L}\p{N}]+"


def terms(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of Unicode letters and digits, preserving order.

    Null input returns an empty array. Tokenization comes first because lowercasing can expand one
    letter into a letter and a combining mark.
    """
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(_TERM), 0)
    return transform(tokens, lambda token: lower(token))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return btrim(text, lit(WHITESPACE))


def squeeze(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace into a single space."""
    return regexp_replace(strip(text), f"[{WHITESPACE}]+", " ")


def first_word(text: Column | str) -> Column:
    """Return the text before the first space, or the whole text if there is none."""
    return substring_index(text, " ", 1)
