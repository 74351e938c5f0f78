"""Cleaning and matching of manually entered text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# All characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Regular expressions matching a single whitespace or non-whitespace character.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
NON_WHITESPACE_PATTERN = r"\P{IsWhite_Space}"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def is_not_blank(text: Column) -> Column:
    """Check whether the text has a non-whitespace character. Much cheaper than trimming it."""
    return text.rlike(NON_WHITESPACE_PATTERN)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def normalize_join_key(col_name: str) -> Column:
    """Normalize a name or SKU column for use as a join key.

    Like the accounting database, this ignores only case and trailing spaces. Empty strings
    become null so that they never match.
    """
    return F.expr(f"nullif(upper(rtrim({col_name})), '')")


def normalize_key_value(value: str) -> str:
    """Normalize a configured name to compare against ``normalize_join_key`` output."""
    return value.rstrip(" ").upper()


def matches_any(col_name: str, values: Iterable[str]) -> Column:
    """Check whether the column equals any of ``values`` after key normalization. Never null."""
    return (
        normalize_join_key(col_name)
        .isin([normalize_key_value(value) for value in values])
        .eqNullSafe(True)
    )


def contains_term(text: Column | str, term: str) -> Column:
    """Check whether the text contains the literal ``term``, ignoring case."""
    return F.upper(text).contains(term.upper())


def starts_with_term(text: Column | str, term: str) -> Column:
    """Check whether the text starts with the literal ``term``, ignoring case."""
    return F.upper(text).startswith(term.upper())


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches ``pattern``; return null otherwise.

    A plain cast is too lenient: it accepts '2024' as a date and '1e3' as a quantity.
    """
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def parse_id(text: Column | str) -> Column:
    """Parse an id from a free-text field containing only digits and optional surrounding spaces."""
    return cast_if_matches(F.trim(text), "[0-9]+", "bigint")


def split_comma_separated(text: Column | str) -> Column:
    """Split a comma-separated cell into trimmed, non-empty values, preserving order."""
    return F.array_remove(F.transform(F.split(null_to_empty(text), ","), trimmed), "")
