"""Cleaning and tokenization of text columns."""

from __future__ import annotations

from collections.abc import Mapping
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    transform,
    upper,
)

from trefoil.functions import ColumnOrName

# Every character with the Unicode White_Space property. Spark's `trim` removes only ASCII spaces by default.
WHITE_SPACE = (
    " \t\n\x0b\x0c\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

TOKEN_PATTERN = "[A-Za-z0-9]+"


def strip_text(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def clean_ticker(ticker: ColumnOrName) -> Column:
    """Trim and uppercase a ticker for comparison."""
    return upper(strip_text(ticker))


def clean_exchange(exchange: ColumnOrName) -> Column:
    """Trim whitespace, then remove double quotes. Spaces inside the quotes are preserved."""
    return replace(strip_text(exchange), lit('"'), lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Check whether a string is non-null and non-empty. The result is never null."""
    return coalesce(octet_length(text), lit(0)) > 0


def is_blank(text: ColumnOrName) -> Column:
    """Check whether a string is null, empty or whitespace-only. The result is never null."""
    return ~null_to_empty(text).rlike(r"\P{IsWhite_Space}")


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_tokens(text: ColumnOrName) -> Column:
    """Extract ASCII alphanumeric tokens in order of appearance."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def ticker_mentions(text: ColumnOrName) -> Column:
    """Extract distinct uppercased tokens for matching against tickers."""
    return array_distinct(transform(ascii_tokens(text), upper))


def fill_template(template: str, values: Mapping[str, Column]) -> Column:
    """Fill a template's `{name}` placeholders with string columns. Any null value makes the result null."""
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field_name is not None:
            parts.append(values[field_name])
    return concat(*parts)
