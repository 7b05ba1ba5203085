"""Strict parsers for listing text fields. Invalid input returns null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring_index,
    trim,
    when,
)


def parse_unsigned_int(text: Column) -> Column:
    """Parse a string of only ASCII digits as a bigint, returning null on overflow."""
    return when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint"))


def parse_signed_int(text: Column) -> Column:
    """Parse an integer like `parse_unsigned_int`, allowing an optional leading sign."""
    return when(text.rlike(r"\A[+-]?[0-9]++\z"), text.try_cast("bigint"))


def parse_year(text: Column) -> Column:
    """Parse a year such as `2016` without validating its range."""
    return parse_unsigned_int(text.cast("string"))


def parse_price(text: Column) -> Column:
    """Parse a price such as `3,15,000`, ignoring all commas and any surrounding spaces."""
    return parse_signed_int(trim(_remove_commas(text)))


def parse_kms(text: Column) -> Column:
    """Parse a distance such as `62,000 kms`, ignoring the unit and all text after the first space."""
    return parse_unsigned_int(_remove_commas(substring_index(text, " ", 1)))


def shorten_title(title: Column, num_tokens: int) -> Column:
    """Keep the first `num_tokens` space-separated tokens. A double space adds an empty token."""
    return substring_index(title, " ", num_tokens)


def words(text: Column) -> Column:
    """Tokenize text on Unicode whitespace."""
    return regexp_extract_all(text, lit(r"(?U)\S++"), 0)


def extract_model_name(
    name: Column, company: Column, sub_brand_companies: Sequence[str]
) -> Column:
    """Extract the word after the manufacturer, or the last word if the name is too short."""
    has_sub_brand = company.isin(list(sub_brand_companies))
    word = when(has_sub_brand, _nth_word_or_last(name, 3)).otherwise(
        _nth_word_or_last(name, 2)
    )
    return nullif(word, lit(""))


def _nth_word_or_last(text: Column, position: int) -> Column:
    # A repeated group captures its last repetition.
    return regexp_extract(text, rf"(?U)\A(?:\s*+(\S++)){{1,{position}}}", 1)


def _remove_commas(text: Column) -> Column:
    return replace(text.cast("string"), lit(","))
