"""Lenient parsers for listing text that the cleaning rules reject.

They accept unambiguous human-readable formats and return null rather than guess.
"""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    get,
    lit,
    map_from_arrays,
    nullif,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    rint,
    size,
    translate,
    trim,
    try_element_at,
    when,
)

# Lowercase magnitude suffixes and their multipliers.
MULTIPLIERS = {
    "k": 1_000,
    "thousand": 1_000,
    "lac": 100_000,
    "lacs": 100_000,
    "lakh": 100_000,
    "lakhs": 100_000,
    "cr": 10_000_000,
    "crore": 10_000_000,
    "crores": 10_000_000,
}
KMS_PER_MILE = 1.609344

_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x10000))))
_ASCII_DIGITS = "".join(str(unicodedata.decimal(digit)) for digit in _NON_ASCII_DIGITS)

_NUMBER = r"(?<![\w.,-])([0-9]++(?:,[0-9]++)*+(?:\.[0-9]++)?+)\s*+"
_MULTIPLIER = "|".join(MULTIPLIERS)
_CURRENCY = r"(?:₹|\brs(?![a-z])\.?|\binr(?![a-z]))"
_UNIT = r"(kms?|kilomet(?:er|re)s?|miles?)"


def plain(text: Column) -> Column:
    """Normalize text to lowercase, ASCII digits, single spaces and `₹ ` for rupee markers.

    Text without digits becomes null, so downstream parsers can skip it.
    """
    with_digits = when(text.rlike(r"\p{Nd}"), text.cast("string"))
    lower = F.lower(translate(with_digits, _NON_ASCII_DIGITS, _ASCII_DIGITS))
    return trim(
        regexp_replace(regexp_replace(lower, _CURRENCY, " ₹ "), r"(?U)\s++", " ")
    )


def normalize_name(text: Column) -> Column:
    """Lowercase a name and strip spaces and punctuation, so that `C.N.G.` matches `CNG`."""
    return nullif(regexp_replace(F.lower(text), r"[^\p{L}\p{M}\p{N}]++", ""), lit(""))


def parse_year(text: Column, max_year: int) -> Column:
    """Parse a year from normalized text such as `2016.0`, `'16` or `2016 model`."""
    year_suffix = regexp_extract(text, r"\A['’]([0-9]{2})\z", 1)
    short_year = when(year_suffix != "", year_suffix.try_cast("bigint"))
    return coalesce(
        max_year - pmod(max_year - short_year, 100), extract_year(text, max_year)
    )


def extract_year(text: Column, max_year: int) -> Column:
    """Extract the year from normalized text if unique and at most `max_year`, ignoring amounts."""
    not_amount = rf"(?![.,]?[0-9]|\s*+(?:{_MULTIPLIER}|cc|{_UNIT})\b)"
    pattern = rf"(?<![\w.,])(?<!₹ )0*+((?:19|20)[0-9]{{2}})(?:\.0++)?+{not_amount}"
    years = array_distinct(regexp_extract_all(text, lit(pattern), 1))
    year = get(years, 0).try_cast("bigint")
    return when((year <= max_year) & (size(years) == 1), year)


def parse_price(text: Column) -> Column:
    """Parse a rupee price from normalized text such as `4.5 lakh`, `₹ 3,15,000` or `2,80,000/-`."""
    pattern = rf"\A(?:₹ )?{_NUMBER}({_MULTIPLIER})? ?(?:/-|₹|only|rupees)?\z"
    return _round_to_bigint(_extract_amount(text, pattern))


def extract_price(text: Column) -> Column:
    """Extract the first rupee-marked amount in normalized text, else the first in lakhs or crores."""
    rupee_regex = rf"₹ {_NUMBER}(?:({_MULTIPLIER})\b)?"
    lakh_crore_regex = rf"{_NUMBER}(lakhs?|lacs?|crores?)\b(?! ?{_UNIT})"
    return _round_to_bigint(
        coalesce(
            _extract_amount(text, rupee_regex), _extract_amount(text, lakh_crore_regex)
        )
    )


def parse_kms(text: Column) -> Column:
    """Parse kilometres from normalized text such as `33,000kms`, `1.2 lakh kms` or `45k`."""
    return _extract_distance(text, rf"\A{_NUMBER}({_MULTIPLIER})? ?(?:{_UNIT}|\z)")


def extract_kms(text: Column) -> Column:
    """Extract the first distance with a unit in normalized text, ignoring rates like `18 km/l`."""
    return _extract_distance(text, rf"{_NUMBER}({_MULTIPLIER})? ?{_UNIT}\b(?!/)")


def _extract_distance(text: Column, pattern: str) -> Column:
    is_miles = regexp_extract(text, pattern, 3).startswith("mile")
    return _round_to_bigint(
        _extract_amount(text, pattern) * when(is_miles, KMS_PER_MILE).otherwise(1.0)
    )


def _extract_amount(text: Column, pattern: str) -> Column:
    """Parse capture group 1 of `pattern` as a number and scale it by the multiplier in group 2."""
    digits = replace(regexp_extract(text, pattern, 1), lit(","))
    multipliers = map_from_arrays(
        lit(list(MULTIPLIERS)), lit(list(MULTIPLIERS.values()))
    )
    multiplier = try_element_at(multipliers, regexp_extract(text, pattern, 2))
    return when(
        text.rlike(pattern), digits.try_cast("double") * coalesce(multiplier, lit(1))
    )


def _round_to_bigint(amount: Column) -> Column:
    return rint(amount).try_cast("bigint")
