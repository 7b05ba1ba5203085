"""Formatting helpers for user-facing valuation text."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, format_number, lit, rint


def price_text(price: Column) -> Column:
    """Format a price as `₹1,234,567` in any locale, rounding half to even to whole rupees."""
    # Adding 0.0 normalizes the negative zero produced by rounding a small negative amount.
    return concat(lit("₹"), format_number(rint(price) + 0.0, 0))


def car_summary() -> Column:
    """Format the five request columns as `Honda City · 2015 · 40,000 km · Petrol`."""
    return concat_ws(
        " · ",
        concat_ws(" ", "company", "model"),
        col("year").cast("string"),
        concat(format_number("kms_driven", 0), lit(" km")),
        "fuel_type",
    )
