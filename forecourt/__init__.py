"""Cleaning, modelling and valuation of used-car listings on Apache Spark."""

from forecourt.errors import ForecourtError
from forecourt.settings import Settings

__all__ = ["ForecourtError", "Settings"]
