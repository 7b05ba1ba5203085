"""Business rules and model parameters, with the marketplace's defaults."""

from dataclasses import dataclass

from forecourt.errors import SetupError


@dataclass(frozen=True)
class Settings:
    """All settings that affect job results. Override individual fields by keyword."""

    # Cleaning: the "no price" placeholder, fuel types too rare to train on, the number of words to
    # keep in a listing name, and companies whose listing names have a sub-brand before the model.
    price_on_request: str = "Ask For Price"
    excluded_fuel_types: tuple[str, ...] = ("LPG",)
    name_words: int = 3
    sub_brand_companies: tuple[str, ...] = ("Maruti",)
    # Fail the job on an unparseable price instead of rejecting the listing.
    strict_prices: bool = False
    # Allow line breaks in quoted fields of a CSV table. Each file is then read by a single task.
    multi_line_csv: bool = False

    # Training: target encoding smoothing (the global mean's weight, in rows) and split parameters.
    smoothing: float = 10.0
    test_fraction: float = 0.2
    seed: int = 42
    folds: int = 5
    histogram_bins: int = 30

    # Requests: inclusive validation bounds, form defaults, and companies with few listings.
    min_year: int = 1990
    max_year: int = 2026
    max_kms: int = 1_000_000
    default_year: int = 2015
    default_kms: int = 40_000
    low_confidence_companies: tuple[str, ...] = (
        "Audi",
        "BMW",
        "Mercedes",
        "Jaguar",
        "Mini",
        "Volvo",
        "Land",
    )

    def __post_init__(self) -> None:
        checks = {
            "name_words must be at least 1": self.name_words >= 1,
            "smoothing must not be negative": self.smoothing >= 0,
            "test_fraction must lie between 0 and 1": 0 < self.test_fraction < 1,
            "folds must be at least 2": self.folds >= 2,
            "histogram_bins must be at least 1": self.histogram_bins >= 1,
            "min_year must not exceed max_year": self.min_year <= self.max_year,
            "max_kms must not be negative": self.max_kms >= 0,
        }
        errors = [message for message, is_valid in checks.items() if not is_valid]
        if errors:
            raise SetupError("; ".join(errors))


DEFAULTS = Settings()
