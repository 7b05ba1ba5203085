"""Custom exceptions raised by Forecourt jobs."""

from collections.abc import Sequence


class ForecourtError(Exception):
    """Base class for all Forecourt exceptions."""


class SetupError(ForecourtError):
    """Raised when an invalid session, setting or path prevents the job from running."""


class MissingColumnsError(ForecourtError):
    """Raised when an input lacks required columns. `columns` lists all the missing columns."""

    def __init__(self, source_name: str, columns: Sequence[str]) -> None:
        self.columns = list(columns)
        super().__init__(
            f"Required columns are missing from {source_name}: {', '.join(columns)}"
        )


class TrainingError(ForecourtError):
    """Raised when a model cannot be fitted to the training data."""


class ModelUnavailableError(ForecourtError):
    """No model is saved where one is expected, or it cannot be read."""


class ReleaseConflictError(ForecourtError):
    """Raised when a release would modify or remove an already released version."""
