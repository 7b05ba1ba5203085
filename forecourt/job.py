"""Shared job context: input sources, output locations and settings."""

import json
import logging
import threading
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import TypedDict

from pyspark.sql import DataFrame, Observation, SparkSession

from forecourt.concurrency import run_concurrently
from forecourt.models import model_store
from forecourt.models.linear import PriceModel
from forecourt.operators import cleaning
from forecourt.operators.identity import with_listing_ids
from forecourt.operators.split import Split, split_listings
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources import csv_table, tables
from forecourt.sources.csv_folder import CsvFolder
from forecourt.sources.tables import ColumnMap
from forecourt.storage import filesystem, scratch
from forecourt.storage.store import StoredTable

_log = logging.getLogger("forecourt")

_CSV_TABLES = {
    "raw_listings": csv_table.read_listings,
    "trusted_listings": csv_table.read_trusted_listings,
}


class JobOptions(TypedDict, total=False):
    """Keyword arguments accepted by every job. See `Job` for details."""

    out_dir: str | None
    model_dir: str | None
    csv_folders: Mapping[str, str] | None
    column_maps: Mapping[str, ColumnMap] | None
    settings: Settings


@dataclass
class Job:
    """Execution context for a single job run.

    Attributes:
        data_dir: Directory of input tables, each named `<table>.parquet`. The two listing tables
            may also be CSV files: `raw_listings.csv` and `trusted_listings.csv`.
        out_dir: Directory for results, models, reports and streaming checkpoints. Rerunning a job
            with the same directory overwrites its results or resumes its stream. By default, each
            run that writes output gets a new directory under `spark.checkpoint.dir`.
        model_dir: Directory to load saved models from, such as a training run's
            `<out_dir>/price_model`. Defaults to `data_dir`.
        csv_folders: CSV directories to read instead of the `listing_files` and `trusted_files`
            tables, keyed by table name.
        column_maps: Column aliases keyed by table name, such as
            `{"raw_listings": {"price": ["asking_price"]}}`.
        settings: Business rule configuration.
    """

    spark: SparkSession
    data_dir: str
    out_dir: str | None = None
    model_dir: str | None = None
    csv_folders: Mapping[str, str] | None = None
    column_maps: Mapping[str, ColumnMap] | None = None
    settings: Settings = DEFAULTS

    def __post_init__(self) -> None:
        self.model_dir = str(self.model_dir or self.data_dir)
        self._outputs: dict[str, StoredTable] = {}
        self._numbered: dict[str, DataFrame] = {}
        self._choosing_folder = threading.Lock()

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        column_map = (self.column_maps or {}).get(name)
        if (
            name not in _CSV_TABLES
            or self._holds(name, "parquet")
            or not self._holds(name, "csv")
        ):
            return tables.read_table(self.spark, self.data_dir, name, column_map)
        if name in self._numbered:
            return self._numbered[name]
        options = {"multi_line": self.settings.multi_line_csv, "column_map": column_map}
        df = _CSV_TABLES[name](
            self.spark, filesystem.join(self.data_dir, f"{name}.csv"), **options
        )
        if name == "raw_listings":
            df = self._numbered[name] = scratch.stage(with_listing_ids(df))
        return df

    def has_input(self, name: str) -> bool:
        """Check whether an optional input exists as Parquet or CSV, or has a CSV directory set."""
        table_exists = self._holds(name, "parquet") or self._holds(name, "csv")
        return table_exists or name in (self.csv_folders or {})

    def files(self, name: str) -> DataFrame:
        """Read a CSV feed as one row per file, from its directory if configured, else its table."""
        if csv_dir := (self.csv_folders or {}).get(name):
            scratch_dir = scratch.create_scratch_folder(self.spark, "stand-ins")
            return CsvFolder(self.spark, str(csv_dir), scratch_dir).read(
                self.spark.read
            )
        return self.table(name)

    def judged_ads(self) -> DataFrame:
        """Return all of `raw_listings`, tagging each row with the first cleaning rule it fails."""
        return cleaning.with_drop_reason(self.table("raw_listings"), self.settings)

    def clean_listings(self) -> DataFrame:
        """Return the valid listings, with the untruncated name in `title`."""
        return cleaning.with_titles(self.table("raw_listings"), self.settings)

    def audited_listings(self) -> tuple[DataFrame, Observation]:
        """Return valid listings and an Observation of drop counts, populated by the first action."""
        observation = Observation()
        observed_df = self.judged_ads().observe(observation, *cleaning.drop_counts())
        return cleaning.kept(observed_df, self.settings), observation

    def split(self, *columns: str) -> Split:
        """Return the train/test split with listing ID, price and `columns` (default: car fields)."""
        selected_cols = dict.fromkeys(
            ["listing_id", "price", *(columns or tables.CAR_FIELDS)]
        )
        return split_listings(
            self.clean_listings().select(*selected_cols), settings=self.settings
        )

    def distinct_requests(self, *columns: str) -> DataFrame:
        """Return deduplicated requests with their ID and `columns` (default: car fields)."""
        requests_df = self.table("valuation_requests")
        return requests_df.select(
            "request_id", *(columns or tables.CAR_FIELDS)
        ).distinct()

    def current_model(self) -> PriceModel:
        """Load the saved model with the highest version."""
        return model_store.load_model(self.spark, self.model_dir)

    def output(self, name: str) -> StoredTable:
        """Return the named output table for this run."""
        return self._outputs.setdefault(
            name, StoredTable(self.spark, self.out_path(name))
        )

    def out_path(self, *parts: str) -> str:
        """Build a path under the output directory, resolving the default directory lazily."""
        with self._choosing_folder:
            if not self.out_dir:
                self.out_dir = scratch.unique_scratch_path(self.spark, "output")
                _log.info("outputs go to %s", self.out_dir)
        return filesystem.join(self.out_dir, *parts)

    def store(self, **results: DataFrame) -> list[DataFrame]:
        """Overwrite the named output tables concurrently and return the stored DataFrames."""
        writes = [
            partial(self.output(name).replace, df) for name, df in results.items()
        ]
        return run_concurrently(self.spark, *writes)

    def report(self, topic: str, **metrics: object) -> None:
        """Log metrics and write them as a JSON line under `reports/<topic>`."""
        _log.info("%s: %s", topic, metrics)
        line = json.dumps({"reported_at": datetime.now(UTC).isoformat(), **metrics})
        path = self.out_path("reports", topic, f"{uuid.uuid4().hex}.json")
        filesystem.create_file(self.spark, path, line + "\n")

    def _holds(self, name: str, file_format: str) -> bool:
        path = filesystem.join(self.data_dir, f"{name}.{file_format}")
        return filesystem.exists(self.spark, path)
