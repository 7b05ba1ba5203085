"""CSV export ingestion: records are cleaned only if their whole file passes validation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from forecourt.operators import cleaning
from forecourt.operators.cleaning import DROP_REASON_COLUMN, RULES
from forecourt.operators.lookup import Lookup
from forecourt.settings import DEFAULTS, Settings
from forecourt.sources import csv_files
from forecourt.sources.tables import ColumnMap
from forecourt.storage.scratch import stage

ACCEPTED = "accepted"


@dataclass(frozen=True)
class IngestionResult:
    """The result of ingesting a set of CSV exports.

    `counts` holds file counts by outcome, plus records read, dropped and loaded for accepted files.
    """

    verdicts: DataFrame
    listings: DataFrame
    refused_files: DataFrame
    counts: dict[str, int]


def validate_files(files_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per file with its `verdict`, error details and drop counts per rule.

    The verdict is `malformed`, `missing_columns`, `bad_price` or `accepted`. A single unparseable
    price rejects the file, because it suggests that the export format has changed.
    """
    return _aggregate_file_verdicts(_parse_and_validate_records(files_df, settings))


def ingest_files(
    files_df: DataFrame, settings: Settings = DEFAULTS, headers: ColumnMap | None = None
) -> IngestionResult:
    """Parse each file once, clean accepted files and quarantine the rest with their raw text.

    `headers` overrides the marketplace's accepted header names and must cover all six ad fields.
    """
    records_df = stage(
        cleaning.typed(
            _parse_and_validate_records(files_df, settings, headers), settings
        )
    )
    count_exprs = _counts()
    verdicts, metrics = Lookup.observed(
        _aggregate_file_verdicts(records_df),
        *(count_exprs[n].alias(n) for n in count_exprs),
    )
    reasons_df = verdicts.table.select(
        "file_id", "verdict", "missing_columns", "first_bad_record"
    )
    rejected = verdicts.narrowed_to(reasons_df.where(col("verdict") != ACCEPTED))
    valid_df = (
        csv_files.drop_placeholder_rows(records_df)
        .where(col(DROP_REASON_COLUMN).isNull())
        .drop(DROP_REASON_COLUMN)
    )
    return IngestionResult(
        verdicts=verdicts.table,
        listings=rejected.join_to(valid_df, ["file_id"], "anti"),
        refused_files=rejected.join_to(files_df, ["file_id"], "inner"),
        counts={name: metrics[name] or 0 for name in count_exprs},
    )


def _counts() -> dict[str, Column]:
    is_accepted = col("verdict") == ACCEPTED
    sums = {
        n: F.sum(when(is_accepted, col(n))) for n in ("records", *RULES, "loaded_rows")
    }
    return {
        "files_accepted": count_if(is_accepted),
        "files_refused": count_if(~is_accepted),
        **sums,
    }


def _parse_and_validate_records(
    files_df: DataFrame, settings: Settings, headers: ColumnMap | None = None
) -> DataFrame:
    records_df = csv_files.split_records(files_df, headers or csv_files.LISTING_HEADERS)
    return cleaning.with_drop_reason(records_df, settings)


def _aggregate_file_verdicts(records_df: DataFrame) -> DataFrame:
    record_no = col("record_no")
    reason = col(DROP_REASON_COLUMN)
    file_stats_df = records_df.groupBy("file_id", "problem", "missing_columns").agg(
        when(col("problem").isNull(), count(record_no)).alias("records"),
        F.min(when(reason == "invalid_price", record_no)).alias("first_bad_record"),
        *(count(when(reason == rule, record_no)).alias(rule) for rule in RULES),
        count(when(reason.isNull(), record_no)).alias("loaded_rows"),
    )
    bad_price = when(col("first_bad_record").isNotNull(), "bad_price")
    verdict = coalesce("problem", bad_price, lit(ACCEPTED))
    loaded_rows = when(verdict == ACCEPTED, col("loaded_rows")).otherwise(0)
    return file_stats_df.withColumns(
        {"verdict": verdict, "loaded_rows": loaded_rows}
    ).drop("problem")
