"""Command-line interface: `python -m forecourt JOB DATA_DIR [options]`."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from forecourt import plans, streaming
from forecourt.errors import ForecourtError
from forecourt.plans.training import STAGES
from forecourt.session import build_session
from forecourt.settings import DEFAULTS, Settings
from forecourt.storage.store import StoredTable


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover functions in `plans` and `streaming` whose first parameters are `spark, data_dir`."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                params = list(inspect.signature(function).parameters)[:2]
                if function.__module__ == module.__name__ and params == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and show the first rows of its result."""
    jobs = all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    data_dir = options.pop("data_dir")
    result_dir = options.pop("result_dir")
    folders = {feed: options.pop(feed) for feed in ("listing_files", "trusted_files")}
    options["csv_folders"] = {
        feed: folder for feed, folder in folders.items() if folder
    }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    spark = build_session(options.pop("master"))
    try:
        result_df = jobs[job_name](spark, data_dir, **options)
    except ForecourtError as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    if result_dir:
        result_df = StoredTable(spark, result_dir).replace(result_df)
    result_df.show(truncate=40)
    return 0


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="folder of the input tables")
    common.add_argument(
        "--out-dir", help="folder for tables, models, reports and progress"
    )
    common.add_argument(
        "--result-dir", help="also store the whole result as a table here"
    )
    common.add_argument(
        "--model-dir", help="folder of the saved models (default: data_dir)"
    )
    common.add_argument(
        "--listing-files", help="folder of CSV exports, in place of their table"
    )
    common.add_argument("--trusted-files", help="folder of vendor CSV files, likewise")
    common.add_argument(
        "--settings",
        type=_settings,
        default=DEFAULTS,
        help='overrides, such as {"smoothing": 30}',
    )
    common.add_argument(
        "--column-maps",
        type=json.loads,
        help='other column names, such as {"raw_listings": {"price": ["asking_price"]}}',
    )
    common.add_argument(
        "--master", help="Spark master, when not started by spark-submit"
    )

    parser = argparse.ArgumentParser(
        prog="forecourt", description="Used-car valuation on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, parents=[common], help=summary, description=docstring
        )
        if "stage" in inspect.signature(job).parameters:
            command.add_argument(
                "--stage", choices=STAGES, default="all", help="where to stop"
            )
        if job.__module__.startswith(streaming.__name__):
            command.add_argument(
                "--poll-every", help="keep running, such as '30 seconds'"
            )
            command.add_argument(
                "--files-per-batch", type=int, help="limit of a micro-batch"
            )
    return parser


def _settings(text: str) -> Settings:
    try:
        overrides = dict(json.loads(text))
        return Settings(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in overrides.items()}
        )
    except (ValueError, TypeError, ForecourtError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
