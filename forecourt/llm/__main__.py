"""The command line: `python -m forecourt.llm JOB DATA_DIR [--result-dir FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from forecourt.llm import jobs
from forecourt.session import build_session
from forecourt.storage.store import StoredTable


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected corpus job and show the first rows of its result."""
    parser = argparse.ArgumentParser(
        prog="forecourt.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(job).parameters)[:2]
        if job.__module__ == jobs.__name__ and params == ["spark", "data_dir"]:
            docstring = inspect.getdoc(job)
            command = subparsers.add_parser(
                name, help=docstring.splitlines()[0], description=docstring
            )
            command.add_argument("data_dir", help="folder of the input tables")
            command.add_argument(
                "--result-dir", help="also store the whole result as a table here"
            )
            command.add_argument(
                "--master", help="Spark master, when not started by spark-submit"
            )
            command.set_defaults(job=job)

    options = parser.parse_args(argv)
    spark = build_session(options.master)
    result_df = options.job(spark, options.data_dir)
    if options.result_dir:
        result_df = StoredTable(spark, options.result_dir).replace(result_df)
    result_df.show(truncate=40)


if __name__ == "__main__":
    main()
