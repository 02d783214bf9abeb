"""Run a job from the command line: ``python -m brickwatch JOB DATA_DIR``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql.functions import expr

from brickwatch.plans.catalog import discover_jobs
from brickwatch.plans.marts import LAYERS
from brickwatch.plans.reports import REPORT_DATE_COLUMNS, get_sort_order
from brickwatch.runtime import create_session

# Job parameters exposed as CLI options. Each job accepts only those in its signature.
JOB_OPTIONS = {
    "target": {
        "metavar": "FOLDER",
        "help": "where the job stores its tables and models",
    },
    "layer": {"choices": LAYERS, "help": "build only this layer"},
    "schema": {
        "metavar": "NAME",
        "help": "the catalog schema that gets the views and marts",
    },
    "report": {
        "choices": tuple(REPORT_DATE_COLUMNS),
        "help": "publish only this report",
    },
    "model": {"metavar": "NAME", "help": "the name under which models are kept"},
    "tasks": {
        "type": int,
        "metavar": "N",
        "help": "the tasks that share the training rows",
    },
    "as_of": {
        "type": dt.date.fromisoformat,
        "metavar": "DATE",
        "help": "the reporting date",
    },
    "max_pages": {
        "type": int,
        "metavar": "N",
        "help": "read at most N pages of each crawl",
    },
    "multi_line": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether CSV fields may hold line breaks",
    },
    "localities": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "report only these localities",
    },
    "where": {"metavar": "SQL", "help": "a filter on the mart's rows"},
    "by": {
        "nargs": "*",
        "metavar": "COLUMN",
        "help": "the grouping; no column gives one total",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="brickwatch", description="Run a Brickwatch job."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the job's input")
        subparser.add_argument(
            "--output", metavar="PATH", help="write the result to this new path"
        )
        subparser.add_argument(
            "--order-by", metavar="SQL", help="sort the result another way"
        )
        for option in inspect.signature(job).parameters:
            if option in JOB_OPTIONS:
                flag = "--" + option.replace("_", "-")
                subparser.add_argument(
                    flag, default=argparse.SUPPRESS, **JOB_OPTIONS[option]
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    order_by = options.pop("order_by")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = create_session()
    if "where" in options:
        options["where"] = expr(options["where"])
    result = job(spark, **options)
    if order_by:
        result = spark.sql("SELECT * FROM {result} ORDER BY " + order_by, result=result)
    elif not output and (default_order := get_sort_order(job.__name__)):
        result = result.orderBy(*default_order)
    if output:
        result.write.parquet(output)
    else:
        result.show(30, truncate=40)


if __name__ == "__main__":
    main()
