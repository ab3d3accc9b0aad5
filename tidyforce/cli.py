"""Command-line interface with one subcommand per query and its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tidyforce.jobs.imports import import_folder
from tidyforce.jobs.layoffs import clean_csv_folder
from tidyforce.jobs.staff import STAFF_TABLES
from tidyforce.queries import Query, all_queries
from tidyforce.schemas import COMPANY_FIXES
from tidyforce.session import build_session
from tidyforce.sources.catalog import register_views
from tidyforce.sources.releases import publish
from tidyforce.sources.workspace import generate_scratch_path, scratch_scope
from tidyforce.streaming.runner import DEFAULT_TRIGGER_INTERVAL

_OPTION_KWARGS = {
    "any_layout": {"help": "match columns by header name and load them as text"},
    "every": {
        "help": f"keep running, with a batch at this interval; alone it means {DEFAULT_TRIGGER_INTERVAL}",
        "nargs": "?",
        "const": DEFAULT_TRIGGER_INTERVAL,
    },
    "files_per_batch": {"help": "how many files of each input one batch may take"},
    "names": {"help": "the names of the departments to add"},
    "namespace": {"help": "the catalog database whose tables are replaced"},
    "place_extensions": {"help": "also shorten places, such as Oslo Sentrum to Oslo"},
    "run_id": {
        "help": "a name for this load; a stopped run resumes only under the same name"
    },
    "strict": {"help": "fail on an unreadable row instead of setting it aside"},
    "table": {"help": "the staff table to change", "choices": list(STAFF_TABLES)},
    "values": {"help": "the new values", "metavar": "COLUMN=VALUE", "required": True},
    "where": {
        "help": "what a row must have",
        "metavar": "COLUMN=VALUE",
        "required": True,
    },
}


def import_csv_files(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    any_layout: bool = False,
) -> DataFrame:
    """Load a folder of CSV files in feed A's layout, or optionally in any layout."""
    return import_folder(
        spark, folder, output or generate_scratch_path(spark), any_layout
    ).read("records")


def clean_csv_files(
    spark: SparkSession, folder: str, fixes: str, output: str | None = None
) -> DataFrame:
    """Clean layoff records from CSV files of any layout, applying a Parquet table of fixes."""
    fixes_df = spark.read.schema(COMPANY_FIXES).parquet(fixes)
    return clean_csv_folder(
        folder, fixes_df, output or generate_scratch_path(spark)
    ).read("layoffs")


def sql(spark: SparkSession, folder: str, statement: str) -> DataFrame:
    """Run one Spark SQL statement over the tables; match_key(text) ignores case and accents."""
    register_views(spark, folder)
    return spark.sql(statement)


@scratch_scope()
def main(
    arguments: Sequence[str] | None = None, queries: Mapping[str, Query] | None = None
) -> None:
    """Run a command and show its first result rows. ``queries`` overrides the default commands."""
    builtin_commands = {
        command.__name__: command
        for command in (import_csv_files, clean_csv_files, sql)
    }
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tidyforce").setLevel(logging.INFO)
    options = vars(
        _build_parser(queries or builtin_commands | all_queries()).parse_args(arguments)
    )
    query = options.pop("query")
    num_rows = options.pop("show")
    master = options.pop("master")
    result_folder = options.pop("result_folder", None)
    result = query(build_session(master), options.pop("folder"), **options)
    if result_folder:
        result = publish(result_folder, result=result).read("result")
    result.show(num_rows, truncate=False)


def _build_parser(queries: Mapping[str, Query]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tidyforce", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, query in queries.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("folder", help="the folder to read from")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        _, _, *parameters = inspect.signature(query).parameters.values()
        defaults = {parameter.name: parameter.default for parameter in parameters}
        subparser.add_argument(
            "--output",
            dest="output" if "output" in defaults else "result_folder",
            metavar="OUTPUT",
            help="the folder to publish in",
        )
        for option, default in defaults.items():
            if default is inspect.Parameter.empty:
                subparser.add_argument(option)
            elif option != "output":
                option_kwargs = _infer_option_kwargs(default) | _OPTION_KWARGS.get(
                    option, {}
                )
                subparser.add_argument(f"--{option.replace('_', '-')}", **option_kwargs)
    return parser


def _infer_option_kwargs(default: Any) -> dict[str, Any]:
    if isinstance(default, bool):
        return {"action": "store_true"}
    if isinstance(default, tuple):
        return {"default": default, "nargs": "+"}
    return {"default": default, "type": int if isinstance(default, int) else str}
