"""Command-line argument parsing and command dispatch."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shoptrail.cli.commands import COMMANDS, LIVE_TABLES, Feed
from shoptrail.plans.catalogue import PLANS
from shoptrail.session import build_session
from shoptrail.sources.catalog import CatalogTable
from shoptrail.sources.results import RESULT_FORMATS


def _instant(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return (
        timestamp.astimezone(dt.UTC)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=dt.UTC)
    )


# argparse settings by command parameter name. A parameter has the same name and meaning in every command.
_ARGUMENTS = {
    "live_table": {"choices": LIVE_TABLES},
    "name": {
        "choices": PLANS,
        "metavar": "NAME",
        "help": f"one of: {', '.join(PLANS)}",
    },
    "product_id": {"help": "the product to start from"},
    "statement": {"help": "a query in which the table is called events"},
}
_OPTIONS = {
    "arrivals": {"help": "folder in which Parquet files of the input appear"},
    "as_of": {
        "type": _instant,
        "help": "the instant from which ages count, in UTC unless it names a zone",
    },
    "batch_bytes": {
        "type": int,
        "help": "the most input to take at once, so that a backlog is split up",
    },
    "bookmark": {"help": "folder of the bookmark"},
    "catch_up": {
        "action": "store_true",
        "help": "stop after the input that is there now",
    },
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "data": {"help": "folder of the input tables"},
    "date": {"type": dt.date.fromisoformat, "help": "the date of the lookup report"},
    "days": {"type": int, "help": "the greatest age of a partition that stays"},
    "delivery_name": {
        "help": "a name for these lines, under which they are written only once"
    },
    "embeddings": {"help": "the stored result of the query product_embeddings"},
    "entry": {
        "default": "shop.events",
        "metavar": "DATABASE.TABLE",
        "help": "catalog name; shop.events by default",
    },
    "field": {"help": "the text field to correct"},
    "fields": {"nargs": "+", "help": "undeclared fields to keep, such as search_query"},
    "file_format": {"choices": RESULT_FORMATS},
    "from_scratch": {"action": "store_true", "help": "drop the catalog entry first"},
    "interval_seconds": {"type": int, "help": "the time between flushes"},
    "ledger": {"help": "folder of the record of processed files"},
    "lenient": {
        "action": "store_true",
        "help": "ask only for an id and a timestamp, not for all six rules",
    },
    "lines": {"help": "Parquet table of raw lines"},
    "listing": {"help": "Parquet listing of the store outside the raw zone"},
    "output": {"help": "folder to write to"},
    "quarantine": {"help": "folder for what is rejected"},
    "raw": {"help": "folder of the raw zone"},
    "reports": {"nargs": "+", "help": "names of reports; all by default"},
    "right": {"help": "the value that the field should have had"},
    "runs": {"help": "Parquet run log of the per-file transform"},
    "table": {"help": "folder of the event table"},
    "target_bytes": {"type": int, "help": "the file size to aim for"},
    "tracked": {"help": "the output folder of the command track"},
    "until": {
        "type": _instant,
        "help": "take only lines that arrived before this instant",
    },
    "users": {"help": "text file with one user id per line"},
    "wrong": {"help": "the value that the client sent"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each function in :mod:`shoptrail.cli.commands`."""
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Web-shop event jobs on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _add_arguments_from_signature(command, subparser)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command in the given session."""
    arg_values = vars(args) | {"spark": spark}
    if "entry" in arg_values:
        database, _, table_name = arg_values["entry"].rpartition(".")
        arg_values["entry"] = CatalogTable(spark, database or "default", table_name)
    if "checkpoint" in arg_values:
        arg_values["feed"] = _call_with_args(Feed, arg_values)
    _call_with_args(args.command, arg_values)


def main() -> None:
    """Parse the command line and run the selected command."""
    args = build_parser().parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    try:
        run(build_session(), args)
    except (AnalysisException, ValueError) as error:
        raise SystemExit(f"shoptrail: {error}") from error


def _add_arguments_from_signature(
    function: Callable[..., object], parser: argparse.ArgumentParser
) -> None:
    """Add an argument for each parameter. An option is required unless it has a default."""
    for name, parameter in inspect.signature(function).parameters.items():
        if name == "feed":
            _add_arguments_from_signature(Feed, parser)
        elif name in _ARGUMENTS:
            parser.add_argument(name, **_ARGUMENTS[name])
        elif name != "spark":
            default = (
                {}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            option = _OPTIONS[name] | default
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                required="default" not in option,
                **option,
            )


def _call_with_args(function: Callable[..., Any], arg_values: dict[str, Any]) -> Any:
    return function(
        **{name: arg_values[name] for name in inspect.signature(function).parameters}
    )
