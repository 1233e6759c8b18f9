"""Run a job on paths, or a query on a data folder. Reports are printed as JSON, and tables are shown or written."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.commands import (
    FEED_BY_PARAMETER,
    GROUP_SUMMARIES,
    JOBS,
    PARAMETER_HELP,
    QUERIES,
    STREAM_GROUP,
)
from tallyhouse.session import build_session
from tallyhouse.sources.datasets import write_dataset
from tallyhouse.sources.deliveries import read_feed
from tallyhouse.sources.tables import SCHEMAS
from tallyhouse.streaming.files import read_file_stream

# argparse options by type annotation. Parameters of any other type are parsed as strings.
ARGPARSE_OPTIONS_BY_TYPE: dict[Any, dict[str, Any]] = {
    bool: {"action": argparse.BooleanOptionalAction},
    float: {"type": float},
    date: {"type": date.fromisoformat, "help": "a date written yyyy-MM-dd"},
    Sequence[str]: {"nargs": "+"},
}


def _get_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_parameters(job):
        options = {
            "help": PARAMETER_HELP.get(parameter.name)
        } | ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation, {})
        if parameter.annotation is DataFrame:
            parser.add_argument(
                parameter.name,
                help=f"path of the {FEED_BY_PARAMETER[parameter.name]} files",
            )
        elif parameter.default is not parameter.empty:
            parser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                default=parameter.default,
                **options,
            )
        elif parameter.annotation is not SparkSession:
            parser.add_argument(parameter.name, **options)
    if inspect.signature(job).return_annotation is DataFrame:
        parser.add_argument(
            "--save-as",
            metavar="PATH",
            help="write all rows here, in the format of the suffix",
        )


def _add_commands(
    group_parser: argparse.ArgumentParser, jobs: Mapping[str, Callable]
) -> None:
    subparsers = group_parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            epilog=description,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="group", required=True)
    for name, jobs in {**JOBS, "query": QUERIES}.items():
        _add_commands(subparsers.add_parser(name, help=GROUP_SUMMARIES[name]), jobs)
    return parser


def _resolve_argument(
    parameter: inspect.Parameter, spark: SparkSession, args: argparse.Namespace
) -> Any:
    if parameter.annotation is SparkSession:
        return spark
    value = getattr(args, parameter.name)
    if parameter.annotation is not DataFrame:
        return value
    feed = FEED_BY_PARAMETER[parameter.name]
    return (
        read_file_stream(spark, value, SCHEMAS[feed])
        if args.group == STREAM_GROUP
        else read_feed(spark, feed, value)
    )


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(settings=dict(setting.split("=", 1) for setting in args.conf))

    result = args.job(
        *(
            _resolve_argument(parameter, spark, args)
            for parameter in _get_parameters(args.job)
        )
    )
    if isinstance(result, DataFrame) and args.save_as:
        result = write_dataset(result, args.save_as)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2, ensure_ascii=False, default=str))
