"""Command-line interface for running jobs, publishing named queries and listing both."""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from waymark.registry import JOBS, discover_queries
from waymark.session import build_session
from waymark.sources.catalog import SourceError, Sources
from waymark.sources.csv_files import CsvExport
from waymark.sources.tables import SnapshotTable

_RESERVED_PARAMETERS = ("spark", "data_dir", "sources", "target")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected command."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except (ArgumentTypeError, SourceError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _build_parser() -> ArgumentParser:
    key_value_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "NAME=VALUE",
    }
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--set",
        **key_value_kwargs,
        help="a parameter; lists and objects are JSON, and @FILE reads a file",
    )
    common_parser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")

    parser = ArgumentParser(
        prog="waymark",
        description="Sales-cycle and job-market analytics on Apache Spark.",
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser(
        "list", help="show the jobs and queries with their parameters"
    ).set_defaults(command=_list_jobs_and_queries)

    job_parser = subparsers.add_parser(
        "job", parents=[common_parser], help="run a job that maintains tables"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument(
        "--data", help="the folder that holds the source tables as <name>.parquet"
    )
    job_parser.add_argument(
        "--source",
        **key_value_kwargs,
        help="one source table, as a location or catalog:NAME, instead of --data",
    )
    job_parser.add_argument(
        "--target",
        required=True,
        help="where the job keeps its tables: a location or catalog:NAME",
    )
    job_parser.set_defaults(command=_run_job)

    query_parser = subparsers.add_parser(
        "query", parents=[common_parser], help="run a named query"
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds the source tables as <name>.parquet",
    )
    query_parser.add_argument(
        "--target",
        help="where to publish the result; without it the first rows are shown",
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="publish CSV instead of Parquet"
    )
    query_parser.set_defaults(command=_run_query)
    return parser


def _list_jobs_and_queries(_: Namespace) -> None:
    for kind, functions in (("job", JOBS), ("query", discover_queries())):
        for name, function in functions.items():
            usage = "".join(
                f" [--set {parameter}=...]"
                for parameter in _get_settable_parameters(function)
            )
            print(
                f"{kind} {name}{usage}\n    {inspect.getdoc(function).splitlines()[0]}"
            )


def _run_job(options: Namespace) -> None:
    job = JOBS[options.name]
    parameters = _parse_parameters(job, options.set)
    spark = _create_session(options)
    sources = (
        Sources.in_folder(spark, options.data) if options.data else Sources(spark, {})
    )
    job(sources.with_tables(**dict(options.source)), options.target, **parameters)
    print(f"{options.name} is up to date at {options.target}")


def _run_query(options: Namespace) -> None:
    query = discover_queries()[options.name]
    parameters = _parse_parameters(query, options.set)
    spark = _create_session(options)
    result = query(spark, options.data, **parameters)
    if options.target:
        table = (CsvExport if options.csv else SnapshotTable)(spark, options.target)
        table.replace(result)
        print(table.location())
    else:
        result.show()


def _create_session(options: Namespace) -> SparkSession:
    return build_session(f"waymark {options.name}", dict(options.conf))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _get_settable_parameters(
    function: Callable[..., DataFrame],
) -> Mapping[str, inspect.Parameter]:
    parameters = inspect.signature(function).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if name not in _RESERVED_PARAMETERS
    }


def _parse_parameters(
    function: Callable[..., DataFrame], pairs: Sequence[tuple[str, str]]
) -> dict[str, Any]:
    """Validate the ``--set`` values against the function's signature and convert them to the annotated types."""
    declared = _get_settable_parameters(function)
    values = {}
    for name, text in pairs:
        if name not in declared:
            raise ArgumentTypeError(
                f"unknown parameter {name}; this takes {', '.join(declared) or 'none'}"
            )
        try:
            text = (
                Path(text[1:]).read_text(encoding="utf-8")
                if text.startswith("@")
                else text
            )
            is_json = text.lstrip().startswith(("[", "{"))
            values[name] = _convert(
                json.loads(text) if is_json else text, declared[name].annotation
            )
        except (OSError, TypeError, ValueError) as error:
            raise ArgumentTypeError(f"cannot read {name}: {error}") from error
    if missing := [
        name
        for name, param in declared.items()
        if param.default is param.empty and name not in values
    ]:
        raise ArgumentTypeError(f"this needs --set {missing[0]}=...")
    return values


def _convert(value: Any, target_type: Any) -> Any:
    if isinstance(target_type, UnionType):
        return _convert(value, get_args(target_type)[0])
    if get_origin(target_type) is Sequence:
        return [
            _convert(item, get_args(target_type)[0])
            for item in (value if isinstance(value, list) else [value])
        ]
    if get_origin(target_type) is Mapping:
        return {
            key: _convert(item, get_args(target_type)[1])
            for key, item in dict(value).items()
        }
    if is_dataclass(target_type):
        return target_type(**value)
    if target_type is bool:
        return bool(json.loads(str(value).lower()))
    return (
        target_type.fromisoformat(value)
        if target_type in (date, datetime)
        else target_type(value)
    )
