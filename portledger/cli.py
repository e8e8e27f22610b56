"""The command line: `portledger JOB DATA_DIR [options]`. A job's keyword arguments are its options."""

import argparse
import inspect
import re
import typing
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from types import NoneType, UnionType

from portledger.job_index import Job, all_jobs
from portledger.session import build_session
from portledger.sources.exports import FORMATS, export
from portledger.sources.tables import FilteredFolder, list_tables
from portledger.workspace import staging_scope

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days", "w": "weeks"}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run one job and print or save its result."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    options = {
        name: getattr(args, name)
        for name in _get_job_options(args.job)
        if hasattr(args, name)
    }
    spark = build_session()
    for table in args.only.keys() - list_tables(spark, args.data_dir):
        parser.error(f"--only names {table!r}, which is not in {args.data_dir}")
    with staging_scope(spark):
        result_df = args.job(spark, FilteredFolder(args.data_dir, args.only), **options)
        result_df = result_df if args.first is None else result_df.limit(args.first)
        if args.save:
            export(result_df, args.save, args.save_format)
        else:
            result_df.show(args.rows, truncate=False)


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. `@file` reads arguments from a file to hide passwords from `ps`."""
    parser = argparse.ArgumentParser(
        "portledger", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted((jobs or all_jobs()).items()):
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, allow_abbrev=False
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        for parameter in _get_job_options(job).values():
            _add_option(subparser, parameter)
        common = subparser.add_argument_group("for every job")
        common.add_argument(
            "--only",
            action=_KeyValueAction,
            nargs="+",
            default={},
            metavar="TABLE=CONDITION",
            help="filter the input",
        )
        # Omit the --limit alias if the job defines its own `limit` option.
        limit_flags = (
            ["--first"] if "limit" in _get_job_options(job) else ["--first", "--limit"]
        )
        common.add_argument(
            *limit_flags,
            type=int,
            metavar="N",
            help="keep only the first rows of the result",
        )
        common.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result here instead of printing it",
        )
        common.add_argument("--save-format", choices=FORMATS, default="csv")
        common.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
    return parser


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp or `now` into a naive UTC datetime."""
    parsed = (
        datetime.now(timezone.utc).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def parse_duration(text: str) -> timedelta:
    """Parse a duration such as `90s`, `15m`, `12h`, `30d` or `2w`."""
    match = re.fullmatch(r"(\d+)([smhdw])", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


class _KeyValueAction(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_job_options(job: Job) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(job).parameters
    return {
        name: parameter
        for name, parameter in parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    if isinstance(arg_type, UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {NoneType}
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif typing.get_origin(arg_type) is Mapping:
        kwargs = {"action": _KeyValueAction, "nargs": "*", "metavar": "NAME=VALUE"}
    elif typing.get_origin(arg_type) is Sequence:
        kwargs = {"type": typing.get_args(arg_type)[0], "nargs": "*"}
    else:
        kwargs = {
            "type": {datetime: parse_timestamp, timedelta: parse_duration}.get(
                arg_type, arg_type
            )
        }
    required = parameter.default is parameter.empty
    hint = (
        None
        if required or parameter.default in (None, ())
        else f"default: {parameter.default}".replace("%", "%%")
    )
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        flag, required=required, default=argparse.SUPPRESS, help=hint, **kwargs
    )
