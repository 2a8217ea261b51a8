"""Command-line interface. Each command's options are generated from its function signature."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from cashweir.commands import discover_commands
from cashweir.errors import ChecksFailed
from cashweir.period import Period
from cashweir.session import build_session
from cashweir.sources.csv_files import store_csv
from cashweir.sources.location import Location
from cashweir.sources.scratch import working_space
from cashweir.sources.tables import store

log = logging.getLogger("cashweir")

# Exit code that lets a scheduler distinguish a data quality failure from a crash (1) or a usage error (2).
CHECKS_FAILED = 3

OUTPUT_WRITERS = {"parquet": store, "csv": store_csv}

# Extra ``add_argument`` keyword arguments for each parameter type.
ARGPARSE_KWARGS_BY_TYPE: dict[type, dict[str, Any]] = {
    str: {},
    int: {"type": int, "metavar": "N"},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "DAY"},
    Period: {"type": Period.parse, "metavar": "FIRST_DAY/LAST_DAY"},
    Sequence: {"nargs": "*", "metavar": "NAME"},
    Mapping: {"type": json.loads, "metavar": "JSON"},
}

# Help text for parameters shared by several commands. The rest are documented in their command's docstring.
OPTION_HELP = {
    "data_dir": "folder of raw Parquet tables",
    "input_dir": "folder of CSV tables",
    "landing_dir": "folder into which text files are moved",
    "inbox_dir": "folder with a subfolder of Parquet deliveries per table",
    "output_dir": "where the job keeps its tables, quarantines and reports",
    "period": "the days to report on",
    "as_of": "the day to report on",
    "stamped": "whether the extracts have row_id and load_date",
    "unfinished": "a pattern, such as _*, for names of files that are still being written; they are reported and wait",
    "user": "the report user whose regions may be seen",
    "fail_on_checks": f"whether a failed check ends the command with code {CHECKS_FAILED}",
    "follow": "whether to keep waiting for new files",
    "late_after_days": "a posting loaded more than this many days after its date is late",
    "horizon_days": "a default counts if it comes within this many days of a score",
    "last_training_month": "as yyyy-MM",
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Callable] | None = None
) -> int:
    """Run one of ``commands`` (default: all registered commands) and return the exit code."""
    args = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    with working_space(spark):
        try:
            result_df = args.function(
                spark, **{name: getattr(args, name) for name in args.parameters}
            )
        except ChecksFailed as error:
            log.error("checks failed: %s", error)
            return CHECKS_FAILED
        if args.save_to:
            result_df = OUTPUT_WRITERS[args.format](
                result_df, Location(spark, args.save_to)
            )
        if args.show:
            result_df.show(args.show, truncate=False)
    return 0


def build_parser(
    commands: Mapping[str, Callable] | None = None,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="cashweir", description="Retail-banking data jobs and reports on Spark."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for name, function in (commands or discover_commands()).items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        _, *parameters = inspect.signature(function).parameters.values()
        for parameter in parameters:
            _add_option(subparser, parameter)
        _add_shared_options(subparser)
        subparser.set_defaults(
            function=function, parameters=[parameter.name for parameter in parameters]
        )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        param_type, _ = get_args(param_type)
    required = parameter.default is parameter.empty
    default = None if required else parameter.default
    help_text = OPTION_HELP.get(parameter.name, "") + (
        "" if default is None else f" (default: {default})"
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    kwargs = ARGPARSE_KWARGS_BY_TYPE[get_origin(param_type) or param_type]
    parser.add_argument(
        flag, required=required, default=default, help=help_text, **kwargs
    )


def _add_shared_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("options of every command")
    group.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    group.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    group.add_argument(
        "--save-to", metavar="FOLDER", help="write all rows of the result here"
    )
    group.add_argument(
        "--format",
        choices=OUTPUT_WRITERS,
        default="parquet",
        help="of --save-to (default: parquet)",
    )
    group.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="rows of the result to print (default: 20)",
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value
