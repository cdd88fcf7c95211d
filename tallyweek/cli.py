"""Command-line interface: ``tallyweek JOB DATA_DIR [options]``, with one option per job parameter."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import get_args

from pyspark.sql import SparkSession

from tallyweek.jobs import JOBS
from tallyweek.plans.dumps import (
    convert_dump_file,
    convert_dump_folder,
    convert_dump_table,
)
from tallyweek.plans.timeseries import write_timeseries

_STEPS = (convert_dump_file, convert_dump_folder, convert_dump_table, write_timeseries)
COMMANDS = JOBS | {step.__name__: step for step in _STEPS}

SESSION_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": "false"}

# argparse settings for each supported parameter type. Parameters of other types can be set only from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    bool: {"action": "store_true"},
    Iterable[str]: {"nargs": "*"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, generated from the job's docstring and signature."""
    parser = argparse.ArgumentParser(
        prog="tallyweek", description="Run one job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="JOB", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        _add_parameters(subparser, job)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet table, not the screen",
        )
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in inspect.signature(job).parameters.values():
        type_hints = (parameter.annotation, *get_args(parameter.annotation))
        kwargs = next(
            (
                _ARGPARSE_KWARGS_BY_TYPE[hint]
                for hint in type_hints
                if hint in _ARGPARSE_KWARGS_BY_TYPE
            ),
            None,
        )
        if kwargs is None:
            continue
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name, **kwargs)
        else:
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                option, default=parameter.default, help="default: %(default)s", **kwargs
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show its first rows."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyweek").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tallyweek {name}").config(
        map=SESSION_SETTINGS
    )
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    result_df = COMMANDS[name](spark, **options)
    if result_df is None:
        return
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=80)
