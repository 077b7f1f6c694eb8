"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from flagfall.cli import flow, reports, streams, tables
from flagfall.cli.job import COMMON_OPTIONS, Job
from flagfall.session import build_session
from flagfall.sources.delta_table import DELTA_SETTINGS
from flagfall.sources.workspace import work_scope


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand's help text comes from its function's docstring."""
    parser = argparse.ArgumentParser(
        "flagfall", description="A taxi-trip lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for module in (flow, tables, streams, reports):
        for command in module.commands:
            summary = command.description.splitlines()[0]
            subparser = subparsers.add_parser(
                command.name, help=summary, description=command.description
            )
            for flag, kwargs in (*command.options, *COMMON_OPTIONS):
                subparser.add_argument(flag, **kwargs)
            subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and clean up its temporary files."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)

    spark_conf = DELTA_SETTINGS if options.table_format == "delta" else {}
    spark = build_session(f"flagfall {options.job}", spark_conf | dict(options.conf))
    with work_scope(spark):
        options.command.run(Job(spark, options))
