"""Command-line interface with one subcommand per job."""

import argparse
import logging
import signal
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clickloom.cli import model_commands, query_command, state_commands, topic_commands
from clickloom.cli.command import Command
from clickloom.errors import JobError
from clickloom.session import create_session

COMMANDS = [
    member
    for module in (topic_commands, state_commands, model_commands, query_command)
    for member in vars(module).values()
    if isinstance(member, Command)
]

_INTERRUPTED = 130


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="clickloom",
        description="Activity features and recommendations from shop events.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for add_option in command.options:
            add_option(subparser)
        subparser.set_defaults(run=command.run)
    return parser


def _create_spark_session(command: str) -> SparkSession:
    spark = create_session(f"clickloom {command}")
    # PySpark's signal handler would fail the running micro-batch. Use Python's default SIGINT
    # handler so jobs can stop their streams gracefully.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, signal.default_int_handler)
    return spark


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command on the active SparkSession (or a new one) and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = SparkSession.getActiveSession() or _create_spark_session(args.command)
    try:
        args.run(spark, args)
    except JobError as error:
        print(f"clickloom {args.command}: {error}", file=sys.stderr)
        return 1
    except KeyboardInterrupt:
        return _INTERRUPTED
    return 0
