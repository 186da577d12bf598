"""Subcommand decorator. The handler's name and docstring become the command name and help text."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from clickloom.cli.options import Option

CommandHandler = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    name: str
    summary: str
    options: tuple[Option, ...]
    run: CommandHandler


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, options, func
    )
