"""Command that runs a predefined query."""

from argparse import Namespace

from pyspark.sql import SparkSession

from clickloom.cli import options as opt
from clickloom.cli.command import command
from clickloom.queries.index import all_queries
from clickloom.sources.tables import write_parquet


@command(
    opt.option(
        "name", "one of: %(choices)s", metavar="NAME", choices=sorted(all_queries())
    ),
    opt.path("--data", "folder of the standard tables"),
    opt.path(
        "--output",
        "Parquet folder for the result; else its start is shown",
        required=False,
    ),
)
def query(spark: SparkSession, given: Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables."""
    result = all_queries()[given.name](spark, given.data)
    if given.output:
        write_parquet(result, given.output)
    else:
        result.show(truncate=60)
