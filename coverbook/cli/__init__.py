"""Command-line interface. See ``python -m coverbook --help``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from coverbook.cli import datasets, jobs, streams, tables
from coverbook.cli.parsing import assignment
from coverbook.session import ObjectStore, build_session
from coverbook.sources.parquet import write_parquet


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        "coverbook", description="Spark jobs for social-insurance records."
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=assignment,
        action="append",
        default=[],
        help="a Spark setting, KEY=VALUE",
    )
    parser.add_argument(
        "--s3-endpoint",
        help="service behind s3a:// URIs; keys come from the connector's usual sources",
    )
    parser.add_argument(
        "--output", help="store resulting rows as Parquet here, not show the first"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (datasets, tables, streams, jobs):
        module.register(subparsers)
    return parser


def execute(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and write, show or print its result."""
    result = args.handler(spark, args)
    if isinstance(result, DataFrame) and args.output:
        write_parquet(result, args.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=60)
    elif result is not None:
        print(result)
