"""CLI command that runs a built-in job on a directory of input tables."""

import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from coverbook import plans, streaming
from coverbook.cli.parsing import add_command

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the ``(spark, data_dir)`` functions in ``plans`` and ``streaming``, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            functions = inspect.getmembers(
                import_module(module.name), inspect.isfunction
            )
            for name, function in functions:
                if list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job on a directory of input tables."""
    return args.job(spark, args.data_dir)


def register(subparsers) -> None:
    """Register the ``run`` command, with one subcommand per job."""
    job_subparsers = add_command(subparsers, run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in discover_jobs().items():
        parser = job_subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        parser.add_argument("data_dir", help="folder that holds the input tables")
        parser.set_defaults(job=job)
