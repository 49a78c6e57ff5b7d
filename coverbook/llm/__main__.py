"""Run a built-in job on a corpus directory and write the result as Parquet."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from coverbook.llm import jobs
from coverbook.session import build_session


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the ``(spark, data_dir)`` functions in the ``jobs`` module, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(jobs, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def run(
    argv: Sequence[str] | None = None,
    session_factory: Callable[[], SparkSession] = build_session,
) -> None:
    """Parse ``argv`` (``sys.argv[1:]`` by default) and run the selected job."""
    parser = ArgumentParser(prog="python -m coverbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.add_argument("data_dir", help="folder that holds the corpus tables")
        job_parser.add_argument("output", help="new folder for the result")
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(session_factory(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    run()
