"""Argparse helpers for defining subcommands."""

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

Handler = Callable[[SparkSession, Namespace], object]


def add_command(subparsers, handler: Handler, **positionals: str) -> ArgumentParser:
    """Add a subcommand that uses the name and docstring of ``handler``.

    ``positionals`` maps each positional argument to its help text.
    """
    name = handler.__name__.replace("_", "-")
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    for arg_name, help_text in positionals.items():
        parser.add_argument(arg_name, help=help_text)
    parser.set_defaults(handler=handler)
    return parser


def assignment(text: str) -> tuple[str, str]:
    """Split ``NAME=VALUE`` on the first equals sign."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name.strip(), value
