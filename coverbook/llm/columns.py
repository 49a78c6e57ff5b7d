"""Column expressions that several operators share. All are built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 256


def unique_column_name(frame: DataFrame, stem: str) -> str:
    """A name for a work column that no column of ``frame`` has."""
    taken = {name.lower() for name in frame.columns}
    name = f"_{stem}"
    while name in taken:
        name += "_"
    return name


def text_or_empty(text: str) -> Column:
    """The column ``text``, with the empty string for null."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def text_bytes(text: str) -> Column:
    """The UTF-8 bytes of the column ``text``; none for null."""
    return text_or_empty(text).cast("binary")


def logistic(log_odds: Column) -> Column:
    """The probability that has these log odds."""
    return 1 / (1 + F.exp(-log_odds))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once even if used for each element of an array."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def array_scan(values: Column, step: Callable[[Column, Column], Column]) -> Column:
    """Fold an array of ints from 0 and keep every state: one element more than ``values`` has.

    Appending to an array copies it, so states are gathered in short runs first.
    """

    def advance(states: Column, value: Column) -> Column:
        return F.concat(states, F.array(step(F.element_at(states, -1), value)))

    def fold(bound: Column) -> Column:
        def add_run(states: Column, first: Column) -> Column:
            steps = F.slice(bound, first, _SCAN_CHUNK_SIZE)
            run = F.aggregate(steps, F.slice(states, -1, 1), advance)
            return F.concat(states, F.slice(run, 2, _SCAN_CHUNK_SIZE))

        firsts = F.sequence(F.lit(1), F.size(bound) + 1, F.lit(_SCAN_CHUNK_SIZE))
        return F.aggregate(firsts, F.array(F.lit(0)).cast("array<int>"), add_run)

    return let(values, fold)
