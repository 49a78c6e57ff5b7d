"""Expressions that normalise identifiers, codes and names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Return a Column, accepting either a Column or a name like Spark's built-in functions."""
    return F.col(column) if isinstance(column, str) else column


def is_full_match(column: Column | str, pattern: str) -> Column:
    """Check whether the entire value matches. Unlike ``$``, this rejects a trailing newline."""
    return as_column(column).rlike(rf"\A(?:{pattern})\z")


def non_blank(column: Column | str) -> Column:
    """Trim spaces, returning null if the result is empty. Tabs are not trimmed."""
    trimmed = F.trim(column)
    return F.when(trimmed != "", trimmed)


def digits_as_bigint(column: Column | str) -> Column:
    """Cast a string of 1 to 18 ASCII digits to bigint, returning null for anything else."""
    return F.when(
        is_full_match(column, "[0-9]{1,18}"), as_column(column).try_cast("bigint")
    )


def numeric_code(column: Column | str) -> Column:
    """Parse a code as a number so ``'1'``, ``'01'`` and ``' 001'`` are equal; null if invalid."""
    return digits_as_bigint(F.trim(column))


def upper_code(column: Column | str) -> Column:
    """Trim a code and uppercase its ASCII letters, returning null if it is blank."""
    return F.translate(non_blank(column), ascii_lowercase, ascii_uppercase)


def fold_name(column: Column | str) -> Column:
    """Lowercase a name and strip accents and extra spaces. Null becomes an empty string.

    Spark has no Unicode normalisation function, so this calls its bundled ICU library. Such calls
    are only allowed in projections, so select the result before using it as a join or grouping key.
    """
    decomposed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("decompose"),
        F.coalesce(column, F.lit("")),
        F.lit(False),
    )
    unaccented = F.translate(
        F.lower(F.regexp_replace(decomposed, r"[\u0300-\u036f]", "")), "đ", "d"
    )
    return F.trim(F.regexp_replace(unaccented, " {2,}", " "))
