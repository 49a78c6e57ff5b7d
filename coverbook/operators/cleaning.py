"""Cleaning and deduplication steps used to build master records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's first row by descending ``order_by``, nulls last. Null keys are kept.

    Spark plans this filter as a group limit on both sides of the shuffle. Each map task emits
    one row per key, so a hot key's reducer receives at most one row per map task for it.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc_nulls_last, order_by))
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.where(F.col("_place") == 1).drop("_place")


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``, using filters that allow predicate pushdown."""
    for column in columns:
        df = df.where(F.col(column).isNotNull())
    return df


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim leading and trailing spaces from ``columns``. Numeric ids become decimal strings."""
    return df.withColumns(
        {name: F.trim(F.col(name).cast("string")) for name in columns}
    )
