"""Bounded-size sampling for fitting models and indexes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key_cols: Sequence[str], max_rows: int) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest ``key_cols`` hash, added as ``draw`` in [0, 1).

    A prefilter keeps about twice that many rows, which bounds the input to the sorting task.
    """
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), *key_cols), 11) / 2.0**53
    )
    fraction = (2 * max_rows + 100) / max(1, df.count())
    return (
        df.withColumn("draw", uniform_hash)
        .where(F.col("draw") < fraction)
        .orderBy("draw")
        .limit(max_rows)
    )
