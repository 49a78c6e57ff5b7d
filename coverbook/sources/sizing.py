"""Broadcast and repartitioning decisions based on the optimizer's size estimates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Config key for the size up to which a partitioned write is too small for skew to matter.
SMALL_WRITE_SETTING = "spark.coverbook.smallWriteBytes"
DEFAULT_SMALL_WRITE_BYTES = 16 * 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the input files. Does not trigger a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def rebalance_for_write(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Repartition ``df`` to avoid small files in a write partitioned by ``columns``.

    Rebalancing writes one file per small partition and splits large or skewed ones across tasks.
    It would coalesce a small write into one task, so those are spread across all cores instead.
    """
    threshold = int(
        df.sparkSession.conf.get(SMALL_WRITE_SETTING, str(DEFAULT_SMALL_WRITE_BYTES))
    )
    if estimated_bytes(df) <= threshold:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *columns)
    return df.hint("rebalance", *map(F.col, columns))
