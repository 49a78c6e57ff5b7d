"""As-of joins and interval merging."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.sliced_window import SlicedWindow, last_non_null
from coverbook.sources.inputs import POSITION


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    event_time: str,
    version_time: str,
    tie_break: str,
) -> DataFrame:
    """Join each event to its key's latest version at or before it, as the struct ``version``.

    Ties on time go to the version with the greatest ``tie_break``. Null keys and times never
    match. Both inputs are unioned into one timeline and versions are forward-filled, so the cost
    is one sort rather than the cross product of a key's events and versions.
    """
    versions = drop_null_rows(versions, [key, version_time])
    payload_columns = [name for name in versions.columns if name not in (key, POSITION)]
    version_rows = versions.select(
        *[name for name in versions.columns if name not in payload_columns],
        F.col(version_time).alias("_time"),
        F.lit(False).alias("_is_event"),
        F.col(tie_break).alias("_tie"),
        F.struct(*payload_columns).alias("_version"),
    )
    event_rows = events.withColumns(
        {"_time": F.col(event_time), "_is_event": F.lit(True)}
    )
    timeline = event_rows.unionByName(version_rows, allowMissingColumns=True)
    window = SlicedWindow.fit(timeline, [key], ["_time", "_is_event", "_tie"])
    filled = window.apply(timeline, version=last_non_null(F.col("_version")))
    return filled.where("_is_event").select(*events.columns, "version")


def number_islands(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: Column
) -> DataFrame:
    """Add ``island``, which numbers each key's groups of connected intervals from 1 in time order.

    An interval connects to the earlier ones if it starts at most ``max_gap`` after one of them
    ends. All intervals of a key go to one task, so first aggregate them to one per calendar
    period; their count then depends on the time span rather than the number of input rows.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "_after_gap", F.col(start) > previous_max_end + max_gap
    )
    island = F.count_if("_after_gap").over(window) + 1
    return flagged.withColumn("island", island).drop("_after_gap")


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], start: str, end: str, max_gap: Column
) -> DataFrame:
    """Merge connected intervals into one row of ``keys``, ``island``, ``start`` and ``end``.

    Intended for calendar-aligned starts: only the longest interval per start is sorted.
    """
    longest = intervals.groupBy(*keys, start).agg(F.max(end).alias(end))
    islands = number_islands(longest, keys, start, end, max_gap).groupBy(
        *keys, "island"
    )
    return islands.agg(F.min(start).alias(start), F.max(end).alias(end))
