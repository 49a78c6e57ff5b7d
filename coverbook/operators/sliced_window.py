"""Skew-aware ordered windows that split hot keys across tasks.

A standard window sorts all rows of a key in one task. Here hot keys are range-partitioned into
slices at sampled boundaries, and the window runs within each slice. A second, pre-aggregated
pass summarizes each slice of a hot key and carries the summaries over to its other slices. The
boundaries affect only load balancing: the result always equals that of the standard window.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from coverbook.operators.skew import sample_slices
from coverbook.sources.inputs import POSITION

SLICE_COLUMN = "_slice"
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Aggregates a slice to its last non-null value in the direction in which values are carried.
Nearest = Callable[[Column], Column]


@dataclass(frozen=True)
class WindowFunction:
    """A window function decomposed into per-slice and cross-slice steps.

    ``inside`` is the standard function. ``summary`` aggregates one slice, ``carry`` aggregates
    the summaries of the preceding slices (the following ones if ``looks_ahead`` is set), and
    ``combine`` merges a row's per-slice result with the carried value, which may be null.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[Nearest], Column]
    carry: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_ahead: bool = False


def row_number() -> WindowFunction:
    """Return the 1-based row number within each key, as a bigint."""
    return WindowFunction(
        lambda window: F.row_number().over(window).cast("bigint"),
        lambda _: F.count("*"),
        F.sum,
        _add_carried,
    )


def running_sum(value: Column) -> WindowFunction:
    """Return the sum of a non-null ``value`` up to and including the current row."""
    return WindowFunction(
        _running_aggregate(F.sum(value)), lambda _: F.sum(value), F.sum, _add_carried
    )


def running_max(value: Column) -> WindowFunction:
    """Return the maximum ``value`` up to and including the current row."""
    return WindowFunction(
        _running_aggregate(F.max(value)), lambda _: F.max(value), F.max, F.greatest
    )


def last_non_null(value: Column) -> WindowFunction:
    """Return the last non-null ``value`` up to and including the current row."""
    return WindowFunction(
        _running_aggregate(_last_ignore_nulls(value)),
        lambda nearest: nearest(value),
        _last_ignore_nulls,
        F.coalesce,
    )


def previous_row(*columns: str) -> WindowFunction:
    """Return a struct of ``columns`` from the previous row, or null for a key's first row."""
    row = F.struct(*columns)
    return WindowFunction(
        F.lag(row).over, lambda nearest: nearest(row), _last_ignore_nulls, F.coalesce
    )


def next_row(*columns: str) -> WindowFunction:
    """Return a struct of ``columns`` from the next row, or null for a key's last row."""
    return replace(
        previous_row(*columns), inside=F.lead(F.struct(*columns)).over, looks_ahead=True
    )


@dataclass(frozen=True)
class _SliceAssignment:
    """A row's hot key flag and slice number, which is non-decreasing in its key's sort order."""

    is_hot: Column
    slice_no: Column


@dataclass(frozen=True)
class SlicedWindow:
    """``PARTITION BY keys ORDER BY order`` (nulls lowest), with slice boundaries for hot keys."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    cuts: _SliceAssignment | None = None
    descending: bool = False

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "SlicedWindow":
        """Choose slice boundaries from a sample of ``df``. Empty ``keys`` give a global window.

        Rows that tie in ``order`` share a slice, unless ``df`` has the ``POSITION`` column.
        That column then breaks ties, so even a heavily duplicated row is split across slices.
        """
        order = (*order, POSITION) if POSITION in df.columns else tuple(order)
        return cls(tuple(keys), order, _sample_slice_boundaries(df, keys, order))

    def reversed(self) -> "SlicedWindow":
        """Return a window with the same slices and the opposite sort order."""
        return replace(self, descending=not self.descending)

    def slice(self, df: DataFrame) -> DataFrame:
        """Add ``SLICE_COLUMN`` up front so that :meth:`apply` calls can share one shuffle."""
        return df.withColumn(
            SLICE_COLUMN, self.cuts.slice_no if self.cuts else F.lit(0)
        )

    def apply(self, df: DataFrame, **functions: WindowFunction) -> DataFrame:
        """Add one column for each named function. With hot keys, ``df`` is read twice."""
        if self.cuts is None:
            unsliced_spec = self._spec(self.keys)
            return df.withColumns(
                {name: func.inside(unsliced_spec) for name, func in functions.items()}
            )
        sliced = df if SLICE_COLUMN in df.columns else self.slice(df)
        spec = self._spec([*self.keys, SLICE_COLUMN])
        partial_results = sliced.withColumns(
            {name: func.inside(spec) for name, func in functions.items()}
        )
        carried = F.broadcast(self._carried(sliced.where(self.cuts.is_hot), functions))
        joined = partial_results.join(
            carried, F.struct(*self.keys, SLICE_COLUMN) == F.col("_group"), "left"
        )
        result_columns = [
            func.combine(F.col(name), F.col(f"_carried_{name}")).alias(name)
            for name, func in functions.items()
        ]
        return joined.select(*df.columns, *result_columns)

    def _carried(
        self, hot_rows: DataFrame, functions: dict[str, WindowFunction]
    ) -> DataFrame:
        """Compute the values carried into each hot key slice (at most two rows per boundary)."""
        summary_columns, carried_columns = [], []
        for name, func in functions.items():
            carry_backward = self.descending != func.looks_ahead
            summary_columns.append(
                func.summary(self._nearest(carry_backward)).alias(f"_summary_{name}")
            )
            slice_order = (
                F.desc(SLICE_COLUMN) if carry_backward else F.asc(SLICE_COLUMN)
            )
            carry_window = Window.partitionBy(*self.keys).orderBy(slice_order)
            carry_window = carry_window.rowsBetween(Window.unboundedPreceding, -1)
            carry = func.carry(F.col(f"_summary_{name}")).over(carry_window)
            carried_columns.append(carry.alias(f"_carried_{name}"))
        slice_summaries = hot_rows.groupBy(*self.keys, SLICE_COLUMN).agg(
            *summary_columns
        )
        return slice_summaries.select(
            F.struct(*self.keys, SLICE_COLUMN).alias("_group"), *carried_columns
        )

    def _nearest(self, carry_backward: bool) -> Nearest:
        agg_func = F.min_by if carry_backward else F.max_by
        return lambda value: agg_func(
            value, F.when(value.isNotNull(), F.struct(*self.order))
        )

    def _spec(self, partition_columns: Sequence[str]) -> WindowSpec:
        direction = F.desc if self.descending else F.asc
        return Window.partitionBy(*partition_columns).orderBy(
            *map(direction, self.order)
        )


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> _SliceAssignment | None:
    """Pick evenly spaced boundaries from a sorted sample. A key with more than one is hot."""
    key_hash = F.xxhash64(*keys) if keys else F.lit(0)
    sample = sample_slices(df.select(key_hash.alias("_hash"), *order))
    if sample is None:
        return None
    sorted_sample = F.sort_array(F.collect_list(F.struct("*")))
    quantiles = F.filter(sorted_sample, lambda _, index: index % sample.per_slice == 0)
    bounds = json.loads(
        sample.rows.agg(F.to_json(quantiles, _TIMESTAMP_OPTIONS)).first()[0]
    )
    hot_hashes = {
        key
        for key, count in Counter(bound["_hash"] for bound in bounds).items()
        if count > 1
    }
    if not hot_hashes:
        return None
    bounds = [bound for bound in bounds if bound["_hash"] in hot_hashes]
    # Embed the boundaries as a plan literal so they are stable across passes and task retries.
    bounds_array = F.from_json(
        F.lit(json.dumps(bounds)), ArrayType(sample.rows.schema), _TIMESTAMP_OPTIONS
    )
    slice_no = _bisect(
        F.sort_array(bounds_array),
        len(bounds),
        F.struct(key_hash.alias("_hash"), *order),
    )
    is_hot = key_hash.isin(hot_hashes)
    return _SliceAssignment(is_hot, F.when(is_hot, slice_no).otherwise(0))


def _bisect(sorted_array: Column, size: int, value: Column) -> Column:
    """Count how many of the ``size`` sorted elements are at most ``value``, by binary search.

    Lambdas keep the expression small; chained steps would grow exponentially when inlined by
    the optimizer.
    """
    steps = F.lit([2**power for power in reversed(range(size.bit_length()))])

    def search(target: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = F.try_element_at(sorted_array, index + step) <= target
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance)

    # Pass the value as a lambda argument so it is evaluated once per row, not once per step.
    return F.transform(F.array(value), search)[0]


def _running_aggregate(aggregate: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: aggregate.over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def _last_ignore_nulls(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _add_carried(inside: Column, carried: Column) -> Column:
    return inside + F.coalesce(carried, F.lit(0))
