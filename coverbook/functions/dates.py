"""Expressions for the feed's months, dates and durations, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverbook.functions.text import as_column, is_full_match

_YEAR_PATTERN = "(?:19|20)[0-9]{2}"
_MONTH_PATTERN = "(?:0[1-9]|1[0-2])"
_SECONDS_PER_DAY = 86_400


def month_index(column: Column | str) -> Column:
    """Parse ``MM/yyyy`` or ``yyyyMM`` into the number of months since January of year 0.

    Returns null for invalid values and years outside 1900-2099.
    """

    def parse_index(year_pos: int, month_pos: int) -> Column:
        year = F.substring(column, year_pos, 4).try_cast("int")
        return year * 12 + F.substring(column, month_pos, 2).try_cast("int") - 1

    is_month_first = is_full_match(column, f"{_MONTH_PATTERN}/{_YEAR_PATTERN}")
    is_year_first = is_full_match(column, f"{_YEAR_PATTERN}{_MONTH_PATTERN}")
    return F.when(is_month_first, parse_index(4, 1)).when(
        is_year_first, parse_index(1, 5)
    )


def month_start(index: Column | str) -> Column:
    """Return the first day of the month for a :func:`month_index` value."""
    return F.add_months(F.lit(date(1970, 1, 1)), as_column(index) - 1970 * 12)


def day_first_date(column: Column | str) -> Column:
    """Parse a ``dd/MM/yyyy`` date, returning null if it is invalid or outside 1900-2099."""
    parsed = F.array_join(F.reverse(F.split(column, "/")), "-").try_cast("date")
    return F.when(
        is_full_match(column, f"[0-9]{{2}}/{_MONTH_PATTERN}/{_YEAR_PATTERN}"), parsed
    )


def total_months(suffix: str) -> Column:
    """Combine ``nam_<suffix>`` (years) and ``thang_<suffix>`` (months) into total months."""
    return F.col(f"nam_{suffix}").cast("bigint") * 12 + F.col(f"thang_{suffix}")


def floor_time(column: Column | str, interval: timedelta) -> Column:
    """Floor a timestamp to the start of its epoch-aligned ``interval``, using whole seconds."""
    epoch_seconds = F.unix_seconds(column)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(int(interval.total_seconds())))
    )


def utc_date(column: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(column) / _SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of ``day`` in UTC."""
    return F.lit(datetime.combine(day, time.min, UTC))
