"""Record version history per insurance number.

The shared provisional number is a hot key with too many versions to sort in one task, so every
job here uses a :class:`~coverbook.operators.sliced_window.SlicedWindow`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.dates import total_months
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.ranking import rank_versions
from coverbook.operators.sliced_window import (
    SlicedWindow,
    next_row,
    previous_row,
    row_number,
    running_max,
)
from coverbook.operators.temporal import as_of_join
from coverbook.schemas import (
    EMPLOYER,
    INSURANCE_NUMBER,
    RECORD_COLUMNS,
    RECORD_RECENCY,
    WORKER_ID,
)
from coverbook.sources.inputs import POSITION, InputTables, with_position
from coverbook.sources.scratch import materialize

TRACKED_COLUMNS = (WORKER_ID, EMPLOYER, "nghi_viec")


def build_validity_intervals(records: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for each insurance number.

    Consecutive versions with the same worker, employer and termination flag form one interval,
    valid from its first record (inclusive) to the first record of the next interval (exclusive).
    """
    timestamped = drop_null_rows(records, [INSURANCE_NUMBER, "created_at"])
    timestamped = timestamped.select(
        INSURANCE_NUMBER, *RECORD_RECENCY, *TRACKED_COLUMNS
    )
    asc_window = SlicedWindow.fit(timestamped, [INSURANCE_NUMBER], RECORD_RECENCY)
    # Number rows newest first so each interval's record count is a difference of row numbers,
    # even for the last interval.
    versions = asc_window.reversed().apply(
        asc_window.slice(timestamped.distinct()),
        to_go=row_number(),
        older=next_row(*TRACKED_COLUMNS),
    )
    interval_starts = versions.where(~F.equal_null("older", F.struct(*TRACKED_COLUMNS)))
    # A sliced window reads its input twice, so materialize to avoid recomputing the first window.
    interval_starts = materialize(interval_starts.drop("older"), "run-starts")
    intervals = asc_window.apply(
        interval_starts, version_no=row_number(), next=next_row("created_at", "to_go")
    )
    return intervals.select(
        INSURANCE_NUMBER,
        F.col("version_no").cast("int"),
        *TRACKED_COLUMNS,
        F.col("id").alias("first_id"),
        F.col("created_at").alias("valid_from"),
        F.col("next.created_at").alias("valid_to"),
        (F.col("to_go") - F.zeroifnull("next.to_go")).alias("record_count"),
    )


def detect_field_changes(records: DataFrame) -> DataFrame:
    """List the columns that changed between consecutive versions of each insurance number."""
    compare_columns = [
        name
        for name in RECORD_COLUMNS
        if name not in (INSURANCE_NUMBER, *RECORD_RECENCY)
    ]
    keyed_records = drop_null_rows(records, [INSURANCE_NUMBER])
    window = SlicedWindow.fit(keyed_records, [INSURANCE_NUMBER], RECORD_RECENCY)
    with_previous = window.apply(
        keyed_records, before=previous_row("id", *compare_columns)
    )
    # Duplicate records are adjacent, so this filter drops them without an extra shuffle.
    transitions = with_previous.where(F.col("before.id") != F.col("id"))
    changed_names = [
        F.when(~F.equal_null(name, f"before.{name}"), name) for name in compare_columns
    ]
    return transitions.withColumn(
        "changed", F.array_compact(F.array(*changed_names))
    ).select(
        "id",
        INSURANCE_NUMBER,
        F.col("before.id").alias("previous_id"),
        F.size("changed").alias("changed_count"),
        F.array_join("changed", ",").alias("changed_columns"),
    )


def find_coverage_regressions(records: DataFrame) -> DataFrame:
    """Return distinct records whose social insurance months are below the worker's earlier peak."""
    coverage = records.withColumn("social_months", total_months("tg_bhxh"))
    coverage = drop_null_rows(coverage, [WORKER_ID, "created_at", "social_months"])
    window = SlicedWindow.fit(coverage, [WORKER_ID], RECORD_RECENCY)
    with_peak = window.apply(coverage, peak_months=running_max(F.col("social_months")))
    regressions = with_peak.where(F.col("social_months") < F.col("peak_months"))
    columns = [
        "id",
        WORKER_ID,
        INSURANCE_NUMBER,
        "created_at",
        "social_months",
        "peak_months",
    ]
    return regressions.select(columns).distinct()


def join_records_as_of_requests(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Join each distinct change request to its insurance number's record as of ``changed_at``."""
    version_columns = (INSURANCE_NUMBER, *RECORD_RECENCY, WORKER_ID, EMPLOYER, POSITION)
    versions = records.select(
        [name for name in records.columns if name in version_columns]
    )
    joined = as_of_join(
        requests, versions, INSURANCE_NUMBER, "changed_at", "created_at", tie_break="id"
    )
    return joined.select(
        "change_id",
        INSURANCE_NUMBER,
        "changed_at",
        F.col("version.id").alias("record_id"),
        F.col("version.created_at").alias("record_created_at"),
        f"version.{WORKER_ID}",
        f"version.{EMPLOYER}",
    ).distinct()


def rank_record_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the records of each insurance number from newest to oldest."""
    records = with_position(InputTables(spark, data_dir).records())
    ranked = rank_versions(records, [INSURANCE_NUMBER], RECORD_RECENCY)
    return ranked.select(
        "id", WORKER_ID, INSURANCE_NUMBER, "created_at", F.col("rank").cast("int")
    )


def record_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's worker and employer validity intervals per insurance number."""
    return build_validity_intervals(InputTables(spark, data_dir).records())


def record_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of field changes between consecutive versions in the archive."""
    return detect_field_changes(with_position(InputTables(spark, data_dir).records()))


def cover_setbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive records where accrued coverage decreases, which would reduce pension rights."""
    return find_coverage_regressions(
        with_position(InputTables(spark, data_dir).records())
    )


def record_at_change_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the insurance record that was current at the time of each change request."""
    inputs = InputTables(spark, data_dir)
    return join_records_as_of_requests(
        with_position(inputs.requests()), with_position(inputs.records())
    )
