"""Reports on coverage periods and durations. Valid months fall in the years 1900 to 2099."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverbook.functions.dates import month_index, month_start, total_months
from coverbook.functions.text import upper_code
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.temporal import merge_intervals
from coverbook.plans.masters.cleaning import clean_masters
from coverbook.schemas import EMPLOYER, WORKER_ID
from coverbook.sources.inputs import InputTables

COVERAGE_FUNDS = ("bhxh", "bhtn", "bhyt")
PERCENTILES = (10, 25, 50, 75, 90, 99)


def headcount(masters: DataFrame) -> DataFrame:
    """Count the master records whose coverage is active, starts or ends in each month.

    The output spans the earliest start to the latest end. Uses a running sum of monthly start
    and end counts to avoid exploding every period into months.
    """
    periods = _parse_valid_periods(masters, "thang_bd", "thang_kt")
    bounds = periods.select(
        F.posexplode(F.array("first", "last")).alias("side", "month")
    )
    event_counts = bounds.groupBy("month").agg(
        F.count_if(F.col("side") == 0).alias("starts"),
        F.count_if(F.col("side") == 1).alias("ends"),
    )
    # This unpartitioned window runs in a single task, but over at most 2,400 rows (one per month).
    month_window = Window.orderBy("month")
    interval_end = F.coalesce(F.lead("month").over(month_window) - 1, "month")
    ongoing_count = F.sum(F.col("starts") - F.col("ends")).over(month_window)
    intervals = event_counts.withColumns(
        {"until": interval_end, "staying": ongoing_count}
    )
    months = intervals.withColumn("each", F.explode(F.sequence("month", "until")))
    is_event_month = (F.col("each") == F.col("month")).cast("int")
    return months.select(
        month_start("each").alias("month_start"),
        (F.col("staying") + is_event_month * F.col("ends")).alias("headcount"),
        (is_event_month * F.col("starts")).alias("starts"),
        (is_event_month * F.col("ends")).alias("ends"),
    )


def build_contribution_spells(records: DataFrame) -> DataFrame:
    """Merge each worker's overlapping or adjacent employment periods and compute the gaps."""
    periods = _parse_valid_periods(
        drop_null_rows(records, [WORKER_ID]), "tu_thang_dvi", "den_thang_dvi"
    )
    merged = merge_intervals(periods, [WORKER_ID], "first", "last", F.lit(1))
    spell_window = Window.partitionBy(WORKER_ID).orderBy("island")
    return merged.select(
        WORKER_ID,
        F.col("island").cast("int").alias("spell_no"),
        month_start("first").alias("first_month"),
        month_start("last").alias("last_month"),
        (F.col("last") - F.col("first") + 1).alias("month_count"),
        (F.col("first") - F.lag("last").over(spell_window) - 1).alias("gap_months"),
    )


def find_employment_overlaps(records: DataFrame) -> DataFrame:
    """Find contiguous month ranges in which a worker has two or more concurrent employers."""
    employment_records = drop_null_rows(
        records.withColumn(EMPLOYER, upper_code(EMPLOYER)), [WORKER_ID, EMPLOYER]
    )
    periods = _parse_valid_periods(employment_records, "tu_thang_dvi", "den_thang_dvi")
    merged = merge_intervals(periods, [WORKER_ID, EMPLOYER], "first", "last", F.lit(1))
    boundary_deltas = F.create_map("first", F.lit(1), F.col("last") + 1, F.lit(-1))
    # Pre-aggregate so the window has one row per worker and month, regardless of employer count.
    monthly_deltas = merged.select(
        WORKER_ID, F.explode(boundary_deltas).alias("month", "step")
    ).groupBy(WORKER_ID, "month")
    month_window = Window.partitionBy(WORKER_ID).orderBy("month")
    employer_counts = monthly_deltas.agg(F.sum("step").alias("step")).withColumns(
        {
            "employers": F.sum("step").over(month_window),
            "until": F.lead("month").over(month_window) - 1,
        }
    )
    intervals = employer_counts.withColumn(
        "stretch", F.count_if(F.col("employers") < 2).over(month_window)
    )
    return (
        intervals.where(F.col("employers") >= 2)
        .groupBy(WORKER_ID, "stretch")
        .agg(
            month_start(F.min("month")).alias("first_month"),
            month_start(F.max("until")).alias("last_month"),
            (F.max("until") - F.min("month") + 1).alias("month_count"),
            F.max("employers").alias("max_employers"),
        )
        .drop("stretch")
    )


def compute_coverage_percentiles(
    masters: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of coverage months per fund, with a rank error of at most 0.1%."""
    months_wide = masters.select(
        [total_months(f"tg_{fund}").alias(fund) for fund in COVERAGE_FUNDS]
    )
    months_long = drop_null_rows(
        months_wide.unpivot([], list(COVERAGE_FUNDS), "fund", "months"), ["months"]
    )
    estimates = F.percentile_approx(
        "months", [pct / 100 for pct in percentiles], accuracy=1000
    )
    fund_stats = months_long.groupBy("fund").agg(
        F.count("*").alias("value_count"),
        F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
    )
    exploded = fund_stats.select(
        "*", F.explode("estimates").alias("pct", "months_estimate")
    )
    return exploded.select("fund", "pct", "value_count", "months_estimate")


def monthly_insured_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archive's master records with active coverage in each calendar month."""
    return headcount(clean_masters(spark, data_dir))


def contribution_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each worker's continuous employment spells from all record versions in the archive."""
    return build_contribution_spells(InputTables(spark, data_dir).records())


def double_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months when multiple employers report a worker, indicating refunds due or incorrect IDs."""
    return find_employment_overlaps(InputTables(spark, data_dir).records())


def approx_coverage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate coverage duration percentiles per fund from the archive's master records."""
    return compute_coverage_percentiles(clean_masters(spark, data_dir))


def _parse_valid_periods(
    records: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Add ``first`` and ``last`` month indexes, dropping rows with invalid or reversed periods."""
    indexed = records.withColumns(
        {"first": month_index(start_column), "last": month_index(end_column)}
    )
    return indexed.where(F.col("first") <= F.col("last"))
