"""Reports on employer arrears, wage bills and worker transitions. Codes are trimmed and uppercased."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.dates import month_index
from coverbook.functions.text import digits_as_bigint, upper_code
from coverbook.operators.cleaning import latest_per_key, drop_null_rows
from coverbook.operators.ranking import shared_rank
from coverbook.operators.sliced_window import SlicedWindow, previous_row
from coverbook.plans.masters.cleaning import clean_masters
from coverbook.plans.records.replies import parse_response_periods
from coverbook.schemas import ARREARS_RATIOS, EMPLOYER, RECORD_RECENCY, WORKER_ID
from coverbook.sources.inputs import InputTables, with_position
from coverbook.sources.scratch import materialize


def debtors(masters: DataFrame) -> DataFrame:
    """Rank the employers that owe each fund by their number of master records in arrears."""
    fund_aggregates = []
    for fund, column in ARREARS_RATIOS.items():
        positive_ratio = F.when(F.col(column) > 0, F.col(column))
        metrics = F.struct(
            F.lit(fund).alias("fund"),
            F.count("*").alias("master_count"),
            F.count(positive_ratio).alias("owing_count"),
            F.try_divide(
                F.sum(positive_ratio).cast("double"), F.count(positive_ratio)
            ).alias("mean_ratio"),
            F.max(positive_ratio).alias("max_ratio"),
        )
        fund_aggregates.append(metrics)
    employer_stats = (
        _clean_employer_codes(masters)
        .groupBy(EMPLOYER)
        .agg(F.array(*fund_aggregates).alias("funds"))
    )
    arrears = employer_stats.select(EMPLOYER, F.inline("funds")).where(
        F.col("owing_count") > 0
    )
    arrears = materialize(arrears, "debtors")
    return shared_rank(arrears, ["fund"], "owing_count", "debtor_rank", descending=True)


def count_employer_transitions(records: DataFrame) -> DataFrame:
    """Count transitions and distinct workers for each pair of consecutive employers."""
    employment_records = drop_null_rows(
        _clean_employer_codes(records), [WORKER_ID, "created_at"]
    )
    window = SlicedWindow.fit(employment_records, [WORKER_ID], RECORD_RECENCY)
    with_previous = window.apply(employment_records, before=previous_row(EMPLOYER))
    from_employer = F.col(f"before.{EMPLOYER}")
    to_employer = F.col(EMPLOYER)
    # A duplicate follows its original and has the same employer, so it is not counted as a transition.
    return (
        with_previous.where(from_employer != to_employer)
        .groupBy(from_employer.alias("from_employer"), to_employer.alias("to_employer"))
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct(WORKER_ID).alias("worker_count"),
            F.max("created_at").alias("last_move_at"),
        )
    )


def compute_wage_bills(records: DataFrame) -> DataFrame:
    """Aggregate workers, worker-months and wages subject to contributions per employer and year.

    Each response repeats the worker's full employment history, so only the latest one containing
    periods is used. Months without a wage are counted but add nothing to ``wage_total``.
    """
    # Explode a single-element array to block pushdown of the filter below, which would parse twice.
    parsed_periods = F.explode(F.array(parse_response_periods("raw_response")))
    responses = drop_null_rows(records, [WORKER_ID, "raw_response"]).withColumn(
        "periods", parsed_periods
    )
    latest_responses = latest_per_key(
        responses.where(F.size("periods") > 0), [WORKER_ID], RECORD_RECENCY
    )
    periods = latest_responses.select(WORKER_ID, F.inline("periods")).select(
        WORKER_ID,
        upper_code("unit").alias(EMPLOYER),
        month_index("from").alias("first"),
        month_index("to").alias("last"),
        digits_as_bigint("wage").cast("decimal(18,0)").alias("wage"),
    )
    first_month = F.col("first")
    last_month = F.col("last")
    year_start = F.col("year") * 12
    years = F.sequence((first_month / 12).cast("int"), (last_month / 12).cast("int"))
    yearly_periods = (
        drop_null_rows(periods, [EMPLOYER])
        .where(first_month <= last_month)
        .withColumn("year", F.explode(years))
    )
    months_in_year = (
        F.least(last_month, year_start + 11) - F.greatest(first_month, year_start) + 1
    )
    return yearly_periods.groupBy(EMPLOYER, "year").agg(
        F.count_distinct(WORKER_ID).alias("worker_count"),
        F.sum(months_in_year).alias("worker_months"),
        F.zeroifnull(F.sum(months_in_year * F.col("wage")))
        .cast("decimal(38,0)")
        .alias("wage_total"),
    )


def employer_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the employers in arrears with each fund, based on the archive's master records."""
    return debtors(clean_masters(spark, data_dir))


def employer_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count worker transitions between employers from consecutive records in the archive."""
    return count_employer_transitions(
        with_position(InputTables(spark, data_dir).records())
    )


def employer_wage_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each employer's annual contribution base from the raw responses in the archive."""
    return compute_wage_bills(InputTables(spark, data_dir).records())


def _clean_employer_codes(records: DataFrame) -> DataFrame:
    return records.where(F.trim(EMPLOYER) != "").withColumn(
        EMPLOYER, upper_code(EMPLOYER)
    )
