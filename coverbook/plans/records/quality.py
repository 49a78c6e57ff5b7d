"""Data quality checks for the raw archive: column profiles, rule violations and late arrivals."""

from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.dates import month_index, total_months
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.profiling import profile_columns
from coverbook.operators.sliced_window import SlicedWindow, running_max
from coverbook.schemas import ARREARS_RATIOS, FLAG_COLUMNS, INSURANCE_NUMBER, WORKER_ID
from coverbook.sources.inputs import InputTables, with_position


def record_rules() -> dict[str, Column]:
    """Map each rule name to its violation predicate. A null result is not a violation."""
    months = {name: month_index(name) for name in ("thang_bd", "thang_kt")}
    return {
        "missing_required": reduce(
            or_, map(F.isnull, (WORKER_ID, INSURANCE_NUMBER, "created_at"))
        ),
        "bad_month": reduce(
            or_, (F.isnotnull(name) & months[name].isNull() for name in months)
        ),
        "reversed_period": months["thang_bd"] > months["thang_kt"],
        "compulsory_above_total": total_months("tg_bhxh_bb") > total_months("tg_bhxh"),
        "bad_flag": reduce(or_, (~F.col(flag).isin(0, 1) for flag in FLAG_COLUMNS)),
        "bad_ratio": reduce(
            or_, (~F.col(name).between(0, 1) for name in ARREARS_RATIOS.values())
        ),
    }


def find_rule_violations(records: DataFrame) -> DataFrame:
    """Return one row per distinct record and violated rule. Only violations are shuffled."""
    violated_rules = F.array(
        *[F.when(condition, rule) for rule, condition in record_rules().items()]
    )
    checks = records.select(
        "id", F.explode(violated_rules).alias("rule"), INSURANCE_NUMBER
    )
    return checks.where(F.isnotnull("rule")).distinct()


def find_late_arrivals(records: DataFrame, allowance: timedelta) -> DataFrame:
    """Return records whose event time lags the maximum seen so far by more than ``allowance``.

    IDs define the arrival order. A late record is ``stale`` if a newer version of its insurance
    number had already arrived, so loading it would not change any master record.
    """
    timestamped = drop_null_rows(records, ["created_at"])
    # Including the current row is safe: if it has the maximum event time so far, it is not late.
    max_event_time = running_max(F.col("created_at"))
    with_max_times = SlicedWindow.fit(timestamped, [], ["id"]).apply(
        timestamped, seen_until=max_event_time
    )
    with_max_times = SlicedWindow.fit(timestamped, [INSURANCE_NUMBER], ["id"]).apply(
        with_max_times, number_seen_until=max_event_time
    )
    delays = with_max_times.withColumn(
        "micros", F.unix_micros("seen_until") - F.unix_micros("created_at")
    )
    late_arrivals = delays.where(
        F.col("micros") > allowance // timedelta(microseconds=1)
    )
    return late_arrivals.select(
        "id",
        INSURANCE_NUMBER,
        "created_at",
        "seen_until",
        F.expr("micros DIV 1000000").alias("late_seconds"),
        (
            F.isnotnull(INSURANCE_NUMBER)
            & (F.col("number_seen_until") > F.col("created_at"))
        ).alias("stale"),
    ).distinct()


def profile_record_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, blank, distinct and longest values in each of the archive's 50 columns."""
    return profile_columns(InputTables(spark, data_dir).records())


def check_record_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive records that violate the declared schema or are internally inconsistent."""
    return find_rule_violations(InputTables(spark, data_dir).records())


def late_records(
    spark: SparkSession, data_dir: str, allowance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find late archive records, whose delays set the lookback window for incremental loads."""
    return find_late_arrivals(
        with_position(InputTables(spark, data_dir).records()), allowance
    )
