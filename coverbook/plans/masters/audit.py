"""Master load audits: dropped records, missing or duplicate numbers, and changes between loads."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.dates import utc_midnight
from coverbook.operators.cleaning import latest_per_key, drop_null_rows
from coverbook.operators.skew import lookup_join
from coverbook.plans.masters.cleaning import MASTER_ORDER, clean_masters
from coverbook.schemas import INSURANCE_NUMBER, RECORD_RECENCY, WORKER_ID
from coverbook.sources.inputs import InputTables


def classify_record_outcomes(records: DataFrame) -> DataFrame:
    """Label each distinct record as ``no_number``, ``superseded``, ``no_worker`` or ``kept``."""
    deduplicated = records.groupBy("id", INSURANCE_NUMBER, WORKER_ID).agg(
        F.count("*").alias("copies")
    )
    latest = latest_per_key(
        drop_null_rows(records, [INSURANCE_NUMBER]), [INSURANCE_NUMBER], RECORD_RECENCY
    )
    latest = latest.select(INSURANCE_NUMBER, F.col("id").alias("newest_id"))
    outcome = (
        F.when(F.isnull(INSURANCE_NUMBER), "no_number")
        .when(F.col("id") != F.col("newest_id"), "superseded")
        .when(F.isnull(WORKER_ID), "no_worker")
        .otherwise("kept")
    )
    joined = lookup_join(
        deduplicated, latest, [INSURANCE_NUMBER], "left", skew_from=records
    )
    return joined.select(
        "id", INSURANCE_NUMBER, "copies", "newest_id", outcome.alias("outcome")
    )


def find_dropped_numbers(records: DataFrame) -> DataFrame:
    """Find numbers whose latest record has no worker id, with their latest record that has one."""
    deduplicated = (
        drop_null_rows(records, [INSURANCE_NUMBER])
        .select(INSURANCE_NUMBER, *MASTER_ORDER)
        .distinct()
    )
    by_number = deduplicated.groupBy(INSURANCE_NUMBER).agg(
        F.count("*").alias("record_count"),
        _latest_record().alias("newest"),
        _latest_record_where(F.isnotnull(WORKER_ID)).alias("fallback"),
    )
    return by_number.where(F.isnull(f"newest.{WORKER_ID}")).select(
        INSURANCE_NUMBER,
        F.col("newest.id").alias("newest_id"),
        "record_count",
        F.col("fallback.id").alias("fallback_id"),
        F.col(f"fallback.{WORKER_ID}").alias("fallback_nld_id"),
        F.col("fallback.created_at").alias("fallback_created_at"),
    )


def find_duplicate_numbers(masters: DataFrame) -> DataFrame:
    """Find duplicate insurance numbers, with master and worker counts and the latest master id."""
    by_number = masters.groupBy(INSURANCE_NUMBER).agg(
        F.count("*").alias("master_count"),
        F.count_distinct(WORKER_ID).alias("worker_count"),
        F.max_by("id", F.struct(*RECORD_RECENCY)).alias("newest_id"),
    )
    return by_number.where(F.col("master_count") > 1)


def diff_loads(records: DataFrame, earlier_load: date) -> DataFrame:
    """Return masters ``added``, ``removed`` or ``replaced`` since 00:00 UTC on ``earlier_load``.

    One aggregation yields both loads, so the archive is scanned once and no join is needed.
    """
    in_earlier_load = F.col("created_at") < utc_midnight(earlier_load)
    by_number = drop_null_rows(records, [INSURANCE_NUMBER]).groupBy(INSURANCE_NUMBER)
    by_number = by_number.agg(
        _latest_record_where(in_earlier_load).alias("old"),
        _latest_record().alias("new"),
    )
    old_worker = F.col(f"old.{WORKER_ID}")
    new_worker = F.col(f"new.{WORKER_ID}")
    change_type = F.when(old_worker.isNull(), "added").when(
        new_worker.isNull(), "removed"
    )
    compared = by_number.select(
        INSURANCE_NUMBER,
        change_type.otherwise("replaced").alias("change"),
        F.when(old_worker.isNotNull(), F.col("old.id")).alias("old_id"),
        F.when(new_worker.isNotNull(), F.col("new.id")).alias("new_id"),
        F.coalesce(old_worker != new_worker, F.lit(False)).alias("worker_changed"),
    )
    return compared.where(~F.equal_null("old_id", "new_id"))


def explain_dropped_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archive record is kept as a master or, if not, why it is dropped."""
    return classify_record_outcomes(InputTables(spark, data_dir).records())


def lost_insurance_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's insurance numbers that have no master, with their fallback records."""
    return find_dropped_numbers(InputTables(spark, data_dir).records())


def colliding_master_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbers duplicated among the masters because trimming runs after ranking."""
    return find_duplicate_numbers(clean_masters(spark, data_dir))


def diff_master_loads(
    spark: SparkSession, data_dir: str, earlier_load: date = date(2024, 1, 1)
) -> DataFrame:
    """Return the changes between an earlier load and a full reload of the archive."""
    return diff_loads(InputTables(spark, data_dir).records(), earlier_load)


def _latest_record() -> Column:
    return F.max(F.struct(*MASTER_ORDER))


def _latest_record_where(condition: Column) -> Column:
    return F.max(F.when(condition, F.struct(*MASTER_ORDER)))
