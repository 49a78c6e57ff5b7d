"""Deduplication and cleaning rules that turn raw records into master records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.buckets import BUCKET_COLUMN, hash_bucket
from coverbook.functions.dates import (
    day_first_date,
    month_index,
    month_start,
    total_months,
)
from coverbook.functions.text import non_blank
from coverbook.operators.cleaning import latest_per_key, drop_null_rows, trim_columns
from coverbook.schemas import INSURANCE_NUMBER, RECORD_RECENCY, WORKER_ID
from coverbook.sources.inputs import InputTables
from coverbook.sources.parquet import read_parquet, write_parquet
from coverbook.sources.scratch import scratch_path

# Malformed CSV rows can tie on timestamp and id. The worker id breaks the tie, which determines
# whether a master is produced.
MASTER_ORDER = (*RECORD_RECENCY, WORKER_ID)


def build_masters(records: DataFrame) -> DataFrame:
    """Keep the latest record per insurance number, require non-null identifiers, then trim them.

    The order of the steps matters. If the latest record has no worker id, its number is dropped
    with no fallback to an older record. Numbers that differ only in padding are ranked
    separately, so the result may contain duplicates. :func:`build_unique_masters` avoids both.
    """
    latest = latest_per_key(
        drop_null_rows(records, [INSURANCE_NUMBER]), [INSURANCE_NUMBER], MASTER_ORDER
    )
    return finalize_masters(latest)


def finalize_masters(latest: DataFrame) -> DataFrame:
    """Build masters from records already known to be the latest per number, hence ``rank`` 1."""
    valid = drop_null_rows(latest, [WORKER_ID, INSURANCE_NUMBER])
    return trim_columns(valid, [WORKER_ID, INSURANCE_NUMBER]).withColumn(
        "rank", F.lit(1)
    )


def build_unique_masters(records: DataFrame) -> DataFrame:
    """Trim and validate first, then keep the latest record per insurance number."""
    valid = drop_null_rows(
        records.withColumn(INSURANCE_NUMBER, non_blank(INSURANCE_NUMBER)),
        [WORKER_ID, INSURANCE_NUMBER],
    )
    return trim_columns(
        latest_per_key(valid, [INSURANCE_NUMBER], MASTER_ORDER), [WORKER_ID]
    )


def count_raw_and_clean_rows(records: DataFrame) -> DataFrame:
    """Count ``raw_rows`` and the ``clean_rows`` that :func:`build_masters` keeps, in one scan."""
    by_number = records.groupBy(INSURANCE_NUMBER).agg(
        F.count("*").alias("versions"), F.max(F.struct(*MASTER_ORDER)).alias("newest")
    )
    return by_number.agg(
        F.zeroifnull(F.sum("versions")).alias("raw_rows"),
        F.count_if(
            F.isnotnull(INSURANCE_NUMBER) & F.isnotnull(f"newest.{WORKER_ID}")
        ).alias("clean_rows"),
    )


def standardize(masters: DataFrame) -> DataFrame:
    """Convert fields to dates, durations in months and a boolean flag; invalid values are null."""
    return masters.select(
        "id",
        F.col(WORKER_ID).cast("bigint"),
        INSURANCE_NUMBER,
        month_start(month_index("thang_bd")).alias("first_month"),
        month_start(month_index("thang_kt")).alias("last_month"),
        day_first_date("den_ngay").alias("leaving_date"),
        total_months("tg_bhxh").alias("social_months"),
        total_months("tg_bhtn").alias("unemployment_months"),
        total_months("tg_bhyt").alias("health_months"),
        total_months("no_bhxh").alias("arrears_months"),
        F.when(F.col("nghi_viec").isin(0, 1), F.col("nghi_viec") == 1).alias(
            "has_left"
        ),
    )


def refine(masters: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with the standardized masters and read them back."""
    standardized = standardize(masters)
    write_parquet(standardized, output_path)
    return read_parquet(masters.sparkSession, output_path, standardized.schema)


def clean_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build master records from the archive."""
    return build_masters(InputTables(spark, data_dir).records())


def bucketed_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build master records from the archive and add the hash bucket each is stored in on load."""
    return clean_masters(spark, data_dir).withColumn(
        BUCKET_COLUMN, hash_bucket(INSURANCE_NUMBER)
    )


def clean_masters_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build master records from the archive with the insurance number as a unique key."""
    return build_unique_masters(InputTables(spark, data_dir).records())


def standardize_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standardized masters to a table for analysis and return it."""
    return refine(clean_masters(spark, data_dir), scratch_path(spark, "refined"))
