"""Join and reconcile master records with the person table on the trimmed insurance number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.dates import total_months
from coverbook.functions.text import non_blank
from coverbook.operators.cleaning import latest_per_key, drop_null_rows
from coverbook.operators.skew import lookup_join
from coverbook.plans.masters.cleaning import clean_masters
from coverbook.schemas import (
    EMPLOYER,
    INSURANCE_NUMBER,
    PERSON_COLUMNS,
    RECORD_RECENCY,
    WORKER_ID,
)
from coverbook.sources.inputs import InputTables


def enrich_persons(persons: DataFrame, masters: DataFrame) -> DataFrame:
    """Left-join each person row to its latest master record's worker, employer and coverage months."""
    latest_masters = latest_per_key(masters, [INSURANCE_NUMBER], RECORD_RECENCY).select(
        F.col(INSURANCE_NUMBER).alias("number"),
        F.col("id").alias("master_id"),
        WORKER_ID,
        EMPLOYER,
        total_months("tg_bhxh").alias("social_months"),
    )
    with_join_key = persons.select(
        *PERSON_COLUMNS, non_blank(INSURANCE_NUMBER).alias("number")
    )
    return lookup_join(with_join_key, latest_masters, ["number"], "left").drop("number")


def reconcile_numbers(masters: DataFrame, persons: DataFrame) -> DataFrame:
    """Count master and person rows per insurance number with one aggregation instead of an outer join.

    ``status`` is ``master_only``, ``person_only``, ``matched`` (one row each) or ``ambiguous``.
    """
    insurance_number = non_blank(INSURANCE_NUMBER).alias(INSURANCE_NUMBER)
    tagged_numbers = masters.select(insurance_number, F.lit(True).alias("is_master"))
    tagged_numbers = drop_null_rows(
        tagged_numbers.union(persons.select(insurance_number, F.lit(False))),
        [INSURANCE_NUMBER],
    )
    row_counts = tagged_numbers.groupBy(INSURANCE_NUMBER).agg(
        F.count_if("is_master").alias("master_rows"),
        F.count_if(~F.col("is_master")).alias("person_rows"),
    )
    status = (
        F.when(F.col("person_rows") == 0, "master_only")
        .when(F.col("master_rows") == 0, "person_only")
        .when(F.greatest("master_rows", "person_rows") == 1, "matched")
        .otherwise("ambiguous")
    )
    return row_counts.withColumn("status", status)


def enrich_persons_with_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the insured persons with attributes from the archive's master records."""
    return enrich_persons(
        InputTables(spark, data_dir).persons(), clean_masters(spark, data_dir)
    )


def reconcile_masters_and_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag insurance numbers that are missing or duplicated in the master records or person table."""
    return reconcile_numbers(
        clean_masters(spark, data_dir), InputTables(spark, data_dir).persons()
    )
