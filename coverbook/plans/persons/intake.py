"""Ingest registration forms into the person table, using the latest form per insurance number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.text import non_blank
from coverbook.operators.cleaning import latest_per_key, drop_null_rows
from coverbook.operators.skew import lookup_join
from coverbook.plans.persons.table import person_rows, create_scratch_table
from coverbook.schemas import (
    AGE,
    INSURANCE_NUMBER,
    OCCUPATION,
    VALID_AGE_RANGE,
    PROVINCE,
    TEXT,
)
from coverbook.sources.inputs import InputTables
from coverbook.sources.parquet import write_parquet
from coverbook.sources.scratch import materialize, scratch_path
from coverbook.tables import Snapshot, VersionedTable


def merge_forms(table: VersionedTable, forms: DataFrame) -> Snapshot | None:
    """Upsert the latest form per insurance number in one write, updating all matching rows."""
    return table.merge(person_rows(_latest_forms(forms)), INSURANCE_NUMBER)


def backfill_occupations(table: VersionedTable, forms: DataFrame) -> Snapshot | None:
    """Backfill each insurance number's latest non-blank occupation, adding the column if needed."""
    if OCCUPATION not in table.schema.names:
        table.add_column(OCCUPATION, TEXT)
    updates = _latest_forms(forms.where(F.trim(OCCUPATION) != ""))
    return table.update_from(updates, INSURANCE_NUMBER, {OCCUPATION: OCCUPATION})


def validate_forms(
    forms: DataFrame, existing: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Add a ``verdict`` column with each form's first failed check, or ``accepted``.

    The checks are ``no_number``, ``unknown_province``, ``bad_age``, ``already_stored`` and
    ``superseded``, which means that a later form with the same number passes the other checks.
    """
    province_codes = (
        provinces.select(PROVINCE).distinct().withColumn("listed", F.lit(True))
    )
    validation_error = (
        F.when(non_blank(INSURANCE_NUMBER).isNull(), "no_number")
        .when(F.isnull("listed"), "unknown_province")
        .when(~F.col(AGE).between(*VALID_AGE_RANGE), "bad_age")
    )
    checked = lookup_join(forms, province_codes, [PROVINCE], "left").withColumn(
        "fault", validation_error
    )
    valid_forms = checked.where(F.isnull("fault")).select(INSURANCE_NUMBER, "intake_id")
    existing_keys = existing.select(INSURANCE_NUMBER, F.lit(True).alias("stored"))
    key_summary = valid_forms.unionByName(
        existing_keys, allowMissingColumns=True
    ).groupBy(INSURANCE_NUMBER)
    key_summary = key_summary.agg(
        F.max("intake_id").alias("last_id"), F.max("stored").alias("stored")
    )
    verdict = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(F.col("stored"), "already_stored")
        .when(F.col("intake_id") < F.col("last_id"), "superseded")
        .otherwise("accepted")
    )
    joined = lookup_join(
        checked, key_summary, [INSURANCE_NUMBER], "left", skew_from=forms
    )
    return joined.select(*forms.columns, verdict.alias("verdict"))


def append_valid_forms(
    table: VersionedTable, forms: DataFrame, provinces: DataFrame, quarantine_path: str
) -> DataFrame:
    """Append accepted forms, write rejected ones to ``quarantine_path`` and return all verdicts."""
    validated = materialize(validate_forms(forms, table.read(), provinces), "verdicts")
    is_accepted = F.col("verdict") == "accepted"
    # Write the table last, so a rerun after a failure between the writes gives the same verdicts.
    write_parquet(validated.where(~is_accepted), quarantine_path)
    table.append(validated.where(is_accepted).select(table.schema.names))
    return validated


def merge_person_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registration forms into the person table and return it."""
    inputs = InputTables(spark, data_dir)
    table = create_scratch_table(inputs.persons())
    merge_forms(table, inputs.forms())
    return table.read()


def backfill_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill occupations from the registration forms and return the person table."""
    inputs = InputTables(spark, data_dir)
    table = create_scratch_table(inputs.persons())
    backfill_occupations(table, inputs.forms())
    return table.read()


def validated_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the forms that pass validation; return each verdict and the table's row count."""
    inputs = InputTables(spark, data_dir)
    table = create_scratch_table(inputs.persons())
    quarantine_path = scratch_path(spark, "rejected-forms")
    validated = append_valid_forms(
        table, inputs.forms(), inputs.provinces(), quarantine_path
    )
    row_count = F.lit(table.row_count()).cast("bigint")
    return validated.select(
        "intake_id", INSURANCE_NUMBER, "verdict", row_count.alias("table_rows")
    )


def _latest_forms(forms: DataFrame) -> DataFrame:
    return latest_per_key(
        drop_null_rows(forms, [INSURANCE_NUMBER]), [INSURANCE_NUMBER], ["intake_id"]
    )
