"""Drift checks of delivered files against the archive, for emptied, swapped or recoded columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.operators.skew import lookup_join
from coverbook.schemas import EMPLOYER, FLAG_COLUMNS, RECORD_COLUMNS, RECORD_SCHEMA
from coverbook.sources.csv import read_csv
from coverbook.sources.deliveries import delivery_file_name, restore_files
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import materialize

CATEGORICAL_COLUMNS = (
    *(name for name in RECORD_COLUMNS if name.startswith(("tt_tg_", "dt_tg_"))),
    *FLAG_COLUMNS,
    *("ma_cd", "ma_nhh", EMPLOYER),
)


def compute_column_drift(delivered: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute drift from the archive for each ``file_name`` and column of ``delivered``.

    Null fractions are reported for all columns. Categorical columns also get the total variation
    ``distance`` between the two distributions and ``unseen_rows``, the number of rows whose value
    is not in the archive. Each input is read once, and only value counts are shuffled.
    """
    file_counts = materialize(_value_counts(delivered, "file_name"), "file-values")
    archive_counts = _value_counts(archive).withColumnRenamed("rows", "known_rows")
    archive_counts = materialize(archive_counts, "archive-values")
    # One row for each of the 50 columns.
    archive_stats = archive_counts.groupBy("column_name").agg(
        F.sum("known_rows").alias("archive_rows"),
        _null_fraction("known_rows").alias("archive_null_share"),
    )
    by_file = file_counts.where(F.col("column_name") == RECORD_COLUMNS[0]).groupBy(
        "file_name"
    )
    with_totals = lookup_join(
        file_counts, by_file.agg(F.sum("rows").alias("file_rows")), ["file_name"]
    )
    joined = lookup_join(
        with_totals, archive_counts, ["column_name", "value"], "left", match_nulls=True
    )
    joined = joined.join(F.broadcast(archive_stats), "column_name", "left")
    archive_share = F.zeroifnull("known_rows") / F.col("archive_rows")
    # Both distributions sum to 1, so the positive differences add up to half the L1 distance.
    share_diff = F.col("rows") / F.col("file_rows") - archive_share
    unseen_rows = F.when(
        F.isnotnull("value") & F.isnull("known_rows"), F.col("rows")
    ).otherwise(0)
    is_categorical = F.col("column_name").isin(*CATEGORICAL_COLUMNS)
    return joined.groupBy("file_name", "column_name").agg(
        _null_fraction("rows").alias("null_share"),
        F.max("archive_null_share").alias("archive_null_share"),
        F.when(
            is_categorical, F.sum(F.when(share_diff < 0, 0.0).otherwise(share_diff))
        ).alias("distance"),
        F.when(is_categorical, F.sum(unseen_rows)).alias("unseen_rows"),
    )


def check_delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered CSV file with the archive, column by column."""
    inputs = InputTables(spark, data_dir)
    delivered = read_csv(spark, restore_files(inputs.csv_lines()), RECORD_SCHEMA)
    return compute_column_drift(
        delivered.withColumn("file_name", delivery_file_name()), inputs.records()
    )


def _value_counts(records: DataFrame, *group_columns: str) -> DataFrame:
    """Count ``rows`` per column and ``value``; only null vs. non-null if not categorical."""
    values = {
        name: (
            F.col(name).cast("string")
            if name in CATEGORICAL_COLUMNS
            else F.when(F.isnotnull(name), "")
        )
        for name in RECORD_COLUMNS
    }
    unpivoted = records.withColumns(values).unpivot(
        list(group_columns), list(values), "column_name", "value"
    )
    return unpivoted.groupBy(*group_columns, "column_name", "value").agg(
        F.count("*").alias("rows")
    )


def _null_fraction(count_column: str) -> Column:
    return F.sum(F.when(F.isnull("value"), F.col(count_column)).otherwise(0)) / F.sum(
        count_column
    )
