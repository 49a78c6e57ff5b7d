"""Typed reads of delivered CSV files, and round-trip-safe CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from coverbook.schemas import RECORD_SCHEMA
from coverbook.sources.csv import read_csv, read_standard_csv, write_standard_csv
from coverbook.sources.deliveries import restore_files
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import scratch_path


def read_typed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered files with the fixed 50-column schema; unparseable cells are null."""
    return read_csv(
        spark, restore_files(InputTables(spark, data_dir).csv_lines()), RECORD_SCHEMA
    )


def csv_payload_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as standard CSV and read it back.

    Service responses contain commas, quotes and line breaks, which must neither shift columns
    nor split rows.
    """
    export_path = scratch_path(spark, "export")
    write_standard_csv(InputTables(spark, data_dir).records(), export_path)
    return read_standard_csv(spark, export_path, RECORD_SCHEMA)
