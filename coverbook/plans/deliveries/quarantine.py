"""Strict validation of delivered lines, for loads that must not coerce malformed data to null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.schemas import (
    BIGINT,
    LINE_SCHEMA,
    INSURANCE_NUMBER,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    TEXT,
    WORKER_ID,
    extend_schema,
)
from coverbook.sources.csv import MALFORMED, parse_line, split_line
from coverbook.sources.deliveries import filter_data_lines
from coverbook.sources.inputs import InputTables
from coverbook.sources.parquet import read_parquet, write_parquet
from coverbook.sources.scratch import scratch_path

REQUIRED_COLUMNS = ("id", WORKER_ID, INSURANCE_NUMBER, "created_at")
ACCEPTED_SCHEMA = extend_schema(RECORD_SCHEMA, file_name=TEXT, line_no=BIGINT)
REJECTED_SCHEMA = extend_schema(LINE_SCHEMA, reason=TEXT, bad_column=TEXT)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` into a typed ``record`` and add any validation error.

    ``reason`` is null for a valid line. Otherwise it is the first of ``too_few_cells``,
    ``too_many_cells``, ``bad_cell`` and ``missing_required`` that applies, and for the last two
    ``bad_column`` names the leftmost invalid column.
    """
    parsed = lines.withColumn("record", parse_line("line_text", RECORD_SCHEMA))
    # Only the few lines that the parser flags as malformed are split again to find the cause.
    cells = F.when(F.isnotnull(f"record.{MALFORMED}"), split_line("line_text"))
    null_flags = F.array(*[F.isnull(f"record.{name}") for name in RECORD_COLUMNS])
    parse_failures = F.zip_with(
        "_cells", null_flags, lambda cell, is_null: is_null & ~cell.isin("", '""')
    )
    unparsed_column = F.get(
        F.lit(list(RECORD_COLUMNS)),
        F.array_position(parse_failures, True).cast("int") - 1,
    )
    missing_column = F.coalesce(
        *[F.when(F.isnull(f"record.{name}"), name) for name in REQUIRED_COLUMNS]
    )
    with_diagnostics = parsed.withColumn("_cells", cells).withColumn(
        "_unparsed", unparsed_column
    )
    cell_count_diff = F.array_size("_cells") - len(RECORD_COLUMNS)
    reason = (
        F.when(cell_count_diff < 0, "too_few_cells")
        .when(cell_count_diff > 0, "too_many_cells")
        .when(F.isnotnull("_unparsed"), "bad_cell")
        .when(missing_column.isNotNull(), "missing_required")
    )
    bad_column = F.when(
        F.zeroifnull(cell_count_diff) == 0, F.coalesce("_unparsed", missing_column)
    )
    validated = with_diagnostics.withColumns(
        {"reason": reason, "bad_column": bad_column}
    )
    return validated.drop("_cells", "_unparsed")


def quarantine(lines: DataFrame, output_path: str) -> tuple[DataFrame, DataFrame]:
    """Split data lines into typed records and rejected lines; write both and read them back.

    They go to ``verdict=accepted`` and ``verdict=rejected`` under ``output_path``. A single write
    produces both partitions, so each line is parsed once and ends up in exactly one of them.
    """
    is_rejected = F.col("reason").isNotNull()
    classified = validate_lines(filter_data_lines(lines)).select(
        F.when(is_rejected, "rejected").otherwise("accepted").alias("verdict"),
        F.when(is_rejected, F.col("line_text")).alias("line_text"),
        F.when(~is_rejected, F.col("record")).alias("record"),
        "file_name",
        "line_no",
        "reason",
        "bad_column",
    )
    write_parquet(
        classified.select("*", "record.*").drop("record", MALFORMED),
        output_path,
        ["verdict"],
    )
    return (
        read_parquet(
            lines.sparkSession, f"{output_path}/verdict=accepted", ACCEPTED_SCHEMA
        ),
        read_parquet(
            lines.sparkSession, f"{output_path}/verdict=rejected", REJECTED_SCHEMA
        ),
    )


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the delivery against the declared schema and return the rejected lines."""
    _, rejected = quarantine(
        InputTables(spark, data_dir).csv_lines(), scratch_path(spark, "checked")
    )
    return rejected
