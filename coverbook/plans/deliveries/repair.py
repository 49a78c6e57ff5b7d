"""Record recovery from quarantined lines. Unrecoverable values stay null and are never imputed."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.text import is_full_match, non_blank
from coverbook.operators.skew import lookup_join
from coverbook.plans.deliveries.quarantine import REQUIRED_COLUMNS, validate_lines
from coverbook.schemas import (
    BIGINT,
    INT,
    INSURANCE_NUMBER,
    RATIO,
    RECORD_SCHEMA,
    TEXT,
    TIME,
    WORKER_ID,
)
from coverbook.sources.csv import QUOTED_CELL_PATTERN, split_line
from coverbook.sources.deliveries import filter_data_lines
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import materialize

_COLUMN_COUNT = len(RECORD_SCHEMA)
_IDENTIFIER_COUNT = 3
_WORKER_INDEX = RECORD_SCHEMA.names.index(WORKER_ID)
# 1-based. In a line truncated after its leaving date, that date looks like the final timestamp.
_LEAVING_DATE_POSITION = RECORD_SCHEMA.names.index("den_ngay") + 1
_YEAR_FIRST_PATTERN = r"\d{4}-\d\d-\d\d([ T].*)?"
_DAY_FIRST_PATTERN = r"(\d\d?)/(\d\d?)/(\d{4})( \d\d?:\d\d(?::\d\d(?:\.\d+)?)?)?"
_SCIENTIFIC_NOTATION_PATTERN = r"\d\.(\d{1,9})E\+\d\d"
# Matches a cell, treating a comma and space between two letters as free text, not a delimiter.
_FREE_TEXT_CELL_PATTERN = (
    rf"({QUOTED_CELL_PATTERN}|(?:[^,]++|(?<=[\p{{L}}\p{{M}}]), (?=\p{{L}}))*+),"
)


def repair_lines(lines: DataFrame) -> DataFrame:
    """Return one row per rejected line, with the record recovered from it.

    ``repairs`` lists the fixes applied: ``realigned`` (cells moved back into their columns),
    ``rewrote_cells`` (day-first timestamps, percentages, units and spreadsheet formats),
    ``looked_up_worker`` (a rounded worker id restored from other lines with the same insurance
    number) and ``nulled_cells`` (unparseable cells set to null). ``status`` is ``recovered`` if
    all required values are present, ``not_a_record`` for notes and headers, and ``incomplete``
    otherwise.
    """
    validated = validate_lines(filter_data_lines(lines)).select(
        "file_name",
        "line_no",
        "reason",
        F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
        non_blank(f"record.{INSURANCE_NUMBER}").alias("number"),
        F.col(f"record.{WORKER_ID}").alias("worker"),
    )
    validated = materialize(validated, "inspected-lines")
    rejected = validated.where(F.isnotnull("reason")).drop("worker")
    rejected = rejected.withColumn("cells", split_line("line_text"))
    repaired = _with_normalized_cells(_with_aligned_cells(rejected)).drop("line_text")
    worker_cell = F.get("rewritten", _WORKER_INDEX)
    repaired = repaired.withColumn(
        "rounded",
        F.when(is_full_match(worker_cell, _SCIENTIFIC_NOTATION_PATTERN), worker_cell),
    )
    repaired = materialize(repaired, "mended-lines")
    worker_lookup = _workers_by_rounded_id(validated, repaired)
    return _revalidate_lines(
        lookup_join(repaired, worker_lookup, ["number", "rounded"], "left")
    )


def repair_damaged_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover records from the delivery's rejected lines where possible."""
    return repair_lines(InputTables(spark, data_dir).csv_lines())


def _with_aligned_cells(rejected: DataFrame) -> DataFrame:
    """Add ``aligned``: exactly one cell per column, using the last timestamp cell as an anchor."""
    line = F.concat("line_text", F.lit(","))
    df = rejected.withColumn(
        "_prose", F.regexp_extract_all(line, F.lit(_FREE_TEXT_CELL_PATTERN), 1)
    )
    merged_cells = F.when(F.size("_prose") >= _COLUMN_COUNT, F.col("_prose")).otherwise(
        F.col("cells")
    )
    df = df.withColumn("_cells", merged_cells)
    timestamp_pattern = f"{_YEAR_FIRST_PATTERN}|{_DAY_FIRST_PATTERN}"
    timestamp_positions = F.transform(
        "_cells",
        lambda cell, index: F.when(is_full_match(cell, timestamp_pattern), index + 1),
    )
    df = df.withColumn("_time_at", F.array_max(timestamp_positions))
    timestamp_pos = F.col("_time_at")
    timestamp_cell = F.slice("_cells", timestamp_pos, 1)
    response = F.array_join(
        F.slice("_cells", _COLUMN_COUNT - 1, timestamp_pos - _COLUMN_COUNT + 1), ","
    )
    with_merged_response = F.concat(
        F.slice("_cells", 1, _COLUMN_COUNT - 2), F.array(response), timestamp_cell
    )
    # If cells are missing at an unknown position, only the two ends of the line are reliable.
    padding = F.array_repeat(F.lit(""), _COLUMN_COUNT - _IDENTIFIER_COUNT - 1)
    with_padded_middle = F.concat(
        F.slice("_cells", 1, _IDENTIFIER_COUNT), padding, timestamp_cell
    )
    truncated_or_padded = F.slice(
        F.concat("_cells", F.array_repeat(F.lit(""), _COLUMN_COUNT)), 1, _COLUMN_COUNT
    )
    ends_early = (timestamp_pos == F.size("_cells")) & timestamp_pos.between(
        _IDENTIFIER_COUNT + 1, _COLUMN_COUNT - 1
    )
    aligned = (
        F.when(timestamp_pos > _COLUMN_COUNT, with_merged_response)
        .when(
            ends_early & (timestamp_pos != _LEAVING_DATE_POSITION), with_padded_middle
        )
        .otherwise(truncated_or_padded)
    )
    return df.select(
        *rejected.columns, F.transform(aligned, _quote_if_needed).alias("aligned")
    )


def _quote_if_needed(cell: Column) -> Column:
    quoted = F.format_string('"%s"', F.regexp_replace(cell, r'(["\\])', r"\\$1"))
    return F.when(
        cell.contains(",") & ~is_full_match(cell, QUOTED_CELL_PATTERN), quoted
    ).otherwise(cell)


def _with_normalized_cells(aligned: DataFrame) -> DataFrame:
    """Add ``rewritten``: each cell normalized to the format required by its column's type."""

    def normalize_cell(cell: Column, type_name: Column) -> Column:
        value = F.trim(cell)
        integer_text = F.regexp_replace(value, r"^([+-]?\d+)(\.0+| \p{L}+)$", "$1")
        ratio = (
            F.regexp_substr(value, F.lit(r"^[\d.]+(?=%$)")).try_cast("decimal(12,4)")
            / 100
        )
        return (
            F.when(type_name.isin(INT.typeName(), BIGINT.typeName()), integer_text)
            .when(
                type_name == RATIO.typeName(), F.coalesce(ratio.cast("string"), value)
            )
            .when(
                type_name == TIME.typeName(),
                F.regexp_replace(value, f"^{_DAY_FIRST_PATTERN}$", "$3-$2-$1$4"),
            )
            .otherwise(cell)
        )

    type_names = F.lit([field.dataType.typeName() for field in RECORD_SCHEMA])
    return aligned.withColumn(
        "rewritten", F.zip_with("aligned", type_names, normalize_cell)
    )


def _workers_by_rounded_id(validated: DataFrame, repaired: DataFrame) -> DataFrame:
    """Map each insurance number and rounded worker id to the full id, or null if ambiguous."""
    precisions = repaired.where(F.isnotnull("rounded")).groupBy("number")
    digits = F.length(F.regexp_extract("rounded", _SCIENTIFIC_NOTATION_PATTERN, 1))
    precisions = precisions.agg(F.collect_set(digits).alias("digits"))
    candidates = validated.where(F.isnotnull("worker")).select("number", "worker")
    candidates = lookup_join(candidates, precisions, ["number"]).withColumn(
        "digits", F.explode("digits")
    )
    rounded_id = F.printf(
        F.format_string("%%.%dE", "digits"), F.col("worker").cast("double")
    )
    unique_worker_id = F.when(F.min("worker") == F.max("worker"), F.min("worker"))
    return candidates.groupBy("number", rounded_id.alias("rounded")).agg(
        unique_worker_id.alias("worker")
    )


def _revalidate_lines(repaired: DataFrame) -> DataFrame:
    """Rebuild each line from its cells, then parse and validate it with the quarantine rules."""
    worker_id = F.coalesce(
        F.col("worker").cast("string"), F.get("rewritten", _WORKER_INDEX)
    )
    cells = F.transform(
        "rewritten",
        lambda cell, index: F.when(index == _WORKER_INDEX, worker_id).otherwise(cell),
    )
    repairs = F.concat_ws(
        ",",
        F.when(F.col("aligned") != F.col("cells"), "realigned"),
        F.when(F.col("rewritten") != F.col("aligned"), "rewrote_cells"),
        F.when(F.isnotnull("worker"), "looked_up_worker"),
    )
    lines = repaired.select(
        "file_name",
        "line_no",
        F.col("reason").alias("rejected_for"),
        repairs.alias("repairs"),
        F.array_join(cells, ",").alias("line_text"),
    )
    flattened = validate_lines(lines).select("*", "record.*")
    nulled_label = F.when(F.col("reason") == "bad_cell", "nulled_cells")
    non_text_columns = [field.name for field in RECORD_SCHEMA if field.dataType != TEXT]
    status = (
        F.when(reduce(and_, map(F.isnotnull, REQUIRED_COLUMNS)), "recovered")
        .when(reduce(and_, map(F.isnull, non_text_columns)), "not_a_record")
        .otherwise("incomplete")
    )
    return flattened.select(
        "file_name",
        "line_no",
        F.col("rejected_for").alias("reason"),
        status.alias("status"),
        F.concat_ws(",", non_blank("repairs"), nulled_label).alias("repairs"),
        *RECORD_SCHEMA.names,
    )
