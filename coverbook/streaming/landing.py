"""Ingest raw records into append-only Parquet landing tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverbook.operators.cleaning import latest_per_key
from coverbook.schemas import (
    INSURANCE_NUMBER,
    RECORD_SCHEMA,
    TEXT,
    WORKER_ID,
    extend_schema,
)
from coverbook.sources.deliveries import delivery_file_name, restore_files
from coverbook.sources.inputs import InputTables
from coverbook.sources.parquet import read_parquet
from coverbook.sources.scratch import scratch_path
from coverbook.streaming.replay import replay_rows
from coverbook.streaming.runner import StreamRunner, csv_stream
from coverbook.tables import Batch

LANDED_SCHEMA = extend_schema(RECORD_SCHEMA, file_name=TEXT)

# The ids in a micro-batch are summarized as at most 2^6 + 1 ranges.
_RANGE_BITS = 6


def start_file_landing(
    files: DataFrame, target: str, runner: StreamRunner
) -> StreamingQuery:
    """Append each new file from a :func:`csv_stream` exactly once, adding its ``file_name``."""
    return runner.append_to(files.withColumn("file_name", delivery_file_name()), target)


def start_unique_landing(
    records: DataFrame, target: str, runner: StreamRunner
) -> StreamingQuery:
    """Append records deduplicated by id, regardless of how late a duplicate arrives.

    Deduplicating against the target table avoids unbounded streaming state and makes retries
    idempotent, even after a partial commit. Only the target's id column is read, and row groups
    outside the micro-batch's id ranges are skipped using their statistics.
    """

    def append_new_records(batch_df: DataFrame, _: Batch) -> None:
        existing_ids_df = read_parquet(
            batch_df.sparkSession, target, batch_df.schema
        ).select("id")
        candidate_ids_df = existing_ids_df.where(_build_id_range_filter(batch_df))
        new_df = latest_per_key(batch_df, ["id"], ["id"]).join(
            candidate_ids_df, "id", "left_anti"
        )
        new_df.select(batch_df.columns).write.mode("append").parquet(target)

    return runner.each_batch(records, append_new_records)


def compute_file_stats(landed_df: DataFrame) -> DataFrame:
    """Return the row count, null identifier counts and ``created_at`` range for each file."""
    return landed_df.groupBy("file_name").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(INSURANCE_NUMBER)).alias("no_number_rows"),
        F.count_if(F.isnull(WORKER_ID)).alias("no_worker_rows"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )


def land_new_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest deliveries in three runs (first file, the rest, no files); return per-file stats."""
    lines_df = InputTables(spark, data_dir).csv_lines()
    input_dir = scratch_path(spark, "inbox")
    target = scratch_path(spark, "landed")
    runner = StreamRunner(scratch_path(spark, "checkpoint"))
    is_first_file = F.col("file_name") == F.lit(
        lines_df.agg(F.min("file_name")).first()[0]
    )
    for incoming_df in (
        lines_df.where(is_first_file),
        lines_df.where(~is_first_file),
        None,
    ):
        if incoming_df is not None:
            restore_files(incoming_df, input_dir)
        stream_df = csv_stream(spark, input_dir, RECORD_SCHEMA)
        start_file_landing(stream_df, target, runner).awaitTermination()
    return compute_file_stats(read_parquet(spark, target, LANDED_SCHEMA))


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a raw table deduplicated by id, and return that table."""
    records = InputTables(spark, data_dir).records()
    return read_parquet(
        spark, replay_rows(records, start_unique_landing), records.schema
    )


def _build_id_range_filter(df: DataFrame) -> Column:
    """Build a predicate that covers the ids in ``df`` with narrow ranges.

    A late duplicate adds only its own range instead of widening the scan to all ids in between.
    """
    min_id, max_id = df.agg(F.min("id"), F.max("id")).first()
    shift_bits = max(0, ((max_id or 0) - (min_id or 0)).bit_length() - _RANGE_BITS)
    ranges = (
        df.groupBy(F.shiftright("id", shift_bits))
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    return reduce(
        or_, (F.col("id").between(low, high) for _, low, high in ranges), F.lit(False)
    )
