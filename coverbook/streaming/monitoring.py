"""Streaming monitors for the record feed. Each monitor writes to a versioned table."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverbook.functions.dates import floor_time
from coverbook.functions.text import non_blank
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.skew import lookup_join
from coverbook.operators.temporal import number_islands
from coverbook.schemas import (
    BIGINT,
    INSURANCE_NUMBER,
    TEXT,
    TIME,
    WORKER_ID,
    build_schema,
)
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import materialize_bucketed, staged
from coverbook.streaming.replay import StreamJob, replay_rows
from coverbook.streaming.runner import StreamRunner, ensure_live_table
from coverbook.tables import Batch, VersionedTable, edits
from coverbook.tables.changelog import StoredRows

BURST_GAP = timedelta(minutes=30)
MIN_BURST_ROWS = 3
BURST_SCHEMA = build_schema(
    so_so_bhxh=TEXT, first_at=TIME, last_at=TIME, row_count=BIGINT
)


def start_hourly_figures(
    records: DataFrame, target: str, runner: StreamRunner
) -> StreamingQuery:
    """Maintain total and invalid row counts per UTC hour of ``created_at``.

    Records with a null timestamp are aggregated into a single row.
    """
    hourly_df = records.groupBy(
        floor_time("created_at", timedelta(hours=1)).alias("hour_start")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull(INSURANCE_NUMBER)).alias("no_number_rows"),
        F.count_if(F.isnull(WORKER_ID)).alias("no_worker_rows"),
        F.count_if(F.col("is_errors") == 1).alias("flagged_rows"),
    )
    table = ensure_live_table(records.sparkSession, target, hourly_df.schema)
    return runner.upsert_into(hourly_df, table, "hour_start")


def start_bursts(
    records: DataFrame, target: str, runner: StreamRunner, gap: timedelta = BURST_GAP
) -> StreamingQuery:
    """Sessionize records into bursts per insurance number, with an inactivity gap of ``gap``.

    Spark's session windows either drop late rows or emit all sessions with every batch. Instead,
    bursts of any size are stored in the table, so a late row can still extend a burst or merge
    adjacent ones, and each micro-batch writes only the bursts it changes.
    """
    table = ensure_live_table(records.sparkSession, target, BURST_SCHEMA)

    def update_bursts(batch_df: DataFrame, batch: Batch) -> None:
        table.edit(
            "overwrite",
            lambda stored: _build_burst_changes(stored, batch_df, gap),
            batch,
        )

    events_df = drop_null_rows(records, [INSURANCE_NUMBER, "created_at"]).select(
        INSURANCE_NUMBER, "created_at"
    )
    return runner.each_batch(events_df, update_bursts)


def start_unregistered_alerts(
    records: DataFrame, target: str, runner: StreamRunner, persons: DataFrame
) -> StreamingQuery:
    """Append an alert for each record whose trimmed insurance number is not in ``persons``.

    Registered numbers are snapshotted into sorted buckets at startup, so micro-batches do not
    reshuffle them.
    """
    insurance_number = non_blank(INSURANCE_NUMBER).alias(INSURANCE_NUMBER)
    registered_df = materialize_bucketed(
        persons.select(insurance_number).distinct(), INSURANCE_NUMBER, "registered"
    )
    keyed_df = drop_null_rows(
        records.select("id", WORKER_ID, insurance_number, "created_at"),
        [INSURANCE_NUMBER],
    )
    table = VersionedTable.create(
        records.sparkSession, target, keyed_df.schema, if_not_exists=True
    )

    def append_alerts(batch_df: DataFrame, batch: Batch) -> None:
        unregistered_df = (
            batch_df.select(INSURANCE_NUMBER)
            .distinct()
            .join(registered_df, INSURANCE_NUMBER, "left_anti")
        )
        with staged(unregistered_df) as staged_df:
            table.append(
                lookup_join(batch_df, staged_df, [INSURANCE_NUMBER], "left_semi"), batch
            )

    return runner.each_batch(keyed_df, append_alerts)


def stream_hourly_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive, and return the final hourly metrics."""
    return _replay_monitor(InputTables(spark, data_dir), start_hourly_figures)


def stream_record_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive, and return its bursts of three or more rows, such as retry storms."""
    bursts_df = _replay_monitor(InputTables(spark, data_dir), start_bursts)
    return bursts_df.where(F.col("row_count") >= MIN_BURST_ROWS)


def stream_unregistered_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive, and return alerts for numbers missing from the insured persons table."""
    inputs = InputTables(spark, data_dir)
    return _replay_monitor(
        inputs, partial(start_unregistered_alerts, persons=inputs.persons())
    )


def _replay_monitor(inputs: InputTables, monitor: StreamJob) -> DataFrame:
    """Replay the required archive columns through ``monitor``, and return its output table."""
    records = inputs.records().select(
        "id", WORKER_ID, INSURANCE_NUMBER, "is_errors", "created_at"
    )
    return VersionedTable(inputs.spark, replay_rows(records, monitor)).read()


def _build_burst_changes(
    stored: StoredRows, batch_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Build changelog entries that merge ``batch_df`` with the stored bursts within ``gap``."""
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("row_count").alias("row_count"),
    ]
    events_df = batch_df.select(
        INSURANCE_NUMBER, "created_at", "created_at", F.lit(1)
    ).toDF(*BURST_SCHEMA.names)
    # Rows in the same gap-sized tumbling window share a burst, so pre-aggregating reduces even a
    # hot key to one row per window.
    windowed_df = events_df.groupBy(
        INSURANCE_NUMBER, floor_time("first_at", gap).alias("slot")
    ).agg(*agg_exprs)
    existing_df = _find_nearby_bursts(stored, batch_df, gap)
    intervals_df = existing_df.unionByName(windowed_df, allowMissingColumns=True)
    intervals_df = number_islands(
        intervals_df, [INSURANCE_NUMBER], "first_at", "last_at", F.lit(gap)
    )
    has_new_rows = (
        F.count("slot").over(Window.partitionBy(INSURANCE_NUMBER, "island")) > 0
    )
    changed_df = intervals_df.withColumn("has_news", has_new_rows).where("has_news")
    superseded_df = changed_df.where(F.isnull("slot")).select(existing_df.columns)
    return edits.replace(
        superseded_df,
        changed_df.groupBy(INSURANCE_NUMBER, "island").agg(*agg_exprs).drop("island"),
    )


def _find_nearby_bursts(
    stored: StoredRows, batch_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Return stored bursts within ``gap`` of their insurance number's time range in the batch.

    The batch's overall time range is also used to prune the scan.
    """
    bound_exprs = [
        F.min("created_at").alias("earliest"),
        F.max("created_at").alias("latest"),
    ]

    def is_within_gap(earliest: Column, latest: Column) -> Column:
        return (F.col("last_at") >= earliest - gap) & (
            F.col("first_at") <= latest + gap
        )

    bounds = (
        batch_df.agg(*bound_exprs)
        .select(F.unix_micros("earliest"), F.unix_micros("latest"))
        .first()
    )
    candidates = stored.where(
        is_within_gap(
            *(F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds)
        )
    )
    bursts_df = candidates.matching(
        batch_df.groupBy(INSURANCE_NUMBER).agg(*bound_exprs),
        [INSURANCE_NUMBER],
        "inner",
    )
    return bursts_df.where(is_within_gap(F.col("earliest"), F.col("latest"))).drop(
        "earliest", "latest"
    )
