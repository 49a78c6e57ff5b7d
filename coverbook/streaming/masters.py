"""Maintain a Parquet dataset of master records from a stream.

Each stream stores the latest record per insurance number, valid or not, in a versioned state table
under its checkpoint directory. A newer record without a worker id therefore deletes the master
record, and a late-arriving older one does not restore it. The dataset is always written from the
state table, so a mid-write failure loses no data: the batch is retried and the dataset rewritten.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverbook.functions.buckets import BUCKET_COLUMN, BUCKET_COUNT
from coverbook.operators.cleaning import drop_null_rows, trim_columns
from coverbook.plans.masters.cleaning import MASTER_ORDER, finalize_masters
from coverbook.plans.masters.loads import FULL_LOAD_FILE
from coverbook.schemas import (
    BIGINT,
    MASTER_SCHEMA,
    INSURANCE_NUMBER,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    WORKER_ID,
    extend_schema,
)
from coverbook.sources.buckets import BucketedDataset
from coverbook.sources.files import Storage
from coverbook.sources.inputs import InputTables
from coverbook.sources.parquet import dataset_exists, read_parquet, write_parquet
from coverbook.sources.scratch import staged
from coverbook.streaming.replay import replay_csv_files, replay_rows
from coverbook.streaming.runner import StreamRunner, ensure_live_table
from coverbook.tables import Batch, VersionedTable, edits
from coverbook.tables.changelog import StoredRows

LIVE_MASTER_SCHEMA = extend_schema(MASTER_SCHEMA, rows_seen=BIGINT)

_LATEST_RECORD_SCHEMA = extend_schema(RECORD_SCHEMA, rows_seen=BIGINT)


def open_live_masters(
    spark: SparkSession, uri: str, buckets: int = BUCKET_COUNT
) -> BucketedDataset:
    """Open the dataset at ``uri`` that :func:`start_masters` maintains."""
    return BucketedDataset(spark, uri, LIVE_MASTER_SCHEMA, INSURANCE_NUMBER, buckets)


def start_masters(
    records: DataFrame, target: str, runner: StreamRunner, buckets: int = BUCKET_COUNT
) -> StreamingQuery:
    """Update ``target`` after each micro-batch to match a bucketed load of all records so far.

    Each master record includes the ``rows_seen`` count for its insurance number. Only buckets
    affected by the batch are rewritten. Raises if ``target`` has data this stream did not create.
    """
    dataset = open_live_masters(records.sparkSession, target, buckets)

    def publish(masters_df: DataFrame, incoming_df: DataFrame) -> None:
        dataset.refresh(
            dataset.buckets_of(trim_columns(incoming_df, [INSURANCE_NUMBER])),
            masters_df,
        )

    return _track_latest_records(records, target, runner, publish)


def start_bronze(
    records: DataFrame, target: str, runner: StreamRunner
) -> StreamingQuery:
    """Update ``target`` after each micro-batch to match a bronze load of all records so far.

    Bronze is unpartitioned, so every batch rewrites it in full; prefer :func:`start_masters` for
    frequent small batches. Raises if ``target`` has data this stream did not create.
    """
    storage = Storage(records.sparkSession, target)

    def publish(masters_df: DataFrame, _: DataFrame) -> None:
        if storage.exists(f"{target}/{FULL_LOAD_FILE}"):
            raise ValueError(f"{target} has been replaced by a full load")
        write_parquet(masters_df.select(MASTER_SCHEMA.names), target)

    return _track_latest_records(records, target, runner, publish)


def stream_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CSV deliveries into the bronze master dataset, and return the final result."""
    target = replay_csv_files(InputTables(spark, data_dir).csv_lines(), start_bronze)
    return read_parquet(spark, target, MASTER_SCHEMA)


def stream_bucketed_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into a 200-bucket master dataset; return identifiers and row counts."""
    target = replay_rows(InputTables(spark, data_dir).records(), start_masters)
    masters_df = open_live_masters(spark, target).read()
    return masters_df.select(
        "id", WORKER_ID, INSURANCE_NUMBER, "created_at", "rows_seen", BUCKET_COLUMN
    )


def _track_latest_records(
    records: DataFrame,
    target: str,
    runner: StreamRunner,
    publish: Callable[[DataFrame, DataFrame], None],
) -> StreamingQuery:
    """Upsert each micro-batch into the state table, then call ``publish``.

    The callback receives all master records and the batch's latest record per insurance number.
    """
    spark = records.sparkSession
    state_path = f"{runner.checkpoint}/newest"
    if not VersionedTable(spark, state_path).commits.started() and dataset_exists(
        spark, target
    ):
        raise ValueError(f"{target} holds a dataset that this stream has not written")
    state_table = ensure_live_table(spark, state_path, _LATEST_RECORD_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with staged(
            _get_latest_records(batch_df.withColumn("rows_seen", F.lit(1))), spark
        ) as incoming_df:

            def build_changes(stored: StoredRows) -> DataFrame:
                # The table has one row per insurance number, so the join key is not skewed.
                existing_df = stored.all().join(
                    incoming_df.select(INSURANCE_NUMBER), INSURANCE_NUMBER, "left_semi"
                )
                combined_df = existing_df.select(incoming_df.columns).union(incoming_df)
                return edits.replace(
                    existing_df.select(stored.added.columns),
                    _get_latest_records(combined_df),
                )

            state_table.edit("overwrite", build_changes, batch)
            publish(finalize_masters(state_table.read()), incoming_df)

    return runner.each_batch(drop_null_rows(records, [INSURANCE_NUMBER]), upsert_batch)


def _get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest record and total ``rows_seen`` for each insurance number."""
    latest_record = F.max_by(F.struct(*RECORD_COLUMNS), F.struct(*MASTER_ORDER)).alias(
        "newest"
    )
    latest_df = records.groupBy(INSURANCE_NUMBER).agg(
        latest_record, F.sum("rows_seen").alias("rows_seen")
    )
    return latest_df.select("newest.*", "rows_seen")
