"""Full loads from raw CSV files to master datasets, and their publication as snapshots."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.buckets import BUCKET_COUNT
from coverbook.functions.dates import utc_midnight
from coverbook.operators.counting import RowCounter
from coverbook.plans.masters.cleaning import build_masters, count_raw_and_clean_rows
from coverbook.schemas import MASTER_SCHEMA, INSURANCE_NUMBER, RECORD_SCHEMA, WORKER_ID
from coverbook.sources.buckets import BucketedDataset
from coverbook.sources.csv import read_csv
from coverbook.sources.deliveries import restore_files
from coverbook.sources.files import Storage
from coverbook.sources.inputs import InputTables
from coverbook.sources.parquet import read_parquet, write_parquet
from coverbook.sources.scratch import scratch_path
from coverbook.tables import Batch, VersionedTable

logger = logging.getLogger(__name__)

HALF_YEAR_CUTOFFS = (
    date(2023, 7, 1),
    date(2024, 1, 1),
    date(2024, 7, 1),
    date(2025, 1, 1),
)
_WRITER_ID = "master-loads"

# Marker file that tells streaming jobs a full load owns the dataset. Parquet readers ignore it.
FULL_LOAD_FILE = "_full_load"


@dataclass(frozen=True)
class LoadReport:
    """Input and output row counts collected during a load; recomputed rows are counted again."""

    raw_rows: int
    clean_rows: int


def get_master_dataset(
    spark: SparkSession, uri: str, buckets: int = BUCKET_COUNT
) -> BucketedDataset:
    """Return the master dataset at ``uri``, bucketed by insurance number."""
    return BucketedDataset(spark, uri, MASTER_SCHEMA, INSURANCE_NUMBER, buckets)


def load_bucketed(
    spark: SparkSession,
    source: str,
    target: str,
    buckets: int = BUCKET_COUNT,
    **dialect: str,
) -> LoadReport:
    """Overwrite ``target`` with masters from the CSV files at ``source``, partitioned by bucket.

    ``dialect`` takes Spark CSV options for files that differ from the standard delivery format.
    """
    records = read_csv(spark, source, RECORD_SCHEMA, **dialect)
    return _load_masters(records, get_master_dataset(spark, target, buckets).replace)


def load_bronze(
    spark: SparkSession, source: str, target: str, **dialect: str
) -> LoadReport:
    """Overwrite ``target`` with masters from the CSV files at ``source``, unpartitioned.

    For object storage, pass a session configured with the store's endpoint and credentials.
    """
    records = read_csv(spark, source, RECORD_SCHEMA, **dialect)
    report = _load_masters(records, lambda masters: write_parquet(masters, target))
    Storage(spark, target).create_text(f"{target}/{FULL_LOAD_FILE}", "")
    return report


def publish_masters(table: VersionedTable, records: DataFrame, cutoff: date) -> None:
    """Idempotently overwrite the table with masters from records created before ``cutoff``."""
    masters = build_masters(records.where(F.col("created_at") < utc_midnight(cutoff)))
    table.replace_all(masters, Batch(_WRITER_ID, cutoff.toordinal()))


def read_published_masters(table: VersionedTable) -> DataFrame:
    """Return the union of all published snapshots, with ``cutoff`` as the first column."""
    snapshot_dfs = [
        table.read(snapshot.snapshot_id).select(
            F.lit(date.fromordinal(snapshot.batch.number)).alias("cutoff"), "*"
        )
        for snapshot in table.snapshots_of(_WRITER_ID)
    ]
    empty_df = (
        table.read().limit(0).select(F.lit(None).cast("date").alias("cutoff"), "*")
    )
    return reduce(DataFrame.union, snapshot_dfs, empty_df)


def load_bucketed_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into a master dataset with 200 hash buckets and return it."""
    target = scratch_path(spark, "masters")
    load_bucketed(
        spark, restore_files(InputTables(spark, data_dir).csv_lines()), target
    )
    return get_master_dataset(spark, target).read()


def load_bronze_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered CSV files into the bronze master dataset and return it."""
    target = scratch_path(spark, "bronze")
    load_bronze(spark, restore_files(InputTables(spark, data_dir).csv_lines()), target)
    return read_parquet(spark, target, MASTER_SCHEMA)


def count_raw_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the CSV load: return raw and clean row counts without writing a dataset."""
    source = restore_files(InputTables(spark, data_dir).csv_lines())
    return count_raw_and_clean_rows(read_csv(spark, source, RECORD_SCHEMA))


def publish_master_snapshots(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = HALF_YEAR_CUTOFFS
) -> DataFrame:
    """Publish one master snapshot per cutoff, then read them all back from the table history."""
    table = VersionedTable.create(
        spark, scratch_path(spark, "published"), MASTER_SCHEMA
    )
    records = InputTables(spark, data_dir).records()
    for cutoff in sorted(cutoffs):
        publish_masters(table, records, cutoff)
    return read_published_masters(table).select(
        "cutoff", "id", INSURANCE_NUMBER, WORKER_ID, "created_at"
    )


def _load_masters(
    records: DataFrame, write_fn: Callable[[DataFrame], None]
) -> LoadReport:
    """Clean, write and count the records in a single scan of the source files."""
    raw_counter = RowCounter(records, raw_rows=F.lit(True))
    clean_counter = RowCounter(build_masters(raw_counter.frame), clean_rows=F.lit(True))
    write_fn(clean_counter.frame)
    report = LoadReport(**raw_counter.counts(), **clean_counter.counts())
    logger.info(
        "loaded %d raw rows into %d clean rows", report.raw_rows, report.clean_rows
    )
    return report
