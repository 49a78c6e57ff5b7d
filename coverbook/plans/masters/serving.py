"""Upserts and lookups on bucketed master datasets, with bucket pruning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.buckets import BUCKET_COLUMN, BUCKET_COUNT, hash_bucket
from coverbook.plans.masters.cleaning import build_unique_masters, clean_masters
from coverbook.plans.masters.loads import get_master_dataset
from coverbook.schemas import (
    INSURANCE_NUMBER,
    PROVISIONAL_NUMBER,
    RECORD_RECENCY,
    RECORD_SCHEMA,
    TEXT,
    WORKER_ID,
    build_schema,
    extend_schema,
)
from coverbook.sources.buckets import BucketedDataset
from coverbook.sources.csv import read_csv
from coverbook.sources.deliveries import restore_files
from coverbook.sources.inputs import InputTables
from coverbook.sources.literals import from_rows
from coverbook.sources.scratch import scratch_path, staged

UNIQUE_MASTER_SCHEMA = extend_schema(RECORD_SCHEMA, nld_id=TEXT, origin=TEXT)

# The provisional number, two other missing-value placeholders, and a truncated number.
SUSPECT_NUMBERS = (PROVISIONAL_NUMBER, " N/A ", "", "XH99999")


def get_unique_master_dataset(
    spark: SparkSession, uri: str, buckets: int = BUCKET_COUNT
) -> BucketedDataset:
    """Return the dataset at ``uri`` with one master per insurance number and its ``origin``."""
    return BucketedDataset(spark, uri, UNIQUE_MASTER_SCHEMA, INSURANCE_NUMBER, buckets)


def store_archive(dataset: BucketedDataset, records: DataFrame) -> None:
    """Initialize a dataset of unique masters from the full archive."""
    dataset.replace(
        build_unique_masters(records).withColumn("origin", F.lit("archive"))
    )


def merge_delivery(dataset: BucketedDataset, records: DataFrame) -> None:
    """Upsert a delivery: insert new numbers and replace masters with strictly newer records.

    Change detection reads only three columns of the existing rows, and only changed buckets are
    rewritten, so merging the same delivery again writes nothing. Datasets written by a full load
    or a streaming job follow different rules and are rejected.
    """
    dataset.recover()
    masters = build_unique_masters(records).withColumn("origin", F.lit("delivery"))
    with staged(masters) as incoming:
        recency = F.struct(*RECORD_RECENCY)
        existing = dataset.read(dataset.buckets_of(incoming)).select(
            INSURANCE_NUMBER, recency.alias("stored")
        )
        joined = incoming.join(existing, INSURANCE_NUMBER, "left")
        changes = joined.where(F.isnull("stored") | (recency > F.col("stored"))).drop(
            "stored"
        )
        with staged(changes) as staged_changes:
            dataset.upsert(staged_changes)


def look_up_masters(dataset: BucketedDataset, numbers: Sequence[str]) -> DataFrame:
    """Return each distinct ``requested`` number with its bucket and masters (null if unmatched).

    Numbers are trimmed like the stored ones and must match exactly.
    """
    requests = from_rows(
        dataset.spark,
        [(number, number.strip(" ")) for number in dict.fromkeys(numbers)],
        build_schema(requested=TEXT, so_so_bhxh=TEXT),
    )
    is_requested = F.col(INSURANCE_NUMBER).isin(
        [number.strip(" ") for number in numbers]
    )
    matches = (
        dataset.read(dataset.buckets_of(requests))
        .where(is_requested)
        .drop(BUCKET_COLUMN)
    )
    joined = requests.join(matches, INSURANCE_NUMBER, "left")
    return joined.withColumn(
        BUCKET_COLUMN, hash_bucket(INSURANCE_NUMBER, dataset.bucket_count)
    )


def upsert_bucketed_masters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's masters to buckets, upsert the CSV delivery and return the dataset."""
    inputs = InputTables(spark, data_dir)
    dataset = get_unique_master_dataset(spark, scratch_path(spark, "masters"))
    store_archive(dataset, inputs.records())
    merge_delivery(
        dataset, read_csv(spark, restore_files(inputs.csv_lines()), RECORD_SCHEMA)
    )
    return dataset.read()


def lookup_masters_by_number(
    spark: SparkSession, data_dir: str, numbers: Sequence[str] = SUSPECT_NUMBERS
) -> DataFrame:
    """Write the archive's masters to buckets and look up ``numbers`` with bucket pruning."""
    dataset = get_master_dataset(spark, scratch_path(spark, "masters"))
    dataset.replace(clean_masters(spark, data_dir))
    return look_up_masters(dataset, numbers).select(
        "requested", BUCKET_COLUMN, "id", WORKER_ID, "created_at"
    )
