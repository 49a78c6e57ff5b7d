"""CLI commands for CSV deliveries and master datasets."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from coverbook.cli.parsing import add_command, assignment
from coverbook.functions.buckets import BUCKET_COUNT
from coverbook.plans.deliveries import drift, quarantine, repair
from coverbook.plans.masters import cleaning, loads, serving
from coverbook.schemas import RECORD_SCHEMA
from coverbook.sources.csv import read_csv, write_standard_csv
from coverbook.sources.deliveries import delivery_file_name, read_lines

_CSV_HELP = "CSV file, or folder of them"
_DATASET_HELP = "URI of the Parquet dataset"


def load_bucketed(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Overwrite a hash-bucketed dataset with master records from CSV files."""
    return loads.load_bucketed(
        spark, args.source, args.target, args.buckets, **dict(args.csv)
    )


def load_bronze(spark: SparkSession, args: Namespace) -> loads.LoadReport:
    """Overwrite an unpartitioned dataset with master records from CSV files."""
    return loads.load_bronze(spark, args.source, args.target, **dict(args.csv))


def count(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the input rows before and after cleaning."""
    return cleaning.count_raw_and_clean_rows(
        read_csv(spark, args.source, RECORD_SCHEMA, **dict(args.csv))
    )


def lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up insurance numbers in a bucketed master dataset."""
    return serving.look_up_masters(
        loads.get_master_dataset(spark, args.dataset, args.buckets), args.numbers
    )


def store_archive(spark: SparkSession, args: Namespace) -> None:
    """Initialize a bucketed master dataset from typed records, one row per insurance number."""
    dataset = serving.get_unique_master_dataset(spark, args.target, args.buckets)
    serving.store_archive(dataset, spark.read.parquet(args.source))


def merge_delivery(spark: SparkSession, args: Namespace) -> None:
    """Merge CSV files into the masters that store-archive started."""
    dataset = serving.get_unique_master_dataset(spark, args.target, args.buckets)
    serving.merge_delivery(
        dataset, read_csv(spark, args.source, RECORD_SCHEMA, **dict(args.csv))
    )


def refine(spark: SparkSession, args: Namespace) -> None:
    """Parse the dates, months and flags in bronze master records and overwrite the target."""
    cleaning.refine(spark.read.parquet(args.source), args.target)


def export_csv(spark: SparkSession, args: Namespace) -> None:
    """Export a Parquet dataset as standard CSV."""
    write_standard_csv(spark.read.parquet(args.source), args.target)


def check_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write valid CSV lines as typed rows and quarantine the rest."""
    _, rejected_df = quarantine.quarantine(read_lines(spark, args.source), args.target)
    return rejected_df


def repair_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recover records from malformed CSV lines."""
    return repair.repair_lines(read_lines(spark, args.source))


def check_drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute per-column drift between each CSV file and the archive."""
    delivery_df = read_csv(spark, args.source, RECORD_SCHEMA).withColumn(
        "file_name", delivery_file_name()
    )
    return drift.compute_column_drift(delivery_df, spark.read.parquet(args.archive))


def register(subparsers) -> None:
    """Register the dataset subcommands."""
    lookup_parser = add_command(subparsers, lookup, dataset=_DATASET_HELP)
    lookup_parser.add_argument("numbers", nargs="+", help="insurance numbers")
    archive_parser = add_command(
        subparsers, store_archive, source="Parquet of records", target=_DATASET_HELP
    )
    merge_parser = add_command(
        subparsers, merge_delivery, source=_CSV_HELP, target=_DATASET_HELP
    )
    bucketed_parser = add_command(
        subparsers, load_bucketed, source=_CSV_HELP, target=_DATASET_HELP
    )
    bronze_parser = add_command(
        subparsers, load_bronze, source=_CSV_HELP, target=_DATASET_HELP
    )
    count_parser = add_command(subparsers, count, source=_CSV_HELP)
    for parser in (lookup_parser, archive_parser, merge_parser, bucketed_parser):
        parser.add_argument(
            "--buckets", type=int, default=BUCKET_COUNT, help="number of buckets"
        )
    for parser in (merge_parser, bucketed_parser, bronze_parser, count_parser):
        parser.add_argument(
            "--csv",
            type=assignment,
            action="append",
            default=[],
            help="a CSV option, KEY=VALUE",
        )
    add_command(
        subparsers, refine, source="URI of the bronze masters", target=_DATASET_HELP
    )
    add_command(
        subparsers,
        export_csv,
        source=_DATASET_HELP,
        target="folder to replace by the export",
    )
    add_command(subparsers, check_lines, source=_CSV_HELP, target=_DATASET_HELP)
    add_command(subparsers, repair_lines, source=_CSV_HELP)
    add_command(subparsers, check_drift, source=_CSV_HELP, archive="Parquet of records")
