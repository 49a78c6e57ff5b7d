"""CLI commands for the warehouse and its versioned tables."""

from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from coverbook.cli.parsing import add_command, assignment
from coverbook.functions.text import non_blank
from coverbook.plans.persons import intake, partitions, requests, summary
from coverbook.plans.persons.table import NAMESPACE, TABLE_NAME, ensure_person_table
from coverbook.schemas import BIGINT, INSURANCE_NUMBER, PROVINCE
from coverbook.tables import Pin, Snapshot, VersionedTable, Warehouse, maintenance

_WAREHOUSE_HELP = "URI of the warehouse"
_TABLE_HELP = "URI of the table: WAREHOUSE/NAMESPACE/NAME"
_LEDGER_HELP = "URI at which the requests that took effect are kept from run to run"
_CONDITION_HELP = "a Spark SQL condition"


def create_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the namespace and person table if missing, then list the namespace's tables."""
    warehouse = Warehouse(spark, args.warehouse)
    ensure_person_table(warehouse, args.namespace, args.name)
    return warehouse.describe(args.namespace)


def create_partitioned_table(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create a person table partitioned by province; fail if it already exists."""
    warehouse = Warehouse(spark, args.warehouse)
    partitions.create_partitioned_table(warehouse, args.namespace, args.name)
    return warehouse.describe(args.namespace)


def list_tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a namespace's tables with their columns and sizes."""
    return Warehouse(spark, args.warehouse).describe(args.namespace)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SELECT over a namespace's tables, their NAME_snapshots views and pinned views."""
    return Warehouse(spark, args.warehouse).query(
        args.namespace, args.statement, args.pin
    )


def append(spark: SparkSession, args: Namespace) -> Snapshot | None:
    """Append a Parquet source in a single snapshot, selecting only the table's columns."""
    table = VersionedTable(spark, args.table)
    return table.append(_read_source_for_table(table, args.source))


def insert(spark: SparkSession, args: Namespace) -> Snapshot | None:
    """Insert rows given as SQL literals, matching columns by position."""
    table = VersionedTable(spark, args.table)
    return table.append(spark.sql(f"VALUES {args.rows}").toDF(*table.schema.names))


def delete(spark: SparkSession, args: Namespace) -> Snapshot | None:
    """Delete the rows that match a condition."""
    return VersionedTable(spark, args.table).delete_where(args.condition)


def update(spark: SparkSession, args: Namespace) -> Snapshot | None:
    """Update columns in the rows that match a condition."""
    assignments = {name: F.expr(value) for name, value in args.assignments}
    return VersionedTable(spark, args.table).update_where(args.condition, assignments)


def merge_forms(spark: SparkSession, args: Namespace) -> Snapshot | None:
    """Upsert registration forms by insurance number."""
    return intake.merge_forms(
        VersionedTable(spark, args.table), spark.read.parquet(args.source)
    )


def append_valid_forms(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the valid registration forms and return counts by validation result."""
    forms_df = spark.read.parquet(args.source)
    provinces_df = spark.read.parquet(args.provinces)
    table = VersionedTable(spark, args.table)
    validation_df = intake.append_valid_forms(
        table, forms_df, provinces_df, args.quarantine
    )
    return validation_df.groupBy("verdict").count()


def replace_partitions(spark: SparkSession, args: Namespace) -> Snapshot | None:
    """Overwrite only the partitions present in a Parquet source."""
    table = VersionedTable(spark, args.table)
    return table.replace_partitions(_read_source_for_table(table, args.source))


def drop_copies(spark: SparkSession, args: Namespace) -> Snapshot | None:
    """Remove duplicate rows from a table."""
    return VersionedTable(spark, args.table).drop_copies()


def apply_requests(spark: SparkSession, args: Namespace) -> None:
    """Apply unprocessed batches of change requests."""
    table = VersionedTable(spark, args.table)
    requests.apply_requests(table, args.ledger, spark.read.parquet(args.source))


def add_column(spark: SparkSession, args: Namespace) -> None:
    """Add a nullable column."""
    VersionedTable(spark, args.table).add_column(args.name, DataType.fromDDL(args.type))


def snapshots(spark: SparkSession, args: Namespace) -> DataFrame:
    """List a table's snapshots."""
    return VersionedTable(spark, args.table).history()


def read(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a table's current state, or time travel to a snapshot or timestamp."""
    table = VersionedTable(spark, args.table)
    return table.read_as_of(args.as_of) if args.as_of else table.read(args.snapshot)


def changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the net row changes in each snapshot."""
    return VersionedTable(spark, args.table).changes(args.since)


def rollback(spark: SparkSession, args: Namespace) -> Snapshot:
    """Roll back to an earlier snapshot, preserving the history."""
    return VersionedTable(spark, args.table).rollback(int(args.snapshot))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files and optionally expire old snapshots."""
    maintenance.compact(VersionedTable(spark, args.table), args.expire_before)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Permanently erase the given insurance numbers from every snapshot."""
    insurance_numbers_df = spark.read.parquet(args.source).select(INSURANCE_NUMBER)
    maintenance.erase(
        VersionedTable(spark, args.table), insurance_numbers_df, normalize=non_blank
    )


def back_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Incrementally back up a table and its history, then list the backup's snapshots."""
    return maintenance.back_up(VersionedTable(spark, args.table), args.backup).history()


def refresh_summary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh the materialized per-province summary of a person table."""
    return summary.refresh_summary(VersionedTable(spark, args.table), args.summary)


def register(subparsers) -> None:
    """Register the warehouse and table subcommands."""
    create_parser = add_command(subparsers, create_table, warehouse=_WAREHOUSE_HELP)
    create_parser.add_argument("--name", default=TABLE_NAME)
    partitioned_parser = add_command(
        subparsers, create_partitioned_table, warehouse=_WAREHOUSE_HELP
    )
    partitioned_parser.add_argument("--name", default=partitions.PARTITIONED_TABLE_NAME)
    list_parser = add_command(subparsers, list_tables, warehouse=_WAREHOUSE_HELP)
    query_parser = add_command(
        subparsers, query, warehouse=_WAREHOUSE_HELP, statement="a Spark SQL query"
    )
    query_parser.add_argument(
        "--pin",
        type=_parse_pin,
        action="append",
        default=[],
        help="a view, VIEW=TABLE@SNAPSHOT_ID",
    )
    for parser in (create_parser, partitioned_parser, list_parser, query_parser):
        parser.add_argument("--namespace", default=NAMESPACE)

    add_command(subparsers, append, table=_TABLE_HELP, source="Parquet of rows")
    add_command(
        subparsers, insert, table=_TABLE_HELP, rows="SQL literals: (...), (...)"
    )
    add_command(subparsers, delete, table=_TABLE_HELP, condition=_CONDITION_HELP)
    update_parser = add_command(
        subparsers, update, table=_TABLE_HELP, condition=_CONDITION_HELP
    )
    update_parser.add_argument(
        "assignments", nargs="+", type=assignment, help="COLUMN=EXPRESSION"
    )
    add_command(
        subparsers, replace_partitions, table=_TABLE_HELP, source="Parquet of rows"
    )
    add_command(subparsers, drop_copies, table=_TABLE_HELP)
    forms_parser = add_command(
        subparsers, append_valid_forms, table=_TABLE_HELP, source="Parquet of forms"
    )
    forms_parser.add_argument("provinces", help="Parquet of the province list")
    forms_parser.add_argument(
        "quarantine", help="folder to replace by the rejected forms"
    )
    add_command(subparsers, merge_forms, table=_TABLE_HELP, source="Parquet of forms")
    add_command(
        subparsers,
        apply_requests,
        table=_TABLE_HELP,
        source="Parquet of requests",
        ledger=_LEDGER_HELP,
    )
    add_command(
        subparsers,
        add_column,
        table=_TABLE_HELP,
        name="the column's name",
        type="its SQL type",
    )
    add_command(subparsers, snapshots, table=_TABLE_HELP)
    time_travel_group = add_command(
        subparsers, read, table=_TABLE_HELP
    ).add_mutually_exclusive_group()
    time_travel_group.add_argument("--snapshot", type=int, help="a snapshot id")
    time_travel_group.add_argument(
        "--as-of", type=_parse_timestamp, help="an ISO time, by default in UTC"
    )
    changes_parser = add_command(subparsers, changes, table=_TABLE_HELP)
    changes_parser.add_argument(
        "--since", type=int, help="the last snapshot id already seen"
    )
    add_command(subparsers, rollback, table=_TABLE_HELP, snapshot="a snapshot id")
    compact_parser = add_command(subparsers, compact, table=_TABLE_HELP)
    compact_parser.add_argument(
        "--expire-before", type=int, help="the oldest snapshot id to keep"
    )
    add_command(
        subparsers,
        erase,
        table=_TABLE_HELP,
        source=f"Parquet with the column {INSURANCE_NUMBER}",
    )
    add_command(subparsers, back_up, table=_TABLE_HELP, backup="URI of the backup")
    add_command(
        subparsers, refresh_summary, table=_TABLE_HELP, summary="URI of the summary"
    )


def _read_source_for_table(table: VersionedTable, source: str) -> DataFrame:
    """Read the table's columns from ``source``, casting the province code to bigint if needed."""
    source_df = table.spark.read.parquet(source).select(table.schema.names)
    if PROVINCE in source_df.columns and table.schema[PROVINCE].dataType == BIGINT:
        return partitions.with_numeric_province(source_df)
    return source_df


def _parse_pin(text: str) -> Pin:
    view, source = assignment(text)
    table, snapshot_id = source.split("@")
    return Pin(view, table, int(snapshot_id))


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
