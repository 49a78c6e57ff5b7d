"""Create, load and update the person table, which has no primary key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.operators.ranking import shared_rank
from coverbook.schemas import (
    AGE,
    NAME,
    OCCUPATION,
    PERSON_COLUMNS,
    PERSON_SCHEMA,
    VALID_AGE_RANGE,
    TEXT,
)
from coverbook.sources.inputs import POSITION, InputTables, with_position
from coverbook.sources.scratch import scratch_path
from coverbook.tables import VersionedTable, Warehouse

NAMESPACE = "insurance"
TABLE_NAME = "masters"
_BATCH_WRITER_ID = "person-batches"


def person_rows(df: DataFrame) -> DataFrame:
    """Select the five person columns."""
    return df.select(*PERSON_COLUMNS)


def ensure_person_table(
    warehouse: Warehouse, namespace: str = NAMESPACE, name: str = TABLE_NAME
) -> VersionedTable:
    """Create the namespace and table if they do not exist. An existing table is unchanged."""
    warehouse.create_namespace(namespace)
    return warehouse.create_table(namespace, name, PERSON_SCHEMA, if_not_exists=True)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_scratch_table(persons: DataFrame) -> VersionedTable:
    """Create a table in the shared scratch directory with ``persons`` as its first snapshot."""
    table = ensure_person_table(create_scratch_warehouse(persons.sparkSession))
    table.append(person_rows(persons))
    return table


def append_batches(
    table: VersionedTable, persons: DataFrame, max_batches: int | None = None
) -> None:
    """Append each pending ``batch_no`` as its own snapshot, up to ``max_batches`` per run.

    A batch's rows and completion marker are committed atomically, so a run can be safely
    interrupted at any point.
    """
    for batch in table.pending(_BATCH_WRITER_ID, persons, "batch_no")[:max_batches]:
        table.append(
            person_rows(persons.where(F.col("batch_no") == batch.number)), batch
        )


def deduplicate_table(table: VersionedTable) -> DataFrame:
    """Deduplicate the table and return it with each row's original count in ``copies_before``."""
    row_struct = F.struct(*table.schema.names).alias("_row")
    counts_before = (
        table.read()
        .groupBy(*table.schema.names)
        .agg(F.count("*").alias("copies_before"))
    )
    table.drop_copies()
    with_counts = (
        table.read()
        .select(row_struct)
        .join(counts_before.select(row_struct, "copies_before"), "_row")
    )
    return with_counts.select("_row.*", "copies_before")


def sort_by_name(persons: DataFrame) -> DataFrame:
    """Sort persons by name in byte order, adding a ``position`` rank that equal names share."""
    ranked = shared_rank(persons, [], NAME, "position")
    # Secondary sort keys avoid skew by letting rows with a common name span partitions.
    tie_breakers = [POSITION] if POSITION in persons.columns else PERSON_COLUMNS
    return ranked.orderBy("position", *tie_breakers).select("position", *PERSON_COLUMNS)


def create_person_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the table, rerun the idempotent setup, and describe the namespace."""
    warehouse = create_scratch_warehouse(spark)
    ensure_person_table(warehouse).append(
        person_rows(InputTables(spark, data_dir).persons())
    )
    ensure_person_table(warehouse)
    return warehouse.describe(NAMESPACE)


def append_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the insured persons and then the registration forms, and return the table."""
    inputs = InputTables(spark, data_dir)
    table = create_scratch_table(inputs.persons())
    table.append(person_rows(inputs.forms()))
    return VersionedTable(spark, table.location).read()


def resume_batch_appends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append persons in three runs (first batch, remaining batches, no-op); return the history."""
    persons = InputTables(spark, data_dir).persons()
    warehouse = create_scratch_warehouse(spark)
    for max_batches in (1, None, None):
        append_batches(ensure_person_table(warehouse), persons, max_batches)
    history = warehouse.table(NAMESPACE, TABLE_NAME).history()
    return history.select(
        F.col("batch_no").cast("int"),
        F.col("snapshot_id").cast("int").alias("write_no"),
        "added_rows",
        "total_rows",
    )


def delete_persons_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows with an out-of-range age and return the table. Null ages are kept."""
    table = create_scratch_table(InputTables(spark, data_dir).persons())
    table.delete_where(~F.col(AGE).between(*VALID_AGE_RANGE))
    return table.read()


def update_persons_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment every valid age by one and return the table."""
    table = create_scratch_table(InputTables(spark, data_dir).persons())
    table.update_where(F.col(AGE).between(*VALID_AGE_RANGE), {AGE: F.col(AGE) + 1})
    return table.read()


def add_occupation_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the occupation column to a populated table, append the forms, and return the table."""
    inputs = InputTables(spark, data_dir)
    table = create_scratch_table(inputs.persons())
    table.add_column(OCCUPATION, TEXT)
    table.append(inputs.forms().select(*PERSON_COLUMNS, OCCUPATION))
    return table.read()


def sort_persons_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all insured persons sorted by name, nulls first."""
    return sort_by_name(with_position(InputTables(spark, data_dir).persons()))
