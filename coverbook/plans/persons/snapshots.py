"""The person table's four-write pipeline, with time travel and snapshot maintenance jobs.

The writes are: (1) append the insured persons, (2) append the registration forms, (3) apply
the delete requests and (4) update names from the latest update request per insurance number.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.text import non_blank
from coverbook.operators.cleaning import latest_per_key
from coverbook.plans.persons.table import (
    NAMESPACE,
    TABLE_NAME,
    ensure_person_table,
    person_rows,
    create_scratch_warehouse,
)
from coverbook.schemas import (
    NAME,
    INSURANCE_NUMBER,
    OCCUPATION,
    PERSON_COLUMNS,
    REQUEST_RECENCY,
    TEXT,
)
from coverbook.sources.inputs import InputTables
from coverbook.sources.literals import empty_frame
from coverbook.sources.scratch import scratch_path
from coverbook.tables import (
    Batch,
    Pin,
    UnknownSnapshotError,
    VersionedTable,
    Warehouse,
    back_up,
    compact,
    erase,
)

_WRITER_ID = "person-routine"

# Spark SQL. Both snapshots are pre-aggregated to limit join skew from hot keys, so the join on
# insurance number alone sees one row per number and province.
DELETIONS_AND_RENAMINGS = """
WITH names_then AS (
    SELECT ma_tinh, so_so_bhxh, ho_ten, count(*) AS n FROM {then} GROUP BY ALL
), numbers_then AS (
    SELECT ma_tinh, t.so_so_bhxh, sum(n) AS n, sum(if(c.so_so_bhxh IS NULL, n, 0)) AS nameless
    FROM names_then t LEFT JOIN (SELECT DISTINCT so_so_bhxh, ho_ten FROM {now}) c
      ON t.so_so_bhxh = c.so_so_bhxh AND t.ho_ten <=> c.ho_ten
    GROUP BY ALL
), figures AS (
    SELECT ma_tinh, n AS rows_then, 0 AS rows_now,
           if(t.so_so_bhxh IS NOT NULL AND c.so_so_bhxh IS NULL, n, 0) AS deleted_rows,
           if(c.so_so_bhxh IS NOT NULL, nameless, 0) AS renamed_rows
    FROM numbers_then t LEFT JOIN (SELECT DISTINCT so_so_bhxh FROM {now}) c
      ON t.so_so_bhxh = c.so_so_bhxh
    UNION ALL SELECT ma_tinh, 0, 1, 0, 0 FROM {now}
)
SELECT ma_tinh, sum(rows_then) AS rows_then, sum(rows_now) AS rows_now,
       sum(deleted_rows) AS deleted_rows, sum(renamed_rows) AS renamed_rows
FROM figures GROUP BY ma_tinh HAVING sum(figures.rows_then) > 0
"""


def numbers_to_delete(requests: DataFrame) -> DataFrame:
    """Return the insurance numbers from the delete requests."""
    return requests.where(F.col("change_type") == "delete").select(INSURANCE_NUMBER)


def append_deliveries(
    table: VersionedTable, persons: DataFrame, forms: DataFrame
) -> None:
    """Append the insured persons (write 1) and the registration forms (write 2)."""
    table.append(person_rows(persons), Batch(_WRITER_ID, 1))
    table.append(person_rows(forms), Batch(_WRITER_ID, 2))


def delete_requested(table: VersionedTable, requests: DataFrame) -> None:
    """Delete all rows whose insurance number exactly matches a delete request (write 3)."""
    table.delete_keys(numbers_to_delete(requests), Batch(_WRITER_ID, 3))


def correct_names(table: VersionedTable, requests: DataFrame) -> None:
    """Apply the latest name updates (write 4), without inserting rows or changing other columns."""
    updates = requests.where(F.col("change_type") == "update")
    latest_updates = latest_per_key(updates, [INSURANCE_NUMBER], REQUEST_RECENCY)
    table.update_from(
        latest_updates, INSURANCE_NUMBER, {NAME: NAME}, Batch(_WRITER_ID, 4)
    )


def get_snapshot_id_after_write(table: VersionedTable, write_no: int) -> int | None:
    """Return the snapshot ID as of a write, or None if nothing had been committed yet.

    A write that affected no rows creates no snapshot, so it resolves to the previous one.
    """
    snapshot_ids = [
        s.snapshot_id
        for s in table.snapshots_of(_WRITER_ID)
        if s.batch.number <= write_no
    ]
    if not snapshot_ids and table.snapshots and table.snapshots[0].snapshot_id > 1:
        raise UnknownSnapshotError(f"the state after write {write_no} has expired")
    return max(snapshot_ids, default=None)


def read_after_writes(table: VersionedTable, write_nos: Sequence[int]) -> DataFrame:
    """Union the snapshots as of each given write, with ``write_no`` as the first column."""
    snapshot_dfs = []
    for write_no in write_nos:
        snapshot_id = get_snapshot_id_after_write(table, write_no)
        df = (
            table.read(snapshot_id)
            if snapshot_id
            else empty_frame(table.spark, table.schema)
        )
        snapshot_dfs.append(df.select(F.lit(write_no).alias("write_no"), "*"))
    return reduce(DataFrame.union, snapshot_dfs)


def list_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pipeline's snapshot history, with one row per write that affected any rows."""
    history = _build_table_after_routine(InputTables(spark, data_dir)).history()
    return history.select(
        F.col("batch_no").cast("int").alias("write_no"),
        "snapshot_id",
        "committed_at",
        "operation",
        "added_rows",
        "removed_rows",
        "total_rows",
    )


def person_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table, run the pipeline, add the occupation column, and return the table."""
    table = _build_table_after_routine(InputTables(spark, data_dir))
    table.add_column(OCCUPATION, TEXT)
    return table.read()


def time_travel_by_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, then read the table as of writes 1, 2 and 3."""
    return read_after_writes(
        _build_table_after_routine(InputTables(spark, data_dir)), [1, 2, 3]
    )


def time_travel_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline, then read the table as of a timestamp between writes 3 and 4."""
    inputs = InputTables(spark, data_dir)
    table = _build_table_after_appends(inputs)
    requests = inputs.requests()
    delete_requested(table, requests)
    timestamp = datetime.now(UTC)
    correct_names(table, requests)
    return table.read_as_of(timestamp) if table.snapshots else table.read()


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net row changes of writes 2, 3 and 4, for consumers synced to write 1."""
    table = _build_table_after_routine(InputTables(spark, data_dir))
    writes = table.history().select(
        "snapshot_id", F.col("batch_no").cast("int").alias("write_no")
    )
    # Safe to broadcast: the pipeline creates at most four snapshots.
    changes = table.changes(since=get_snapshot_id_after_write(table, 1)).join(
        F.broadcast(writes), "snapshot_id"
    )
    return changes.select("write_no", "change", *PERSON_COLUMNS, "copies")


def rollback_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back writes 3 and 4; return the ``current`` and still readable ``undone`` snapshots."""
    table = _build_table_after_routine(InputTables(spark, data_dir))
    if target_snapshot_id := get_snapshot_id_after_write(table, 2):
        table.rollback(target_snapshot_id)
    current = table.read().select(F.lit("current").alias("state"), *PERSON_COLUMNS)
    return current.union(
        read_after_writes(table, [4]).select(F.lit("undone"), *PERSON_COLUMNS)
    )


def compact_and_expire_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire snapshots before write 3, compact the rest, and read as of writes 3 and 4."""
    table = _build_table_after_routine(InputTables(spark, data_dir))
    compact(table, expire_before=get_snapshot_id_after_write(table, 3))
    return read_after_writes(table, [3, 4])


def erase_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge insurance numbers with a delete request from both append snapshots, and return both.

    Space-padded variants are also purged, so time travel cannot recover the person's data.
    """
    inputs = InputTables(spark, data_dir)
    table = _build_table_after_appends(inputs)
    erase(table, numbers_to_delete(inputs.requests()), normalize=non_blank)
    return read_after_writes(table, [1, 2])


def query_pinned_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit writes 3 and 4 per province in SQL, against a view pinned to write 2."""
    warehouse = create_scratch_warehouse(spark)
    snapshot_id = get_snapshot_id_after_write(
        _build_table_after_routine(InputTables(spark, data_dir), warehouse), 2
    )
    # No snapshot means nothing was ever committed, so the current table serves as the baseline.
    pins = [Pin("appended", TABLE_NAME, snapshot_id)] if snapshot_id else []
    audit_sql = DELETIONS_AND_RENAMINGS.format(
        then="appended" if pins else TABLE_NAME, now=TABLE_NAME
    )
    return warehouse.query(NAMESPACE, audit_sql, pins)


def back_up_person_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up after write 2 and twice after write 4, then read the backup as of each write."""
    inputs = InputTables(spark, data_dir)
    backup_path = scratch_path(spark, "backup")
    table = _build_table_after_appends(inputs)
    requests = inputs.requests()
    back_up(table, backup_path)
    delete_requested(table, requests)
    correct_names(table, requests)
    back_up(table, backup_path)
    return read_after_writes(back_up(table, backup_path), [1, 2, 3, 4])


def _build_table_after_appends(
    inputs: InputTables, warehouse: Warehouse | None = None
) -> VersionedTable:
    table = ensure_person_table(warehouse or create_scratch_warehouse(inputs.spark))
    append_deliveries(table, inputs.persons(), inputs.forms())
    return table


def _build_table_after_routine(
    inputs: InputTables, warehouse: Warehouse | None = None
) -> VersionedTable:
    table = _build_table_after_appends(inputs, warehouse)
    requests = inputs.requests()
    delete_requested(table, requests)
    correct_names(table, requests)
    return table
