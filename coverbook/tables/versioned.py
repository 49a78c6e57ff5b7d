"""A keyless table with snapshots, time travel and row-level edits, built on Spark alone."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import datetime
from itertools import pairwise
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, IntegralType, StructType

from coverbook.schemas import extend_schema
from coverbook.sources.files import ManagedFolder
from coverbook.sources.literals import from_values
from coverbook.tables import edits
from coverbook.tables.changelog import ROW_ID, ChangeLog, StoredRows, count_changes
from coverbook.tables.history import (
    Batch,
    Commits,
    ConcurrentWriteError,
    Segment,
    Snapshot,
    TableState,
    UnknownSnapshotError,
    definition_record,
    idle_record,
    snapshot_record,
)

# Which existing rows a write overwrites.
OverwriteScope = Literal["nothing", "partitions", "all"]


class VersionedTable:
    """A versioned table whose data and metadata are stored entirely under ``location``.

    Each write is one Spark job, committed atomically as a new snapshot. It returns that snapshot,
    or ``None`` if no rows were affected. A write with a ``batch`` is idempotent: it is skipped if
    that batch has already been applied, which makes restarts safe.

    Set ``max_segments`` for frequent small writes, such as streaming. A write whose snapshot would
    exceed that many segments compacts the most recent ones, so reads open few files.
    """

    def __init__(
        self, spark: SparkSession, location: str, max_segments: int | None = None
    ):
        self.spark = spark
        self.location = location.rstrip("/")
        self.max_segments = max_segments
        self.commits = Commits(spark, self.location)

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        if_not_exists: bool = False,
        max_segments: int | None = None,
    ) -> "VersionedTable":
        """Create an empty table with nullable columns, partitioned by ``partition_by``."""
        table = cls(spark, location, max_segments)
        if table.commits.started():
            if if_not_exists:
                return table
            raise FileExistsError(f"a table exists at {location}")
        _validate_column_names(schema.names)
        for name in partition_by:
            # Partition folder names cannot distinguish an empty string from null.
            if not isinstance(schema[name].dataType, IntegralType | DateType):
                raise ValueError(
                    f"the partition column {name} must be an integer or a date"
                )
        definition = definition_record(extend_schema(schema), tuple(partition_by))
        table.commits.commit(TableState(), definition)
        return table

    @property
    def schema(self) -> StructType:
        """The current schema, with columns in their declared order."""
        return self.commits.latest().schema

    @property
    def snapshots(self) -> tuple[Snapshot, ...]:
        """The readable snapshots, oldest first."""
        return self.commits.latest().snapshots

    def log(self) -> ChangeLog:
        """Return the change log as of the latest commit."""
        return ChangeLog(self.spark, self.location, self.commits.latest())

    def row_count(self) -> int:
        """Return the current row count from metadata, without scanning the table."""
        return self.commits.latest().row_count

    def snapshots_of(self, writer: str) -> list[Snapshot]:
        """Return the snapshots created by a writer's batches, oldest first."""
        return [s for s in self.snapshots if s.batch and s.batch.writer == writer]

    def pending(self, writer: str, df: DataFrame, batch_column: str) -> list[Batch]:
        """Return the distinct batches in ``df`` that ``writer`` has not yet applied, in order."""
        state = self.commits.latest()
        batch_ids = sorted(
            row[0] for row in df.select(batch_column).distinct().collect()
        )
        batches = (Batch(writer, batch_id) for batch_id in batch_ids)
        return [batch for batch in batches if not state.has_applied(batch)]

    def read(self, snapshot_id: int | None = None) -> DataFrame:
        """Read a snapshot, by default the latest, using the current schema."""
        log = self.log()
        stored = log.stored(
            log.state.current_id if snapshot_id is None else snapshot_id
        )
        return stored.all().drop(*ROW_ID)

    def read_as_of(self, timestamp: datetime) -> DataFrame:
        """Read the latest snapshot committed at or before a timezone-aware ``timestamp``."""
        candidates = [
            snapshot
            for snapshot in self.snapshots
            if snapshot.committed_at <= timestamp
        ]
        if not candidates:
            raise UnknownSnapshotError(
                f"no snapshot was committed at or before {timestamp}"
            )
        return self.read(candidates[-1].snapshot_id)

    def history(self) -> DataFrame:
        """Return one row per snapshot with its commit time, operation and affected row counts."""
        return self.commits.history()

    def changes(self, since: int | None = None, until: int | None = None) -> DataFrame:
        """Return the net changes per snapshot from ``since`` (exclusive) to ``until`` (inclusive).

        Each snapshot is compared with the previous one. The result has ``snapshot_id``, ``change``
        (``added`` or ``removed``), the table columns and ``copies`` (the number of identical rows).
        Only the folders that differ between two snapshots are read, never the full snapshots.
        """
        log = self.log()
        log.state.check_known(since)
        log.state.check_known(until)
        first_id = since + 1 if since else log.state.first_kept
        snapshot_ids = range(first_id, until + 1 if until else log.state.next_id)
        columns = log.state.schema.names
        grouped = log.differences(pairwise([since, *snapshot_ids])).groupBy(
            "_snapshot", *columns
        )
        net_changes_df = grouped.agg(F.sum("_weight").alias("_net")).where(
            F.col("_net") != 0
        )
        return net_changes_df.select(
            F.col("_snapshot").alias("snapshot_id"),
            F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change"),
            *columns,
            F.abs("_net").alias("copies"),
        )

    def append(self, df: DataFrame, batch: Batch | None = None) -> Snapshot | None:
        """Append ``df``, matching columns by name. Duplicate rows are preserved."""
        return self._insert("append", df, batch, "nothing")

    def insert_values(self, rows: Sequence[Sequence]) -> Snapshot | None:
        """Insert literal rows by column position, widening their values to the column types."""
        return self.append(from_values(self.spark, rows, self.schema.names))

    def delete_where(self, condition: Column | str) -> Snapshot | None:
        """Delete rows where ``condition`` is true. Rows where it is null are kept."""
        return self.edit(
            "delete", lambda stored: edits.delete(stored.all().where(condition))
        )

    def delete_keys(
        self, keys_df: DataFrame, batch: Batch | None = None
    ) -> Snapshot | None:
        """Delete rows that match ``keys_df`` on all of its columns. Null keys never match."""

        def build_entries(stored: StoredRows) -> DataFrame:
            return edits.delete(
                stored.matching(keys_df.distinct(), keys_df.columns, "left_semi")
            )

        return self.edit("delete", build_entries, batch)

    def update_where(
        self, condition: Column | str, assignments: Mapping[str, Column]
    ) -> Snapshot | None:
        """Update rows where ``condition`` is true. All expressions use the pre-update values."""
        return self.edit(
            "overwrite",
            lambda stored: edits.update(stored.all().where(condition), assignments),
        )

    def update_from(
        self,
        source_df: DataFrame,
        key: str,
        assignments: Mapping[str, str],
        batch: Batch | None = None,
    ) -> Snapshot | None:
        """Update the mapped columns from the single ``source_df`` row with the same ``key``."""
        return self.edit(
            "overwrite",
            lambda stored: edits.update_from(stored, source_df, key, assignments),
            batch,
        )

    def merge(
        self, source_df: DataFrame, key: str, batch: Batch | None = None
    ) -> Snapshot | None:
        """Upsert on ``key``: update each matched row from its one source row, insert the rest."""
        return self.edit(
            "overwrite", lambda stored: edits.merge(stored, source_df, key), batch
        )

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, batch: Batch | None = None
    ) -> Snapshot | None:
        """Delete rows matching the distinct keys in ``keys_df`` (null-safe) and insert ``df``."""

        def build_entries(stored: StoredRows) -> DataFrame:
            matched_df = stored.matching(
                keys_df, keys_df.columns, "left_semi", match_nulls=True
            )
            return edits.replace(matched_df, df)

        return self.edit("overwrite", build_entries, batch)

    def replace_partitions(
        self, df: DataFrame, batch: Batch | None = None
    ) -> Snapshot | None:
        """Overwrite the partitions present in ``df``, without copying any existing rows.

        The commit records their folders so that later reads skip them in older segments.
        """
        if not self.commits.latest().partition_by:
            raise ValueError(f"the table at {self.location} has no partitions")
        return self._insert("overwrite", df, batch, "partitions")

    def replace_all(self, df: DataFrame, batch: Batch | None = None) -> Snapshot | None:
        """Overwrite the table without reading it. Creates a snapshot even if ``df`` is empty."""
        return self._insert("overwrite", df, batch, "all")

    def drop_copies(self) -> Snapshot | None:
        """Deduplicate the table on all columns, treating nulls as equal."""
        return self.edit("delete", edits.drop_copies)

    def edit(
        self,
        operation: str,
        edit_fn: Callable[[StoredRows], DataFrame],
        batch: Batch | None = None,
    ) -> Snapshot | None:
        """Commit the entries that ``edit_fn`` builds from the current rows using :mod:`edits`."""
        log = self.log()
        if log.state.has_applied(batch):
            return None
        return self._commit(
            log, operation, edit_fn(log.stored(log.state.current_id)), batch
        )

    def add_column(self, name: str, data_type: DataType) -> None:
        """Append a column that is null for existing rows. Metadata only; creates no snapshot."""
        state = self.commits.latest()
        _validate_column_names([*state.schema.names, name])
        schema = extend_schema(state.schema, **{name: data_type})
        self.commits.commit(state, definition_record(schema, state.partition_by))

    def rollback(self, snapshot_id: int) -> Snapshot:
        """Roll back to an earlier snapshot without moving data. Reverted snapshots stay readable.

        Their batches no longer count as applied, so the jobs that wrote them can be rerun.
        """
        log = self.log()
        counts = count_changes(log.differences([(log.state.current_id, snapshot_id)]))
        snapshot = log.state.next_snapshot(
            *counts.get(snapshot_id, (0, 0)),
            parent_id=snapshot_id,
            operation="rollback",
            batch=None,
            base_id=snapshot_id,
            segment=Segment(uuid4().hex),
        )
        self.commits.commit(log.state, snapshot_record(snapshot))
        return snapshot

    def _insert(
        self,
        operation: str,
        df: DataFrame,
        batch: Batch | None,
        overwrite: OverwriteScope,
    ) -> Snapshot | None:
        """Build and commit insert entries for ``df``, which do not depend on existing rows."""
        log = self.log()
        if log.state.has_applied(batch):
            return None
        return self._commit(
            log, operation, edits.insert(df, log.state.schema), batch, overwrite
        )

    def _commit(
        self,
        log: ChangeLog,
        operation: str,
        entries_df: DataFrame,
        batch: Batch | None = None,
        overwrite: OverwriteScope = "nothing",
    ) -> Snapshot | None:
        """Commit ``entries_df`` as the next snapshot, discarding any uncommitted folders."""
        state = log.state
        with ExitStack() as cleanup:
            folder = log.new_folder()
            cleanup.callback(folder.discard)
            segment = log.store(entries_df, folder)
            if not (segment.adds or segment.removals or overwrite == "all"):
                if batch is not None:
                    self.commits.commit(state, idle_record(batch, state.current_id))
                return None
            removed_rows = state.row_count if overwrite == "all" else segment.removals
            if overwrite == "partitions":
                segment = replace(segment, replaces=log.partitions(segment))
                removed_rows = log.count_rows(segment.replaces)
            snapshot = state.next_snapshot(
                added_rows=segment.adds,
                removed_rows=removed_rows,
                parent_id=state.current_id,
                operation=operation,
                batch=batch,
                base_id=None if overwrite == "all" else state.current_id,
                segment=segment,
            )
            if (
                self.max_segments
                and len(state.layers(snapshot.base_id)) >= self.max_segments
            ):
                compacted_folder = log.new_folder()
                cleanup.callback(compacted_folder.discard)
                snapshot = _compact_recent_segments(log, snapshot, compacted_folder)
                folder.discard()
            # From here, clean up only on a write conflict. After any other failure the commit may
            # have been persisted, so its folder must be kept.
            conflict_cleanup = cleanup.pop_all()
        try:
            self.commits.commit(state, snapshot_record(snapshot))
        except ConcurrentWriteError:
            conflict_cleanup.close()
            raise
        return snapshot


def _compact_recent_segments(
    log: ChangeLog, snapshot: Snapshot, folder: ManagedFolder
) -> Snapshot:
    """Return ``snapshot`` with its segment and the most recent earlier ones compacted into one.

    Beyond the first two, a segment is included only if it is at most twice the size of the newer
    ones combined. This keeps write amplification logarithmic and rarely rewrites most of the table.
    """
    segments, base_id = [snapshot.segment], snapshot.base_id
    for layer in log.state.layers(snapshot.base_id):
        entry_count = sum(segment.adds + segment.removals for segment in segments)
        if (
            len(segments) > 1
            and layer.segment.adds + layer.segment.removals > 2 * entry_count
        ):
            break
        segments, base_id = [*segments, layer.segment], layer.base_id
    compacted = log.store(log.merged(segments).hint("rebalance"), folder)
    partitions = tuple(
        sorted({name for segment in segments for name in segment.replaces})
    )
    return replace(
        snapshot, base_id=base_id, segment=replace(compacted, replaces=partitions)
    )


def _validate_column_names(names: Sequence[str]) -> None:
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"column names must differ: {', '.join(names)}")
    if invalid := [
        name for name in names if name.startswith("_") or not name.isidentifier()
    ]:
        raise ValueError(
            f"column names must be identifiers that start with a letter: {invalid}"
        )
