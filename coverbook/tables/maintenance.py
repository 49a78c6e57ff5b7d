"""Maintenance jobs for a table's change log: compaction with snapshot expiry, erasure and backup.

Compaction and erasure require exclusive access to the table. Both are safe to interrupt and rerun:
new segments are first written to a recovery copy, which serves reads while Spark overwrites the
originals.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverbook.operators.skew import lookup_join
from coverbook.sources.files import Storage
from coverbook.sources.parquet import read_parquet, write_parquet, write_recovery_copy
from coverbook.sources.sizing import rebalance_for_write
from coverbook.tables.changelog import (
    ADD,
    CHANGE,
    REMOVE,
    SEGMENT,
    ChangeLog,
    count_changes,
)
from coverbook.tables.history import (
    LOG_FOLDER,
    Segment,
    Snapshot,
    definition_record,
    expiry_record,
    idle_record,
    snapshot_record,
)
from coverbook.tables.versioned import VersionedTable

# A folder qualifies for compaction when its average file size is below this threshold.
SMALL_FILE_BYTES = 4 * 2**20

_RECOVERY_FOLDER = "spare"


def compact(table: VersionedTable, expire_before: int | None = None) -> None:
    """Compact small files and optionally expire snapshots older than ``expire_before``.

    Retained snapshots keep their IDs and rows. A snapshot whose base has expired is rewritten in
    full, so rows absent from every retained snapshot are physically deleted and reads have fewer
    removals to apply. The history then reports all rows of the oldest snapshot as added.

    If there is no data to delete, only segments with small files are rewritten. The job is
    therefore a no-op on an already compacted table and can run on a schedule.
    """
    log = _recover_log(table)
    log.state.check_known(expire_before)
    first_retained_id = expire_before or log.state.first_kept
    retained = [
        snapshot
        for snapshot in log.state.snapshots
        if snapshot.snapshot_id >= first_retained_id
    ]
    orphan_ids = {
        s.snapshot_id
        for s in retained
        if s.base_id is not None and s.base_id < first_retained_id
    }
    names = {snapshot.segment.name for snapshot in retained}
    if (
        first_retained_id == log.state.first_kept
        and not orphan_ids
        and not _has_orphan_segments(log)
    ):
        names &= _find_fragmented_segments(log)
        if not names and not _has_recovery_copy(table):
            return
    intact_segments = (
        snapshot.segment
        for snapshot in retained
        if snapshot.snapshot_id not in orphan_ids
    )
    entries = log.entries(
        segment for segment in intact_segments if segment.name in names
    )
    for index, snapshot in enumerate(retained):
        if snapshot.snapshot_id in orphan_ids:
            log_columns = {SEGMENT: F.lit(snapshot.segment.name), CHANGE: F.lit(ADD)}
            entries = entries.unionByName(
                log.stored(snapshot.snapshot_id).all().withColumns(log_columns)
            )
            retained[index] = replace(
                snapshot, base_id=None, segment=Segment(snapshot.segment.name)
            )
    if retained:
        retained[0] = replace(
            retained[0], added_rows=retained[0].total_rows, removed_rows=0
        )
    _rewrite_segments(table, log, retained, names, entries, first_retained_id)


def erase(
    table: VersionedTable, keys: DataFrame, normalize: Callable[[str], Column] = F.col
) -> None:
    """Permanently delete rows matching ``keys``, a single-column DataFrame, from all snapshots.

    Keys are compared after applying ``normalize``, and nulls never match. Snapshots keep their
    IDs, and their row counts are adjusted. Only segments with matching rows are rewritten, unless
    a failed write left orphan files, in which case the whole log is rewritten. Backups and the
    change request ledger are separate tables that also store names and must be erased separately.
    """
    (key_col,) = keys.columns
    log = _recover_log(table)
    erasure_keys = keys.select(normalize(key_col).alias("_erased")).distinct()

    def filter_by_keys(entries: DataFrame, how: str = "left_semi") -> DataFrame:
        keyed_entries = entries.withColumn("_erased", normalize(key_col))
        return lookup_join(keyed_entries, erasure_keys, ["_erased"], how).drop(
            "_erased"
        )

    segments = {
        snapshot.segment.name: snapshot.segment for snapshot in log.state.snapshots
    }
    if not _has_orphan_segments(log):
        affected_segments = (
            filter_by_keys(log.entries(segments.values()))
            .select(SEGMENT)
            .distinct()
            .collect()
        )
        segments = {name: segments[name] for (name,) in affected_segments}
        if not segments and not _has_recovery_copy(table):
            return
    snapshot_id_pairs = pairwise(
        [None, *(snapshot.snapshot_id for snapshot in log.state.snapshots)]
    )
    snapshots = _subtract_erased_counts(
        log.state.snapshots,
        count_changes(filter_by_keys(log.differences(snapshot_id_pairs))),
    )
    remaining_entries = filter_by_keys(log.entries(segments.values()), "left_anti")
    _rewrite_segments(
        table, log, snapshots, set(segments), remaining_entries, log.state.first_kept
    )


def back_up(table: VersionedTable, location: str) -> VersionedTable:
    """Incrementally back up ``table`` and its full history to ``location``, returning the backup.

    Only missing segments are copied. They become visible in a single final commit, so an
    interrupted run is safe to retry. An existing table with a different history is rejected.
    """
    log = table.log()
    source_state = log.state
    backup = VersionedTable.create(
        table.spark,
        location,
        source_state.schema,
        source_state.partition_by,
        if_not_exists=True,
    )
    backup_state = _recover_log(backup).state
    source_commits = {
        (snapshot_id, snapshot.committed_at)
        for snapshot_id, snapshot in source_state.by_id.items()
    }
    divergent_commits = {
        (snapshot_id, snapshot.committed_at)
        for snapshot_id, snapshot in backup_state.by_id.items()
    } - source_commits
    if divergent_commits or backup_state.partition_by != source_state.partition_by:
        raise ValueError(f"the table at {location} is no backup of {table.location}")
    records = [
        idle_record(*idle_entry)
        for idle_entry in source_state.idle.items() - backup_state.idle.items()
    ]
    if backup_state.schema != source_state.schema:
        records.append(
            definition_record(source_state.schema, source_state.partition_by)
        )
    if backup_state.first_kept < source_state.first_kept:
        records.append(expiry_record(source_state.first_kept))
    copied_segments = {snapshot.segment for snapshot in backup_state.snapshots}
    for snapshot_id, snapshot in source_state.by_id.items():
        if snapshot_id < backup_state.first_kept or (
            snapshot_copy := _with_log_root(snapshot)
        ) == backup_state.by_id.get(snapshot_id):
            continue
        records.append(snapshot_record(snapshot_copy))
        if (
            snapshot_id >= source_state.first_kept
            and snapshot_copy.segment not in copied_segments
        ):
            _copy_segment(log, snapshot.segment, backup.location)
    if records:
        backup.commits.commit(backup_state, *records)
    return backup


def _subtract_erased_counts(
    snapshots: Sequence[Snapshot], erased_counts: dict[int, tuple[int, int]]
) -> list[Snapshot]:
    """Return the snapshots with erased rows excluded from their added, removed and total counts."""
    updated_snapshots, net_erased_rows = [], 0
    for snapshot in snapshots:
        added, removed = erased_counts.get(snapshot.snapshot_id, (0, 0))
        net_erased_rows += added - removed
        counts = {
            "added_rows": snapshot.added_rows - added,
            "removed_rows": snapshot.removed_rows - removed,
            "total_rows": snapshot.total_rows - net_erased_rows,
        }
        updated_snapshots.append(replace(snapshot, **counts))
    return updated_snapshots


def _rewrite_segments(
    table: VersionedTable,
    log: ChangeLog,
    snapshots: Sequence[Snapshot],
    names: set[str],
    entries: DataFrame,
    first_retained_id: int,
) -> None:
    """Overwrite the named segments of ``snapshots`` with ``entries``, staged in a recovery copy."""
    partition_cols = [SEGMENT, CHANGE, *log.state.partition_by]
    rebalanced = rebalance_for_write(entries, partition_cols)
    recovery_copy = write_recovery_copy(
        rebalanced, f"{table.location}/{_RECOVERY_FOLDER}", partition_cols
    )
    counts_df = (
        read_parquet(table.spark, recovery_copy.path, entries.schema)
        .groupBy(SEGMENT, CHANGE)
        .count()
    )
    counts = {(name, change): count for name, change, count in counts_df.collect()}
    records = [expiry_record(first_retained_id)]
    for snapshot in snapshots:
        if (name := snapshot.segment.name) in names:
            adds = counts.get((name, ADD), 0)
            removals = counts.get((name, REMOVE), 0)
            root = f"{_RECOVERY_FOLDER}/{recovery_copy.name}"
            segment = Segment(name, adds, removals, snapshot.segment.replaces, root)
            snapshot = replace(snapshot, segment=segment)
        if snapshot != log.state.by_id[snapshot.snapshot_id]:
            records.append(snapshot_record(snapshot))
    table.commits.commit(log.state, *records)
    _restore_from_recovery_copy(table)
    recovery_copy.discard()


def _recover_log(table: VersionedTable) -> ChangeLog:
    """Complete any interrupted rewrite and return the table's change log."""
    if any(snapshot.segment.root != LOG_FOLDER for snapshot in table.snapshots):
        _restore_from_recovery_copy(table)
    return table.log()


def _restore_from_recovery_copy(table: VersionedTable) -> None:
    """Restore segments from the recovery copy, overwriting the whole log if it holds them all."""
    log = table.log()
    staged_snapshots = [
        snapshot
        for snapshot in log.state.snapshots
        if snapshot.segment.root != LOG_FOLDER
    ]
    if len(staged_snapshots) == len(log.state.snapshots):
        entries = log.entries(snapshot.segment for snapshot in staged_snapshots)
        write_parquet(entries, log.path, [SEGMENT, CHANGE, *log.state.partition_by])
    else:
        for snapshot in staged_snapshots:
            _copy_segment(log, snapshot.segment, table.location)
    if staged_snapshots:
        table.commits.commit(
            log.state, *map(snapshot_record, map(_with_log_root, staged_snapshots))
        )


def _copy_segment(log: ChangeLog, segment: Segment, location: str) -> None:
    target_path = f"{location}/{LOG_FOLDER}/{SEGMENT}={segment.name}"
    write_parquet(
        log.entries([segment]).drop(SEGMENT),
        target_path,
        [CHANGE, *log.state.partition_by],
    )


def _with_log_root(snapshot: Snapshot) -> Snapshot:
    return replace(snapshot, segment=replace(snapshot.segment, root=LOG_FOLDER))


def _find_fragmented_segments(log: ChangeLog) -> set[str]:
    """Find segments with multiple small files in one partition, using only file metadata."""
    if not Storage(log.spark, log.path).exists(log.path):
        return set()
    files = log.spark.read.load(log.path, "binaryFile", recursiveFileLookup=True)
    folder = F.regexp_extract("path", f".*/{SEGMENT}=(.*)/", 1).alias("folder")
    folder_stats = files.groupBy(folder).agg(
        F.count("*").alias("files"), F.avg("length").alias("size")
    )
    fragmented = folder_stats.where(
        (F.col("files") > 1) & (F.col("size") < SMALL_FILE_BYTES)
    )
    names = fragmented.select(F.substring_index("folder", "/", 1)).distinct()
    return {name for (name,) in names.collect()}


def _has_orphan_segments(log: ChangeLog) -> bool:
    """Check for segments that no readable snapshot references, e.g. after a failed write."""
    referenced_folders = {
        f"{SEGMENT}={snapshot.segment.name}" for snapshot in log.state.snapshots
    }
    return not referenced_folders.issuperset(
        Storage(log.spark, log.path).find(log.path, f"{SEGMENT}=*")
    )


def _has_recovery_copy(table: VersionedTable) -> bool:
    """Check for a recovery copy left by an interrupted rewrite. The next rewrite replaces it."""
    folder = f"{table.location}/{_RECOVERY_FOLDER}"
    return any(
        name != "_SUCCESS" for name in Storage(table.spark, folder).list_names(folder)
    )
