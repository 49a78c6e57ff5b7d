"""The Parquet change log that backs a versioned table.

Each entry is a table row that a write added or removed, stored in the folder
``_segment=<write>/_change=<add|remove>/<partition column>=<value>``. Tables have no primary key,
so each row is assigned an id on insert, and its removal entry holds that id and the row's values.
A snapshot is a set of these folders.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.operators.counting import RowCounter
from coverbook.operators.skew import lookup_join
from coverbook.schemas import BIGINT, INT, TEXT, build_schema, extend_schema
from coverbook.sources.files import ManagedFolder, Storage
from coverbook.sources.literals import empty_frame, from_rows
from coverbook.sources.sizing import rebalance_for_write
from coverbook.tables.history import LOG_FOLDER, Segment, TableState

SEGMENT = "_segment"
CHANGE = "_change"
ADD = "add"
REMOVE = "remove"
ROW_ID = ("_added_in", "_row_no")

_FOLDER = "_folder"


@dataclass(frozen=True, order=True)
class SegmentFolder:
    """A segment's folder for one change type, optionally limited to a single ``partition``."""

    root: str
    segment: str
    change: str
    partition: str = ""

    @property
    def name(self) -> str:
        """The folder path relative to ``root``."""
        return (
            f"{SEGMENT}={self.segment}/{CHANGE}={self.change}/{self.partition}".rstrip(
                "/"
            )
        )


@dataclass(frozen=True)
class StoredRows:
    """A merge-on-read view of a snapshot's rows and their ids: ``added`` minus ``removed``."""

    added: DataFrame
    removed: DataFrame | None = None
    partition_by: Sequence[str] = ()

    def all(self) -> DataFrame:
        """Return all live rows, allowing predicate pushdown to the scan.

        Filters on the first partition column also prune the removals. The optimizer propagates a
        filter across a join only through plain equality, so the null partition is joined
        separately. Its partition value is a literal, which lets a filter prune that whole branch.
        """
        if self.removed is None or not self.partition_by:
            return self._still_there(self.added)
        partition_field = self.added.schema[self.partition_by[0]]
        non_null_rows = self.where(F.isnotnull(partition_field.name))
        null_rows = self.where(F.isnull(partition_field.name))
        typed_null = F.lit(None).cast(partition_field.dataType)
        null_partition_df = null_rows._still_there(null_rows.added).withColumn(
            partition_field.name, typed_null
        )
        return non_null_rows._still_there(
            non_null_rows.added, partition_field.name
        ).union(null_partition_df)

    def where(self, condition: Column) -> "StoredRows":
        """Filter additions and removals by a deterministic condition, pruning both scans."""
        removed_df = None if self.removed is None else self.removed.where(condition)
        return replace(self, added=self.added.where(condition), removed=removed_df)

    def matching(
        self,
        lookup_df: DataFrame,
        join_keys: Sequence[str],
        how: str,
        match_nulls: bool = False,
    ) -> DataFrame:
        """Apply :func:`lookup_join` first, so only its result is anti-joined with the removals."""
        joined_df = lookup_join(
            self.added, lookup_df, join_keys, how, match_nulls=match_nulls
        )
        return self._still_there(joined_df)

    def _still_there(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Exclude removed rows with an anti join. Row ids are unique, so the join has no skew."""
        if self.removed is None:
            return df
        join_keys = [*ROW_ID, *extra_keys]
        return df.join(self.removed.select(join_keys), join_keys, "left_anti").select(
            df.columns
        )


@dataclass(frozen=True)
class ChangeLog:
    """The change log of the table at ``location``, as of ``state``."""

    spark: SparkSession
    location: str
    state: TableState

    @property
    def path(self) -> str:
        """The folder that holds the segments."""
        return f"{self.location}/{LOG_FOLDER}"

    @property
    def row_schema(self) -> StructType:
        """The table schema extended with the row id columns."""
        return extend_schema(self.state.schema, **dict.fromkeys(ROW_ID, BIGINT))

    def segments(self, snapshot_id: int | None) -> list[Segment]:
        """Return the segments that make up a snapshot, newest first."""
        return [layer.segment for layer in self.state.layers(snapshot_id)]

    def entries(self, segments: Iterable[Segment]) -> DataFrame:
        """Scan all entries in ``segments``. Columns added after a file was written read as null."""
        return self._scan(
            folder for segment in segments for folder in _list_segment_folders(segment)
        )

    def stored(self, snapshot_id: int | None) -> StoredRows:
        """Return the rows of a snapshot, or no rows if ``snapshot_id`` is ``None``."""
        return self._stored(self._visible(self.segments(snapshot_id)))

    def merged(self, segments: Sequence[Segment]) -> DataFrame:
        """Merge consecutive segments, given newest first, dropping matching add/remove pairs."""
        entries_df = self._scan(self._visible(segments))
        added_df, removed_df = (
            entries_df.where(F.col(CHANGE) == change) for change in (ADD, REMOVE)
        )
        net_added_df = added_df.join(
            removed_df.select(*ROW_ID), list(ROW_ID), "left_anti"
        )
        return net_added_df.union(
            removed_df.join(added_df.select(*ROW_ID), list(ROW_ID), "left_anti")
        )

    def differences(
        self, snapshot_pairs: Iterable[tuple[int | None, int]]
    ) -> DataFrame:
        """Return the entries that differ between each ``(old_id, new_id)`` pair of snapshots.

        Each entry has the new id as ``_snapshot``, and a ``_weight`` of 1 if it adds its row or -1
        if it removes it. Folders shared by both snapshots are not read.
        """
        folder_diffs = []
        for old_id, new_id in snapshot_pairs:
            self.state.check_known(new_id)
            new_snapshot = self.state.by_id[new_id]
            segment_lists = [], [new_snapshot.segment]
            if new_snapshot.base_id != old_id or new_snapshot.segment.replaces:
                segment_lists = self.segments(old_id), self.segments(new_id)
            old_folders, new_folders = (
                set(self._leaves(self._visible(segments))) for segments in segment_lists
            )
            folder_diffs += [
                (folder, new_id, 1 if folder in new_folders else -1)
                for folder in old_folders ^ new_folders
            ]
        signs_df = from_rows(
            self.spark,
            [(folder.name, new_id, sign) for folder, new_id, sign in folder_diffs],
            build_schema(**{_FOLDER: TEXT}, _snapshot=BIGINT, _sign=INT),
        )
        entries_df = self._scan(
            {folder for folder, _, _ in folder_diffs}, with_folder=True
        )
        weight = F.when(F.col(CHANGE) == ADD, F.col("_sign")).otherwise(-F.col("_sign"))
        return lookup_join(entries_df, signs_df, [_FOLDER]).withColumn(
            "_weight", weight
        )

    def partitions(self, segment: Segment) -> tuple[str, ...]:
        """Return the names of the partition folders in which a segment has entries."""
        return tuple(
            sorted(
                {
                    leaf.partition
                    for leaf in self._leaves(_list_segment_folders(segment))
                }
            )
        )

    def count_rows(self, partitions: Iterable[str]) -> int:
        """Count the current rows in the given partitions without scanning any others."""
        selected_partitions = set(partitions)
        leaf_folders = self._leaves(self._visible(self.segments(self.state.current_id)))
        entries_df = self._scan(
            leaf for leaf in leaf_folders if leaf.partition in selected_partitions
        )
        return (
            entries_df.agg(
                F.sum(F.when(F.col(CHANGE) == ADD, 1).otherwise(-1))
            ).first()[0]
            or 0
        )

    def new_folder(self) -> ManagedFolder:
        """Return a folder for the next segment that is unique to this writer."""
        return ManagedFolder(self.spark, self.path, f"{SEGMENT}=")

    def store(self, entries_df: DataFrame, folder: ManagedFolder) -> Segment:
        """Write a segment, assigning ids to new rows and counting entries in the write stage."""
        if self.state.partition_by:
            entries_df = rebalance_for_write(entries_df, self.state.partition_by)
        new_row_id = (F.lit(self.state.next_id), F.monotonically_increasing_id())
        with_ids_df = entries_df.drop(SEGMENT).withColumns(
            {
                name: F.coalesce(name, id_expr)
                for name, id_expr in zip(ROW_ID, new_row_id, strict=True)
            }
        )
        counter = RowCounter(
            with_ids_df, adds=F.col(CHANGE) == ADD, removals=F.col(CHANGE) == REMOVE
        )
        counter.frame.write.partitionBy(CHANGE, *self.state.partition_by).parquet(
            folder.path
        )
        return Segment(folder.token, **counter.counts())

    def _visible(self, segments: Sequence[Segment]) -> list[SegmentFolder]:
        """List the folders of ``segments``, given newest first, skipping overwritten partitions."""
        visible_folders = []
        overwritten_partitions = set()
        for segment in segments:
            folders = (
                self._leaves(_list_segment_folders(segment))
                if overwritten_partitions
                else _list_segment_folders(segment)
            )
            visible_folders += [
                folder
                for folder in folders
                if folder.partition not in overwritten_partitions
            ]
            overwritten_partitions.update(segment.replaces)
        return visible_folders

    def _leaves(self, folders: Sequence[SegmentFolder]) -> list[SegmentFolder]:
        """Expand ``folders`` into their leaf partition folders."""
        pattern = "/".join(f"{name}=*" for name in self.state.partition_by)
        if not pattern:
            return list(folders)
        storage = Storage(self.spark, self.location)
        leaf_folders = []
        for folder in folders:
            path = f"{self.location}/{folder.root}/{folder.name}"
            partition_names = (
                [folder.partition] if folder.partition else storage.find(path, pattern)
            )
            leaf_folders += [
                replace(folder, partition=name) for name in partition_names
            ]
        return leaf_folders

    def _stored(self, folders: Sequence[SegmentFolder]) -> StoredRows:
        add_folders, remove_folders = (
            [f for f in folders if f.change == change] for change in (ADD, REMOVE)
        )
        removed_df = self._scan(remove_folders) if remove_folders else None
        added_df = self._scan(add_folders).select(self.row_schema.names)
        return StoredRows(added_df, removed_df, self.state.partition_by)

    def _scan(
        self, folders: Iterable[SegmentFolder], with_folder: bool = False
    ) -> DataFrame:
        read_schema = extend_schema(self.row_schema, **{SEGMENT: TEXT, CHANGE: TEXT})
        output_schema = (
            extend_schema(read_schema, **{_FOLDER: TEXT})
            if with_folder
            else read_schema
        )
        paths_by_root = {}
        for folder in sorted(folders):
            root = f"{self.location}/{folder.root}"
            paths_by_root.setdefault(root, []).append(f"{root}/{folder.name}")
        scans = []
        for root, paths in paths_by_root.items():
            scan_df = (
                self.spark.read.schema(read_schema)
                .option("basePath", root)
                .parquet(*paths)
            )
            if with_folder:
                folder_name = F.regexp_extract(
                    "_metadata.file_path", f".*/({SEGMENT}=.*)/", 1
                )
                scan_df = scan_df.withColumn(_FOLDER, folder_name)
            scans.append(scan_df.select(output_schema.names))
        return (
            reduce(DataFrame.union, scans)
            if scans
            else empty_frame(self.spark, output_schema)
        )


def count_changes(diff_df: DataFrame) -> dict[int, tuple[int, int]]:
    """Count the rows added and removed per snapshot in a :meth:`ChangeLog.differences` result."""
    net_df = diff_df.groupBy("_snapshot", *ROW_ID).agg(F.sum("_weight").alias("net"))
    counts_df = net_df.groupBy("_snapshot").agg(
        F.count_if(net_df.net > 0), F.count_if(net_df.net < 0)
    )
    return {
        snapshot_id: (added, removed)
        for snapshot_id, added, removed in counts_df.collect()
    }


def _list_segment_folders(segment: Segment) -> list[SegmentFolder]:
    counts = {ADD: segment.adds, REMOVE: segment.removals}
    return [
        SegmentFolder(segment.root, segment.name, change)
        for change in counts
        if counts[change]
    ]
