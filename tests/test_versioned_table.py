"""Tests for versioned table snapshots, edits, failures and maintenance, using synthetic data."""

from collections import Counter
from itertools import product
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from coverbook.schemas import BIGINT, INT, TEXT, build_schema
from coverbook.sources import parquet
from coverbook.sources.literals import from_rows
from coverbook.tables import (
    VersionedTable,
    Warehouse,
    back_up,
    compact,
    edits,
    erase,
    maintenance,
)
from tests.comparison import to_multiset, list_parquet_files

SCHEMA = build_schema(key=TEXT, part=BIGINT, age=INT)
FIRST_BATCH = [("K1", 1, 25), ("K1", 1, 25), ("K2", 2, None), (None, None, 40)]
SECOND_BATCH = [("K10", 1, 23), ("K3", 9, 22)]


@pytest.fixture
def rows(spark):
    return lambda values: from_rows(spark, values, SCHEMA)


@pytest.fixture
def table(spark, rows, tmp_path):
    """Return a partitioned table with two appended batches."""
    table = VersionedTable.create(spark, str(tmp_path / "table"), SCHEMA, ["part"])
    table.append(rows(FIRST_BATCH))
    table.append(rows(SECOND_BATCH))
    return table


def count_stored_keys(table):
    files = list_parquet_files(table.location)
    return Counter(
        key for path in files for key in pq.ParquetFile(path).read()["key"].to_pylist()
    )


def test_all_snapshots_remain_readable_after_edits_and_schema_evolution(spark, table):
    table.delete_where("key = 'K1'")
    table.update_where('KEY = "K2"', {"AGE": F.lit(31)})
    files_before = list_parquet_files(table.location)
    table.add_column("job", TEXT)
    assert list_parquet_files(table.location) == files_before

    reopened = VersionedTable(spark, table.location)
    history_cols = ["operation", "added_rows", "removed_rows", "total_rows"]
    assert reopened.history().select(history_cols).collect() == [
        ("append", 4, 0, 4),
        ("append", 2, 0, 6),
        ("delete", 0, 2, 4),
        ("overwrite", 1, 1, 4),
    ]
    states = [
        FIRST_BATCH,
        FIRST_BATCH + SECOND_BATCH,
        FIRST_BATCH[2:] + SECOND_BATCH,
        [("K2", 2, 31), FIRST_BATCH[3], *SECOND_BATCH],
    ]
    for snapshot, state in zip(reopened.snapshots, states, strict=True):
        assert to_multiset(reopened.read(snapshot.snapshot_id)) == Counter(
            (*row, None) for row in state
        )


@pytest.mark.parametrize("seed", [1, 2])
def test_random_writes_match_in_memory_model(spark, rows, table, seed):
    rng = Random(seed)

    def generate_rows():
        choices = [["K1", "K2", "K3", None], [1, 2, None], [20, 50, None]]
        return [tuple(map(rng.choice, choices)) for _ in range(4)]

    def append(existing, batch):
        table.append(rows(batch))
        return existing + batch

    def delete(existing, _):
        table.delete_where(F.col("age") > 30)
        return [row for row in existing if row[2] is None or row[2] <= 30]

    def swap_columns(existing, _):
        table.update_where(
            F.col("key") != "K1", {"age": F.col("part"), "part": F.col("age")}
        )
        return [(k, p, a) if k in ("K1", None) else (k, a, p) for k, p, a in existing]

    def merge(existing, batch):
        source = {row[0]: row for row in batch}
        table.merge(rows(list(source.values())), "key")
        existing_keys = {row[0] for row in existing} - {None}
        updated_rows = [source.get(row[0], row) if row[0] else row for row in existing]
        return updated_rows + [
            row for key, row in source.items() if key not in existing_keys
        ]

    def replace_partitions(existing, batch):
        table.replace_partitions(rows(batch[:2]))
        return [
            row for row in existing if row[1] not in (batch[0][1], batch[1][1])
        ] + batch[:2]

    def replace_all(_, batch):
        table.replace_all(rows(batch))
        return batch

    def deduplicate(existing, _):
        table.drop_copies()
        return list(set(existing))

    def rollback(*_):
        return states[table.rollback(rng.choice(list(states))).parent_id]

    states = {1: FIRST_BATCH, 2: FIRST_BATCH + SECOND_BATCH}
    writes = [
        append,
        append,
        delete,
        swap_columns,
        merge,
        replace_partitions,
        replace_all,
        deduplicate,
    ]
    for write in rng.sample([*writes, rollback, rollback], 10):
        expected = write(states[max(states)], generate_rows())
        current = states.setdefault(table.snapshots[-1].snapshot_id, expected)
        assert Counter(current) == Counter(expected)
        assert table.row_count() == len(expected)

    replayed = Counter()
    change_feed = table.changes().collect()
    for snapshot_id, state in states.items():
        for _, change, *row, count in filter(
            lambda entry: entry[0] == snapshot_id, change_feed
        ):
            replayed[tuple(row)] += count if change == "added" else -count
        assert to_multiset(table.read(snapshot_id)) == Counter(state) == replayed

    compact(table, expire_before=5)
    retained = {
        s.snapshot_id: to_multiset(table.read(s.snapshot_id)) for s in table.snapshots
    }
    assert retained == {i: Counter(state) for i, state in states.items() if i >= 5}


def test_bulk_update_preserves_parent_snapshot_and_skips_unaffected_partitions(
    rows, table
):
    table.append(rows([("K4", 1, 30)] * 14))
    files_before = list_parquet_files(table.location)
    snapshot = table.update_where(
        "age > 22", {"age": F.col("age") + 1, "part": F.col("age")}
    )
    assert (snapshot.parent_id, snapshot.added_rows, snapshot.removed_rows) == (
        3,
        18,
        18,
    )
    updated_rows = [("K1", 25, 26), ("K1", 25, 26), (None, 40, 41), ("K10", 23, 24)]
    assert to_multiset(table.read()) == Counter(
        [*updated_rows, FIRST_BATCH[2], SECOND_BATCH[1], *[("K4", 30, 31)] * 14]
    )
    assert to_multiset(table.read(2)) == Counter(FIRST_BATCH + SECOND_BATCH)
    written_dirs = {
        path.parent.name for path in list_parquet_files(table.location) - files_before
    }
    assert written_dirs.isdisjoint({"part=2", "part=9"})
    assert table.changes(since=3).agg(F.sum("copies")).first()[0] == 18 + 18


def test_segment_merging_limits_files_read_and_preserves_snapshots(
    spark, rows, tmp_path
):
    table = VersionedTable.create(spark, str(tmp_path), SCHEMA, max_segments=4)
    states = [{f"K{i}": (f"K{i}", 0, 0) for i in range(500)}]
    table.append(rows(list(states[0].values())).coalesce(1))
    (base_file,) = table.read().inputFiles()
    for batch_id in range(30):
        new_row = (f"K{batch_id % 7}", batch_id, 1)
        table.replace_keys(rows([new_row]).select("key"), rows([new_row]))
        states.append(states[-1] | {new_row[0]: new_row})
        assert base_file in (files := table.read().inputFiles()) and len(files) <= 7
    for snapshot_id in (5, 17, 31):
        assert to_multiset(table.read(snapshot_id)) == Counter(
            states[snapshot_id - 1].values()
        )
    changes_df = table.changes(since=1).select("snapshot_id", "change")
    assert to_multiset(changes_df) == Counter(
        product(range(2, 32), ["added", "removed"])
    )


def test_backup_is_incremental_and_self_contained(
    spark, rows, table, tmp_path, configure
):
    # The mount exists only in the session config, like an object store's endpoint and credentials.
    configure(
        {"fs.viewfs.mounttable.vault.link./copies": (tmp_path / "vault").as_uri()}
    )
    backup_uri = "viewfs://vault/copies/persons"
    backup_dir = str(tmp_path / "vault")
    back_up(table, backup_uri)
    initial_files = list_parquet_files(backup_dir)
    table.replace_partitions(rows([("K5", 1, 50)]))
    table.add_column("job", TEXT)
    back_up(table, backup_uri)
    assert len(list_parquet_files(backup_dir) ^ initial_files) == 1
    paths_before = set(Path(backup_dir).rglob("*"))
    backup = back_up(table, backup_uri)
    assert set(Path(backup_dir).rglob("*")) == paths_before

    history = table.history().collect()
    states = [to_multiset(table.read(i)) for i in (1, 2, 3)]
    for path in list_parquet_files(table.location):
        path.write_bytes(b"made unreadable for the test")
    assert backup.history().collect() == history
    assert [to_multiset(backup.read(i)) for i in (1, 2, 3)] == states
    backup.delete_where("key = 'K5'")
    with pytest.raises(ValueError, match="no backup"):
        back_up(table, backup_uri)


def test_noop_write_creates_no_snapshot(rows, table):
    dirs_before = set(Path(table.location, "log").iterdir())
    assert table.append(rows([])) is None
    assert table.delete_where("age > 99") is None
    assert table.merge(rows(SECOND_BATCH), "key") is None
    assert len(table.snapshots) == 2
    assert set(Path(table.location, "log").iterdir()) == dirs_before


def test_widens_literals_and_rejects_incompatible_values(table):
    table.insert_values([("K8", 850, None), (None, 7, 19)])
    assert {("K8", 850, None), (None, 7, 19)} <= set(to_multiset(table.read()))
    files = list_parquet_files(table.location)
    assert {"part=850", "part=7"} <= {path.parent.name for path in files}
    with pytest.raises(AnalysisException):
        table.insert_values([("K9", "01", 30)])
    for predicate in ("key = 'K2'", "true"):
        with pytest.raises(AnalysisException):
            table.update_where(predicate, {"age": F.lit("30")})
    for invalid_rows in ([("K9", 1)], [("K9", 1, 30), ("K9", "01", 30)]):
        with pytest.raises(ValueError):
            table.insert_values(invalid_rows)
    with pytest.raises(Exception, match="OVERFLOW"):
        table.insert_values([("K9", 1, 2**40)])
    assert len(table.snapshots) == 3 and list_parquet_files(table.location) == files


def test_rejects_missing_unknown_and_conflicting_columns(rows, table):
    with pytest.raises(ValueError, match="expected the columns"):
        table.append(rows(FIRST_BATCH).drop("age"))
    with pytest.raises(ValueError, match="no column"):
        table.update_where("true", {"_row_no": F.lit(1)})
    for name in ("AGE", "_change"):
        with pytest.raises(ValueError, match="column names"):
            table.add_column(name, INT)


def test_update_with_duplicate_source_keys_fails_without_side_effects(rows, table):
    files_before = list_parquet_files(table.location)
    with pytest.raises(Exception, match="several source rows"):
        table.update_from(rows([("K2", 1, 1), ("K2", 1, 2)]), "key", {"age": "age"})
    assert (
        len(table.snapshots) == 2 and list_parquet_files(table.location) == files_before
    )


def test_partition_read_and_overwrite_skip_other_partitions(rows, table):
    table.delete_where("age IN (22, 23, 40)")
    table.update_where("true", {"age": F.lit(7)})
    files_before = list_parquet_files(table.location)
    for path in files_before:
        if path.parent.name != "part=1":
            path.write_bytes(b"made unreadable for the test")
    assert table.read().where("part = 1").collect() == [("K1", 1, 7)] * 2
    assert table.replace_partitions(rows([("K5", 1, 50)])).removed_rows == 2
    assert table.read().where("part = 1").collect() == [("K5", 1, 50)]
    (new_file,) = list_parquet_files(table.location) - files_before
    assert pq.ParquetFile(new_file).read()["key"].to_pylist() == ["K5"]


def test_compaction_without_expiry_rewrites_only_segments_with_small_files(
    spark, rows, tmp_path
):
    table = VersionedTable.create(spark, str(tmp_path / "table"), SCHEMA)
    compact(table)
    table.append(rows(FIRST_BATCH).coalesce(1))
    initial_files = set(list_parquet_files(table.location))
    table.append(rows(SECOND_BATCH * 4).repartition(4))
    assert len(list_parquet_files(table.location)) > len(initial_files) + 1

    compact(table)
    files = list_parquet_files(table.location)
    commit_no = table.commits.latest().commit_no
    assert initial_files < set(files) and len(files) == len(initial_files) + 1
    assert to_multiset(table.read(1)) == Counter(FIRST_BATCH)
    assert to_multiset(table.read()) == Counter(FIRST_BATCH + SECOND_BATCH * 4)

    compact(table)
    assert list_parquet_files(table.location) == files
    assert table.commits.latest().commit_no == commit_no


def test_erase_removes_key_from_committed_and_orphan_files(rows, table):
    table.update_where("key = 'K1'", {"age": F.lit(26)})
    rows(FIRST_BATCH).write.parquet(f"{table.location}/log/_segment=never-committed")
    erase(table, rows([("K1", 0, 0), (None, 0, 0)]).select("key"))
    assert "K1" not in count_stored_keys(table)
    assert [table.read(snapshot_id).count() for snapshot_id in (1, 2, 3)] == [2, 4, 4]
    assert [row.total_rows for row in table.history().collect()] == [2, 4, 4]


def test_erase_skips_unaffected_segments_and_updates_history_counts(rows, table):
    table.replace_partitions(rows([("K3", 1, 50)]))
    table.rollback(2)
    initial_files = set(table.read(1).inputFiles())
    erase(table, rows([("K3", 0, 0), ("K10", 0, 0)]).select("key"))
    assert set(table.read(1).inputFiles()) == initial_files
    assert (
        to_multiset(table.read(3)) == Counter(FIRST_BATCH[2:])
        and count_stored_keys(table).total() == 4
    )
    history_df = table.history().select("added_rows", "removed_rows", "total_rows")
    assert history_df.collect() == [(4, 0, 4), (0, 0, 4), (0, 2, 2), (2, 0, 4)]


@pytest.mark.parametrize("failing_folder", ["spare", "log"])
def test_maintenance_recovers_from_partial_write(
    rows, table, monkeypatch, failing_folder
):
    original_write = parquet.write_parquet

    def fail_after_partial_write(df, uri, partition_by):
        if not uri.endswith(failing_folder):
            return original_write(df, uri, partition_by)
        original_write(df.limit(1), uri, partition_by)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(parquet, "write_parquet", fail_after_partial_write)
        patch.setattr(maintenance, "write_parquet", fail_after_partial_write)
        compact(table, expire_before=2)
    assert to_multiset(table.read()) == Counter(FIRST_BATCH + SECOND_BATCH)
    table.append(rows([("K1", 3, 3), ("K4", 4, 4)]))
    erase(table, rows([("K1", 0, 0)]).select("key"))
    assert to_multiset(table.read()) == Counter(
        [*FIRST_BATCH[2:], *SECOND_BATCH, ("K4", 4, 4)]
    )
    assert count_stored_keys(table).total() == 5


def test_warehouse_creates_validates_and_lists_tables(spark, rows, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        warehouse.create_table("ns", "a", SCHEMA)
    warehouse.create_namespace("NS")
    warehouse.create_table("ns", "B", SCHEMA).append(rows(FIRST_BATCH))
    warehouse.create_table("ns", "a", SCHEMA, ["part"])
    (tmp_path / "ns" / "stray").mkdir()
    warehouse.create_namespace("ns")
    assert (
        warehouse.create_table("ns", "b", SCHEMA, if_not_exists=True).row_count() == 4
    )
    assert warehouse.list_tables("ns") == ["a", "b"]
    with pytest.raises(FileExistsError):
        warehouse.create_table("ns", "a", SCHEMA)
    with pytest.raises(FileNotFoundError):
        warehouse.table("ns", "stray").read()
    with pytest.raises(ValueError, match="letters"):
        warehouse.table("ns", "../a")
    with pytest.raises(ValueError, match="integer or a date"):
        warehouse.create_table("ns", "c", SCHEMA, ["key"])
