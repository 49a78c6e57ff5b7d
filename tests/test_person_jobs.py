"""Tests for how the person jobs affect the table's snapshot history. All person data is synthetic."""

import pytest
from pyspark.sql import functions as F

from coverbook.plans.persons import intake, partitions, requests, snapshots
from coverbook.plans.persons.summary import refresh_summary
from coverbook.plans.persons.table import (
    append_batches,
    person_rows,
    deduplicate_table,
    sort_persons_by_name,
    create_scratch_table,
)
from coverbook.schemas import NAME, INSURANCE_NUMBER, PERSON_SCHEMA, REQUEST_SCHEMA
from coverbook.sources.inputs import InputTables
from coverbook.tables import VersionedTable, compact
from tests.comparison import to_multiset, list_parquet_files, utc
from tests.odd_tables import frame


@pytest.fixture
def inputs(spark, odd_dir):
    return InputTables(spark, odd_dir)


def get_snapshot_operations(table):
    return [snapshot.operation for snapshot in table.snapshots]


def change_requests(spark, batch_no, *changes):
    rows = [
        {
            INSURANCE_NUMBER: number,
            NAME: f"{change_type} {day}",
            "change_type": change_type,
            "batch_no": batch_no,
        }
        | {"change_id": batch_no * 100 + i, "changed_at": utc(f"2024-07-{day:02}")}
        for i, (number, change_type, day) in enumerate(changes)
    ]
    return frame(spark, REQUEST_SCHEMA, rows)


def test_sort_by_name_uses_byte_order(spark, odd_dir, as_if_large):
    names = [row[NAME] for row in sort_persons_by_name(spark, odd_dir).collect()]
    assert names == sorted(
        names, key=lambda name: (name is not None, (name or "").encode())
    )


def test_snapshot_ids_and_commit_times_are_strictly_increasing(spark, small_dir):
    history = snapshots.list_snapshots(spark, small_dir).orderBy("write_no").toArrow()
    for column in ("snapshot_id", "committed_at"):
        values = history[column].to_pylist()
        assert len(values) == 4 and values == sorted(set(values))


def test_failed_batch_is_appended_on_retry(inputs):
    persons_df = inputs.persons()
    table = create_scratch_table(persons_df.limit(0))
    failing_expr = F.when(F.col("batch_no") == 0, F.raise_error("lost")).otherwise(
        F.col(NAME)
    )
    with pytest.raises(Exception, match="lost"):
        append_batches(table, persons_df.withColumn(NAME, failing_expr))
    assert len(table.snapshots) == 1
    append_batches(VersionedTable(inputs.spark, table.location), persons_df)
    assert [snapshot.batch.number for snapshot in table.snapshots] == [-1, 0, 7]
    assert to_multiset(table.read()) == to_multiset(person_rows(persons_df))


def test_late_and_rolled_back_batches_are_appended_exactly_once(spark, small_dir):
    persons_df = InputTables(spark, small_dir).persons()
    table = create_scratch_table(persons_df.limit(0))
    for delivery_df in (persons_df.where("batch_no <> 2"), persons_df, persons_df):
        append_batches(table, delivery_df)
    assert [snapshot.batch.number for snapshot in table.snapshots] == [1, 3, 4, 2]
    table.rollback(1)
    append_batches(table, persons_df)
    assert (
        to_multiset(table.read())
        == to_multiset(table.read(4))
        == to_multiset(person_rows(persons_df))
    )


def test_delete_can_be_reapplied_after_rollback(inputs):
    table = create_scratch_table(inputs.persons())
    snapshots.delete_requested(table, inputs.requests())
    table.rollback(1)
    snapshots.delete_requested(table, inputs.requests())
    assert (
        to_multiset(table.read())
        == to_multiset(table.read(2))
        != to_multiset(table.read(1))
    )


def test_apply_requests_handles_out_of_order_batches_and_rollback(
    spark, inputs, tmp_path
):
    table = create_scratch_table(inputs.persons().limit(0))
    ledger_path = str(tmp_path)
    batches = {
        1: [("A", "insert", 1)],
        3: [("A", "update", 3), ("B", "update", 9)],
        4: [("C", "insert", 4)],
        2: [("A", "update", 8), ("B", "delete", 2), ("D", "insert", 2)],
    }
    for batch_no, changes in batches.items():
        requests.apply_requests(
            table, ledger_path, change_requests(spark, batch_no, *changes)
        )
    table.rollback(1)
    requests.apply_requests(table, ledger_path, change_requests(spark, 2, *batches[2]))
    expected = {"A": "update 8", "B": "update 9", "C": "insert 4", "D": "insert 2"}
    for snapshot_id in (4, None):
        assert sorted(
            table.read(snapshot_id).select(INSURANCE_NUMBER, NAME).collect()
        ) == [*expected.items()]


def test_summary_refresh_is_incremental(spark, tmp_path):
    table = create_scratch_table(
        frame(spark, PERSON_SCHEMA, [{"ma_tinh": "01", "tuoi": 20}, {"tuoi": 999}])
    )
    assert to_multiset(refresh_summary(table, str(tmp_path))) == {
        (1, 1, 20.0): 1,
        (None, 1, None): 1,
    }
    processed_files = list_parquet_files(table.location)
    table.delete_where("tuoi = 999")
    table.insert_values([("A", "An", "F", " 1", 30)])
    for path in processed_files:
        path.write_bytes(b"made unreadable for the test")
    for _ in range(2):
        assert refresh_summary(table, str(tmp_path)).collect() == [(1, 2, 25.0)]
    assert processed_files and len(VersionedTable(spark, str(tmp_path)).snapshots) == 2


def test_deduplication_commits_one_snapshot(inputs, as_if_large):
    table = create_scratch_table(inputs.persons())
    rows_before = to_multiset(table.read())
    assert to_multiset(deduplicate_table(table)) == {
        (*row, count): 1 for row, count in rows_before.items()
    }
    assert (
        get_snapshot_operations(table) == ["append", "delete"]
        and to_multiset(table.read(1)) == rows_before
    )


def test_merge_forms_is_idempotent(inputs):
    table = create_scratch_table(inputs.persons())
    assert intake.merge_forms(table, inputs.forms()).snapshot_id == 2
    assert intake.merge_forms(table, inputs.forms()) is None


def test_backfill_and_recoding_each_commit_one_snapshot(inputs):
    unpartitioned = create_scratch_table(inputs.persons())
    intake.backfill_occupations(unpartitioned, inputs.forms())
    partitioned = partitions.create_partitioned_work_table(inputs.persons())
    partitions.recode_provinces(partitioned, inputs.provinces())
    assert (
        get_snapshot_operations(unpartitioned)
        == get_snapshot_operations(partitioned)
        == ["append", "overwrite"]
    )
    assert partitioned.read().where("ma_tinh = 1").isEmpty()
    assert not partitioned.read(1).where("ma_tinh = 1").isEmpty()


def test_recoding_reads_only_merged_province_partitions(inputs):
    table = partitions.create_partitioned_work_table(inputs.persons())
    (unaffected_file,) = [
        path
        for path in list_parquet_files(table.location)
        if "ma_tinh=99" in path.parts
    ]
    unaffected_file.write_bytes(b"made unreadable for the test")
    assert partitions.recode_provinces(table, inputs.provinces()).added_rows > 0


def test_each_form_is_appended_or_quarantined(spark, small_dir, tmp_path):
    inputs = InputTables(spark, small_dir)
    table = create_scratch_table(inputs.persons())
    forms_df = inputs.forms()
    intake.append_valid_forms(table, forms_df, inputs.provinces(), str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path))
    assert rejected_df.columns == [*forms_df.columns, "verdict"]
    appended_rows = to_multiset(table.read()) - to_multiset(table.read(1))
    assert get_snapshot_operations(table) == ["append", "append"]
    assert appended_rows + to_multiset(person_rows(rejected_df)) == to_multiset(
        person_rows(forms_df)
    )


def test_late_request_in_separate_batch_does_not_restore_deleted_person(
    spark, inputs, tmp_path
):
    table = create_scratch_table(inputs.persons().limit(0))
    ledger_path = str(tmp_path)
    first_batch_df = change_requests(
        spark, 1, ("A", "delete", 20), ("B", "update", 20), ("C", "insert", 1)
    )
    second_batch_df = change_requests(
        spark, 2, ("A", "insert", 10), ("B", "delete", 10), ("C", "update", 1)
    )
    for batch_df in (first_batch_df, second_batch_df, first_batch_df, second_batch_df):
        requests.apply_requests(table, ledger_path, batch_df)
    remaining_rows = table.read().select(INSURANCE_NUMBER, NAME).collect()
    assert sorted(remaining_rows) == [("B", "update 20"), ("C", "update 1")]
    assert len(table.snapshots) == 2


def test_apply_requests_resumes_after_interruption_between_batches(
    spark, inputs, tmp_path, monkeypatch
):
    table = create_scratch_table(inputs.persons())
    ledger_path = str(tmp_path)
    original_replace_keys = table.replace_keys

    def replace_and_interrupt(*args):
        original_replace_keys(*args)
        raise InterruptedError

    monkeypatch.setattr(table, "replace_keys", replace_and_interrupt)
    with pytest.raises(InterruptedError):
        requests.apply_requests(table, ledger_path, inputs.requests())
    assert len(table.snapshots) == 2
    requests.apply_requests(
        VersionedTable(spark, table.location), ledger_path, inputs.requests()
    )
    assert len(table.snapshots) == 4
    assert to_multiset(table.read()) == to_multiset(
        requests.apply_change_batches(spark, inputs.folder)
    )
