"""Tests for master record rules and the file-level behaviour of loads, merges and lookups."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from coverbook.functions.buckets import BUCKET_COLUMN
from coverbook.plans.masters import loads, recovery, serving
from coverbook.plans.masters.cleaning import build_masters, build_unique_masters
from coverbook.plans.masters.recovery import cancel_once_writing
from coverbook.schemas import MASTER_SCHEMA, INSURANCE_NUMBER, RECORD_SCHEMA, WORKER_ID
from coverbook.sources.csv import read_csv
from coverbook.sources.deliveries import HEADER
from coverbook.tables import VersionedTable
from tests.comparison import to_multiset, list_parquet_files, utc
from tests.odd_tables import csv_line, frame

EDGE_CASES = [
    (1, 10, "A", "2024-01-01"),
    (2, 11, "A", "2024-02-01"),
    (3, 12, "B", "2024-01-01"),
    (4, 13, "B", "2024-01-01"),
    (5, 14, "C", "2024-01-01"),
    (6, "", "C", "2024-03-01"),
    (7, 15, "", "2024-01-01"),
    (8, 16, " A ", "2024-01-01"),
    (9, 17, "D", "bad"),
    (10, 18, "D", "2023-01-01"),
    (11, 19, "   ", "2024-01-01"),
    (12, "oops", "E", "2024-01-01"),
]


def write_csv(path: Path, rows) -> str:
    lines = [
        csv_line(id=i, nld_id=worker_id, so_so_bhxh=number, created_at=ts)
        for i, worker_id, number, ts in rows
    ]
    path.write_text("\n".join([HEADER, *lines]))
    return str(path)


def records(spark, *rows):
    dicts = [
        {"id": i, WORKER_ID: 1, INSURANCE_NUMBER: number, "created_at": ts and utc(ts)}
        for i, number, ts in rows
    ]
    return frame(spark, RECORD_SCHEMA, dicts)


@pytest.fixture
def source(tmp_path):
    return write_csv(tmp_path / "raw.csv", EDGE_CASES)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "masters")


def test_masters_are_ranked_then_validated_then_trimmed(spark, source):
    masters_df = build_masters(read_csv(spark, source, RECORD_SCHEMA))
    assert masters_df.schema.simpleString() == MASTER_SCHEMA.simpleString()
    assert sorted(
        to_multiset(
            masters_df.select("id", WORKER_ID, INSURANCE_NUMBER, "rank")
        ).elements()
    ) == [
        (2, "11", "A", 1),
        (4, "13", "B", 1),
        (8, "16", "A", 1),
        (10, "18", "D", 1),
        (11, "19", "", 1),
    ]


def test_unique_masters_are_trimmed_and_validated_before_deduplication(spark, source):
    masters_df = build_unique_masters(read_csv(spark, source, RECORD_SCHEMA))
    actual = masters_df.select(INSURANCE_NUMBER, "id").collect()
    assert sorted(actual) == [("A", 2), ("B", 4), ("C", 5), ("D", 10)]


@pytest.mark.parametrize("load", [loads.load_bucketed, loads.load_bronze])
@pytest.mark.parametrize(
    ("rows", "kept"),
    [(EDGE_CASES, 5), (EDGE_CASES[5:7], 0), (EDGE_CASES[6:7], 0), ([], 0)],
)
def test_load_reports_raw_and_clean_row_counts(
    spark, tmp_path, target, load, rows, kept
):
    report = load(spark, write_csv(tmp_path / "raw.csv", rows), f"file://{target}")
    assert report == loads.LoadReport(raw_rows=len(rows), clean_rows=kept)


def test_load_overwrites_all_buckets_despite_dynamic_overwrite_mode(
    spark, source, target, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    dataset = loads.get_master_dataset(spark, target)
    dataset.replace(build_masters(records(spark, (99, "BH000001", None))))
    loads.load_bucketed(spark, source, target)
    assert sorted(row.id for row in dataset.read().collect()) == [2, 4, 8, 10, 11]
    assert len(list_parquet_files(target)) == 4


def test_cancelled_load_can_be_rerun(spark, tmp_path, target):
    source = write_csv(
        tmp_path / "raw.csv", [(i, i, f"N{i}", "") for i in range(2_000)]
    )
    assert cancel_once_writing(
        spark, target, lambda: loads.load_bucketed(spark, source, target)
    )
    assert not Path(target, "_SUCCESS").exists()
    loads.load_bucketed(spark, source, target)
    assert sorted(row.id for row in spark.read.parquet(target).collect()) == list(
        range(2_000)
    )


def test_merge_rewrites_only_buckets_with_inserts_or_updates(spark, target):
    dataset = serving.get_unique_master_dataset(spark, target)
    existing_rows = [(i, f"BH00000{i}", "2024-01-01") for i in (1, 2, 3, 4)]
    serving.store_archive(dataset, records(spark, *existing_rows))
    files_before = list_parquet_files(target)
    updated_row = (9, " BH000001", "2024-01-01")
    duplicate_row = existing_rows[1]
    stale_row = (9, "BH000003", None)
    new_row = (5, "BH000005", None)
    delivery_df = records(spark, updated_row, duplicate_row, stale_row, new_row)

    serving.merge_delivery(dataset, delivery_df)
    files_after = list_parquet_files(target)
    assert {path.parent.name for path in files_before ^ files_after} == {
        f"{BUCKET_COLUMN}=189",
        f"{BUCKET_COLUMN}=155",
    }
    assert [
        (row.id, row.origin)
        for row in dataset.read().orderBy(INSURANCE_NUMBER).collect()
    ] == [
        (9, "delivery"),
        (2, "archive"),
        (3, "archive"),
        (4, "archive"),
        (5, "delivery"),
    ]

    serving.merge_delivery(dataset, delivery_df)
    assert list_parquet_files(target) == files_after


def test_failed_upsert_leaves_buckets_unchanged(spark, target):
    dataset = loads.get_master_dataset(spark, target)
    masters_df = build_masters(records(spark, (1, "A", None), (2, "B", None)))
    dataset.replace(masters_df)
    files_before = list_parquet_files(target)
    with pytest.raises(Exception, match="disk full"):
        failing_expr = F.raise_error("disk full").cast("string")
        dataset.upsert(masters_df.withColumn("ma_cd", failing_expr))
    assert list_parquet_files(target) == files_before


def test_upsert_writes_affected_buckets_once(spark, target, monkeypatch):
    dataset = loads.get_master_dataset(spark, target, buckets=4)
    masters_df = build_masters(records(spark, *[(i, f"N{i}", None) for i in range(40)]))
    dataset.replace(masters_df)
    written_row_counts = []
    original_parquet = DataFrameWriter.parquet

    def count_and_write(writer, path):
        written_row_counts.append(writer._df.count())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    dataset.upsert(masters_df.where("id = 7"))
    assert written_row_counts == [
        dataset.read(dataset.buckets_of(masters_df.where("id = 7"))).count()
    ]
    assert written_row_counts[0] < 20 and dataset.read().count() == 40


@pytest.mark.parametrize("load", [loads.load_bucketed, loads.load_bronze])
def test_merge_rejects_dataset_written_by_load_job(spark, source, target, load):
    load(spark, source, target)
    files_before = list_parquet_files(target)
    with pytest.raises(ValueError, match="another job|not known to be in buckets"):
        dataset = serving.get_unique_master_dataset(spark, target)
        serving.merge_delivery(dataset, records(spark, (99, "A", "2025-01-01")))
    assert (
        list_parquet_files(target) == files_before
        and spark.read.parquet(target).count() == 5
    )


def test_recovery_job_raises_if_load_is_not_interrupted(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(recovery, "cancel_once_writing", lambda *_: False)
    with pytest.raises(RuntimeError, match="before it could be interrupted"):
        recovery.rerun_bucketed_load(spark, odd_dir)


def test_merge_recovers_from_interrupted_bucket_swap_without_data_loss(spark, target):
    dataset = serving.get_unique_master_dataset(spark, target, buckets=1)
    serving.store_archive(dataset, records(spark, (1, "A", None), (2, "B", None)))
    serving.merge_delivery(dataset, records(spark, (3, "B", None)))
    # Simulate a crash after Spark deletes the old bucket but before it moves the new one into place.
    staging_dir = Path(target, ".spark-staging-killed")
    staging_dir.mkdir()
    Path(target, f"{BUCKET_COLUMN}=0").rename(staging_dir / f"{BUCKET_COLUMN}=0")
    reopened_dataset = serving.get_unique_master_dataset(spark, target, buckets=1)
    serving.merge_delivery(
        reopened_dataset, records(spark, (0, "A", None), (4, "C", None))
    )
    assert sorted(row.id for row in spark.read.parquet(target).collect()) == [1, 3, 4]
    assert len(list_parquet_files(target)) == 1


def test_lookup_rejects_bucket_count_mismatch(spark, source, target):
    loads.load_bucketed(spark, source, target, buckets=4)
    with pytest.raises(ValueError, match="has 4 buckets"):
        serving.look_up_masters(loads.get_master_dataset(spark, target), ["A"])


def test_lookup_prunes_unrelated_buckets(spark, source, target):
    loads.load_bucketed(spark, source, target)
    result_df = serving.look_up_masters(
        loads.get_master_dataset(spark, target), [" A", "a", " A", "AA"]
    )
    assert to_multiset(result_df.select("requested", "id")) == dict.fromkeys(
        [(" A", 2), (" A", 8), ("a", None), ("AA", None)], 1
    )
    assert len(result_df.inputFiles()) == 1


def test_each_load_is_published_once_with_all_columns(spark, target):
    table = VersionedTable.create(spark, target, MASTER_SCHEMA)
    archive_df = records(spark, (1, "A", "2023-07-01"), (2, "A", "2024-01-01"))
    for cutoff in [*loads.HALF_YEAR_CUTOFFS[:3], loads.HALF_YEAR_CUTOFFS[1]]:
        loads.publish_masters(table, archive_df, cutoff)
    snapshot_dfs = [table.read(snapshot.snapshot_id) for snapshot in table.snapshots]
    assert [[row.id for row in df.collect()] for df in snapshot_dfs] == [[], [1], [2]]
    assert snapshot_dfs[-1].columns == MASTER_SCHEMA.names
