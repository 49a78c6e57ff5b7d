"""Tests for streaming jobs under restarts, batch replays and late-arriving data."""

import os
import shutil
from collections import Counter
from functools import partial
from pathlib import Path

import pytest

from coverbook.plans.masters.loads import load_bronze, load_bucketed
from coverbook.schemas import (
    FORM_SCHEMA,
    MASTER_SCHEMA,
    INSURANCE_NUMBER,
    PERSON_SCHEMA,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
)
from coverbook.sources.deliveries import HEADER
from coverbook.sources.scratch import materialize_bucketed
from coverbook.streaming import landing, masters, monitoring, persons
from coverbook.streaming.runner import StreamRunner, csv_stream, parquet_stream
from coverbook.tables import VersionedTable
from tests.comparison import to_multiset, get_final_plan, list_parquet_files, utc
from tests.odd_tables import csv_line, frame


class CrashingBatchFeeder:
    """Feeds batches to a job, replaying each to simulate a crash before the checkpoint commit."""

    def __init__(self, spark, base_dir: Path, job, schema=RECORD_SCHEMA):
        self.spark = spark
        self.job = job
        self.schema = schema
        self.folder = base_dir
        self.inbox = str(base_dir / "inbox")
        self.target = str(base_dir / "target")
        self.batches = 0

    def deliver(self, *rows: dict) -> None:
        frame(self.spark, self.schema, rows).write.mode("append").parquet(self.inbox)
        checkpoint_dir = self._run()
        commit_files = {str(self.batches), f".{self.batches}.crc"}
        self.batches += 1
        shutil.copytree(
            checkpoint_dir,
            self.folder / f"checkpoint-{self.batches}",
            ignore=lambda directory, _: (
                commit_files if directory.endswith("commits") else ()
            ),
        )
        self._run()

    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.target)

    def _run(self) -> str:
        runner = StreamRunner(str(self.folder / f"checkpoint-{self.batches}"))
        query = self.job(
            parquet_stream(self.spark, self.inbox, self.schema), self.target, runner
        )
        query.awaitTermination()
        assert any(
            "addBatch" in progress.durationMs for progress in query.recentProgress
        )
        return runner.checkpoint


@pytest.fixture
def feed_for(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return partial(CrashingBatchFeeder, spark, tmp_path)


def record(record_id, number, time, worker=1):
    created_at = time and utc(f"2024-01-01 {time}")
    return {
        "id": record_id,
        "nld_id": worker,
        INSURANCE_NUMBER: number,
        "created_at": created_at,
    }


def test_late_record_does_not_restore_deleted_master(spark, feed_for):
    feeder = feed_for(masters.start_masters)

    def read_live_masters():
        df = masters.open_live_masters(spark, feeder.target).read()
        return sorted(df.select(INSURANCE_NUMBER, "id", "rows_seen").collect())

    insurance_numbers = ["A", "B", " B", "C"]
    feeder.deliver(
        *[record(i, number, "10:00") for i, number in enumerate(insurance_numbers)]
    )
    assert read_live_masters() == [("A", 0, 1), ("B", 1, 1), ("B", 2, 1), ("C", 3, 1)]
    initial_files = list_parquet_files(feeder.target)
    feeder.deliver(
        record(4, "A", "12:00", worker=None), record(5, " B", "12:00", worker=None)
    )
    assert read_live_masters() == [("B", 1, 1), ("C", 3, 1)]
    feeder.deliver(record(6, "A", "11:00"), record(7, "B", None))
    assert read_live_masters() == [("B", 1, 2), ("C", 3, 1)]
    assert len(initial_files & list_parquet_files(feeder.target)) == 1


def test_bronze_stream_writes_latest_records_as_plain_parquet(spark, feed_for):
    feeder = feed_for(masters.start_bronze)
    feeder.deliver(record(1, "A", "10:00"), record(2, "B", "10:00"))
    feeder.deliver(record(3, "A", "11:00"))
    bronze_df = spark.read.parquet(feeder.target)
    assert bronze_df.columns == MASTER_SCHEMA.names
    assert sorted(bronze_df.select(INSURANCE_NUMBER, "id").collect()) == [
        ("A", 3),
        ("B", 2),
    ]


@pytest.mark.parametrize(
    ("load", "job"),
    [(load_bronze, masters.start_bronze), (load_bucketed, masters.start_masters)],
)
def test_stream_rejects_target_overwritten_by_full_load(
    spark, feed_for, tmp_path, load, job
):
    feeder = feed_for(job)
    source_path = tmp_path / "raw.csv"
    feeder.deliver(record(1, "A", "10:00"))
    source_path.write_text(f"{HEADER}\n{csv_line(id=7, nld_id=1, so_so_bhxh='B')}")
    load(spark, str(source_path), feeder.target)
    with pytest.raises(
        Exception, match="replaced by a full load|belongs to another job"
    ):
        feeder.deliver(record(2, "A", "11:00"))
    with pytest.raises(ValueError, match="has not written"):
        stream_df = parquet_stream(spark, feeder.inbox, RECORD_SCHEMA)
        job(stream_df, feeder.target, StreamRunner(str(tmp_path / "fresh")))
    assert spark.read.parquet(feeder.target).select(
        INSURANCE_NUMBER, "id"
    ).collect() == [("B", 7)]


def test_join_does_not_shuffle_bucketed_side(spark, as_if_large):
    bucketed_df = materialize_bucketed(spark.range(50), "id", "test")
    unmatched_df = spark.range(45, 55).join(bucketed_df, "id", "left_anti")
    assert (
        get_final_plan(unmatched_df).count("Exchange") == 1
        and unmatched_df.count() == 5
    )


def test_unique_landing_deduplicates_within_and_across_batches(spark, feed_for):
    feeder = feed_for(landing.start_unique_landing)
    feeder.deliver(
        record(5, "A", "10:00"), record(5, "A", "10:00"), record(6, "A", None)
    )
    feeder.deliver(record(6, "A", None), record(1, "A", "10:00"))
    assert sorted(row.id for row in spark.read.parquet(feeder.target).collect()) == [
        1,
        5,
        6,
    ]


def test_each_file_is_ingested_once_regardless_of_modification_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    target = str(tmp_path / "landed")
    input_dir.mkdir()
    for name, file_times in (
        ("new one.csv", None),
        ("old+one.csv", (10**9, 10**9)),
        (None, None),
    ):
        if name:
            (input_dir / name).write_text(
                "\n".join([HEADER, csv_line(id=1), csv_line(id=1)])
            )
            os.utime(input_dir / name, file_times)
        stream_df = csv_stream(spark, str(input_dir), RECORD_SCHEMA)
        landing.start_file_landing(
            stream_df, target, StreamRunner(str(tmp_path / "seen"))
        ).awaitTermination()
    landed_df = spark.read.parquet(target)
    assert landed_df.columns == landing.LANDED_SCHEMA.names
    assert to_multiset(landed_df.select("file_name")) == {
        ("new one.csv",): 2,
        ("old+one.csv",): 2,
    }


def test_each_non_empty_form_batch_is_appended_once(feed_for):
    feeder = feed_for(persons.start_form_appends, FORM_SCHEMA)
    feeder.deliver({"intake_id": 1, "ma_tinh": "01"}, {"intake_id": 2, "ma_tinh": "XX"})
    feeder.deliver()
    feeder.deliver({"intake_id": 3, "ma_tinh": " 1"})
    history_df = feeder.table().history().select("operation", "total_rows")
    assert history_df.collect() == [("append", 2), ("append", 3)]
    assert (
        Counter(path.parent.name for path in list_parquet_files(feeder.target))[
            "ma_tinh=1"
        ]
        == 2
    )


def test_writer_id_is_derived_from_query_id(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    target = str(tmp_path / "target")
    frame(spark, FORM_SCHEMA, [{"intake_id": 1}]).write.parquet(input_dir)
    forms_df = parquet_stream(spark, input_dir, FORM_SCHEMA)
    query = persons.start_form_appends(
        forms_df, target, StreamRunner(str(tmp_path / "seen"), "1 second")
    )
    query.processAllAvailable()
    query.stop()
    assert (
        VersionedTable(spark, target).snapshots[0].batch.writer == f"stream-{query.id}"
    )


def test_late_update_does_not_override_newer_delete(feed_for):
    def make_change_request(change_id, change_type, day):
        metadata = {"change_id": change_id, "changed_at": utc(f"2024-07-{day}")}
        return metadata | {
            INSURANCE_NUMBER: "A",
            "ho_ten": change_type,
            "change_type": change_type,
        }

    feeder = feed_for(persons.start_person_states, REQUEST_SCHEMA)
    feeder.deliver(
        make_change_request(1, "insert", 10), make_change_request(2, "delete", 20)
    )
    feeder.deliver(make_change_request(3, "update", 15))
    state_df = feeder.table().read().select("ho_ten", "deleted", "change_id")
    assert state_df.collect() == [(None, True, 2)]


def test_hourly_metrics_are_published_after_each_batch(feed_for):
    feeder = feed_for(monitoring.start_hourly_figures)
    feeder.deliver(record(1, "A", "23:59"), record(2, None, None))
    feeder.deliver(record(3, "A", "23:00", worker=None), record(2, None, None))
    hour = utc("2024-01-01 23:00")
    assert to_multiset(feeder.table().read(1)) == {
        (hour, 1, 0, 0, 0): 1,
        (None, 1, 1, 0, 0): 1,
    }
    assert to_multiset(feeder.table().read()) == {
        (hour, 2, 0, 1, 0): 1,
        (None, 2, 2, 0, 0): 1,
    }


def test_late_record_merges_two_bursts_without_rewriting_others(feed_for):
    feeder = feed_for(monitoring.start_bursts)
    feeder.deliver(
        *[record(1, "A", time) for time in ("10:00", "11:00", "11:30:00.000001")]
    )
    assert feeder.table().row_count() == 3
    feeder.deliver(record(2, "A", "10:30"))
    merged_burst = ("A", utc("2024-01-01 10:00"), utc("2024-01-01 11:00"), 3)
    assert to_multiset(feeder.table().read().where("row_count > 1")) == {
        merged_burst: 1
    }
    snapshot = feeder.table().snapshots[-1]
    assert (snapshot.snapshot_id, snapshot.removed_rows, snapshot.added_rows) == (
        2,
        2,
        1,
    )


def test_duplicate_record_alerts_again_but_replayed_batch_does_not(spark, feed_for):
    registered_df = frame(
        spark, PERSON_SCHEMA, [{INSURANCE_NUMBER: " A"}, {INSURANCE_NUMBER: "A"}, {}]
    )
    feeder = feed_for(
        partial(monitoring.start_unregistered_alerts, persons=registered_df)
    )
    feeder.deliver(record(1, "A ", None), record(2, " a ", None), record(3, " ", None))
    feeder.deliver(record(2, " a ", None))
    assert to_multiset(feeder.table().read().select("id", INSURANCE_NUMBER)) == {
        (2, "a"): 2
    }
