"""Tests for physical plan structure and recovery from transient failures."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from coverbook.operators import counting
from coverbook.plans.masters import audit, cleaning, loads
from coverbook.plans.persons import matching, partitions, table
from coverbook.plans.records import history, replies
from coverbook.plans.reports import coverage, employers, registry
from coverbook.schemas import BIGINT, build_schema
from coverbook.tables import VersionedTable
from tests.comparison import get_final_plan, list_parquet_files


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (cleaning.clean_masters, 1),
        (cleaning.clean_masters_unique, 1),
        (loads.count_raw_and_clean, 1),
        (audit.diff_master_loads, 1),
        (history.rank_record_versions, 1),
        (history.record_field_changes, 1),
        (history.record_history_intervals, 1),
        (replies.flatten_response_periods, 1),
        (coverage.contribution_spells, 2),
        (matching.probable_duplicate_persons, 2),
        (table.append_persons, 0),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_single_scan_expected_shuffles_and_no_python_udfs(
    spark, small_dir, job, shuffles
):
    plan = get_final_plan(job(spark, small_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|Join|Cartesian", plan)


@pytest.mark.parametrize(
    ("job", "scans", "spread_by"),
    [
        (history.rank_record_versions, 2, "_slice"),
        (history.record_field_changes, 2, "_slice"),
        (history.record_history_intervals, 2, "_slice"),
        (registry.enrich_persons_with_masters, 2, "_salt"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_large_input_plan_distributes_hot_keys_within_scan_limit(
    spark, odd_dir, as_if_large, job, scans, spread_by
):
    plan = get_final_plan(job(spark, odd_dir))
    assert plan.count("FileScan") <= scans
    assert re.search(f"Exchange hashpartitioning.*{spread_by}", plan)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_clean_masters_filters_prunes_and_deduplicates_before_shuffle(spark, small_dir):
    plan = get_final_plan(cleaning.clean_masters(spark, small_dir).select("id"))
    before_shuffle = plan.split("Exchange")[1]
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)
    assert "PushedFilters: [IsNotNull(so_so_bhxh)]" in before_shuffle
    assert (
        "struct<id:bigint,nld_id:bigint,so_so_bhxh:string,created_at:timestamp>" in plan
    )


@pytest.mark.parametrize(
    "job", [replies.flatten_response_periods, employers.employer_wage_bills]
)
def test_response_json_is_parsed_once(spark, small_dir, job):
    assert get_final_plan(job(spark, small_dir)).count("from_json") == 1


def test_province_filter_prunes_partitions(spark, small_dir):
    plan = get_final_plan(partitions.read_one_province(spark, small_dir))
    assert re.search(r"PartitionFilters: \[[^]]*\(ma_tinh#\d+L = 1\)", plan)


def test_large_write_splits_skewed_partition(spark, tmp_path, configure, as_if_large):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    partition_expr = F.when(F.col("id") % 100 == 0, 2).otherwise(1)
    df = spark.range(0, 200_000, 1, 8).withColumn("part", partition_expr)
    VersionedTable.create(spark, str(tmp_path), df.schema, ["part"]).append(df)
    partition_dirs = [path.parent.name for path in list_parquet_files(str(tmp_path))]
    assert partition_dirs.count("part=1") >= 4 and partition_dirs.count("part=2") == 1


def test_row_counter_falls_back_when_observation_times_out(spark, monkeypatch):
    monkeypatch.setattr(counting, "PATIENCE_SECONDS", 0.1)
    assert counting.RowCounter(spark.range(5), small=F.col("id") < 2).counts() == {
        "small": 2
    }


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, tmp_path):
    def fail_first_attempt_after_last_batch(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(0, 60_000, 1, 2).mapInArrow(
        fail_first_attempt_after_last_batch, "id bigint"
    )
    target_table = VersionedTable.create(spark, str(tmp_path), build_schema(id=BIGINT))
    assert target_table.append(df).added_rows == 60_000
    assert target_table.delete_where("id >= 10").removed_rows == 59_990
    assert sorted(row.id for row in target_table.read().collect()) == list(range(10))
