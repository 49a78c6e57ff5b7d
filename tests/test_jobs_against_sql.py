"""Tests that every job with an exact result matches its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from coverbook.plans.deliveries import drift, quarantine, typed
from coverbook.plans.deliveries import sql as delivery_sql
from coverbook.plans.masters import audit, cleaning, loads, recovery, serving
from coverbook.plans.masters import sql as master_sql
from coverbook.plans.persons import (
    intake,
    matching,
    partitions,
    requests,
    snapshots,
    summary,
    table,
)
from coverbook.plans.persons import sql as person_sql
from coverbook.plans.records import history, identities, quality, replies, volumes
from coverbook.plans.records import sql as record_sql
from coverbook.plans.reports import coverage, employers, provinces, registry
from coverbook.plans.reports import sql as report_sql
from coverbook.streaming import landing, masters, monitoring, persons
from coverbook.streaming import sql as stream_sql
from tests.comparison import assert_matches_sql
from tests.odd_tables import LARGE_DATA_SETTINGS


def snapshots_without_ids_and_times(spark, data_dir):
    return snapshots.list_snapshots(spark, data_dir).drop("snapshot_id", "committed_at")


SQL_BY_JOB = {
    typed.read_typed_csv: delivery_sql.TYPED_CSV_RECORDS,
    typed.csv_payload_round_trip: delivery_sql.EXPORTED_RECORDS,
    quarantine.quarantine_csv_lines: delivery_sql.REJECTED_LINES,
    drift.check_delivery_drift: delivery_sql.COLUMN_DRIFT,
    cleaning.clean_masters: master_sql.ARCHIVE_MASTERS,
    cleaning.bucketed_masters: master_sql.BUCKETED_ARCHIVE_MASTERS,
    cleaning.clean_masters_unique: master_sql.UNIQUE_MASTERS,
    cleaning.standardize_masters: master_sql.STANDARDIZED_MASTERS,
    loads.load_bucketed_masters: master_sql.BUCKETED_CSV_MASTERS,
    loads.load_bronze_masters: master_sql.CSV_MASTERS,
    loads.count_raw_and_clean: master_sql.RAW_AND_CLEAN_COUNTS,
    loads.publish_master_snapshots: master_sql.PUBLISHED_MASTERS,
    recovery.rerun_bucketed_load: master_sql.CSV_BUCKET_SUMMARY,
    serving.upsert_bucketed_masters: master_sql.MERGED_MASTERS,
    serving.lookup_masters_by_number: master_sql.LOOKED_UP_MASTERS,
    audit.explain_dropped_records: master_sql.RECORD_OUTCOMES,
    audit.lost_insurance_numbers: master_sql.DROPPED_NUMBERS,
    audit.colliding_master_numbers: master_sql.DUPLICATE_NUMBERS,
    audit.diff_master_loads: master_sql.LOAD_DIFFERENCES,
    quality.profile_record_columns: record_sql.COLUMN_PROFILES,
    quality.check_record_rules: record_sql.RULE_VIOLATIONS,
    quality.late_records: record_sql.LATE_RECORDS,
    volumes.bucket_balance: record_sql.BUCKET_STATS,
    volumes.hot_insurance_numbers: record_sql.HOT_NUMBERS,
    history.rank_record_versions: record_sql.RANKED_VERSIONS,
    history.record_history_intervals: record_sql.VALIDITY_INTERVALS,
    history.record_field_changes: record_sql.FIELD_CHANGES,
    history.record_at_change_time: record_sql.RECORDS_AS_OF_REQUESTS,
    history.cover_setbacks: record_sql.COVERAGE_REGRESSIONS,
    replies.flatten_response_periods: record_sql.RESPONSE_PERIODS,
    identities.link_worker_identities: record_sql.WORKER_GROUPS,
    identities.golden_worker_records: record_sql.GOLDEN_RECORDS,
    table.create_person_table: person_sql.PERSON_TABLE_COLUMNS,
    table.append_persons: person_sql.APPENDED_PERSONS,
    table.resume_batch_appends: person_sql.BATCH_WRITE_HISTORY,
    table.delete_persons_where: person_sql.PERSONS_WITHOUT_INVALID_AGES,
    table.update_persons_where: person_sql.PERSONS_WITH_INCREMENTED_AGE,
    table.add_occupation_column: person_sql.PERSONS_AFTER_SCHEMA_EVOLUTION,
    table.sort_persons_by_name: person_sql.PERSONS_SORTED_BY_NAME,
    partitions.load_province_partitions: person_sql.PARTITIONED_PERSONS,
    partitions.read_one_province: person_sql.FIRST_PROVINCE,
    partitions.replace_province_partitions: person_sql.REPLACED_PROVINCES,
    partitions.move_merged_provinces: person_sql.MERGED_PROVINCES,
    snapshots.person_table_lifecycle: person_sql.PERSONS_AT_LATEST_SNAPSHOT,
    snapshots.time_travel_by_snapshot: person_sql.EARLIER_SNAPSHOTS,
    snapshots.time_travel_by_time: person_sql.PERSONS_BEFORE_RENAMING,
    snapshots.snapshot_change_feed: person_sql.NET_CHANGES,
    snapshots.rollback_to_snapshot: person_sql.RESTORED_AND_ROLLED_BACK_SNAPSHOTS,
    snapshots.compact_and_expire_snapshots: person_sql.UNEXPIRED_SNAPSHOTS,
    snapshots.erase_from_history: person_sql.SNAPSHOTS_AFTER_ERASURE,
    snapshots.query_pinned_snapshots: person_sql.DELETED_AND_RENAMED,
    snapshots.back_up_person_table: person_sql.ALL_SNAPSHOTS,
    summary.refresh_province_summary: person_sql.PROVINCES_AFTER_EACH_BATCH,
    intake.merge_person_intake: person_sql.PERSONS_MERGED_WITH_FORMS,
    intake.backfill_occupation: person_sql.PERSONS_WITH_OCCUPATIONS,
    intake.validated_append: person_sql.FORM_VALIDATION_RESULTS,
    requests.apply_change_batches: person_sql.PERSONS_AFTER_REQUESTS,
    matching.probable_duplicate_persons: person_sql.MISTYPED_NUMBERS,
    registry.enrich_persons_with_masters: report_sql.ENRICHED_PERSONS,
    registry.reconcile_masters_and_persons: report_sql.RECONCILED_NUMBERS,
    provinces.province_demographics: report_sql.DEMOGRAPHICS,
    provinces.coverage_by_province: report_sql.COVERAGE_BY_PROVINCE,
    provinces.province_audit_sample: report_sql.AUDIT_SAMPLE,
    employers.employer_arrears: report_sql.DEBTORS,
    employers.employer_moves: report_sql.EMPLOYER_TRANSITIONS,
    employers.employer_wage_bills: report_sql.WAGE_BILLS,
    coverage.monthly_insured_headcount: report_sql.MONTHLY_HEADCOUNT,
    coverage.contribution_spells: report_sql.CONTRIBUTION_SPELLS,
    coverage.double_contributions: report_sql.OVERLAPPING_CONTRIBUTIONS,
    landing.land_new_csv_files: stream_sql.LANDED_FILE_STATS,
    landing.stream_drop_repeats: stream_sql.DEDUPLICATED_RECORDS,
    masters.stream_csv_to_bronze: master_sql.CSV_MASTERS,
    masters.stream_bucketed_masters: stream_sql.LIVE_MASTERS,
    persons.stream_append_persons: stream_sql.APPENDED_FORMS,
    persons.stream_person_changes: stream_sql.PERSON_STATES,
    monitoring.stream_hourly_intake: stream_sql.HOURLY_STATS,
    monitoring.stream_record_bursts: stream_sql.RECORD_BURSTS,
    monitoring.stream_unregistered_numbers: stream_sql.UNREGISTERED_RECORDS,
    snapshots_without_ids_and_times: person_sql.SNAPSHOT_HISTORY,
}

# Edge-case tables use a separate, untuned session with a different time zone and settings that simulate large data.
EDGE_CASE_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.session.timeZone": "America/New_York"
}


def compare(spark, job, data_dir):
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently because each leaves most cores idle."""
    edge_case_session = spark.newSession()
    for name, value in EDGE_CASE_SETTINGS.items():
        edge_case_session.conf.set(name, value)
    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for test in request.session.items:
        if test.module is request.module:
            job = test.callspec.params["job"]
            fixture_name = test.callspec.params["folder"]
            session = edge_case_session if fixture_name == "odd_dir" else spark
            data_dir = request.getfixturevalue(fixture_name)
            futures[job, fixture_name] = pool.submit(compare, session, job, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_job_matches_reference_sql(comparisons, job, folder):
    comparisons[job, folder].result()
