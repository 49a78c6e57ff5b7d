"""Tests that models recover known patterns from synthetic data with invalid and duplicate rows."""

from datetime import date
from random import Random

import pytest

from coverbook.plans.masters.cleaning import build_masters
from coverbook.plans.models.ages import estimate_ages
from coverbook.plans.models.error_flags import score_records
from coverbook.plans.models.segments import segment_masters
from coverbook.schemas import (
    AGE,
    EMPLOYER,
    INSURED_PERSON_SCHEMA,
    INSURANCE_NUMBER,
    RECORD_SCHEMA,
    WORKER_ID,
)
from tests.comparison import utc
from tests.odd_tables import frame


def make_coverage_record(record_id, **years_by_fund):
    """Build a record with the given years of coverage for each fund."""
    coverage = {f"nam_tg_{fund}": years for fund, years in years_by_fund.items()}
    coverage |= {f"thang_tg_{fund}": 0 for fund in years_by_fund}
    return {
        "id": record_id,
        WORKER_ID: record_id,
        INSURANCE_NUMBER: f"N{record_id}",
    } | coverage


def test_error_model_learns_error_rate_of_malformed_responses(spark):
    rng, rows = Random(6), []
    for record_id in range(600):
        is_malformed = record_id % 4 == 0
        has_error = rng.random() < (0.8 if is_malformed else 0.1)
        response = (
            '{"periods":[' if is_malformed else rng.choice([None, '{"periods":[]}'])
        )
        rows.append(
            {
                "id": record_id,
                EMPLOYER: rng.choice(["DV1", None]),
                "raw_response": response,
                "is_errors": rng.choice([*[int(has_error)] * 8, None, 9]),
                "created_at": rng.choice(
                    [*[utc("2024-01-01")] * 3, utc("2024-07-01"), None]
                ),
            }
        )
    scored_df = score_records(
        frame(spark, RECORD_SCHEMA, rows + rows[:1] * 300), date(2024, 7, 1)
    )
    for record_id, _, probability in scored_df.collect():
        assert probability == pytest.approx(
            0.8 if record_id % 4 == 0 else 0.1, abs=0.12
        )


def test_age_model_learns_from_coverage_years(spark):
    records = [
        make_coverage_record(i, bhxh=i % 40, bhyt=i % 40 if i % 5 else None)
        for i in range(200)
    ]
    records += [
        make_coverage_record(7, bhxh=2**31 - 1, bhyt=-3) | {"id": 900},
        make_coverage_record(901),
        {"id": 902},
    ]
    persons = [
        {INSURANCE_NUMBER: f"N{i}", AGE: 20 + i % 40, "batch_no": 1 + i % 3}
        for i in range(200)
    ]
    persons += [
        {INSURANCE_NUMBER: number, AGE: 999, "batch_no": 1}
        for number in ("N7", "N901", "N0 ", None)
    ]
    predictions = estimate_ages(
        frame(spark, INSURED_PERSON_SCHEMA, persons),
        frame(spark, RECORD_SCHEMA, records),
    ).collect()
    holdout_rows = [row for row in predictions if row.batch_no == 3]
    assert [row.estimated_age for row in holdout_rows] == pytest.approx(
        [row[AGE] for row in holdout_rows], abs=0.1
    )
    invalid_age_rows = {
        row[INSURANCE_NUMBER]: row for row in predictions if row.batch_no == 1
    }
    assert {number for number, row in invalid_age_rows.items() if row.has_record} == {
        "N7",
        "N901",
    }
    estimates = {number: row.estimated_age for number, row in invalid_age_rows.items()}
    assert estimates == pytest.approx(
        {"N7": 27, "N901": 39.5, "N0 ": 39.5, None: 39.5}, abs=0.1
    )


def test_segmentation_recovers_five_distinct_clusters(spark):
    rng = Random(7)
    centroids = [(2, 2, 2), (10, 0, 30), (20, 15, 20), (30, 0, 30), (40, 15, 45)]
    rows = []
    for i in range(300):
        social, unemployment, health = (
            years + rng.randrange(2) for years in centroids[i % 5]
        )
        rows.append(
            make_coverage_record(i, bhxh=social, bhtn=unemployment, bhyt=health)
        )
    invalid_rows = [
        make_coverage_record(900, bhxh=1, bhtn=None, bhyt=1),
        rows[0] | {"id": 901, INSURANCE_NUMBER: None},
    ]
    masters_df = build_masters(
        frame(spark, RECORD_SCHEMA, rows + rows[:50] + invalid_rows)
    )
    assignments = segment_masters(masters_df).select("id", "segment").collect()
    assert sorted(assignments) == [(i, i % 5) for i in range(300)]
