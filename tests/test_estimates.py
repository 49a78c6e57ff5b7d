"""Tests for sketch error bounds and model accuracy on held-out data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverbook.plans.masters.cleaning import build_masters
from coverbook.plans.models import ages, error_flags, segments
from coverbook.plans.records.sql import EXACT_DISTINCT_NUMBERS
from coverbook.plans.records.volumes import approx_distinct_numbers
from coverbook.plans.reports.coverage import PERCENTILES, approx_coverage_quantiles
from coverbook.plans.reports.sql import COVERAGE_MONTHS
from coverbook.schemas import AGE, BIGINT, INT, INSURANCE_NUMBER, RECORD_SCHEMA
from coverbook.sources.inputs import InputTables
from tests.comparison import to_multiset, run_sql, utc
from tests.odd_tables import frame


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["odd_dir", "empty_dir"])
def hostile_dir(request, as_if_large):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_tolerance(spark, any_dir, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    exact = {
        row[0]: row[1:] for row in to_multiset(run_sql(EXACT_DISTINCT_NUMBERS, any_dir))
    }
    estimates = approx_distinct_numbers(spark, any_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(exact)
    for period, row_count, estimate in estimates:
        assert row_count == exact[period][0]
        assert estimate == pytest.approx(exact[period][1], rel=0.03)


def test_approx_percentiles_are_within_rank_tolerance(spark, any_dir):
    exact_pdf = run_sql(COVERAGE_MONTHS, any_dir).to_pandas()
    estimates = approx_coverage_quantiles(spark, any_dir).collect()
    assert len(estimates) == exact_pdf.fund.nunique() * len(PERCENTILES)
    for fund, pct, count, estimate in estimates:
        values = exact_pdf.months[exact_pdf.fund == fund].to_numpy()
        assert count == len(values) and estimate in values
        assert (values < estimate).sum() <= count * (pct + 0.2) / 100
        assert (values <= estimate).sum() >= count * (pct - 0.2) / 100 - 1


def test_error_scores_meet_auc_and_calibration_thresholds(spark, medium_dir):
    scored_pdf = error_flags.predict_error_flag(spark, medium_dir).toPandas()
    scores = scored_pdf.error_probability.to_numpy()
    positive_scores = scores[scored_pdf.is_errors == 1]
    negative_scores = scores[scored_pdf.is_errors == 0]
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert roc_auc >= 0.75
    positive_rate = len(positive_scores) / (len(positive_scores) + len(negative_scores))
    assert np.concatenate([positive_scores, negative_scores]).mean() == pytest.approx(
        positive_rate, abs=0.015
    )


def test_error_scores_have_no_label_leakage(spark, small_dir):
    records_df = InputTables(spark, small_dir).records()
    is_training_row = F.col("created_at") < utc("2024-07-01")
    relabelled_df = records_df.withColumn(
        "is_errors", F.when(is_training_row, F.col("is_errors")).otherwise(1)
    )
    original_scores, relabelled_scores = (
        dict(
            error_flags.score_records(df, date(2024, 7, 1)).drop("is_errors").collect()
        )
        for df in (records_df, relabelled_df)
    )
    assert original_scores == pytest.approx(relabelled_scores)


def test_every_non_training_record_gets_valid_probability(spark, hostile_dir):
    scored = error_flags.predict_error_flag(spark, hostile_dir).toArrow()
    non_training_sql = """SELECT DISTINCT id, is_errors FROM insurance_records
                WHERE (created_at < '2024-07-01' AND is_errors IN (0, 1)) IS NOT TRUE"""
    assert to_multiset(scored.select(["id", "is_errors"])) == to_multiset(
        run_sql(non_training_sql, hostile_dir)
    )
    assert all(0 <= value <= 1 for value in scored["error_probability"].to_pylist())


def test_age_estimates_outperform_mean_baseline(spark, medium_dir):
    persons_pdf = InputTables(spark, medium_dir).persons().toPandas()
    mean_age = persons_pdf.tuoi[
        persons_pdf.tuoi.between(15, 100) & (persons_pdf.batch_no < 4)
    ].mean()
    estimates_pdf = ages.estimate_missing_ages(spark, medium_dir).toPandas()
    holdout_pdf = estimates_pdf[
        estimates_pdf.has_record & estimates_pdf.tuoi.between(15, 100)
    ]
    assert len(holdout_pdf) >= 100
    mae = (holdout_pdf.estimated_age - holdout_pdf.tuoi).abs().mean()
    assert mae <= 0.4 * (mean_age - holdout_pdf.tuoi).abs().mean()


def test_age_estimates_have_no_label_leakage(spark, small_dir):
    inputs = InputTables(spark, small_dir)
    persons_df = inputs.persons()
    relabelled_df = persons_df.withColumn(
        AGE, F.when(F.col("batch_no") < 4, F.col(AGE)).otherwise(99)
    )
    original_estimates, relabelled_estimates = (
        dict(
            ages.estimate_ages(df, inputs.records())
            .select(INSURANCE_NUMBER, "estimated_age")
            .collect()
        )
        for df in (persons_df, relabelled_df)
    )
    assert original_estimates == pytest.approx(relabelled_estimates)


def test_every_non_training_row_gets_age_in_valid_range(spark, hostile_dir):
    estimates = ages.estimate_missing_ages(spark, hostile_dir).toArrow()
    non_training_sql = """
        SELECT so_so_bhxh, tuoi, batch_no,
               (so_so_bhxh IN (SELECT so_so_bhxh FROM insurance_records)) IS TRUE
        FROM insured_persons
        QUALIFY (tuoi BETWEEN 15 AND 100 AND batch_no < max(batch_no) OVER ()) IS NOT TRUE"""
    assert to_multiset(estimates.drop_columns("estimated_age")) == to_multiset(
        run_sql(non_training_sql, hostile_dir)
    )
    assert all(15 <= value <= 100 for value in estimates["estimated_age"].to_pylist())


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    segments_pdf = segments.cluster_coverage_profiles(spark, medium_dir).toPandas()
    profiles_pdf = segments_pdf[list(segments.PROFILE_COLUMNS)]
    cluster_sse = (
        (
            (
                profiles_pdf
                - profiles_pdf.groupby(segments_pdf.segment).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert (
        cluster_sse
        <= 0.15 * ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
    )
    assert set(segments_pdf.segment) == {0, 1, 2, 3, 4}


@pytest.mark.parametrize("years", [[7, 7], [9, 1, 5]])
def test_one_segment_per_profile_when_fewer_profiles_than_segments(spark, years):
    defaults = {
        field.name: 1 for field in RECORD_SCHEMA if field.dataType in (INT, BIGINT)
    }
    rows = [
        defaults | {"id": i, INSURANCE_NUMBER: str(i), "nam_tg_bhxh": n}
        for i, n in enumerate(years)
    ]
    segments_df = segments.segment_masters(
        build_masters(frame(spark, RECORD_SCHEMA, rows))
    )
    expected = [sorted(set(years)).index(n) for n in years]
    assert [row.segment for row in segments_df.orderBy("id").collect()] == expected


def test_segments_are_ordered_by_social_coverage_and_group_identical_profiles(
    spark, any_dir
):
    segments_pdf = segments.cluster_coverage_profiles(spark, any_dir).toPandas()
    assert segments_pdf.id.is_unique and segments_pdf.segment.between(0, 4).all()
    assert segments_pdf.groupby("segment").social_months.mean().is_monotonic_increasing
    assert (
        segments_pdf.groupby(list(segments.PROFILE_COLUMNS)).segment.nunique() == 1
    ).all()
