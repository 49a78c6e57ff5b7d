"""Test reports on small synthetic datasets against hand-calculated results."""

import json
from datetime import date
from decimal import Decimal

from coverbook.plans.deliveries.drift import compute_column_drift
from coverbook.plans.records.history import find_coverage_regressions
from coverbook.plans.records.replies import explode_contribution_periods
from coverbook.plans.reports.coverage import (
    headcount,
    find_employment_overlaps,
    build_contribution_spells,
)
from coverbook.plans.reports.employers import (
    debtors,
    count_employer_transitions,
    compute_wage_bills,
)
from coverbook.plans.reports.provinces import (
    summarize_coverage_by_province,
    summarize_demographics,
)
from coverbook.schemas import (
    PERSON_SCHEMA,
    PROVINCE_SCHEMA,
    RECORD_SCHEMA,
    TEXT,
    extend_schema,
)
from tests.comparison import utc
from tests.odd_tables import frame


def records(spark, *rows):
    """Create a records DataFrame, defaulting to worker 1 and consecutive creation dates."""
    rows_with_defaults = [
        {"id": i, "nld_id": 1, "created_at": utc(f"2024-01-{i:02}")} | row
        for i, row in enumerate(rows, start=1)
    ]
    return frame(
        spark, extend_schema(RECORD_SCHEMA, file_name=TEXT), rows_with_defaults
    )


def persons(spark, columns, *rows):
    return frame(
        spark, PERSON_SCHEMA, [dict(zip(columns, row, strict=True)) for row in rows]
    )


def make_employment(employer, start_month, end_month):
    return {
        "dd_ma_don_vi": employer,
        "tu_thang_dvi": start_month,
        "den_thang_dvi": end_month,
    }


def make_response(*periods):
    entries = [
        dict(zip(("unit", "from", "to", "wage"), period, strict=True))
        for period in periods
    ]
    return {"raw_response": json.dumps({"code": 200, "periods": entries})}


CAREER = [
    make_employment("DV1", "01/2023", "06/2023"),
    make_employment("DV2", "05/2023", "08/2023"),
    make_employment("DV1", "12/2023", "01/2024"),
]


def test_coverage_regression_is_measured_against_worker_peak(spark):
    coverage = [(1, 0), (2, 6), (2, 0), (2, 3), (3, 0)]
    rows = [
        {"nam_tg_bhxh": years, "thang_tg_bhxh": months} for years, months in coverage
    ]
    regressions_df = find_coverage_regressions(
        records(spark, *rows, rows[0] | {"nld_id": 2})
    )
    actual = regressions_df.select("id", "social_months", "peak_months").collect()
    assert sorted(actual) == [(3, 24, 30), (4, 27, 30)]


def test_overlaps_spells_and_employer_transitions_for_one_worker(spark):
    employment_df = records(spark, *CAREER)
    (overlap,) = find_employment_overlaps(employment_df).collect()
    assert (overlap.first_month, overlap.last_month) == (
        date(2023, 5, 1),
        date(2023, 6, 1),
    )
    assert sorted(
        build_contribution_spells(employment_df)
        .select("first_month", "last_month")
        .collect()
    ) == [
        (date(2023, 1, 1), date(2023, 8, 1)),
        (date(2023, 12, 1), date(2024, 1, 1)),
    ]
    assert {row[:3] for row in count_employer_transitions(employment_df).collect()} == {
        ("DV1", "DV2", 1),
        ("DV2", "DV1", 1),
    }


def test_monthly_headcount(spark):
    periods = [("01/2024", "03/2024"), ("202402", "202402"), ("05/2024", "04/2024")]
    masters_df = records(
        spark, *({"thang_bd": start, "thang_kt": end} for start, end in periods)
    )
    assert [row[1] for row in sorted(headcount(masters_df).collect())] == [1, 2, 1]


def test_wage_bills_use_latest_response_and_split_by_year(spark):
    archive_df = records(
        spark,
        make_response(("DV9", "01/2020", "12/2020", 1)),
        make_response(
            ("DV1", "11/2023", "01/2024", 100), ("DV1", "03/2024", "04/2024", None)
        ),
        make_response(("DV1", "12/2023", "12/2023", 50)) | {"nld_id": 2},
    )
    wage_bills = sorted(compute_wage_bills(archive_df).collect())
    assert wage_bills == [("DV1", 2023, 2, 3, 250), ("DV1", 2024, 1, 3, 100)]


def test_demographics_roll_up_by_province_region_and_total(spark):
    provinces = [
        {"ma_tinh": code, "ten_tinh": code, "vung": "North"}
        for code in ("01", "02", "03")
    ]
    rows = [
        ("01", "M", 20),
        (" 1", "F", 40),
        ("02", "F", 60),
        ("02", "?", 200),
        ("77", "M", None),
    ]
    report_df = summarize_demographics(
        persons(spark, ("ma_tinh", "gioi_tinh", "tuoi"), *rows),
        frame(spark, PROVINCE_SCHEMA, provinces),
    )
    assert report_df.orderBy("level", "vung", "ma_tinh").collect() == [
        ("province", None, None, 1, 1, 0, None),
        ("province", "North", "01", 2, 1, 1, 30.0),
        ("province", "North", "02", 2, 0, 1, 60.0),
        ("region", None, None, 1, 1, 0, None),
        ("region", "North", None, 4, 1, 2, 40.0),
        ("total", None, None, 5, 2, 2, 40.0),
    ]


def test_coverage_uses_exact_median_and_lowest_province_code_per_master(spark):
    coverage = [
        ("A", 1, 0),
        ("B", 2, 3),
        ("C", 3, 0),
        ("D", 10, 1),
        ("E", 5, 0),
        ("F", 4, 2),
    ]
    columns = ("so_so_bhxh", "nam_tg_bhxh", "thang_no_bhxh")
    masters = [
        dict(zip(columns, row, strict=True), thang_tg_bhxh=0) for row in coverage
    ]
    person_provinces = [
        ("A", "01"),
        ("A", "02"),
        ("B", "1"),
        ("C", "01"),
        ("D", "01"),
        ("E", "02"),
    ]
    report_df = summarize_coverage_by_province(
        records(spark, *masters),
        persons(spark, ("so_so_bhxh", "ma_tinh"), *person_provinces),
    )
    assert report_df.orderBy("ma_tinh").collect() == [
        (None, 1, 1, 48.0, 48.0),
        (1, 4, 2, 48.0, 30.0),
        (2, 1, 0, 60.0, 60.0),
    ]


def test_debtors_with_equal_arrears_counts_share_rank(spark):
    arrears_ratios = {
        "DV1": ["0.25", "0.75", "0"],
        " dv2": ["0.5"],
        "DV3": ["1"],
        "DV4": ["0", "-1"],
    }
    masters = [
        {"dd_ma_don_vi": employer, "dd_ty_le_no_bhxh": Decimal(ratio)}
        for employer, ratios in arrears_ratios.items()
        for ratio in ratios
    ]
    assert sorted(debtors(records(spark, *masters)).drop("fund").collect()) == [
        ("DV1", 3, 2, 0.5, Decimal("0.75"), 1),
        ("DV2", 1, 1, 0.5, Decimal("0.5"), 2),
        ("DV3", 1, 1, 1.0, Decimal("1"), 2),
    ]


def test_extracts_periods_only_from_single_valid_json_object(spark):
    valid_json = '{"periods":[{"unit":"A"}]}'
    suffixes = ["", ',"code":200', ',{"seal":"0"}]', ",{}", "]", "}", valid_json]
    responses = [
        *(valid_json + suffix for suffix in suffixes),
        valid_json[:-1],
        f"[{valid_json}]",
    ]
    periods_df = explode_contribution_periods(
        records(spark, *({"raw_response": text} for text in responses))
    )
    assert periods_df.select("id", "unit").collect() == [(1, "A")]


def test_detects_drift_in_recoded_and_all_null_columns(spark):
    archive_df = records(
        spark, *({"ma_cd": code, "thang_bd": "x"} for code in ("A", "A", "B", None))
    )
    delivery_df = records(
        spark, *({"ma_cd": code, "file_name": "f"} for code in ("A", "a"))
    )
    drift = {
        row.column_name: row[2:]
        for row in compute_column_drift(delivery_df, archive_df).collect()
    }
    assert drift["ma_cd"] == (0.0, 0.25, 0.5, 1) and drift["thang_bd"] == (
        1.0,
        0.0,
        None,
        None,
    )
    no_baseline_df = compute_column_drift(delivery_df, records(spark)).where(
        "column_name = 'ma_cd'"
    )
    assert no_baseline_df.collect() == [("f", "ma_cd", 0.0, None, None, 2)]
