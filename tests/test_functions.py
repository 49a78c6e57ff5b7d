"""Tests for the bucketing, text and date column expressions."""

import re
import unicodedata
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from coverbook.functions.buckets import hash_bucket
from coverbook.functions.dates import (
    day_first_date,
    floor_time,
    month_index,
    month_start,
    utc_date,
)
from coverbook.functions.text import fold_name, non_blank, numeric_code, upper_code
from coverbook.schemas import INT, TEXT, TIME, build_schema
from coverbook.sources.literals import from_rows
from tests.comparison import utc
from tests.odd_tables import NAMES


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, configure, request):
    """Return a helper that asserts an expression maps each key of ``cases`` to its value."""
    configure({"spark.sql.ansi.enabled": request.param})
    configure({"spark.sql.session.timeZone": "Asia/Kolkata"})

    def assert_cases(expression, cases, data_type=TEXT):
        input_df = from_rows(
            spark, [(value,) for value in cases], build_schema(value=data_type)
        )
        results = input_df.select(expression("value")).toArrow().column(0).to_pylist()
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_hash_bucket_uses_absolute_hash(check):
    check(hash_bucket, {"BH000001": 189, "BH000002": 88, "BH0000010": 8, "": 172})


def test_hash_bucket_handles_min_int_hash(check):
    key = -1_206_686_999
    check(F.hash, {key: -(2**31)}, INT)
    check(hash_bucket, {key: 48}, INT)


def test_non_blank_treats_only_spaces_as_blank(check):
    check(
        non_blank,
        {None: None, "": None, "  ": None, " a ": "a", "\t": "\t", "\u00a0": "\u00a0"},
    )


def test_numeric_code_parses_up_to_18_ascii_digits(check):
    check(numeric_code, {"01": 1, " 001 ": 1, "9" * 18: 10**18 - 1})
    check(
        numeric_code,
        dict.fromkeys([None, "", "XX", "-1", "+1", "1\n", "\t1", "١", "1" * 19]),
    )


def test_upper_code_uppercases_only_ascii_letters(check):
    check(upper_code, {" dv1 ": "DV1", "đvß": "đVß", " ": None})


def test_name_normalization_matches_python_reference(check):
    def normalize_name(name):
        unaccented = re.sub(
            "[\u0300-\u036f]", "", unicodedata.normalize("NFD", name or "")
        )
        return re.sub(" +", " ", unaccented.lower().replace("đ", "d")).strip(" ")

    check(
        fold_name,
        {
            name: normalize_name(name)
            for name in [*NAMES, "한글", "İz", "ﬁ Ǆ", "a\u00a0 b"]
        },
    )


def test_parses_valid_months_and_nulls_invalid_values(check):
    def parse_month_start(column):
        return month_start(month_index(column))

    check(parse_month_start, {"01/1900": date(1900, 1, 1), "209912": date(2099, 12, 1)})
    invalid = [None, "", "13/2020", "1/2020", "01/2020\n", "12/1899", "210001"]
    check(parse_month_start, dict.fromkeys(invalid))


def test_parses_day_first_dates_and_nulls_invalid_values(check):
    check(
        day_first_date,
        {"29/02/2024": date(2024, 2, 29), "01/01/1900": date(1900, 1, 1)},
    )
    check(
        day_first_date,
        dict.fromkeys(["29/02/2023", "00/01/2020", "1/1/2020", "01/2020", None]),
    )


def test_pre_epoch_timestamps_are_truncated_in_utc(check):
    pre_epoch = utc("1969-12-31 23:59:59.999999")
    check(
        lambda column: floor_time(column, timedelta(hours=1)),
        {pre_epoch: utc("1969-12-31 23:00")},
        TIME,
    )
    check(utc_date, {pre_epoch: date(1969, 12, 31), None: None}, TIME)
