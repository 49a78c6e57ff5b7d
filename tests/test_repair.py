"""Tests for CSV line repair. Corruption is synthetic, so the expected values are known."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coverbook.plans.deliveries.quarantine import quarantine_csv_lines
from coverbook.plans.deliveries.repair import repair_damaged_csv_lines, repair_lines
from coverbook.schemas import LINE_SCHEMA, RECORD_COLUMNS
from coverbook.sources.deliveries import HEADER
from tests.comparison import to_multiset, utc
from tests.odd_tables import csv_line, delivery, frame

EXPECTED_RECORD = dict.fromkeys(RECORD_COLUMNS) | {
    "id": 14258282416,
    "nld_id": 2318033287,
    "so_so_bhxh": "XH0000000001",
    "dt_tg_bhxh": "Hộ gia đình, cá nhân",
    "nam_tg_bhxh": 5,
    "den_ngay": "31/12/2024",
    "dd_ty_le_no_bhxh": Decimal("0.12"),
    "raw_response": "busy,503",
    "created_at": utc("2025-02-01 09:30"),
}


def line(**overrides):
    quoted = {
        name: f'"{EXPECTED_RECORD[name]}"' for name in ("dt_tg_bhxh", "raw_response")
    }
    fields = {
        name: value for name, value in EXPECTED_RECORD.items() if value is not None
    }
    return csv_line(
        **fields | quoted | {"created_at": "2025-02-01 09:30:00"} | overrides
    )


REPAIRABLE_CASES = {
    "trailing_comma": (line() + ",", "realigned"),
    "trailing_note": (line() + ",resent,1", "realigned"),
    "unquoted_reply": (line(raw_response="busy,503") + ",resent", "realigned"),
    "unquoted_label": (line(dt_tg_bhxh=EXPECTED_RECORD["dt_tg_bhxh"]), "realigned"),
    "day_first_time": (line(created_at="01/02/2025 09:30"), "rewrote_cells"),
    "spreadsheet_ids": (
        line(id="14258282416.0", nld_id=" 2318033287"),
        "rewrote_cells",
    ),
    "units": (line(nam_tg_bhxh="5 năm", dd_ty_le_no_bhxh="12%"), "rewrote_cells"),
    "rounded_worker": (line(nld_id="2.3180E+09"), "looked_up_worker"),
}
OTHER_DAMAGED_LINES = {
    "rounded_id": line(id="1.4258E+10"),
    "rounded_stranger": line(nld_id="9.9999E+09"),
    "rounded_twin": line(nld_id="5.0000E+09", so_so_bhxh="XH2"),
    "cut_after_leaving_date": line().split("31/12/2024")[0] + "31/12/2024",
    "lost_middle": line().replace(",,,,", ",", 1),
    "unreadable_count": line(nam_tg_bhxh="many"),
    "note": "-- export resumed --",
    "header": HEADER,
}
VALID_LINES = [
    line(),
    *(
        line(nld_id=worker_id, so_so_bhxh="XH2")
        for worker_id in (5000000001, 5000000002)
    ),
]


@pytest.fixture(scope="module")
def repaired(spark):
    case_lines = {
        name: text for name, (text, _) in REPAIRABLE_CASES.items()
    } | OTHER_DAMAGED_LINES
    df = repair_lines(
        frame(spark, LINE_SCHEMA, delivery([*case_lines.values(), *VALID_LINES]))
    )
    return dict(
        zip(case_lines, df.orderBy("line_no").toArrow().to_pylist(), strict=True)
    )


@pytest.mark.parametrize("damage", REPAIRABLE_CASES)
def test_recovers_original_record(repaired, damage):
    row = repaired[damage]
    assert (row["status"], row["repairs"]) == ("recovered", REPAIRABLE_CASES[damage][1])
    assert {name: row[name] for name in RECORD_COLUMNS} == EXPECTED_RECORD


@pytest.mark.parametrize(
    ("damage", "lost"),
    [
        ("rounded_id", "id"),
        ("rounded_stranger", "nld_id"),
        ("rounded_twin", "nld_id"),
        ("cut_after_leaving_date", "created_at"),
    ],
)
def test_unrecoverable_values_are_left_null(repaired, damage, lost):
    row = repaired[damage]
    assert (row["status"], row[lost], row["nam_tg_bhxh"]) == ("incomplete", None, 5)


def test_line_with_missing_fields_keeps_only_leading_and_trailing_fields(repaired):
    non_null_cols = {
        name for name in RECORD_COLUMNS if repaired["lost_middle"][name] is not None
    }
    assert non_null_cols == {"id", "nld_id", "so_so_bhxh", "created_at"}
    assert repaired["lost_middle"]["created_at"] == EXPECTED_RECORD["created_at"]


def test_unparseable_field_is_nulled_and_reported(repaired):
    row = repaired["unreadable_count"]
    assert (row["status"], row["repairs"]) == ("recovered", "nulled_cells")
    assert {name: row[name] for name in RECORD_COLUMNS} == EXPECTED_RECORD | {
        "nam_tg_bhxh": None
    }


def test_notes_and_headers_are_marked_as_non_records(repaired):
    assert repaired["note"]["status"] == repaired["header"]["status"] == "not_a_record"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_returns_one_row_per_quarantined_line(spark, request, as_if_large, folder):
    data_dir = request.getfixturevalue(folder)
    repairs_df = repair_damaged_csv_lines(spark, data_dir)
    columns = ["file_name", "line_no", "reason"]
    quarantined_df = quarantine_csv_lines(spark, data_dir)
    assert to_multiset(repairs_df.select(columns)) == to_multiset(
        quarantined_df.select(columns)
    )
    recovered = repairs_df.where(F.col("status") == "recovered").toArrow()
    assert recovered["id"].null_count == recovered["created_at"].null_count == 0
