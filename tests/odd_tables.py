"""Small input tables of edge-case rows. All names, numbers and malformed values are synthetic."""

from collections.abc import Iterable
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random
from unicodedata import normalize

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coverbook.operators.skew import MIN_SLICE_ROWS_SETTING
from coverbook.schemas import (
    BIGINT,
    FORM_SCHEMA,
    INSURED_PERSON_SCHEMA,
    INT,
    LINE_SCHEMA,
    PROVINCE_SCHEMA,
    RATIO,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    REQUEST_SCHEMA,
    TEXT,
    TIME,
)
from coverbook.sources.deliveries import HEADER
from coverbook.sources.sizing import SMALL_WRITE_SETTING
from tests.comparison import utc

# Force small inputs onto the large-data code paths: disable broadcasts and trigger skew handling.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS_SETTING: "4",
    SMALL_WRITE_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

SCHEMAS = {
    "insurance_records": RECORD_SCHEMA,
    "insurance_csv": LINE_SCHEMA,
    "insured_persons": INSURED_PERSON_SCHEMA,
    "person_intake": FORM_SCHEMA,
    "person_changes": REQUEST_SCHEMA,
    "provinces": PROVINCE_SCHEMA,
}

HOT_NUMBER = "XH9999999999"
NUMBERS = [
    *(
        None,
        "",
        " ",
        "   ",
        "N/A",
        " N/A",
        "0",
        "XH99999x",
        "số 1",
        "số 2",
        "😀1",
        "😁1",
        "XH1\n",
    ),
    *(
        "XH1",
        " XH1",
        "XH1 ",
        "xh1",
        "XH1\t",
        "\u00a0XH1",
        "XH11",
        "XH111",
        "XH12",
        "XH21",
    ),
    *(f"XH00000000{serial}" for serial in range(10, 40)),
]
NAMES = [
    *(
        None,
        "",
        " ",
        "Đỗ Văn Ân",
        "ĐỖ VĂN ÂN",
        " do  van an ",
        normalize("NFD", "Đỗ Văn Ân"),
    ),
    *('Lê "Bé", Ba', "Zed\tZed", "\uff21 wide", "😀 face", "long " * 300),
]
MONTHS = [
    *(
        None,
        "",
        "13/2020",
        "00/0000",
        "01/2020 ",
        "01/2020\n",
        "1/2020",
        "12/1899",
        "01/2100",
    ),
    *("không rõ", "٠١/٢٠٢٠", "01/1900", "209912", "202013"),
    *(f"{month:02}/{year}" for year in (2019, 2020) for month in range(1, 13)),
    *(f"2021{month:02}" for month in range(1, 13)),
]
DAYS = [
    None,
    "29/02/2024",
    "29/02/2023",
    "31/04/2020",
    "00/01/2020",
    "1/1/2020",
    "31/12/1899",
]
CODES = [
    *(None, "", "01", "1", "001", " 01", "01\n", "02", "03", "99", "XX", "-1"),
    *("9" * 18, "9" * 19),
]
OCCUPATIONS = [None, "", " ", "x ", "y"]
AGES = [None, -1, 0, 14, 15, 30, 31, 64, 100, 120, 121, 1990, 2**31 - 1]
COUNTS = [None, 0, 0, 1, 1, 2, 9, 11, 30, -3, 2**31 - 1, -(2**31)]
RATIOS = [
    None,
    *map(Decimal, ("0", "0", "0.0001", "0.25", "1", "1.0001", "-0.5", "999999.9999")),
]
EMPLOYERS = [None, "", " ", "DV1", "DV1", " dv1 ", "DV2", "đv2", "ĐV2"]
REPLIES = [
    *(
        None,
        "",
        " ",
        "null",
        "[1]",
        "<html>a, b</html>",
        ' lead, "quote" \\ \\" trail ',
        '"',
        '""',
    ),
    '{"periods":[{"unit":"DV1","from":"01/2020","to":"02/2020","wage":5},{"unit":null}]}',
    '{"periods":[\n {"unit":"a\\"b","wage":"0042"},\n {"wage":"n/a"},{"wage":-1},{"wage":1.5}]}\n',
    '{"periods":[{"Unit":"DV1","wage":1234567890123456789},{"wage":999999999999999999}]}',
    '{"periods":[{"unit":"DV1"}]',
    '{"periods":[{"unit":"DV1"}],"code":2',
    '{"periods":[{"unit":"DV1"}]} and more',
    '[{"periods":[{"unit":"DV1"}]}]',
    "{'periods':[{'unit':'DV1'}]}",
    '{"Periods":[{"unit":"DV1"}]}',
    '{"periods":null}',
    '{"periods":[]}',
]
CELLS = {
    BIGINT: ["", '""', " 7", "7.0", "1.2346E+10", "NULL", "9" * 20, "+8", "-9", '"10"'],
    INT: ["", "x", "3 năm", "2147483648", "-2147483648", "1.5", " ", "007"],
    RATIO: [
        "",
        "0.00005",
        "0.12344",
        "-0.00005",
        "12%",
        "1000000",
        "999999.99995",
        ".5",
        "N/A",
    ],
    TEXT: ["", '""', " ", '"a, b"', '"say \\"hi\\""', "\t", "#"],
    TIME: [
        *(
            "",
            "chưa có",
            "15/01/2025 10:30",
            "2025-02-30",
            "2025-01-15",
            "2025-01-15T10:30:00Z",
        ),
        *(
            "2025-01-15T10:30:00+07:00",
            "2025-01-15 10:30:00.123456",
            "2025-03-09 02:30:00",
        ),
    ],
}
FILE_NAMES = ["a.csv", "b 1+1=2.csv", "c/ồ%41*~.csv", "_d.csv"]


def frame(spark: SparkSession, schema: StructType, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def csv_line(**cells: object) -> str:
    """Build a CSV line for one record, leaving omitted fields empty."""
    return ",".join(str(cells.get(name, "")) for name in RECORD_COLUMNS)


def delivery(lines: Iterable[str], file_name: str = "a.csv") -> list[dict]:
    """Return the archive rows for one CSV file: the header followed by ``lines``."""
    numbered = enumerate([HEADER, *lines], start=1)
    return [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for line_no, text in numbered
    ]


def write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for table, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, rows_by_table.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table by sampling the edge-case values above."""
    rng = Random(seed)
    persons = [
        _random_person(rng) | {"batch_no": rng.choice([-1, 0, 7])} for _ in range(200)
    ]
    forms = [
        _random_person(rng)
        | {"intake_id": intake_id, "nghe_nghiep": rng.choice(OCCUPATIONS)}
        for intake_id in rng.sample(range(-50, 500), 150)
    ]
    provinces = [
        ("01", "One", "North", "02"),
        ("1", "One again", "South", "03"),
        ("02", "Two", "North", "03"),
        ("03", "Three", "South", "XX"),
        ("XX", "Nowhere", "West", "01"),
    ]
    return {
        "insurance_records": _with_duplicates(
            rng, [_random_record(rng, i) for i in range(-20, 400)]
        ),
        "insurance_csv": [
            line
            for name in FILE_NAMES
            for line in delivery(
                _with_duplicates(rng, [_random_line(rng) for _ in range(60)]), name
            )
        ],
        "insured_persons": _with_duplicates(rng, persons),
        "person_intake": forms,
        "person_changes": _with_duplicates(
            rng, [_random_request(rng, i) for i in range(90)]
        ),
        "provinces": [
            dict(zip(PROVINCE_SCHEMA.names, row, strict=True)) for row in provinces
        ],
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _with_duplicates(rng: Random, rows: list) -> list:
    """Return the rows shuffled, with random duplicates and one heavily duplicated row."""
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 10)
        + [rng.choice(rows)] * (len(rows) // 3)
    )
    rng.shuffle(rows)
    return rows


def _random_number(rng: Random) -> str | None:
    return HOT_NUMBER if rng.random() < 1 / 3 else rng.choice(NUMBERS)


def _time(rng: Random):
    """Return a random timestamp at or near a cutoff, DST transition or exact gap boundary."""
    day = rng.choice(
        ["1969-12-31", "2023-07-01", "2024-01-01", "2024-07-01", "2024-11-03"]
    )
    minutes = rng.choice([0, 0, 30, 60, 90, 330, 390, 1440])
    return utc(day) + timedelta(minutes=minutes, microseconds=rng.choice([-1, 0, 0, 1]))


def _random_record(rng: Random, record_id: int) -> dict:
    values_by_type = {TEXT: MONTHS, INT: COUNTS, RATIO: RATIOS}
    row = {
        f.name: rng.choice(values_by_type[f.dataType])
        for f in RECORD_SCHEMA
        if f.dataType in values_by_type
    }
    insurance_number = _random_number(rng)
    worker_id = (
        NUMBERS.index(insurance_number)
        if insurance_number in NUMBERS
        else rng.randrange(100, 120)
    )
    return row | {
        "id": record_id,
        "nld_id": rng.choice([None, worker_id + 1, -worker_id, *[worker_id] * 5]),
        "so_so_bhxh": insurance_number,
        "den_ngay": rng.choice(DAYS),
        "dd_ma_don_vi": rng.choice(EMPLOYERS),
        "raw_response": rng.choice(REPLIES),
        "created_at": _time(rng) if rng.random() < 0.9 else None,
    }


def _random_line(rng: Random) -> str:
    if rng.random() < 0.1:
        return rng.choice(["", "  ", "\t", HEADER, "-- note --", "# note", ",", '""'])
    valid_values = {
        BIGINT: str(rng.randrange(10**9)),
        INT: "1",
        RATIO: "0.5",
        TEXT: "text",
    }
    valid_values[TIME] = f"{_time(rng):%Y-%m-%d %H:%M:%S.%f}"
    cells = [valid_values[field.dataType] for field in RECORD_SCHEMA]
    cells[2] = (_random_number(rng) or "").replace("\n", "")
    for i in rng.choices([1, 49, 41, *range(3, 50, 4)], k=rng.randrange(3)):
        cells[i] = rng.choice(CELLS[RECORD_SCHEMA[i].dataType])
    num_fields = rng.choice([*[50] * 8, 3, 49, 51, 52])
    return ",".join([*cells, "", "extra"][:num_fields])


def _random_person(rng: Random) -> dict:
    return {
        "so_so_bhxh": _random_number(rng),
        "ho_ten": rng.choice(NAMES),
        "gioi_tinh": rng.choice([None, "", "M", "F", "m", "Nữ"]),
        "ma_tinh": rng.choice(CODES),
        "tuoi": rng.choice(AGES),
    }


def _random_request(rng: Random, change_id: int) -> dict:
    return _random_person(rng) | {
        "change_id": change_id,
        "batch_no": rng.choice([0, 2, 3]),
        "changed_at": _time(rng),
        "change_type": rng.choice(
            ["insert", "update", "update", "delete", "DELETE", "note"]
        ),
    }
