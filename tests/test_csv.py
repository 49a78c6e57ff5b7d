"""Tests for CSV reading, writing and validation. All malformed input is synthetic."""

import csv
from collections import Counter
from decimal import Decimal
from pathlib import Path
from random import Random

from pyspark.sql import functions as F

from coverbook.plans.deliveries.quarantine import quarantine
from coverbook.schemas import (
    BIGINT,
    LINE_SCHEMA,
    RATIO,
    RECORD_SCHEMA,
    TEXT,
    TIME,
    build_schema,
)
from coverbook.sources.csv import (
    read_csv,
    read_standard_csv,
    split_line,
    write_standard_csv,
)
from coverbook.sources.deliveries import (
    filter_data_lines,
    delivery_file_name,
    read_lines,
    restore_files,
)
from coverbook.sources.inputs import InputTables
from coverbook.sources.literals import from_rows
from tests.comparison import to_multiset, utc
from tests.odd_tables import csv_line, delivery, frame

SCHEMA = build_schema(id=BIGINT, text=TEXT, ratio=RATIO, at=TIME)


def test_read_csv_maps_fields_by_position_and_nulls_invalid_values(spark, tmp_path):
    lines = [
        "ANY,HEADER",
        '1," a, \\"b\\" ",0.00005,2025-01-01T07:00:00+07:00',
        "",
        " \t",
        'oops,"",12%,15/01/2025',
        "3,short",
        "4,long,1,2025-01-02,extra",
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    assert set(to_multiset(read_csv(spark, str(tmp_path), SCHEMA))) == {
        (1, ' a, "b" ', Decimal("0.0001"), utc("2025-01-01")),
        (None, None, None, None),
        (3, "short", None, None),
        (4, "long", Decimal(1), utc("2025-01-02")),
    }


def test_wide_lines_parse_as_single_rows_and_are_rejected_only_for_extra_fields(
    spark, tmp_path
):
    commas = "," * 200_000
    long_line = csv_line(
        id=1, nld_id=1, so_so_bhxh=f'"{commas}"', created_at="2025-01-01"
    )
    lines_df = frame(spark, LINE_SCHEMA, delivery([long_line, long_line + commas]))
    parsed_df = read_csv(spark, restore_files(lines_df), RECORD_SCHEMA)
    assert to_multiset(parsed_df.select("id", "so_so_bhxh", "created_at")) == {
        (1, commas, utc("2025-01-01")): 2
    }
    _, rejected_df = quarantine(lines_df, str(tmp_path))
    assert [row.reason for row in rejected_df.collect()] == ["too_many_cells"]


def test_options_override_default_dialect(spark, tmp_path):
    (tmp_path / "in.csv").write_text('h\n1;"a;""b""";2;2025-01-01' + ";" * 30_000)
    parsed_df = read_csv(spark, str(tmp_path), SCHEMA, sep=";", escape='"')
    assert set(to_multiset(parsed_df)) == {(1, 'a;"b"', Decimal(2), utc("2025-01-01"))}


def test_standard_csv_round_trips_through_spark_and_python_readers(spark, tmp_path):
    rng = Random(2)
    chars = [
        '"',
        '"',
        "\\",
        ",",
        "\n",
        "\t",
        " ",
        "#",
        "'",
        "a",
        "ố",
        "😀",
        "\ufeff",
        "\u2028",
    ]
    texts = ["".join(rng.choices(chars, k=rng.randrange(1, 7))) for _ in range(5_000)]
    timestamp = utc("1969-12-31 23:59:59.999999")
    texts.append('"x' * 99_999)
    rows = [(i, text, Decimal("-0.0001"), timestamp) for i, text in enumerate(texts)]
    write_standard_csv(from_rows(spark, rows, SCHEMA), str(tmp_path), rows_per_file=400)
    assert to_multiset(read_standard_csv(spark, str(tmp_path), SCHEMA)) == Counter(rows)

    csv.field_size_limit(10**6)
    actual = {}
    for path in tmp_path.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            text_by_id = {int(row["id"]): row["text"] for row in csv.DictReader(file)}
        assert len(text_by_id) <= 400
        actual |= text_by_id
    assert actual == {row[0]: row[1] for row in rows}


def test_split_line_handles_very_long_fields(spark):
    long_field = '"' + 'a,\\"' * 100_000 + '"'
    lines_df = from_rows(spark, [(f"1,{long_field},",)], build_schema(line=TEXT))
    assert lines_df.select(split_line("line")).first()[0] == ["1", long_field, ""]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "long 1+1%.csv": [f"line {i}" * (i % 3) for i in range(500)],
        "b.csv": ["x", "y"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    assert to_multiset(read_lines(spark, str(tmp_path))) == Counter(expected)


def test_restore_files_chunks_large_delivery_and_preserves_file_name(spark, tmp_path):
    lines_df = frame(
        spark, LINE_SCHEMA, delivery([csv_line(id=i) for i in range(35)], "a b.csv")
    )
    restored_dir = restore_files(lines_df, str(tmp_path), lines_per_piece=10)
    assert len(list(Path(restored_dir).glob("*/*.txt"))) == 4
    parsed_df = read_csv(spark, restored_dir, RECORD_SCHEMA).select(
        delivery_file_name(), "id"
    )
    assert to_multiset(parsed_df) == Counter(("a b.csv", i) for i in range(35))


def test_restored_lines_are_unchanged(spark, tmp_path):
    lines = delivery(["\t", "", ' "a", b ', "  "])
    (file,) = Path(restore_files(frame(spark, LINE_SCHEMA, lines), str(tmp_path))).glob(
        "*/*.txt"
    )
    assert file.read_text().splitlines() == [line["line_text"] for line in lines]


def test_every_data_line_is_accepted_or_rejected(spark, odd_dir, tmp_path):
    lines_df = InputTables(spark, odd_dir).csv_lines()
    accepted_df, rejected_df = quarantine(lines_df, str(tmp_path))
    key_columns = ["file_name", "line_no"]
    assert accepted_df.count() > 0 and rejected_df.count() > 0
    output_keys = to_multiset(accepted_df.select(key_columns)) + to_multiset(
        rejected_df.select(key_columns)
    )
    assert output_keys == to_multiset(filter_data_lines(lines_df).select(key_columns))
    accepted_dir = restore_files(lines_df.join(accepted_df, key_columns, "left_semi"))
    assert to_multiset(accepted_df.drop(*key_columns)) == to_multiset(
        read_csv(spark, accepted_dir, RECORD_SCHEMA)
    )
    assert accepted_df.where(F.isnull("id") | F.isnull("created_at")).isEmpty()
