"""Test the CLI, session config and scratch directories. People and credentials are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from coverbook.cli import build_parser, execute
from coverbook.schemas import PERSON_COLUMNS
from coverbook.session import ObjectStore
from coverbook.sources.deliveries import HEADER
from coverbook.sources.scratch import materialize, shared_root, staged
from tests.odd_tables import csv_line


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner. Pass ``rows=True`` to collect the rows written to ``--output``."""

    def run(*args, rows=False):
        output_path = str(tmp_path / "output")
        execute(
            spark, build_parser().parse_args(["--output", output_path, *map(str, args)])
        )
        return spark.read.parquet(output_path).collect() if rows else None

    return run


@pytest.fixture
def inbox(tmp_path):
    fields = {"nld_id": 7, "so_so_bhxh": "A", "created_at": "2025-01-01"}
    lines = [csv_line(id=record_id, **fields) for record_id in (1, 2, "3.0")]
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "raw.csv").write_text("\n".join([HEADER, *lines]))
    return tmp_path / "inbox"


def test_dataset_commands(spark, command, inbox, tmp_path, capsys):
    command("load-bronze", inbox, tmp_path / "bronze")
    assert "raw_rows=3, clean_rows=1" in capsys.readouterr().out
    command("refine", tmp_path / "bronze", tmp_path / "refined")
    command("export-csv", tmp_path / "refined", tmp_path / "export")
    assert spark.read.csv(str(tmp_path / "export"), header=True).first()[:3] == (
        "2",
        "7",
        "A",
    )
    assert command("count", inbox, rows=True) == [(3, 1)]
    assert command("count", inbox, "--csv", "header=false", rows=True) == [(4, 1)]
    command("load-bucketed", inbox, tmp_path / "masters", "--buckets", 4)
    assert (
        command("lookup", tmp_path / "masters", "A", "--buckets", 4, rows=True)[0].id
        == 2
    )
    (rejected,) = command("check-lines", inbox, tmp_path / "checked", rows=True)
    assert (rejected.file_name, rejected.line_no, rejected.bad_column) == (
        "raw.csv",
        4,
        "id",
    )
    assert command("repair-lines", inbox, rows=True)[0].id == 3
    command("store-archive", tmp_path / "output", tmp_path / "unique")
    command("merge-delivery", inbox, tmp_path / "unique")
    assert spark.read.parquet(str(tmp_path / "unique")).first().id == 3


def test_table_commands(command, tmp_path, small_dir):
    warehouse = tmp_path / "warehouse"
    table = tmp_path / "warehouse/insurance/masters"
    command("create-table", warehouse)
    command(
        "insert", table, "('N1', 'An', 'M', '01', 25), ('N10', 'Binh', 'F', '02', 31)"
    )
    command("delete", table, "SO_SO_BHXH = 'N1'")
    command("update", table, 'SO_SO_BHXH = "N10"', 'HO_TEN = "Chi"', "tuoi=tuoi + 1")
    command("append", table, f"{small_dir}/insured_persons.parquet")
    command("rollback", table, 3)
    command("add-column", table, "nghe_nghiep", "string")
    assert command("read", table, rows=True) == [("N10", "Chi", "F", "02", 32, None)]
    assert len(command("read", table, "--snapshot", 1, rows=True)) == 2
    assert len(command("read", table, "--as-of", "2999-01-01", rows=True)) == 1
    assert {
        row.change for row in command("changes", table, "--since", 4, rows=True)
    } == {"removed"}
    command("compact", table, "--expire-before", 4)
    assert sorted(
        row.snapshot_id for row in command("snapshots", table, rows=True)
    ) == [4, 5]
    query = "SELECT ho_ten, (SELECT count(*) FROM masters_snapshots) AS n FROM masters"
    assert command("query", warehouse, query, rows=True) == [("Chi", 2)]
    pinned_rows = command(
        "query", warehouse, "SELECT * FROM old", "--pin", "old=masters@4", rows=True
    )
    assert set(pinned_rows) == set(command("read", table, "--snapshot", 4, rows=True))
    assert len(command("back-up", table, tmp_path / "backup", rows=True)) == 2
    assert len(command("refresh-summary", table, tmp_path / "summary", rows=True)) == 1


def test_partitioned_table_commands(command, tmp_path):
    table = tmp_path / "warehouse/insurance/masters_by_province"
    command("create-partitioned-table", tmp_path / "warehouse")
    command("insert", table, "('N1', 'An', 'M', 01, 25), ('N2', NULL, 'F', 03, NULL)")
    assert sorted(row.ma_tinh for row in command("read", table, rows=True)) == [1, 3]
    command("replace-partitions", table, tmp_path / "output")
    command("erase", table, tmp_path / "output")
    columns = sorted(command("list-tables", tmp_path / "warehouse", rows=True))
    assert [(row.column_name, row.row_count) for row in columns] == [
        (c, 0) for c in PERSON_COLUMNS
    ]


def test_intake_form_and_change_request_commands(command, tmp_path, odd_dir):
    table = tmp_path / "insurance/masters"
    forms_path = f"{odd_dir}/person_intake.parquet"
    command("create-table", tmp_path)
    command(
        "append-valid-forms",
        table,
        forms_path,
        f"{odd_dir}/provinces.parquet",
        tmp_path / "bad",
    )
    command("merge-forms", table, forms_path)
    command(
        "apply-requests",
        table,
        f"{odd_dir}/person_changes.parquet",
        tmp_path / "ledger",
    )
    command("drop-copies", table)
    operations = [
        row.operation for row in sorted(command("snapshots", table, rows=True))
    ]
    assert operations[:5] == ["append", *["overwrite"] * 4]


def test_stream_and_job_commands(spark, command, inbox, tmp_path, small_dir):
    command("stream", "bronze", inbox, tmp_path / "bronze", tmp_path / "progress")
    assert [
        row.id for row in spark.read.parquet(str(tmp_path / "bronze")).collect()
    ] == [2]
    assert len(command("run", "bucket_balance", small_dir, rows=True)) == 200


def test_object_store_includes_credentials_in_settings_but_not_repr():
    store = ObjectStore("http://storage.example:9000", "made-up-user", "made-up-secret")
    assert store.settings() == {
        "spark.hadoop.fs.s3a.endpoint": "http://storage.example:9000",
        "spark.hadoop.fs.s3a.access.key": "made-up-user",
        "spark.hadoop.fs.s3a.secret.key": "made-up-secret",
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "false",
    }
    assert "made-up" not in repr(store)
    assert not any(
        name.endswith(".key") for name in ObjectStore("storage.example").settings()
    )


def test_scratch_data_uses_shared_root_and_staged_data_is_cleaned_up(spark):
    root = shared_root(spark).removeprefix("file:")
    assert all(
        root in path for path in materialize(spark.range(3), "numbers").inputFiles()
    )
    with staged(spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.is_relative_to(root) and staging_dir.exists()
    assert not staging_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))
