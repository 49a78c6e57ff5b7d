"""Helpers for comparing DataFrames with DuckDB query results and plain Python rows."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        return connection.sql(sql).to_arrow_table()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return a multiset of row tuples, with UTC timestamps and floats to 12 significant digits."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    columns = [map(_normalize_value, column.to_pylist()) for column in table.columns]
    return Counter(zip(*columns, strict=True))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` and the DuckDB result have the same column names, types and rows."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus, as {extra[:2]}; {len(missing)} missing, as {missing[:2]}"


def get_final_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_parquet_files(folder: str) -> set[Path]:
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return set(Path(urlparse(folder).path).rglob("*.parquet"))


def utc(text: str) -> datetime:
    """Parse an ISO date or timestamp as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.12g}")
    return value.astimezone(UTC) if isinstance(value, datetime) else value
