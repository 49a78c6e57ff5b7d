"""Tests that sliced windows match native Spark windows while splitting hot keys across tasks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverbook.operators import sliced_window as sliced
from coverbook.operators.ranking import rank_versions, shared_rank
from coverbook.operators.sliced_window import SLICE_COLUMN, SlicedWindow
from coverbook.schemas import INT, TEXT, build_schema
from coverbook.sources.inputs import with_position
from coverbook.sources.literals import from_rows
from tests.comparison import to_multiset, get_final_plan

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def rows(spark):
    rng = Random(3)
    keys = [*["hot"] * 8, *[None] * 6, "", "a", "b", "é", "z"]
    values = [
        (
            rng.choice(keys),
            rng.choice([None, *range(12)]),
            serial,
            rng.choice([*[None] * 40, 1, 5, -2]),
        )
        for serial in range(600)
    ]
    return from_rows(
        spark, values, build_schema(key=TEXT, time=INT, serial=INT, rare=INT)
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by_key", "one_group"])
@pytest.mark.parametrize("descending", [False, True], ids=["ascending", "descending"])
def test_sliced_functions_match_native_window_functions(rows, keys, descending):
    window = SlicedWindow.fit(rows, keys, ["time", "serial"])
    assert window.slice(rows).select(SLICE_COLUMN).distinct().count() > 10
    actual_df = (window.reversed() if descending else window).apply(
        rows,
        place=sliced.row_number(),
        total=sliced.running_sum(F.col("serial")),
        most=sliced.running_max(F.col("rare")),
        filled=sliced.last_non_null(F.col("rare")),
        before=sliced.previous_row("rare"),
        after=sliced.next_row("serial"),
    )
    direction = F.desc if descending else F.asc
    native_window = Window.partitionBy(*keys).orderBy(
        direction("time"), direction("serial")
    )
    expected_df = rows.select(
        "serial",
        F.row_number().over(native_window),
        F.sum("serial").over(native_window),
        F.max("rare").over(native_window),
        F.last("rare", ignorenulls=True).over(native_window),
        F.lag("rare").over(native_window),
        F.lead("serial").over(native_window),
    )
    columns = [
        "serial",
        "place",
        "total",
        "most",
        "filled",
        "before.rare",
        "after.serial",
    ]
    assert to_multiset(actual_df.select(columns)) == to_multiset(expected_df)


def test_hot_key_is_split_into_small_slices(spark):
    df = spark.range(90_000).withColumn("key", F.when(F.col("id") % 3 > 0, F.col("id")))
    window = SlicedWindow.fit(df, ["key"], ["id"])
    max_size = (
        window.slice(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_size < 30_000 / 4


def test_duplicate_rows_are_sliced_and_ranked_without_gaps(spark, tmp_path):
    path = str(tmp_path / "copies")
    duplicates_df = spark.range(0, 9_000, 1, 2).select(
        F.lit("k").alias("key"), F.lit(1).alias("at")
    )
    duplicates_df.write.parquet(path)
    df = with_position(spark.read.parquet(path))
    slice_counts_df = (
        SlicedWindow.fit(df, ["key"], ["at"]).slice(df).groupBy(SLICE_COLUMN).count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 9_000 / 8
    ranks = rank_versions(df, ["key"], ["at"]).toArrow()["rank"].to_pylist()
    assert sorted(ranks) == list(range(1, 9_001))


def test_slice_boundaries_are_constant_folded(spark):
    df = spark.range(1_000).withColumn("key", F.lit(0))
    plan = get_final_plan(rank_versions(df, ["key"], ["id"]))
    assert SLICE_COLUMN in plan
    assert "from_json" not in plan and "sort_array" not in plan


def test_row_numbers_are_correct_with_thousands_of_slices(spark, configure):
    df = spark.range(40_000).withColumn("key", F.lit(0))
    configure({"spark.sql.shuffle.partitions": "2000"})
    window = SlicedWindow.fit(df, ["key"], ["id"])
    configure({"spark.sql.shuffle.partitions": "8"})
    assert window.slice(df).select(SLICE_COLUMN).distinct().count() > 5_000
    assert (
        window.apply(df, place=sliced.row_number()).where("place <> id + 1").isEmpty()
    )


def test_uses_native_window_without_hot_keys(spark):
    df = spark.range(1_000).withColumn("key", F.col("id"))
    assert "Join" not in get_final_plan(rank_versions(df, ["key"], ["id"]))


@pytest.mark.parametrize("descending", [False, True], ids=["ascending", "descending"])
def test_shared_rank_matches_native_rank(rows, descending):
    native_window = Window.partitionBy("key").orderBy(
        F.desc("time") if descending else F.asc("time")
    )
    expected_df = rows.withColumn("rank", F.rank().over(native_window))
    assert to_multiset(
        shared_rank(rows, ["key"], "time", "rank", descending)
    ) == to_multiset(expected_df)
