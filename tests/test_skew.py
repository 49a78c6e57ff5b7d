"""Tests for joins and frequency counts on skewed data."""

import pytest
from pyspark.sql import functions as F

from coverbook.operators.skew import find_frequent_values, lookup_join
from tests.comparison import to_multiset, get_final_plan


@pytest.fixture
def rows(spark):
    """Return a DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return spark.range(0, 6_000, 1, 12).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return spark.range(300).select(
        F.nullif("id", F.lit(0)).alias("key"), (-F.col("id")).alias("v")
    )


@pytest.mark.parametrize("match_nulls", [False, True], ids=["plain", "null_safe"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, as_if_large, how, match_nulls):
    right_df = lookup.withColumnRenamed("key", "other")
    condition = F.expr("key <=> other" if match_nulls else "key = other")
    actual_df = lookup_join(rows, lookup, ["key"], how, match_nulls=match_nulls)
    assert "_salt" in get_final_plan(actual_df)
    assert to_multiset(actual_df) == to_multiset(
        rows.join(right_df, condition, how).drop("other")
    )


def test_hot_keys_are_distributed_across_tasks(rows, lookup, as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    joined_df = lookup_join(rows, lookup, ["key"], "left").withColumn(
        "task", F.spark_partition_id()
    )
    tasks_per_key = dict(
        joined_df.groupBy("key").agg(F.count_distinct("task")).collect()
    )
    assert tasks_per_key[7] >= 4 and tasks_per_key[None] >= 4 and tasks_per_key[1] == 1


def test_small_lookup_is_broadcast_without_salting(rows, lookup):
    plan = get_final_plan(lookup_join(rows, lookup, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_rejects_join_type_that_would_duplicate_lookup_rows(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        lookup_join(rows, lookup, ["key"], "full")


@pytest.mark.parametrize(
    "size", [2_000, 200_000], ids=["counted_whole", "nominated_by_sample"]
)
def test_frequent_values_are_exact_at_threshold(spark, size):
    threshold, row_id = size // 20, F.col("id")
    value = (
        F.when(row_id < threshold, -1)
        .when(row_id < 2 * threshold - 1, -2)
        .otherwise(row_id)
    )
    df = spark.range(size + 99).select(F.when(row_id < size, value).alias("value"))
    assert to_multiset(find_frequent_values(df, "value", one_in=20)) == {
        (-1, threshold, size): 1
    }
