"""Ranking and ordered sampling without sorting a large group or the whole table in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverbook.operators.skew import lookup_join
from coverbook.operators.sliced_window import SlicedWindow, row_number, running_sum
from coverbook.sources.scratch import materialize


def rank_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str = "rank",
) -> DataFrame:
    """Add a 1-based row number per key, in descending ``order_by`` order with nulls last."""
    return (
        SlicedWindow.fit(df, keys, order_by)
        .reversed()
        .apply(df, **{output_col: row_number()})
    )


def shared_rank(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    descending: bool = False,
) -> DataFrame:
    """Add SQL's ``rank``: 1 plus the number of the key's rows whose ``value_col`` sorts earlier.

    Only distinct values are ranked, so any number of tied rows costs the same as one row.
    """
    group_cols = [*keys, value_col]
    value_counts = materialize(
        df.groupBy(*group_cols).agg(F.count("*").alias("_ties")), "ties"
    )
    window = SlicedWindow.fit(value_counts, keys, [value_col])
    if descending:
        window = window.reversed()
    cumulative = window.apply(value_counts, _reached=running_sum(F.col("_ties")))
    ranks = cumulative.select(
        *group_cols, (F.col("_reached") - F.col("_ties") + 1).alias(output_col)
    )
    return lookup_join(df, ranks, group_cols, match_nulls=True)


def stratified_hash_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in_n: int
) -> DataFrame:
    """Sample ``1 / one_in_n`` of each stratum's distinct ids, rounded up, in SHA-256 order.

    Returns both columns with ``draw_no`` and ``stratum_size``. Digests are uniformly distributed,
    so their prefixes split a stratum into even buckets. Cumulative bucket counts show where the
    sample size is reached, and only the buckets up to that point are sorted.
    """
    digest = F.sha2(id_col, 256)
    ids = (
        df.select(stratum_col, id_col)
        .distinct()
        .withColumn("_range", digest.substr(1, 3))
    )
    stratum_window = Window.partitionBy(stratum_col)
    buckets = ids.groupBy(stratum_col, "_range").count()
    buckets = buckets.select(
        F.struct(stratum_col, "_range").alias("_group"),
        (F.sum("count").over(stratum_window.orderBy("_range")) - F.col("count")).alias(
            "_before"
        ),
        F.sum("count").over(stratum_window).alias("stratum_size"),
    )
    selected = buckets.where(F.col("_before") * one_in_n < F.col("stratum_size"))
    candidates = ids.withColumn("_group", F.struct(stratum_col, "_range")).join(
        selected, "_group"
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy("_group").orderBy(digest)
    )
    ranked = candidates.select(
        stratum_col, id_col, rank.alias("draw_no"), "stratum_size"
    )
    return ranked.where((F.col("draw_no") - 1) * one_in_n < F.col("stratum_size"))
