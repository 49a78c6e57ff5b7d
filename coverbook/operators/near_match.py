"""Fuzzy matching of strings at an edit distance of one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NO_DELETION = 0


def find_one_edit_pairs(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Pair each group's non-empty values that differ by one insertion, deletion or substitution.

    Returns ``group_col`` with ``smaller`` and ``larger`` in byte order, one row per pair. A whole
    group is never collected. Instead, each value is keyed by itself and by every single-character
    deletion variant. Two values with the same variant and deletion position differ by a
    substitution, and a variant that is itself a value indicates an insertion. Each variant has at
    most one value per position and character, regardless of group size.
    """
    values = (
        df.where(F.col(value_col) != "")
        .select(group_col, F.col(value_col).alias("text"))
        .distinct()
    )
    positions = values.withColumn(
        "place", F.explode(F.sequence(F.lit(_NO_DELETION), F.length("text")))
    )
    text, pos = F.col("text"), F.col("place")
    variant = F.when(pos == _NO_DELETION, text).otherwise(
        F.overlay(text, F.lit(""), pos, F.lit(1))
    )
    deletion = F.struct(pos, F.substring(text, pos, 1).alias("character"))
    variants = positions.select(
        group_col, variant.alias("rest"), deletion.alias("omission")
    )
    # Nearly all variants are unique. Sorting by hash identifies those without building lists.
    hashed = variants.withColumn("hash", F.xxhash64(group_col, "rest"))
    counted = hashed.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("hash"))
    )
    shared_variants = counted.where(F.col("sharers") > 1).groupBy(
        "hash", group_col, "rest"
    )
    buckets = shared_variants.agg(F.collect_list("omission").alias("filed"))
    exploded = buckets.withColumn("one", F.explode("filed"))
    pairs = exploded.withColumn(
        "other", F.explode(F.filter("filed", _is_one_edit_apart))
    )
    pair = [_restore_value(F.col("one")), _restore_value(F.col("other"))]
    return pairs.select(
        group_col, F.least(*pair).alias("smaller"), F.greatest(*pair).alias("larger")
    )


def _is_one_edit_apart(other: Column) -> Column:
    entry = F.col("one")
    # Inserting a character anywhere in a run of it gives the same value, so count only the end.
    ends_run = other["character"] != F.substring("rest", other["place"], 1)
    is_insertion = (
        (entry["place"] == _NO_DELETION) & (other["place"] != _NO_DELETION) & ends_run
    )
    is_substitution = (entry["place"] == other["place"]) & (
        entry["character"] < other["character"]
    )
    return is_insertion | is_substitution


def _restore_value(deletion: Column) -> Column:
    restored = F.overlay("rest", deletion["character"], deletion["place"], F.lit(0))
    return F.when(deletion["place"] == _NO_DELETION, F.col("rest")).otherwise(restored)
