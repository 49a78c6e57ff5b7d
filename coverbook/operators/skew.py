"""Hot key detection and salted joins for skewed data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverbook.schemas import BIGINT, build_schema
from coverbook.sources.literals import from_rows
from coverbook.sources.sizing import fits_broadcast

# A slice is the number of rows that one key may send to one task. Each shuffle partition gets
# several slices to balance partition sizes. Capping the slice count also bounds the size of
# every sample, hot key list and broadcast derived from slices.
SLICES_PER_PARTITION = 4
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16

# Groups smaller than this session setting are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.coverbook.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 1_000


@dataclass(frozen=True)
class SliceSample:
    """A uniform sample in which every ``per_slice`` rows represent one slice of the data."""

    rows: DataFrame
    per_slice: int


def sample_slices(df: DataFrame) -> SliceSample | None:
    """Return a sample of bounded size, or ``None`` if ``df`` is too small to need slicing."""
    conf = df.sparkSession.conf
    total_rows = df.count()
    num_slices = min(
        SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions")),
        total_rows
        // int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
        MAX_SLICES,
    )
    if num_slices < 2:
        return None
    sample_size = min(total_rows, num_slices * SAMPLES_PER_SLICE)
    return SliceSample(
        df.sample(sample_size / total_rows, seed=0), sample_size // num_slices
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    skew_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``lookup``, which has few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Set ``match_nulls`` for a
    null-safe join. A lookup within the session's broadcast threshold is left for Spark to
    broadcast. Otherwise each hot key is salted in proportion to its row count, and its lookup
    rows are replicated for each salt. Hot keys are detected in a sample of ``df``, or of
    ``skew_from`` if a cheaper DataFrame has the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be of type {how!r}")
    join_keys = list(keys)
    if not fits_broadcast(lookup):
        hot_keys = _find_hot_keys(df if skew_from is None else skew_from, keys)
        if hot_keys is not None:
            # Unlike a random number, the partition id gives a retried task the same salts.
            salt = F.spark_partition_id() % F.col("_salts")
            all_salts = F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
            df = (
                _with_salt_counts(df, keys, hot_keys)
                .withColumn("_salt", salt)
                .drop("_salts")
            )
            lookup = (
                _with_salt_counts(lookup, keys, hot_keys)
                .withColumn("_salt", all_salts)
                .drop("_salts")
            )
            join_keys.append("_salt")
    lookup_aliases = {key: f"_lookup_{key}" for key in join_keys}
    equals = F.equal_null if match_nulls else lambda left, right: left == right
    condition = reduce(
        and_, [equals(F.col(key), F.col(lookup_aliases[key])) for key in join_keys]
    )
    joined = df.join(lookup.withColumnsRenamed(lookup_aliases), condition, how)
    return joined.drop("_salt", *lookup_aliases.values())


def find_frequent_values(df: DataFrame, column: str, one_in: int) -> DataFrame:
    """Find the values that account for at least ``1 / one_in`` of the non-null rows.

    Returns ``column`` with the exact ``row_count`` and ``total_rows``. Candidates are the values
    with at least half that share in a sample, about ``2 * one_in`` at most. Only those are
    counted, so the long tail is never shuffled. A frequent value is expected 400 times in the
    sample; the probability that it appears fewer than 200 times and is missed is below 1e-21.
    """
    values = df.select(column).where(F.col(column).isNotNull())
    total_rows = values.count()
    sample_size = min(total_rows, 400 * one_in)
    sample_counts = (
        values.sample(sample_size / max(1, total_rows), seed=0).groupBy(column).count()
    )
    candidates = sample_counts.where(F.col("count") * 2 * one_in >= sample_size).select(
        column
    )
    values = values.join(F.broadcast(candidates), column, "left_semi")
    exact_counts = values.groupBy(column).agg(F.count("*").alias("row_count"))
    frequent = exact_counts.where(F.col("row_count") * one_in >= total_rows)
    return frequent.withColumn("total_rows", F.lit(total_rows).cast("bigint"))


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return hashes and salt counts of keys spanning multiple slices (at most ``MAX_SLICES``)."""
    sample = sample_slices(df.select(F.xxhash64(*keys).alias("_hot")))
    if sample is None:
        return None
    salt_counts = sample.rows.groupBy("_hot").agg(
        F.ceil(F.count("*") / sample.per_slice).alias("_salts")
    )
    # Collect once to avoid resampling: both sides of the join must see the same hot keys.
    hot_keys = salt_counts.where(F.col("_salts") > 1).collect()
    if not hot_keys:
        return None
    return from_rows(
        df.sparkSession, hot_keys, build_schema(_hot=BIGINT, _salts=BIGINT)
    )


def _with_salt_counts(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame
) -> DataFrame:
    joined = df.join(F.broadcast(hot_keys), F.xxhash64(*keys) == F.col("_hot"), "left")
    return joined.withColumn("_salts", F.coalesce("_salts", F.lit(1))).drop("_hot")
