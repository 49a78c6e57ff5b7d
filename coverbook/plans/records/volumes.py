"""Distribution of raw records by insurance number, hash bucket and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.buckets import BUCKET_COLUMN, BUCKET_COUNT, hash_bucket
from coverbook.functions.dates import utc_date
from coverbook.operators.cleaning import drop_null_rows
from coverbook.operators.skew import find_frequent_values
from coverbook.schemas import INSURANCE_NUMBER
from coverbook.sources.inputs import InputTables

# 2 ** 14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_bucket_stats(
    records: DataFrame, num_buckets: int = BUCKET_COUNT
) -> DataFrame:
    """Return each hash bucket's row count, distinct insurance number count and most frequent number."""
    number_counts = (
        drop_null_rows(records, [INSURANCE_NUMBER])
        .groupBy(F.trim(INSURANCE_NUMBER).alias("number"))
        .count()
    )
    bucket_stats = number_counts.groupBy(
        hash_bucket("number", num_buckets).alias(BUCKET_COLUMN)
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("number_count"),
        F.min_by("number", F.struct(-F.col("count"), "number")).alias("top_number"),
        F.max("count").alias("top_number_rows"),
    )
    all_buckets = records.sparkSession.range(num_buckets).select(
        F.col("id").cast("int").alias(BUCKET_COLUMN)
    )
    # Safe to broadcast: the stats have at most one row per bucket.
    return all_buckets.join(F.broadcast(bucket_stats), BUCKET_COLUMN, "left").fillna(0)


def estimate_distinct_numbers(records: DataFrame) -> DataFrame:
    """Count rows and estimate distinct insurance numbers per UTC month, per year and for ``all``.

    Builds one HyperLogLog sketch per month, then unions the sketches for the longer periods.
    """
    month = F.date_format(utc_date("created_at"), "yyyy-MM").alias("month")
    # Hash the values first because HLL sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64(INSURANCE_NUMBER), _SKETCH_BITS).alias(
        "sketch"
    )
    by_month = drop_null_rows(records, [INSURANCE_NUMBER, "created_at"]).groupBy(month)
    by_month = by_month.agg(F.count("*").alias("row_count"), sketch)
    periods = F.array("month", F.substring_index("month", "-", 1), F.lit("all"))
    return (
        by_month.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("number_estimate"),
        )
    )


def bucket_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly the archived records would be distributed across the 200 hash buckets."""
    return compute_bucket_stats(InputTables(spark, data_dir).records())


def approx_distinct_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the archive's distinct insurance number count per month, per year and overall."""
    return estimate_distinct_numbers(InputTables(spark, data_dir).records())


def hot_insurance_numbers(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Find hot keys that cause skew: insurance numbers on at least one in ``one_in`` records."""
    hot_keys = find_frequent_values(
        InputTables(spark, data_dir).records(), INSURANCE_NUMBER, one_in
    )
    return hot_keys.withColumnRenamed("row_count", "row_estimate")
