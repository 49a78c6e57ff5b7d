"""Exact column statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField

from coverbook.schemas import INT, TEXT, TIME, build_schema
from coverbook.sources.literals import from_rows


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct counts.

    String columns also get ``blank_count`` (empty or all spaces) and ``max_length``. The table
    is scanned once. Value counts are partially aggregated before the shuffle, so a frequent value
    costs one row per task, and each distinct value is examined only once.
    """
    unpivoted = df.select(
        F.posexplode(F.array(*map(_as_text, df.schema))).alias("at", "value")
    )
    value_counts = unpivoted.groupBy("at", "value").agg(F.count("*").alias("copies"))
    stats = value_counts.groupBy("at").agg(
        F.sum("copies").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("copies"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.sum(F.when(F.trim("value") == "", F.col("copies"))).alias("blank_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    columns = from_rows(
        df.sparkSession,
        [(i, field.name, field.dataType == TEXT) for i, field in enumerate(df.schema)],
        build_schema(at=INT, column_name=TEXT, is_text=BooleanType()),
    )
    # The statistics have one row per column, so they are small enough to broadcast.
    return columns.join(F.broadcast(stats), "at", "left").select(
        "column_name",
        *[
            F.zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ],
        F.when(F.col("is_text"), F.zeroifnull("blank_count")).alias("blank_count"),
        F.when(F.col("is_text"), F.col("max_length")).alias("max_length"),
    )


def _as_text(field: StructField) -> Column:
    """Cast to string, using epoch microseconds for timestamps as DST makes local times repeat."""
    value = F.unix_micros(field.name) if field.dataType == TIME else F.col(field.name)
    return value.cast("string")
