"""Build local relations from literal rows. Spark knows their size and needs no Python workers."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_rows(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from ``rows`` whose values already match the types in ``schema``."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def from_values(
    spark: SparkSession, rows: Sequence[Sequence], names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame from ``rows``, inferring each column's type from its values."""
    if not rows or any(len(row) != len(names) for row in rows):
        raise ValueError(
            f"expected one or more rows of {len(names)} values: {', '.join(names)}"
        )
    try:
        columns = [pa.array(values) for values in zip(*rows, strict=True)]
    except pa.ArrowException as error:
        raise ValueError(
            f"a column mixes values of different types: {error}"
        ) from error
    return spark.createDataFrame(pa.table(columns, names=list(names)))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    return from_rows(spark, [], schema)
