"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook import schemas

# A deterministic salt that differs between duplicate rows, so they can be spread across tasks.
POSITION = "_position"


def with_position(df: DataFrame) -> DataFrame:
    """Add each row's index within its Parquet file as ``POSITION``."""
    return df.withColumn(POSITION, F.col("_metadata.row_index"))


@dataclass(frozen=True)
class InputTables:
    """Lazy scans of the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def records(self) -> DataFrame:
        """Read the archive of typed raw records, with multiple versions per insurance number."""
        return self._scan("insurance_records", schemas.RECORD_SCHEMA)

    def csv_lines(self) -> DataFrame:
        """Read the CSV deliveries, stored as ``file_name``, ``line_no`` and ``line_text``."""
        return self._scan("insurance_csv", schemas.LINE_SCHEMA)

    def persons(self) -> DataFrame:
        """Read the source rows for the person table, each with its ingestion ``batch_no``."""
        return self._scan("insured_persons", schemas.INSURED_PERSON_SCHEMA)

    def forms(self) -> DataFrame:
        """Read registration forms: a sequential ``intake_id``, person columns and an occupation."""
        return self._scan("person_intake", schemas.FORM_SCHEMA)

    def requests(self) -> DataFrame:
        """Read the monthly batches of requests to insert, update or delete persons."""
        return self._scan("person_changes", schemas.REQUEST_SCHEMA)

    def provinces(self) -> DataFrame:
        """Read the province code lookup table, including regions and planned mergers."""
        return self._scan("provinces", schemas.PROVINCE_SCHEMA)

    def _scan(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
