"""The person table partitioned by numeric province code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.text import numeric_code
from coverbook.plans.persons.table import (
    NAMESPACE,
    person_rows,
    create_scratch_warehouse,
)
from coverbook.schemas import PARTITIONED_PERSON_SCHEMA, PROVINCE
from coverbook.sources.inputs import InputTables
from coverbook.tables import Snapshot, VersionedTable, Warehouse

PARTITIONED_TABLE_NAME = "masters_by_province"


def with_numeric_province(persons: DataFrame) -> DataFrame:
    """Cast the province code to bigint. Invalid codes become null; no rows are dropped."""
    return persons.withColumn(PROVINCE, numeric_code(PROVINCE))


def create_partitioned_table(
    warehouse: Warehouse, namespace: str = NAMESPACE, name: str = PARTITIONED_TABLE_NAME
) -> VersionedTable:
    """Create the partitioned person table; raise ``FileExistsError`` if it already exists."""
    warehouse.create_namespace(namespace)
    return warehouse.create_table(
        namespace, name, PARTITIONED_PERSON_SCHEMA, [PROVINCE]
    )


def create_partitioned_work_table(persons: DataFrame) -> VersionedTable:
    """Create a partitioned table in shared scratch space with ``persons`` as its first snapshot."""
    table = create_partitioned_table(create_scratch_warehouse(persons.sparkSession))
    table.append(with_numeric_province(person_rows(persons)))
    return table


def recode_provinces(table: VersionedTable, provinces: DataFrame) -> Snapshot | None:
    """Remap merged provinces to their new codes in one snapshot, without following chains."""
    code_mapping = provinces.groupBy(numeric_code(PROVINCE).alias(PROVINCE))
    code_mapping = code_mapping.agg(
        F.min(numeric_code("ma_tinh_moi")).alias("new_code")
    )
    # Filtering this side of the join also enables dynamic partition pruning of other provinces.
    code_mapping = code_mapping.where(F.col("new_code") != F.col(PROVINCE))
    return table.update_from(code_mapping, PROVINCE, {PROVINCE: "new_code"})


def load_province_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the insured persons into the partitioned table and return it."""
    return create_partitioned_work_table(InputTables(spark, data_dir).persons()).read()


def read_one_province(
    spark: SparkSession, data_dir: str, province: int = 1
) -> DataFrame:
    """Load the partitioned table and read one province using partition pruning."""
    return load_province_partitions(spark, data_dir).where(F.col(PROVINCE) == province)


def replace_province_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forms with a dynamic overwrite of their province partitions; return the table."""
    inputs = InputTables(spark, data_dir)
    table = create_partitioned_work_table(inputs.persons())
    table.replace_partitions(with_numeric_province(person_rows(inputs.forms())))
    return table.read()


def move_merged_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the mergers in the province list to the partitioned table and return it."""
    inputs = InputTables(spark, data_dir)
    table = create_partitioned_work_table(inputs.persons())
    recode_provinces(table, inputs.provinces())
    return table.read()
