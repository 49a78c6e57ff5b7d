"""Read and write Parquet datasets at any file system or object store URI."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverbook.sources.files import ManagedFolder, Storage
from coverbook.sources.literals import empty_frame


def write_parquet(frame: DataFrame, uri: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the whole dataset at ``uri``, including partitions not present in ``frame``."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(uri)


def read_parquet(spark: SparkSession, uri: str, schema: StructType) -> DataFrame:
    """Read a dataset with the given schema, or return an empty DataFrame if it does not exist."""
    if not Storage(spark, uri).exists(uri):
        return empty_frame(spark, schema)
    return spark.read.schema(schema).parquet(uri)


def dataset_exists(spark: SparkSession, uri: str) -> bool:
    """Return whether ``uri`` has any entries other than the hidden ones Parquet readers ignore."""
    return any(
        not name.startswith(("_", ".")) for name in Storage(spark, uri).list_names(uri)
    )


def write_recovery_copy(
    frame: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> ManagedFolder:
    """Write ``frame`` as the only recovery copy under ``root``, in case an overwrite fails.

    The copy survives a failed run, so the next run can resume from it. Return its run-specific
    directory, which the caller should discard once the overwrite succeeds.
    """
    recovery_dir = ManagedFolder(frame.sparkSession, root, "_copy=")
    write_parquet(
        frame.withColumn("_copy", F.lit(recovery_dir.token)),
        root,
        ["_copy", *partition_by],
    )
    return recovery_dir
