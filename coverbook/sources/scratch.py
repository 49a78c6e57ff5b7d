"""Work folders on the shared storage that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from coverbook.sources.files import ManagedFolder

_run_folders: dict[tuple[str, str], str] = {}


def shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    root = shared_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    if run_key not in _run_folders:
        run_dir = ManagedFolder(spark, root, "coverbook-")
        run_dir.discard_on_exit()
        _run_folders[run_key] = run_dir.path
    return f"{_run_folders[run_key]}/{label}-{uuid4().hex}"


def materialize(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, it
    also allows downstream column pruning and gives the optimizer accurate size statistics.
    """
    spark = frame.sparkSession
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_bucketed(frame: DataFrame, key: str, label: str) -> DataFrame:
    """Like :func:`materialize`, but bucket and sort by ``key`` so joins on it do not reshuffle."""
    spark = frame.sparkSession
    table_name = f"coverbook_{uuid4().hex}"
    bucket_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = (
        frame.repartition(bucket_count, key)
        .write.bucketBy(bucket_count, key)
        .sortBy(key)
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, label))
    # Spark only gets bucketing metadata from the catalog. The entry can be dropped once resolved.
    bucketed_df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed_df


@contextmanager
def staged(frame: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but clean up on context exit so repeated calls leave no files.

    The staged copy is read with ``spark`` if given. This moves a micro-batch out of its streaming
    session, where adaptive query execution is disabled.
    """
    spark = spark or frame.sparkSession
    staging_dir = ManagedFolder(spark, shared_root(spark), "coverbook-staged-")
    try:
        frame.write.parquet(staging_dir.path)
        yield spark.read.schema(frame.schema).parquet(staging_dir.path)
    finally:
        staging_dir.discard()
