"""Replay archived data through a streaming job, as in a backfill.

The data lands in an input directory in several deliveries. As under a scheduler, the job restarts
for each delivery and stops once it has caught up, so it must recover all state from its checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from coverbook.schemas import RECORD_SCHEMA
from coverbook.sources.deliveries import restore_files
from coverbook.sources.files import Storage
from coverbook.sources.scratch import scratch_path
from coverbook.streaming.runner import StreamRunner, csv_stream, parquet_stream

NUM_DELIVERIES = 3

# Starts a query that writes a streaming DataFrame to a target path.
StreamJob = Callable[[DataFrame, str, StreamRunner], StreamingQuery]


def replay_rows(df: DataFrame, job: StreamJob) -> str:
    """Replay ``df`` through ``job``, split round-robin to simulate late data; return the target path."""
    spark = df.sparkSession
    staging_dir = scratch_path(spark, "outbox")
    deliveries_df = df.withColumn(
        "delivery", F.monotonically_increasing_id() % NUM_DELIVERIES
    )
    deliveries_df.write.partitionBy("delivery").parquet(staging_dir)
    return _run_replay(
        spark, staging_dir, partial(parquet_stream, spark, schema=df.schema), job
    )


def replay_csv_files(lines_df: DataFrame, job: StreamJob) -> str:
    """Replay all archived CSV files through ``job`` and return the target path."""
    spark = lines_df.sparkSession
    staging_dir = restore_files(lines_df)
    return _run_replay(
        spark, staging_dir, partial(csv_stream, spark, schema=RECORD_SCHEMA), job
    )


def _run_replay(
    spark: SparkSession,
    staging_dir: str,
    read_stream: Callable[[str], DataFrame],
    job: StreamJob,
) -> str:
    storage = Storage(spark, staging_dir)
    input_dir = scratch_path(spark, "inbox")
    target = scratch_path(spark, "target")
    runner = StreamRunner(scratch_path(spark, "checkpoint"))
    storage.make_folder(input_dir)
    partition_dirs = [name for name in storage.list_names(staging_dir) if "=" in name]
    for delivery in range(NUM_DELIVERIES):
        for name in partition_dirs[delivery::NUM_DELIVERIES]:
            storage.move(f"{staging_dir}/{name}", f"{input_dir}/{name}")
        job(read_stream(input_dir), target, runner).awaitTermination()
    return target
