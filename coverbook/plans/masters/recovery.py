"""Recovery check that a cancelled load can be safely rerun on the cluster's own storage."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from functools import partial
from time import sleep
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverbook.functions.buckets import BUCKET_COLUMN
from coverbook.plans.masters.cleaning import clean_masters
from coverbook.plans.masters.loads import load_bucketed, get_master_dataset
from coverbook.schemas import INSURANCE_NUMBER
from coverbook.sources.deliveries import restore_files
from coverbook.sources.files import Storage
from coverbook.sources.inputs import InputTables
from coverbook.sources.scratch import scratch_path

_POLL_SECONDS = 0.02
_MAX_ATTEMPTS = 5


def summarize_buckets(masters: DataFrame) -> DataFrame:
    """Return each bucket's row count, distinct number count and id range, for comparing loads."""
    return masters.groupBy(BUCKET_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(INSURANCE_NUMBER).alias("number_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def cancel_once_writing(
    spark: SparkSession, target: str, load: Callable[[], object]
) -> bool:
    """Run ``load`` and cancel it as soon as a task starts writing to ``target``.

    Returns whether the load was interrupted; a very small load may finish first.
    """
    sc = spark.sparkContext
    storage = Storage(spark, target)
    group = uuid4().hex

    def run_load() -> None:
        sc.setJobGroup(group, f"load to {target}, to be cancelled")
        load()

    def is_writing() -> bool:
        """Check for files in any new directory, since staging paths vary by output committer."""
        new_names = (
            name for name in storage.list_names(target) if name not in existing_names
        )
        return any(storage.holds_files(f"{target}/{name}") for name in new_names)

    existing_names = set(storage.list_names(target))
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(run_load)
        while not is_writing():
            if wait([future], timeout=_POLL_SECONDS).done:
                future.result()
                return False
        sc.cancelJobGroup(group)
    _await_tasks(spark, group)
    return future.exception() is not None


def rerun_bucketed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cancel the CSV load as it overwrites the archive's masters, rerun it and summarize buckets.

    The summary matches an uninterrupted load: no stale, partial or duplicate data remains.
    Raises ``RuntimeError`` if a non-empty load was never interrupted, as recovery went untested.
    """
    dataset = get_master_dataset(spark, scratch_path(spark, "masters"))
    dataset.replace(clean_masters(spark, data_dir))
    source = restore_files(InputTables(spark, data_dir).csv_lines())
    load = partial(load_bucketed, spark, source, dataset.uri)
    interrupted = any(
        cancel_once_writing(spark, dataset.uri, load) for _ in range(_MAX_ATTEMPTS)
    )
    if load().clean_rows and not interrupted:
        raise RuntimeError(
            f"the load ended {_MAX_ATTEMPTS} times before it could be interrupted"
        )
    return summarize_buckets(dataset.read())


def _await_tasks(spark: SparkSession, group: str) -> None:
    """Wait for cancelled tasks, which briefly outlive their job and must not overlap the rerun."""
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(group)))
    stage_ids = [stage_id for job in jobs for stage_id in job.stageIds]
    while any(
        info and info.numActiveTasks for info in map(tracker.getStageInfo, stage_ids)
    ):
        sleep(_POLL_SECONDS)
