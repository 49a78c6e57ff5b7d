"""Hash-partitioned Parquet datasets that support reading and updating individual buckets."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coverbook.functions.buckets import BUCKET_COLUMN, BUCKET_COUNT, hash_bucket
from coverbook.schemas import INT, extend_schema
from coverbook.sources.files import Storage
from coverbook.sources.literals import empty_frame
from coverbook.sources.parquet import dataset_exists, read_parquet, write_parquet
from coverbook.sources.sizing import rebalance_for_write

# Parquet readers ignore files whose names start with an underscore.
_LAYOUT_FILE = "_layout"
# Where Spark stages the new partitions of a dynamic overwrite before committing them.
_STAGED_BUCKETS_GLOB = f".spark-staging-*/{BUCKET_COLUMN}=*"


class BucketedDataset:
    """A Parquet dataset with one ``hash_partition=N`` directory per hash bucket of ``key``.

    Files are sorted by key, so a lookup skips other buckets through partition pruning and most of
    its own bucket through row-group statistics. ``schema`` excludes the bucket column.
    """

    def __init__(
        self,
        spark: SparkSession,
        uri: str,
        schema: StructType,
        key: str,
        bucket_count: int = BUCKET_COUNT,
    ):
        self.spark = spark
        self.uri = uri.rstrip("/")
        self.schema = schema
        self.key = key
        self.bucket_count = bucket_count
        self._storage = Storage(spark, self.uri)

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Collect the distinct bucket ids of ``rows`` (at most ``bucket_count`` values)."""
        bucket_ids_df = rows.select(hash_bucket(self.key, self.bucket_count)).distinct()
        return {row[0] for row in bucket_ids_df.collect()}

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default) without listing files in the others."""
        schema = extend_schema(self.schema, **{BUCKET_COLUMN: INT})
        if buckets is None:
            return read_parquet(self.spark, self.uri, schema)
        self.check_layout(for_writing=False)
        requested_dirs = {f"{BUCKET_COLUMN}={bucket}" for bucket in buckets}
        existing_dirs = requested_dirs.intersection(self._storage.list_names(self.uri))
        if not existing_dirs:
            return empty_frame(self.spark, schema)
        paths = [f"{self.uri}/{name}" for name in sorted(existing_dirs)]
        return (
            self.spark.read.schema(schema).option("basePath", self.uri).parquet(*paths)
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole dataset, including any files left by an interrupted write."""
        write_parquet(self._arranged(rows), self.uri, [BUCKET_COLUMN])
        self._note_layout()

    def upsert(self, rows: DataFrame) -> None:
        """Insert ``rows``, replacing existing rows with the same key.

        Only the affected buckets are read and rewritten, once each. The operation is idempotent.
        """
        self.recover()
        if buckets := self.buckets_of(rows):
            unchanged_df = self.read(buckets).join(
                rows.select(self.key), self.key, "left_anti"
            )
            self._overwrite(
                unchanged_df.select(self.schema.names).union(
                    rows.select(self.schema.names)
                )
            )

    def refresh(self, buckets: Collection[int], source_df: DataFrame) -> None:
        """Rebuild the given buckets from ``source_df``, which must be stored elsewhere."""
        self.check_layout()
        filtered_df = source_df.where(
            hash_bucket(self.key, self.bucket_count).isin(sorted(buckets))
        )
        self._overwrite(filtered_df)
        # Dynamic partition overwrite skips buckets with no new rows, so clear those explicitly.
        for bucket in set(buckets) - self.buckets_of(filtered_df):
            if self._storage.exists(
                bucket_dir := f"{self.uri}/{BUCKET_COLUMN}={bucket}"
            ):
                write_parquet(empty_frame(self.spark, self.schema), bucket_dir)

    def recover(self) -> None:
        """Restore from staging any bucket left missing by a writer killed mid-commit."""
        self.check_layout()
        for staged_dir in self._storage.find(self.uri, _STAGED_BUCKETS_GLOB):
            if not self._storage.exists(
                bucket_dir := f"{self.uri}/{staged_dir.split('/')[1]}"
            ):
                self._storage.move(f"{self.uri}/{staged_dir}", bucket_dir)

    def check_layout(self, for_writing: bool = True) -> None:
        """Raise unless existing data has the same bucket count and, for writes, column names."""
        if not self._storage.exists(path := f"{self.uri}/{_LAYOUT_FILE}"):
            if dataset_exists(self.spark, self.uri):
                raise ValueError(
                    f"{self.uri} holds data that is not known to be in buckets"
                )
            return
        layout = json.loads(self._storage.read_text(path))
        if layout["buckets"] != self.bucket_count:
            raise ValueError(
                f"{self.uri} has {layout['buckets']} buckets, not {self.bucket_count}"
            )
        if for_writing and (
            mismatched_columns := set(layout["columns"]) ^ set(self.schema.names)
        ):
            raise ValueError(
                f"{self.uri} belongs to another job: {sorted(mismatched_columns)} differ"
            )

    def _overwrite(self, df: DataFrame) -> None:
        self._note_layout()
        writer = self._arranged(df).write.option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").partitionBy(BUCKET_COLUMN).parquet(self.uri)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        bucket = hash_bucket(self.key, self.bucket_count).alias(BUCKET_COLUMN)
        bucketed_df = rows.select(*self.schema.names, bucket)
        return rebalance_for_write(bucketed_df, [BUCKET_COLUMN]).sortWithinPartitions(
            BUCKET_COLUMN, self.key
        )

    def _note_layout(self) -> None:
        if not self._storage.exists(path := f"{self.uri}/{_LAYOUT_FILE}"):
            layout = {"buckets": self.bucket_count, "columns": self.schema.names}
            self._storage.create_text(path, json.dumps(layout))
