"""Streaming file sources and a query runner with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from coverbook.sources.csv import scan_deliveries
from coverbook.sources.scratch import staged
from coverbook.tables import Batch, VersionedTable

BatchHandler = Callable[[DataFrame, Batch], object]

# Maximum segments per snapshot of a table updated by a stream, regardless of the batch count.
MAX_LIVE_SEGMENTS = 8


def csv_stream(
    spark: SparkSession, inbox: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream typed rows from the CSV delivery files that arrive under ``inbox``."""
    return scan_deliveries(_create_stream_reader(spark), inbox, schema, options)


def parquet_stream(
    spark: SparkSession, inbox: str, schema: StructType, **options: str
) -> DataFrame:
    """Stream rows from the Parquet files that arrive under ``inbox``."""
    return _create_stream_reader(spark).schema(schema).options(**options).parquet(inbox)


def ensure_live_table(
    spark: SparkSession, location: str, schema: StructType
) -> VersionedTable:
    """Open or create a table that a stream updates on every micro-batch."""
    return VersionedTable.create(
        spark, location, schema, if_not_exists=True, max_segments=MAX_LIVE_SEGMENTS
    )


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries with a given checkpoint location and trigger interval.

    Without an ``interval`` such as ``"1 minute"``, a query processes the available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def append_to(self, df: DataFrame, target: str) -> StreamingQuery:
        """Append to a Parquet directory using Spark's built-in exactly-once file sink."""
        return self._writer(df).format("parquet").start(target)

    def each_batch(self, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Pass each micro-batch to ``handler`` with an identifier that is stable across retries."""
        return self._start(self._writer(df), handler)

    def upsert_into(
        self, aggregated_df: DataFrame, table: VersionedTable, key: str
    ) -> StreamingQuery:
        """Upsert a streaming aggregation into ``table`` by ``key``, writing only changed rows."""

        def upsert_batch(updates_df: DataFrame, batch: Batch) -> None:
            with staged(updates_df, aggregated_df.sparkSession) as staged_df:
                table.replace_keys(staged_df.select(key), staged_df, batch)

        return self._start(
            self._writer(aggregated_df).outputMode("update"), upsert_batch
        )

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream.option("checkpointLocation", self.checkpoint)
        if self.interval:
            return writer.trigger(processingTime=self.interval)
        return writer.trigger(availableNow=True)

    def _start(self, writer: DataStreamWriter, handler: BatchHandler) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Both the query id and the batch ids are stable for the lifetime of the checkpoint.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            handler(
                batch_df,
                Batch(
                    f"stream-{query_id or self.checkpoint}", batch_id, redoable=False
                ),
            )

        return writer.foreachBatch(process_batch).start()


def _create_stream_reader(spark: SparkSession) -> DataStreamReader:
    # By default, Spark skips files more than a week older than the latest file it has seen.
    return spark.readStream.options(recursiveFileLookup="true", maxFileAge="36500d")
