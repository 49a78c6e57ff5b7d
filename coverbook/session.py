"""SparkSession setup for the CLI. Library functions accept any existing session."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

# Static settings that must be set before the session starts.
STARTUP_SETTINGS = {
    # Recording a Python call site per expression slows down building 50-column plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults applied unless overridden by the cluster configuration or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Unlike legacy INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Whole-stage codegen for 50-column records is slow to compile and no faster to run, and the
    # JVM does not JIT-compile methods larger than 8000 bytes.
    "spark.sql.codegen.maxFields": "40",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Listing the 200 bucket directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Streams keep one state row per insurance number, which is too much for the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible object store accessed through ``s3a://`` URIs.

    If no keys are given, the connector uses its default credential provider chain, such as
    environment variables or an instance role. The deployment must supply the connector JARs.
    """

    endpoint: str
    access_key: str | None = field(default=None, repr=False)
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that configure the S3A connector for this store."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return {
            f"spark.hadoop.fs.s3a.{name}": value
            for name, value in options.items()
            if value
        }

    def attach(self, spark: SparkSession) -> None:
        """Configure a running session. Call this before it accesses any bucket in the store."""
        for name, value in self.settings().items():
            spark.conf.set(name.removeprefix("spark.hadoop."), value)


def build_session(
    master: str | None = None,
    store: ObjectStore | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session, with access to ``store`` if given; ``settings`` override all others."""
    builder = SparkSession.builder.appName("coverbook")
    if master:
        builder = builder.master(master)
    overrides = (store.settings() if store else {}) | dict(settings or {})
    spark = builder.config(map=STARTUP_SETTINGS | overrides).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
