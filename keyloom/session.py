"""Build Spark sessions with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Read once at Spark startup; only the caller's settings can override these.
STARTUP_CONFIG = {
    # Jobs run unattended, so the Spark UI is disabled. The event log has the same metrics.
    "spark.ui.enabled": "false",
    # Recording a Python call site for every expression slows down loops that build many plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and loop iterations reuse the same generated classes. These exceed the default
    # codegen cache size, and could not be shared if each streaming run had an isolated session.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
# Applied unless the cluster or the caller sets them.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state never expires, so store it off-heap and use changelog checkpointing.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 2**20
# An additional partition per core only pays off above this much input per partition.
_INPUT_BYTES_PER_FULL_PARTITION = 16 * 2**20


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session. Master, memory and ``spark.checkpoint.dir`` come from the cluster."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def session_for_input_size(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone the session and cap its shuffle partitions based on the input size.

    A streaming query opens and commits one state store per partition in every micro-batch, and
    cannot coalesce small partitions as batch queries do.
    """
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    cores = spark.sparkContext.defaultParallelism
    per_core = 1 + input_bytes // (cores * _INPUT_BYTES_PER_FULL_PARTITION)
    partitions = min(2 + input_bytes // _INPUT_BYTES_PER_PARTITION, cores * per_core)
    session.conf.set(
        _SHUFFLE_PARTITIONS, min(partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    )
    return session
