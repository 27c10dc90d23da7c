"""Spark session settings tuned for these jobs. Results do not depend on these settings or the session time zone."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_TIMESTAMP_TYPE_KEY = "spark.sql.parquet.outputTimestampType"

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # An earthquake swarm can put a third of all rows under one join key; splitting it is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew is measured by compressed size, and duplicate rows compress far better than the rest.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # The default INT96 timestamps have no statistics, which prevents row group skipping on time filters.
    _TIMESTAMP_TYPE_KEY: "TIMESTAMP_MICROS",
    # Streaming queries keep one state row per event id indefinitely, so the state outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tremorlake").config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def with_time_statistics(spark: SparkSession) -> Iterator[None]:
    """Ensure that Parquet files written inside the block have timestamp statistics, even if the session uses INT96."""
    if uses_int96 := spark.conf.get(_TIMESTAMP_TYPE_KEY) == "INT96":
        spark.conf.set(_TIMESTAMP_TYPE_KEY, DEFAULT_SPARK_CONF[_TIMESTAMP_TYPE_KEY])
    try:
        yield
    finally:
        if uses_int96:
            spark.conf.set(_TIMESTAMP_TYPE_KEY, "INT96")
