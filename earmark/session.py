"""Spark session creation and configuration helpers."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # The JVM does not JIT-compile larger methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A single report generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK = 250_000
_MIN_SPLIT_SIZE = "16k"


def build_session(
    app_name: str = "earmark", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily use one shuffle partition per ``ROWS_PER_TASK`` rows, with at least one per core.

    Spark sizes partitions by compressed bytes, but narrow, repetitive rows need far more memory than that to sort.
    For the same reason, skew joins split any partition over twice the median size, even a small one.
    """
    num_partitions = max(
        ceil(rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(num_partitions)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"),
        setting(
            spark,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            _MIN_SPLIT_SIZE,
        ),
        setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", _MIN_SPLIT_SIZE
        ),
    ):
        yield
