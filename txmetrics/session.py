"""SparkSession configuration shared by the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# State grows with customers and messages, so keep it off-heap and checkpoint it incrementally.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the INT96 default, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Prevent long-running streams from accumulating micro-batch checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile larger methods; Spark's fallback beats interpreted bytecode.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One micro-batch of the speed job generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression slows down each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "txmetrics", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master URL and resource sizing are left to the deployment."""
    config = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
