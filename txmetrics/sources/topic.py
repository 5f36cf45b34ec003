"""Streaming sources for the payment topic, backed by Kafka or by Parquet files."""

import posixpath
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.sources.tables import SCHEMAS, table_path

RECORD_SCHEMA = SCHEMAS["topic_records"]
DEFAULT_SERVERS = "localhost:9092"

ARCHIVE_BATCH_SETTING = "spark.txmetrics.archiveBatchBytes"
# Enough to saturate a large cluster while bounding the data reprocessed after a restart.
ARCHIVE_BATCH_BYTES = 512 << 30


@dataclass(frozen=True)
class Topic:
    """A streaming DataFrame of topic records and its consumption mode.

    A `live` topic is unbounded. Otherwise it is a bounded archive that a job reads to the end.
    """

    records: DataFrame
    live: bool = False

    @property
    def spark(self) -> SparkSession:
        """The SparkSession that the stream belongs to."""
        return self.records.sparkSession


def from_folder(
    spark: SparkSession,
    path: str,
    live: bool = False,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> Topic:
    """Stream records from a Parquet file or directory, oldest file first."""
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    # The file stream source rejects a single-file path, but accepts a glob that matches it.
    parent_dir, basename = posixpath.split(path.rstrip("/"))
    records_df = reader.parquet(posixpath.join(parent_dir, f"{{{basename}}}"))
    return Topic(records_df, live)


def from_archive(spark: SparkSession, data_dir: str) -> Topic:
    """Stream the `topic_records` table in micro-batches of bounded size."""
    max_bytes = int(spark.conf.get(ARCHIVE_BATCH_SETTING, str(ARCHIVE_BATCH_BYTES)))
    return from_folder(
        spark, table_path(data_dir, "topic_records"), bytes_per_batch=max_bytes
    )


def from_broker(
    spark: SparkSession,
    topic_name: str,
    bootstrap_servers: str = DEFAULT_SERVERS,
    records_per_batch: int | None = None,
    options: Mapping[str, str] | None = None,
) -> Topic:
    """Subscribe to a Kafka topic. Requires Spark's Kafka connector on the classpath.

    `options` are passed to the connector, e.g. consumer group, starting offsets or security.
    """
    kafka_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic_name,
        **(options or {}),
    }
    if records_per_batch:
        kafka_options["maxOffsetsPerTrigger"] = str(records_per_batch)
    records_df = spark.readStream.load(format="kafka", **kafka_options).select(
        F.col("partition").cast("bigint").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("message"),
    )
    return Topic(records_df, live=True)
