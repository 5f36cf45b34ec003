"""Publishers that send speed layer metrics as one keyless JSON message per row.

Every message includes a `revision`. If late records arrive for a published batch, the whole batch
is republished with a higher revision that supersedes the earlier messages.
"""

from collections.abc import Mapping
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txmetrics.sinks.folders import MetricFolders
from txmetrics.sinks.revisions import REVISION, filter_latest_revision

# The topic on which consumers expect each metric.
TOPIC_NAMES = {
    "tx_by_city": "topicoTransaccionesCiudad",
    "high_value": "topicoClientesSupQuini",
    "city_customer": "topicoClienteCiudad",
    "leisure": "topicoTransaccionesOcio",
    "last_period": "topicoTransaccionesUltimoMes",
    "top_customers": "topicoMejoresClientes",
    "card_city": "topicoTarjetasCiudad",
}

# A customer's payment list is one message of unbounded size. Broker limits apply after compression.
PRODUCER_OPTIONS = {
    "kafka.compression.type": "zstd",
    "kafka.max.request.size": str(128 << 20),
    "kafka.buffer.memory": str(128 << 20),
}

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class Publisher(Protocol):
    """Sink interface for the speed job's metrics."""

    def publish(self, metric: str, df: DataFrame, revision: int, /) -> None:
        """Publish whole batches of a metric. The last revision may be replayed after a restart."""


def to_messages(df: DataFrame) -> DataFrame:
    """Serialise each row as a JSON object in the `value` column."""
    return df.select(F.to_json(F.struct("*"), _JSON_OPTIONS).alias("value"))


def from_messages(messages: DataFrame, schema: StructType | str) -> DataFrame:
    """Deserialise the output of `to_messages`. `schema` may list a subset of the columns."""
    return messages.select(
        F.from_json("value", schema, _JSON_OPTIONS).alias("row")
    ).select("row.*")


def _to_messages_with_revision(df: DataFrame, revision: int) -> DataFrame:
    return to_messages(df.withColumn(REVISION, F.lit(revision)))


class BrokerTopics:
    """Kafka publisher with at-least-once delivery: a retried micro-batch is sent again.

    `options` are passed to Spark's Kafka sink, e.g. for security, compression or message size.
    """

    def __init__(self, servers: str, options: Mapping[str, str] | None = None):
        self._options = {
            "kafka.bootstrap.servers": servers,
            **PRODUCER_OPTIONS,
            **(options or {}),
        }

    def publish(self, metric: str, df: DataFrame, revision: int) -> None:
        """Publish whole batches of a metric to its topic."""
        options = self._options | {"topic": TOPIC_NAMES[metric]}
        _to_messages_with_revision(df, revision).write.save(format="kafka", **options)


class FolderTopics:
    """Publisher that emulates topics as JSON Lines folders, with exactly-once writes."""

    def __init__(self, spark: SparkSession, root: str):
        self._folders = MetricFolders(spark, root, REVISION, "text")

    def publish(self, metric: str, df: DataFrame, revision: int) -> None:
        """Append whole batches of a metric to its topic's folder."""
        self._folders.publish(
            TOPIC_NAMES[metric], _to_messages_with_revision(df, revision), revision
        )

    def read(self, topic: str) -> DataFrame:
        """Read all messages of a topic, including superseded revisions."""
        return self._folders.read(topic)

    def current(self, topic: str, *fields: str) -> DataFrame:
        """Read `batch_start` and `fields` (e.g. 'city string') from each batch's latest revision."""
        schema = ", ".join(["batch_start timestamp", *fields, f"{REVISION} bigint"])
        published_df = from_messages(self.read(topic), schema)
        has_multiple_revisions = len(self._folders.folder(topic).labels()) > 1
        return (
            filter_latest_revision(published_df)
            if has_multiple_revisions
            else published_df
        ).drop(REVISION)
