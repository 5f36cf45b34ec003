"""Consumer groups: named topic readers with their own starting offsets, checkpoints and outputs."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions import money, times
from txmetrics.sinks.folders import OutputFolder
from txmetrics.sources.topic import Topic
from txmetrics.streaming import landing

DEFAULT_GROUP = "transacciones"


@dataclass(frozen=True)
class ConsumerGroup:
    """A group name and optional per-partition starting offsets that override the source default.

    The offsets apply only to the group's first run; later runs resume from its checkpoint.
    """

    name: str = DEFAULT_GROUP
    starting_offsets: Mapping[int, int] | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w[\w.-]*", self.name, re.ASCII):
            raise ValueError(f"not a usable name for a consumer group: {self.name!r}")

    def folder(self, root: str) -> str:
        """Return the directory under `root` that holds this group's checkpoint and outputs."""
        return f"{root}/{self.name}"

    def broker_options(self, topic_name: str) -> dict[str, str]:
        """Return the group's Kafka source options. Starting offsets must cover every partition."""
        options = {"kafka.group.id": self.name}
        if self.starting_offsets is not None:
            options["startingOffsets"] = json.dumps(
                {topic_name: dict(self.starting_offsets)}
            )
        return options

    def share_of(self, topic: Topic, root: str) -> Topic:
        """Filter a file-backed topic by the starting offsets saved on the group's first run.

        If offsets were given, partitions without one are skipped entirely.
        """
        offsets_json = (
            None
            if self.starting_offsets is None
            else json.dumps(dict(self.starting_offsets))
        )
        offsets_column = F.lit(offsets_json).cast("string").alias("offsets")
        offset_store = OutputFolder(topic.spark, f"{self.folder(root)}/start")
        offset_store.append(
            topic.spark.range(0, 1, 1, 1).select(offsets_column), "first"
        )
        (saved_offsets_json,) = offset_store.read().first()
        if saved_offsets_json is None:
            return topic
        offsets_by_partition = F.from_json(
            F.lit(saved_offsets_json), "map<string, bigint>"
        )
        starting_offset = F.try_element_at(
            offsets_by_partition, F.col("partition_id").cast("string")
        )
        return replace(
            topic,
            records=topic.records.filter(F.col("record_offset") >= starting_offset),
        )


def get_offsets_for_timestamp(
    records_df: DataFrame, timestamp: datetime
) -> dict[int, int]:
    """Return each partition's lowest offset among records that arrived at or after `timestamp`."""
    filtered_df = records_df.filter(F.col("arrived_at") >= times.to_utc(timestamp))
    return dict(
        filtered_df.groupBy("partition_id").agg(F.min("record_offset")).collect()
    )


def ingest_for_group(topic: Topic, group: ConsumerGroup, root: str) -> DataFrame:
    """Ingest a file-backed topic for a group, writing its transactions and rejected records."""
    return landing.land_transactions(group.share_of(topic, root), group.folder(root))


def summarise_consumption(
    spark: SparkSession, group: ConsumerGroup, root: str
) -> DataFrame:
    """Return the offset range, counts and total amount per partition from a group's outputs."""
    folder = group.folder(root)
    position_columns = ("partition_id", "record_offset")
    valid_df = (
        landing.get_transaction_folder(spark, folder)
        .read()
        .select(*position_columns, "amount")
    )
    rejected_df = (
        landing.get_quarantine_folder(spark, folder).read().select(*position_columns)
    )
    return (
        valid_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy(F.lit(group.name).alias("consumer_group"), "partition_id")
        .agg(
            F.min("record_offset").alias("first_offset"),
            F.max("record_offset").alias("last_offset"),
            F.count("*").alias("records"),
            F.count("amount").alias("transactions"),
            F.coalesce(money.total(), F.lit(0.0)).alias("total"),
        )
    )
