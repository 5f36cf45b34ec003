"""Ingest the topic into a day-partitioned table with periodic compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import money, times
from txmetrics.sinks.day_table import DayPartitionedTable
from txmetrics.sources import messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming.runner import run_stream

# One hour of five-second micro-batches.
COMPACTION_INTERVAL = 720


def land_compactly(
    topic: Topic,
    folder: str,
    table: DayPartitionedTable | None = None,
    compact_every: int = COMPACTION_INTERVAL,
    versions_kept: int = 2,
) -> DataFrame:
    """Append valid records to `table` (default `<folder>/table`) and return its daily report.

    The table is compacted and its superseded files are expired every `compact_every` micro-batches
    and when the stream ends.
    """
    table = table or DayPartitionedTable(topic.spark, f"{folder}/table")

    def compact_and_expire() -> None:
        table.compact()
        table.expire(versions_kept)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(batch_df, batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_and_expire()

    run_stream(topic, messages.transactions(topic.records), folder, write_batch)
    compact_and_expire()
    return build_daily_report(table)


def build_daily_report(table: DayPartitionedTable) -> DataFrame:
    """Return transaction, account and file counts, latest arrival and total per payment day."""
    transactions_df = table.read()
    tx_day = times.day(F.col("ts")).alias("tx_day")
    daily_stats_df = transactions_df.groupBy(tx_day).agg(
        F.count("*").alias("transactions"),
        F.count_distinct("account").alias("accounts"),
        F.max("arrived_at").alias("last_arrived_at"),
        money.total().alias("total"),
    )
    files_by_day = transactions_df.select(tx_day, "_metadata.file_path").groupBy(
        "tx_day"
    )
    return daily_stats_df.join(
        files_by_day.agg(F.count_distinct("file_path").alias("files")), "tx_day"
    )
