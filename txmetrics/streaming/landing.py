"""Ingest topic records into landing tables with exactly-once semantics."""

from pyspark.sql import DataFrame, SparkSession

from txmetrics.concurrency import run_concurrently
from txmetrics.sinks.folders import MICRO_BATCH, OutputFolder
from txmetrics.sources import messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming.runner import run_stream


def get_quarantine_folder(spark: SparkSession, folder: str) -> OutputFolder:
    """Return the sink for invalid records under the job's `folder`."""
    return OutputFolder(spark, f"{folder}/quarantine", MICRO_BATCH)


def get_transaction_folder(spark: SparkSession, folder: str) -> OutputFolder:
    """Return the sink for valid transactions under the job's `folder`."""
    return OutputFolder(spark, f"{folder}/transactions", MICRO_BATCH)


def land_transactions(topic: Topic, folder: str, strict: bool = False) -> DataFrame:
    """Append valid records to `<folder>/transactions` and quarantine invalid ones.

    If `strict` is set, an invalid record fails the job instead and its micro-batch is not written.
    """
    transaction_sink = get_transaction_folder(topic.spark, folder)
    quarantine_sink = get_quarantine_folder(topic.spark, folder)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        writers = [
            lambda: transaction_sink.append(
                messages.transactions(batch_df, strict), batch_id
            )
        ]
        if not strict:
            writers.append(
                lambda: quarantine_sink.append(
                    messages.rejected_records(batch_df), batch_id
                )
            )
        run_concurrently(topic.spark, writers)

    run_stream(topic, topic.records, folder, write_batch)
    return transaction_sink.read()


def land_rejected_records(topic: Topic, folder: str) -> DataFrame:
    """Append only the invalid records, with their rejection reasons, to `<folder>/quarantine`."""
    quarantine_sink = get_quarantine_folder(topic.spark, folder)
    run_stream(
        topic, messages.rejected_records(topic.records), folder, quarantine_sink.append
    )
    return quarantine_sink.read()
