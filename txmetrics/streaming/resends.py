"""Deduplicate messages that a producer sent more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.sinks.folders import MICRO_BATCH, OutputFolder
from txmetrics.sources import messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming.runner import run_stateful_stream


def deduplicate_messages(transactions_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate transactions by `message` and return the given columns.

    Duplicates can arrive at any time, so there is no watermark; state holds one digest per message.
    """
    digest = F.unhex(F.sha2("message", 256)).alias("digest")
    return (
        drop_recent_duplicates(transactions_df.select(digest, *columns))
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def drop_recent_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate rows by `digest` within each Arrow batch, without state or a shuffle.

    Streaming deduplication has no map-side step, so without this a producer stuck in a retry loop
    would overload the single task that handles its digest.
    """

    # Nested so that it is pickled by value and executors do not need this package installed.
    def deduplicate_batches(batches):
        import pyarrow.compute as pc

        for batch in batches:
            yield batch.take(pc.index_in(batch["digest"].unique(), batch["digest"]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def drop_resends(topic: Topic, folder: str) -> DataFrame:
    """Deduplicate valid messages and append them to `<folder>/messages`."""
    message_sink = OutputFolder(topic.spark, f"{folder}/messages", MICRO_BATCH)
    transactions_df = messages.transactions(topic.records, origin=["message"])
    deduplicated_df = deduplicate_messages(
        transactions_df, "message", "ts", "account", "amount"
    )
    run_stateful_stream(topic, deduplicated_df, folder, message_sink.append, "append")
    return message_sink.read()
