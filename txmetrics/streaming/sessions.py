"""Sessionize each account's payments by inactivity gap.

Spark's session windows need a watermark, which would drop late payments, and merge all rows of an
account in one task. Here sessions are time spans that can be merged incrementally: first within a
micro-batch, then with the stored sessions.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from txmetrics.functions import money, times
from txmetrics.sinks.keyed_table import KeyedTable
from txmetrics.sources import messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming.runner import run_stream

SESSION_GAP = timedelta(minutes=30)


def merge_spans(spans: DataFrame, pause: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each account's spans that overlap or are at most `pause` apart.

    Spans that start in the same time bucket of length `pause` always merge, so they are
    pre-aggregated. The window then sees at most one row per bucket, even for high-volume accounts.
    """
    time_bucket = times.floor_to_window(F.col("first_ts"), pause).alias("part")
    account_window = Window.partitionBy("account").orderBy("first_ts")
    prev_max_end = F.max("last_ts").over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = times.micros_between(
        prev_max_end, F.col("first_ts")
    ) > times.to_micros(pause)
    sessionized_df = (
        _merge_session_parts(spans.groupBy("account", time_bucket))
        .withColumn("after_pause", is_new_session)
        .withColumn("part", F.count_if("after_pause").over(account_window))
    )
    return _merge_session_parts(sessionized_df.groupBy("account", "part"))


def _merge_session_parts(grouped_spans: GroupedData) -> DataFrame:
    return grouped_spans.agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("transactions").alias("transactions"),
        F.sum("cents").alias("cents"),
    ).drop("part")


def track_sessions(
    topic: Topic, folder: str, pause: timedelta = SESSION_GAP
) -> DataFrame:
    """Maintain per-account sessions in `<folder>/table`. A late payment may merge two sessions."""
    table = KeyedTable(
        topic.spark, f"{folder}/table", partial(merge_spans, pause=pause)
    )
    spans = messages.transactions(topic.records).select(
        "account",
        F.col("ts").alias("first_ts"),
        F.col("ts").alias("last_ts"),
        F.lit(1).cast("bigint").alias("transactions"),
        money.amount_in_cents().alias("cents"),
    )
    run_stream(topic, spans, folder, table.merge)
    return table.read().withColumn("total", money.from_cents("cents")).drop("cents")
