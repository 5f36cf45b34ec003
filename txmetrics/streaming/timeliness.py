"""Streaming jobs based on the delay between a payment's event time and its arrival time.

Lateness is computed from each record's own timestamps rather than a watermark, so one skewed clock
cannot cause other records to be dropped. All metrics are mergeable, so neither job needs streaming
state.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.concurrency import run_concurrently
from txmetrics.functions import times
from txmetrics.sinks.folders import MICRO_BATCH, OutputFolder
from txmetrics.sinks.keyed_table import KeyedTable, TotalsTable
from txmetrics.sources import messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming.runner import run_stream

MAX_ALLOWED_DELAY = timedelta(hours=24)

_HOUR = timedelta(hours=1)


def _arrival_delay_micros() -> Column:
    return times.micros_between(F.col("ts"), F.col("arrived_at"))


def _classify_timeliness() -> Column:
    """Classify a record as 'future_dated', 'late' or 'on_time'; null if it has no `ts`."""
    return (
        F.when(_arrival_delay_micros() < 0, "future_dated")
        .when(_arrival_delay_micros() > times.to_micros(MAX_ALLOWED_DELAY), "late")
        .when(_arrival_delay_micros() >= 0, "on_time")
    )


def track_hourly_city_totals(topic: Topic, folder: str) -> DataFrame:
    """Maintain totals per event-time hour and city.

    Late and future-dated records are routed to `<folder>/untimely` instead.
    """
    table = TotalsTable(topic.spark, f"{folder}/table", ("hour_start", "city"))
    untimely_sink = OutputFolder(topic.spark, f"{folder}/untimely", MICRO_BATCH)
    is_on_time = F.col("timing") == "on_time"
    hour_start = times.floor_to_window(F.col("ts"), _HOUR).alias("hour_start")

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = scratch.checkpoint(batch_df)
        writes = [
            lambda: table.add(batch_df.filter(is_on_time), batch_id),
            lambda: untimely_sink.append(
                batch_df.filter(~is_on_time).select("whole.*"), batch_id
            ),
        ]
        run_concurrently(topic.spark, writes)

    classified_df = messages.transactions(topic.records).withColumn(
        "timing", _classify_timeliness()
    )
    # Retain all columns only for the few late or future-dated records.
    full_record = F.when(~is_on_time, F.struct(*classified_df.columns)).alias("whole")
    projected_df = classified_df.select(
        hour_start, "geo.city", "amount", "timing", full_record
    )
    run_stream(topic, projected_df, folder, route_batch)
    return table.totals()


def track_feed_health(topic: Topic, folder: str) -> DataFrame:
    """Maintain feed volume, rejection and delay metrics per arrival hour and partition."""
    delay = _arrival_delay_micros()
    record_metrics_df = messages.screen(topic.records).select(
        times.floor_to_window(F.col("arrived_at"), _HOUR).alias("arrival_hour"),
        "partition_id",
        F.lit(1).cast("bigint").alias("records"),
        F.isnotnull("fault").cast("bigint").alias("rejected"),
        F.col("record_offset").alias("last_offset"),
        _classify_timeliness().eqNullSafe("late").cast("bigint").alias("late"),
        _classify_timeliness()
        .eqNullSafe("future_dated")
        .cast("bigint")
        .alias("future_dated"),
        F.when(delay >= 0, times.micros_to_seconds(delay)).alias("max_delay_seconds"),
    )
    table = KeyedTable(topic.spark, f"{folder}/table", _aggregate_health_metrics)
    run_stream(topic, record_metrics_df, folder, table.merge)
    return table.read()


def _aggregate_health_metrics(rows: DataFrame) -> DataFrame:
    return rows.groupBy("arrival_hour", "partition_id").agg(
        F.sum("records").alias("records"),
        F.sum("rejected").alias("rejected"),
        F.max("last_offset").alias("last_offset"),
        F.sum("late").alias("late"),
        F.sum("future_dated").alias("future_dated"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
