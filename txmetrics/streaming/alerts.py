"""Streaming alerts for bursts of high-value payments and unregistered account use."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import money, text
from txmetrics.operators.lookup import Lookup
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings
from txmetrics.sinks.folders import MICRO_BATCH, OutputFolder
from txmetrics.sources import messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming.resends import deduplicate_messages
from txmetrics.streaming.runner import run_stream, upsert_stream

BURST_MIN_PAYMENTS = 3
BURST_WINDOW = "1 hour"
BURST_SLIDE = "15 minutes"


def alert_on_bursts(
    topic: Topic, folder: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert an alert per account and one-hour sliding window with 3 or more high-value payments.

    The alert is emitted in the micro-batch containing the third payment and updated as more arrive,
    however late. Duplicate messages are counted once.
    """
    transactions_df = messages.transactions(topic.records, origin=["message"])
    bursts_df = (
        deduplicate_messages(
            transactions_df.filter(settings.is_high_value()), "account", "ts", "amount"
        )
        .groupBy("account", F.window("ts", BURST_WINDOW, BURST_SLIDE))
        .agg(F.count("*").alias("payments"), money.total().alias("total"))
        .filter(F.col("payments") >= BURST_MIN_PAYMENTS)
        .select(
            "account", F.col("window.start").alias("window_start"), "payments", "total"
        )
    )
    return upsert_stream(topic, bursts_df, folder, "account", "window_start")


def alert_on_unregistered_use(
    topic: Topic, holders_df: DataFrame, folder: str
) -> DataFrame:
    """Append an alert to `<folder>/alerts` for each payment not made by a registered holder.

    The holders are deduplicated on the join keys once at startup, so joins cannot duplicate alerts.
    """
    holder_keys_df = holders_df.filter(text.all_non_empty("customer")).select(
        "account", "customer"
    )
    holder_lookup = Lookup(holder_keys_df.distinct(), ["account", "customer"])
    accounts_df = holders_df.select("account", F.lit(True).alias("known"))
    account_lookup = Lookup(accounts_df.distinct(), ["account"])
    reason = (
        F.when(F.col("known"), "not_holder")
        .otherwise("unknown_account")
        .alias("reason")
    )
    alert_sink = OutputFolder(topic.spark, f"{folder}/alerts", MICRO_BATCH)

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        unregistered_df = account_lookup.join(
            holder_lookup.join(batch_df, "left_anti"), "left"
        )
        alert_sink.append(unregistered_df.select(*batch_df.columns, reason), batch_id)

    columns = ("partition_id", "record_offset", "account", "customer", "amount")
    run_stream(
        topic,
        messages.transactions(topic.records).select(*columns),
        folder,
        write_alerts,
    )
    return alert_sink.read()
