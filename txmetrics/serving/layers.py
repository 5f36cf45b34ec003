"""Merging and reconciliation of transactions from the batch and speed layers.

The layers largely overlap, so they are split at an event-time cutoff: the batch layer serves
payments before the cutoff, and the speed layer serves those at or after it.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import money, text, times
from txmetrics.sinks.keyed_table import TotalsTable
from txmetrics.sources import messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming.runner import run_stream

DEFAULT_CUTOFF = datetime(2009, 1, 30, tzinfo=UTC)


def _is_before_cutoff(cutoff: datetime) -> Column:
    return F.col("ts") < times.to_utc(cutoff)


def _normalise_missing_key(column: str) -> Column:
    """Normalise missing keys to 'NULL', as files use 'NULL' and messages use an empty string."""
    return text.fill_missing(column).alias(column.rpartition(".")[2])


def _union_layers(
    batch: DataFrame, speed: DataFrame, *columns: Column | str
) -> DataFrame:
    """Union both layers with an `in_batch` flag, so that one aggregation can replace a join."""
    from_batch = batch.select(F.lit(True).alias("in_batch"), *columns)
    return from_batch.unionByName(
        speed.select(F.lit(False).alias("in_batch"), *columns)
    )


def customer_spend(
    batch: DataFrame, speed: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute each customer's spend per layer, split at `cutoff`, and the combined total."""
    history = batch.filter(_is_before_cutoff(cutoff))
    recent = speed.filter(~_is_before_cutoff(cutoff))
    in_batch = F.col("in_batch")
    return (
        _union_layers(history, recent, _normalise_missing_key("customer"), "amount")
        .groupBy("customer")
        .agg(
            money.total(where=in_batch).alias("batch_total"),
            money.total(where=~in_batch).alias("speed_total"),
            money.total().alias("total"),
            F.count("*").alias("transactions"),
        )
    )


def upsert_card_city_totals(
    batch: DataFrame, topic: Topic, folder: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Seed `<folder>/table` with batch totals per city and card, then upsert from the stream.

    Each micro-batch writes only the keys it changes, and superseded versions expire.
    """
    table = TotalsTable(topic.spark, f"{folder}/table", ("city", "card"))
    columns = (
        _normalise_missing_key("geo.city"),
        _normalise_missing_key("card"),
        "amount",
    )
    table.add(batch.filter(_is_before_cutoff(cutoff)).select(*columns), version=0)

    recent = (
        messages.transactions(topic.records)
        .filter(~_is_before_cutoff(cutoff))
        .select(*columns)
    )
    run_stream(
        topic,
        recent,
        folder,
        lambda payments, batch_id: table.add(payments, batch_id + 1),
    )
    return table.totals()


def reconcile(batch: DataFrame, speed: DataFrame) -> DataFrame:
    """Count matched, batch-only and speed-only payments per day, with the amount difference.

    Payments match on timestamp, account and amount; duplicates are matched one-to-one.
    """
    in_batch = F.col("in_batch")
    layer_counts = (
        _union_layers(batch, speed, "ts", "account", "amount")
        .groupBy("ts", "account", "amount")
        .agg(F.count_if(in_batch).alias("batch"), F.count_if(~in_batch).alias("speed"))
    )
    matched = F.least("batch", "speed")
    count_diff = F.col("batch") - F.col("speed")
    return layer_counts.groupBy(times.day(F.col("ts")).alias("tx_day")).agg(
        F.sum(matched).alias("matched"),
        F.sum(F.col("batch") - matched).alias("batch_only"),
        F.sum(F.col("speed") - matched).alias("speed_only"),
        money.from_cents(F.sum(count_diff * money.amount_in_cents())).alias(
            "amount_gap"
        ),
    )
