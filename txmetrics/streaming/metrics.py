"""The speed layer's seven metrics, computed independently for each `batch_start`."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import categories, money
from txmetrics.operators.ordering import (
    fits_in_window,
    get_window_row_limit,
    with_rank_per_key,
)
from txmetrics.schema import TRANSACTION_COLUMNS
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings

# The primary value column of each metric.
METRIC_VALUE_COLUMNS = {
    "tx_by_city": "transactions",
    "high_value": "payments",
    "city_customer": "transactions",
    "leisure": "amount",
    "last_period": "transactions",
    "top_customers": "total",
    "card_city": "total",
}

_LOG_POSITION_COLUMNS = ("partition_id", "record_offset")

# The transaction columns that each metric reads.
METRIC_INPUT_COLUMNS = {
    "tx_by_city": ("geo",),
    "high_value": ("customer", "amount"),
    "city_customer": ("geo", "customer"),
    "leisure": _LOG_POSITION_COLUMNS + TRANSACTION_COLUMNS,
    "last_period": _LOG_POSITION_COLUMNS + TRANSACTION_COLUMNS,
    "top_customers": ("customer", "amount"),
    "card_city": ("geo", "card", "amount"),
}


def tx_by_city(transactions: DataFrame) -> DataFrame:
    """Count transactions per batch and city."""
    return transactions.groupBy("batch_start", "geo.city").agg(
        F.count("*").alias("transactions")
    )


def high_value(
    transactions: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count payments above the high-value threshold per batch and customer."""
    high_value_df = transactions.filter(settings.is_high_value())
    return high_value_df.groupBy("batch_start", "customer").agg(
        F.count("*").alias("payments")
    )


def city_customer(transactions: DataFrame) -> DataFrame:
    """Count transactions per batch, city and customer."""
    grouped = transactions.groupBy("batch_start", "geo.city", "customer")
    return grouped.agg(F.count("*").alias("transactions"))


def leisure(transactions: DataFrame) -> DataFrame:
    """Return full leisure transactions with their partition, offset and batch."""
    leisure_df = transactions.filter(categories.is_leisure())
    return leisure_df.select(
        "partition_id", "record_offset", "batch_start", *TRANSACTION_COLUMNS
    )


def last_period(
    transactions: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Collect transactions strictly inside the period into one array per batch and customer.

    Each array is sorted by partition and offset. It holds one customer's payments from a
    five-second batch and must fit in a single task's memory.
    """
    sorted_payments = F.sort_array(
        F.collect_list(F.struct(*_LOG_POSITION_COLUMNS, *TRANSACTION_COLUMNS))
    )
    return (
        transactions.filter(settings.is_in_period(include_start=False))
        .groupBy("batch_start", "customer")
        .agg(F.count("*").alias("transactions"), sorted_payments.alias("payments"))
    )


def top_customers(transactions: DataFrame, most_rows: int | None = None) -> DataFrame:
    """Return each batch's customers in rank order by total spend, breaking ties by name.

    Uses a distributed sort if a batch has too many customers for one task. Batch sizes are counted
    from the checkpointed totals, unless `most_rows`, a known upper bound on the transaction count,
    is already within the window row limit.
    """
    totals_df = transactions.groupBy("batch_start", "customer").agg(
        money.total().alias("total")
    )
    use_window = most_rows is not None and most_rows <= get_window_row_limit(
        transactions
    )
    if not use_window:
        totals_df = scratch.checkpoint(totals_df)
        use_window = fits_in_window(totals_df, ["batch_start"])
    order_by = [F.desc("total"), "customer"]
    ranked_df = with_rank_per_key(
        totals_df, ["batch_start"], order_by, "spend_rank", use_window
    )
    return ranked_df.select("batch_start", "total", "customer", "spend_rank")


def card_city(transactions: DataFrame) -> DataFrame:
    """Sum payment amounts per batch, city and card brand."""
    return transactions.groupBy("batch_start", "geo.city", "card").agg(
        money.total().alias("total")
    )


def get_metric_transforms(
    settings: MetricSettings = DEFAULT_SETTINGS, most_rows: int | None = None
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the seven metric transforms, keyed by output name."""
    return {
        "tx_by_city": tx_by_city,
        "high_value": partial(high_value, settings=settings),
        "city_customer": city_customer,
        "leisure": leisure,
        "last_period": partial(last_period, settings=settings),
        "top_customers": partial(top_customers, most_rows=most_rows),
        "card_city": card_city,
    }
