"""Transformations that derive the batch layer's entities and seven metrics from transactions.

Customer metrics exclude transactions with a null customer. This is equivalent to joining with
`get_distinct_customers`, which is derived from the same rows, but a filter avoids the shuffle.

The four metrics that aggregate all transactions also accept the output of `compute_subtotals`,
so they can share a scan.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import categories, money
from txmetrics.operators.ordering import with_rank
from txmetrics.schema import TRANSACTION_COLUMNS
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings

# The main value column of each metric.
METRIC_VALUE_COLUMNS = {
    "tx_by_city": "transactions",
    "high_value": "payments",
    "city_customer": "transactions",
    "leisure": "amount",
    "last_period": "amount",
    "top_customers": "total",
    "card_city": "total",
}
SUBTOTAL_METRICS = ("tx_by_city", "city_customer", "top_customers", "card_city")


def _drop_null_customers(transactions: DataFrame) -> DataFrame:
    return transactions.filter(F.col("customer").isNotNull())


def get_distinct_customers(transactions: DataFrame) -> DataFrame:
    """Return the distinct non-null customers."""
    return _drop_null_customers(transactions).select("customer").distinct()


def select_customer_accounts(transactions: DataFrame) -> DataFrame:
    """Select the customer and account of every transaction, without deduplicating."""
    return transactions.select("customer", "account")


def compute_subtotals(transactions: DataFrame) -> DataFrame:
    """Aggregate by (city, card) and (city, customer), flagging the latter with `by_customer`."""
    df = transactions.select("geo.city", "customer", "card", "amount")
    grouped = df.groupingSets(
        [("city", "customer"), ("city", "card")], "city", "customer", "card"
    )
    return grouped.agg(
        (F.grouping("customer") == 0).alias("by_customer"), *_build_agg_exprs()
    )


def _build_agg_exprs() -> list[Column]:
    count = F.count("*").alias("transactions")
    return [count, money.sum_cents().alias("cents"), money.total().alias("total")]


def _aggregate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Compute the `transactions` count and `total` per key from transactions or subtotals."""
    if "by_customer" not in df.columns:
        group_columns = (
            F.col("geo.city").alias(key) if key == "city" else key for key in keys
        )
        return df.groupBy(*group_columns).agg(*_build_agg_exprs())
    agg_df = df.filter(F.col("by_customer") == ("customer" in keys))
    if len(keys) == 1:
        total = money.from_cents(F.sum("cents")).alias("total")
        agg_df = agg_df.groupBy(*keys).agg(
            F.sum("transactions").alias("transactions"), total
        )
    # The count must be non-nullable in the output schema.
    return agg_df.fillna(0, ["transactions"])


def tx_by_city(transactions: DataFrame) -> DataFrame:
    """Transactions per city. What is counted are city names, so a null city shows 0."""
    count = F.when(F.col("city").isNotNull(), F.col("transactions")).otherwise(0)
    return _aggregate_by_keys(transactions, "city").select(
        "city", count.alias("transactions")
    )


def high_value(
    transactions: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count payments above the threshold, grouped by customer and amount."""
    return (
        _drop_null_customers(transactions)
        .filter(settings.is_high_value())
        .groupBy("customer", "amount")
        .agg(F.count("*").alias("payments"))
        .select("payments", "customer")
    )


def city_customer(transactions: DataFrame) -> DataFrame:
    """Count transactions per city and customer."""
    counts_df = _aggregate_by_keys(
        _drop_null_customers(transactions), "city", "customer"
    )
    return counts_df.select("city", "customer", "transactions")


def leisure(transactions: DataFrame) -> DataFrame:
    """Return the leisure transactions with all transaction columns."""
    return transactions.filter(categories.is_leisure()).select(*TRANSACTION_COLUMNS)


def last_period(
    transactions: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return distinct payments in the reporting period, sorted by customer within partitions."""
    return (
        transactions.filter(settings.is_in_period())
        .select("customer", "ts", "amount")
        .distinct()
        .sortWithinPartitions("customer")
    )


def top_customers(transactions: DataFrame) -> DataFrame:
    """Rank and sort all customers by descending total spend, breaking ties by name."""
    totals_df = _aggregate_by_keys(
        _drop_null_customers(transactions), "customer"
    ).select("customer", "total")
    return with_rank(totals_df, [F.desc("total"), "customer"], "spend_rank")


def card_city(transactions: DataFrame) -> DataFrame:
    """Sum payment amounts per city and card brand."""
    return _aggregate_by_keys(transactions, "city", "card").select(
        "city", "card", "total"
    )


def get_metric_functions(
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the seven metric functions, keyed by output folder name."""
    return {
        "tx_by_city": tx_by_city,
        "high_value": partial(high_value, settings=settings),
        "city_customer": city_customer,
        "leisure": leisure,
        "last_period": partial(last_period, settings=settings),
        "top_customers": top_customers,
        "card_city": card_city,
    }
