"""Approximate aggregations. Only fixed-size sketches are shuffled, never the payment rows."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.functions import text, times

# 2**12 registers give distinct counts a 1.6% standard error; Spark uses the same number for 2%.
REGISTER_BITS = 12
DISTINCT_ERROR = 0.02

# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 4000


def monthly_customers_per_city(transactions: DataFrame) -> DataFrame:
    """Estimate distinct customers per city and month, ignoring rows missing a city or customer.

    The estimate depends only on the set of names, so the input does not need to be deduplicated.
    """
    return (
        transactions.filter(text.all_non_empty("city", "customer"))
        .groupBy("city", times.truncate_to_month(F.col("ts")).alias("tx_month"))
        .agg(F.approx_count_distinct("customer", DISTINCT_ERROR).alias("customers"))
    )


def amount_quantiles(payments: DataFrame) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile amount per card and category."""
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        "amount", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return payments.groupBy("card", "category").agg(
        F.count("*").alias("transactions"),
        *(
            quantiles[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def daily_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of customers per card and day, each at most a few kilobytes."""
    return (
        transactions.filter(text.all_non_empty("card", "customer"))
        .groupBy("card", times.day(F.col("ts")).alias("tx_day"))
        .agg(F.hll_sketch_agg("customer", REGISTER_BITS).alias("sketch"))
    )


def estimate_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct customers per card from `start_date` to `end_date`, inclusive."""
    period_sketches = sketches.filter(F.col("tx_day").between(start_date, end_date))
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return period_sketches.groupBy("card").agg(customer_count.alias("customers"))


def estimate_rolling_customers(sketches: DataFrame, days: int = 30) -> DataFrame:
    """Estimate distinct customers per card and active day over a trailing window of `days` days."""
    window = (
        Window.partitionBy("card")
        .orderBy(F.unix_date("tx_day"))
        .rangeBetween(1 - days, 0)
    )
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))
    return sketches.select("card", "tx_day", customer_count.alias("customers"))
