"""Spend aggregations by location, time and customer."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txmetrics.functions import money, text, times
from txmetrics.operators.ordering import with_running_share


def rank_top_customers_per_city(payments: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by spend in each named city, breaking ties by name.

    The rank filter is pushed down, so each task shuffles only its local top rows per city.
    """
    rank_window = Window.partitionBy("city").orderBy(F.desc("total"), "customer")
    return (
        payments.filter(text.all_non_empty("city", "customer"))
        .groupBy("city", "customer")
        .agg(money.total().alias("total"))
        .withColumn("spend_rank", F.row_number().over(rank_window))
        .filter(F.col("spend_rank") <= top_n)
    )


def compute_month_over_month_spend(payments: DataFrame) -> DataFrame:
    """Compute spend per month, city and category, with the previous calendar month's total."""
    month = times.truncate_to_month(F.col("ts")).alias("tx_month")
    month_window = Window.partitionBy("city", "category").orderBy("tx_month")
    is_consecutive = F.lag("tx_month").over(month_window) == F.add_months(
        "tx_month", -1
    )
    return (
        payments.groupBy(month, "city", "category")
        .agg(F.count("*").alias("transactions"), money.total().alias("total"))
        .withColumn(
            "previous_total", F.when(is_consecutive, F.lag("total").over(month_window))
        )
    )


def cube(payments: DataFrame) -> DataFrame:
    """Compute counts, distinct customers and spend for all subsets of city, card and category.

    Rolled-up dimensions are null. The cube expands each row into eight, so payments are
    pre-aggregated by customer and all three dimensions.
    """
    dimensions = ("city", "card", "category")
    return (
        payments.groupBy(*dimensions, "customer")
        .agg(F.count("*").alias("rows"), money.sum_cents().alias("cents"))
        .cube(*dimensions)
        .agg(
            F.sum("rows").alias("transactions"),
            F.count_distinct("customer").alias("customers"),
            money.from_cents(F.sum("cents")).alias("total"),
        )
    )


def compute_rolling_spend(payments: DataFrame, days: int = 30) -> DataFrame:
    """Compute spend over the trailing `days` calendar days per named customer and payment date.

    The window runs over daily aggregates, so its size is bounded regardless of payment volume.
    """
    window = (
        Window.partitionBy("customer")
        .orderBy(F.unix_date("tx_day"))
        .rangeBetween(1 - days, 0)
    )
    return (
        payments.filter(text.all_non_empty("customer"))
        .groupBy("customer", times.day(F.col("ts")).alias("tx_day"))
        .agg(F.count("*").alias("rows"), money.sum_cents().alias("cents"))
        .select(
            "customer",
            "tx_day",
            money.from_cents("cents").alias("day_total"),
            F.sum("rows").over(window).alias("trailing_transactions"),
            money.from_cents(F.sum("cents").over(window)).alias("trailing_total"),
        )
    )


def compute_spend_concentration(payments: DataFrame) -> DataFrame:
    """Rank named customers with a positive total and compute the cumulative share of spend."""
    totals = (
        payments.filter(text.all_non_empty("customer"))
        .groupBy("customer")
        .agg(F.round(money.sum_cents()).alias("cents"))
        .filter(F.col("cents") > 0)
    )
    order_by = [F.desc("cents"), "customer"]
    ranked = with_running_share(
        totals, order_by, "cents", "spend_rank", "running_share"
    )
    total = money.from_cents("cents").alias("total")
    return ranked.select("customer", total, "spend_rank", "running_share")
