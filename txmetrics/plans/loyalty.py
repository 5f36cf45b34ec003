"""Customer loyalty metrics: cohort retention, RFM tiers and spend outside the home city."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.concurrency import run_concurrently
from txmetrics.functions import money, text, times
from txmetrics.operators.ordering import exact_cut_points

NUM_TIERS = 5


def compute_cohort_retention(payments: DataFrame) -> DataFrame:
    """Compute monthly active customers, spend and retention per first-payment-month cohort.

    Both windows run over monthly aggregates, so their size is bounded by the number of months.
    """
    month = F.col("tx_month")
    cohort_size = F.first("customers").over(Window.partitionBy("cohort").orderBy(month))
    return (
        payments.filter(text.all_non_empty("customer"))
        .groupBy("customer", times.truncate_to_month(F.col("ts")).alias("tx_month"))
        .agg(money.sum_cents().alias("cents"))
        .withColumn("cohort", F.min(month).over(Window.partitionBy("customer")))
        .groupBy("cohort", month)
        .agg(
            F.count("*").alias("customers"),
            money.from_cents(F.sum("cents")).alias("total"),
        )
        .withColumn("retention", F.col("customers") / cohort_size)
    )


def assign_rfm_tiers(payments: DataFrame, num_tiers: int = NUM_TIERS) -> DataFrame:
    """Assign each named customer recency, frequency and monetary (RFM) tiers, starting at 1.

    Tiers are as equal in size as ties allow: customers with equal values share a tier.
    """
    customers = scratch.checkpoint(
        payments.filter(text.all_non_empty("customer"))
        .groupBy("customer")
        .agg(
            F.max("ts").alias("last_paid_at"),
            F.count("*").alias("transactions"),
            money.total().alias("total"),
        )
    )

    def compute_tier(metric: Column) -> Column:
        cut_points = exact_cut_points(customers, metric, "customer", num_tiers)
        return sum(((metric > cut).cast("int") for cut in cut_points), start=F.lit(1))

    metrics = {
        "recency_tier": F.unix_micros("last_paid_at"),
        "frequency_tier": F.col("transactions"),
        "spend_tier": F.col("total"),
    }
    tiers = run_concurrently(
        customers.sparkSession, [partial(compute_tier, x) for x in metrics.values()]
    )
    return customers.withColumns(dict(zip(metrics, tiers)))


def compute_visitor_spend(payments: DataFrame) -> DataFrame:
    """Aggregate spend by the customers of each `home_city` in every other city.

    A customer's home city is the one with the most payments, with ties broken by city name.
    """
    visits = scratch.checkpoint(
        payments.filter(text.all_non_empty("customer", "city"))
        .groupBy("customer", "city")
        .agg(F.count("*").alias("rows"), money.sum_cents().alias("cents"))
    )
    home_city = F.min(F.struct(-F.col("rows"), "city"))["city"]
    return (
        visits.join(
            visits.groupBy("customer").agg(home_city.alias("home_city")), "customer"
        )
        .filter(F.col("city") != F.col("home_city"))
        .groupBy("home_city", "city")
        .agg(
            F.count("*").alias("customers"),
            F.sum("rows").alias("transactions"),
            money.from_cents(F.sum("cents")).alias("total"),
        )
    )
