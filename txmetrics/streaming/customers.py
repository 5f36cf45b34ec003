"""Stateful streaming aggregations of customer activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import money, text
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings
from txmetrics.sources import messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming.runner import upsert_stream

# At this sketch size the error is under 0.5% of a city's records. A 1.5% threshold therefore
# reports every customer above 2% and none below 1%, so at most 100 customers can qualify.
TRACKED_CUSTOMERS = 1000
HEAVY_HITTER_SHARE = 0.015
MAX_HEAVY_HITTERS = 100


def track_running_spend(
    topic: Topic, folder: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each customer's running counts, total spend and latest payment.

    The latest payment is chosen by `ts`, with ties broken by highest partition and then offset,
    so the result does not depend on arrival order.
    """
    latest_payment = F.max(F.struct("ts", "partition_id", "record_offset", "geo.city"))
    running_totals_df = (
        messages.transactions(topic.records)
        .groupBy("customer")
        .agg(
            F.count("*").alias("transactions"),
            F.count_if(settings.is_high_value()).alias("high_value"),
            money.total().alias("total"),
            latest_payment["ts"].alias("last_paid_at"),
            latest_payment["city"].alias("last_city"),
        )
    )
    return upsert_stream(topic, running_totals_df, folder, "customer")


def track_busy_customers(topic: Topic, folder: str) -> DataFrame:
    """Track each city's heavy hitters: customers with a large estimated share of its records.

    The state is one fixed-size frequent-items sketch per city rather than a count per customer.
    Sketches are built map-side and then merged, so a very large city does not cause skew.
    """
    top_k = F.expr(f"approx_top_k(customer, {MAX_HEAVY_HITTERS}, {TRACKED_CUSTOMERS})")
    city_stats_df = (
        messages.transactions(topic.records)
        .select("geo.city", "customer")
        .filter(text.all_non_empty("city", "customer"))
        .groupBy("city")
        .agg(F.count("*").alias("city_transactions"), top_k.alias("frequent"))
    )
    return (
        upsert_stream(topic, city_stats_df, folder, "city")
        .select(
            "city",
            F.inline("frequent").alias("customer", "transactions"),
            "city_transactions",
        )
        .filter(
            F.col("transactions") >= HEAVY_HITTER_SHARE * F.col("city_transactions")
        )
    )
