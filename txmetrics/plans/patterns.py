"""Detection of duplicate charges, refunds, recurring payments and anomalies."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import geo, money, text, times
from txmetrics.functions.categories import INSURANCE, RENTAL
from txmetrics.operators.lookup import join_lookup
from txmetrics.operators.ordering import (
    with_lower_median,
    with_previous,
    with_running_totals,
)

_TIME_ORDER = ("ts", "transaction_id")


def _micros_since_previous() -> Column:
    return times.micros_between(F.col("previous.ts"), F.col("ts"))


def find_duplicate_charges(
    payments: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Find charges repeated within `max_gap` with the same account, amount and description."""
    charge_keys = ("account", "amount", "description")
    charges = payments.filter(F.col("amount") > 0).select(*charge_keys, *_TIME_ORDER)
    return (
        with_previous(charges, charge_keys, _TIME_ORDER)
        .filter(_micros_since_previous() <= times.to_micros(max_gap))
        .select(
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_id"),
            "account",
            "amount",
            times.micros_to_seconds(_micros_since_previous()).alias("gap_seconds"),
        )
    )


def match_refunds(payments: DataFrame) -> DataFrame:
    """Match each refund to the account's latest unrefunded purchase of the same absolute amount.

    Payments must include their `book`, as IDs are unique only within a book. The `status` is
    'matched' if an unrefunded purchase was found. The other statuses need review: 'after_refund'
    if all candidate purchases were already refunded, and 'no_purchase' if there were none.

    Purchases increment a running count and refunds decrement it, like pushes and pops on a stack,
    so a refund directly follows its purchase among the payments at the same depth. Refunds are
    rare, so only payments that share an account and absolute amount with a refund are sorted.
    """
    match_keys = ["account", "size"]
    is_refund = F.col("amount") < 0
    order_by = ["ts", is_refund, "transaction_id", "book"]
    abs_amount = F.abs("amount").alias("size")
    keyed_payments = payments.select(
        "account", abs_amount, "amount", "book", *_TIME_ORDER
    )
    refund_keys = keyed_payments.filter(is_refund).select(*match_keys).distinct()
    candidates = scratch.checkpoint(
        join_lookup(keyed_payments, refund_keys, match_keys, "left_semi")
    )

    increments = {
        "purchases": (~is_refund).cast("int"),
        "refunds": is_refund.cast("int"),
    }
    depth = F.col("purchases") - F.col("refunds") + is_refund.cast("int")
    with_depth = with_running_totals(
        candidates, match_keys, order_by, increments
    ).withColumn("level", depth)
    unmatched_status = F.when(F.col("purchases") > 0, "after_refund").otherwise(
        "no_purchase"
    )
    return (
        with_previous(with_depth, [*match_keys, "level"], order_by)
        .filter(is_refund)
        .select(
            "transaction_id",
            "account",
            "amount",
            F.when(F.isnull("previous"), unmatched_status)
            .otherwise("matched")
            .alias("status"),
            F.col("previous.transaction_id").alias("purchase_id"),
            times.micros_to_seconds(_micros_since_previous()).alias("gap_seconds"),
            "book",
            F.col("previous.book").alias("purchase_book"),
        )
    )


def find_impossible_travel(
    transactions: DataFrame,
    min_distance_km: float = 100.0,
    max_speed_kmh: float = 900.0,
) -> DataFrame:
    """Find payments too far from the account's previous one to reach in the elapsed time."""
    geolocated = transactions.filter(
        geo.is_valid_point(geo.point_from_columns())
    ).select("account", *_TIME_ORDER, "latitude", "longitude")
    distance = geo.distance_km(
        geo.point_from_columns("previous."), geo.point_from_columns()
    )
    max_distance = (
        max_speed_kmh * _micros_since_previous() / times.to_micros(timedelta(hours=1))
    )
    return (
        with_previous(geolocated, ["account"], _TIME_ORDER)
        .filter(distance > F.greatest(max_distance, F.lit(min_distance_km)))
        .select(
            "transaction_id",
            F.col("previous.transaction_id").alias("previous_id"),
            "account",
            distance.alias("distance_km"),
            times.micros_to_seconds(_micros_since_previous()).alias("gap_seconds"),
        )
    )


def find_recurring_payments(payments: DataFrame, min_months: int = 3) -> DataFrame:
    """Find rent or insurance payments in consecutive months, per account and description."""
    month = F.col("month")
    month_window = Window.partitionBy("account", "description").orderBy(month)
    # Gaps and islands: month minus row number is constant within a run of consecutive months.
    run_key = F.add_months(month, -F.row_number().over(month_window))
    return (
        payments.filter(
            (F.col("amount") > 0) & F.col("category").isin(INSURANCE, RENTAL)
        )
        .groupBy(
            "account",
            "description",
            times.truncate_to_month(F.col("ts")).alias("month"),
        )
        .agg(F.count("*").alias("rows"), money.sum_cents().alias("cents"))
        .withColumn("run", run_key)
        .groupBy("account", "description", "run")
        .agg(
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.sum("rows").alias("payments"),
            money.from_cents(F.sum("cents")).alias("total"),
        )
        .filter(F.col("months") >= min_months)
        .drop("run")
    )


def find_amount_outliers(
    payments: DataFrame, factor: float = 8.0, min_payments: int = 10
) -> DataFrame:
    """Find charges above `factor` times the customer's median, given `min_payments` or more."""
    charges = payments.filter(text.all_non_empty("customer") & (F.col("amount") > 0))
    with_median = with_lower_median(
        charges.select("transaction_id", "customer", "amount"),
        key="customer",
        value="amount",
        tie_break="transaction_id",
        name="usual_amount",
        min_rows=min_payments,
    )
    return with_median.filter(F.col("amount") > factor * F.col("usual_amount"))
