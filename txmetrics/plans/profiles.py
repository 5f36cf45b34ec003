"""Summary profiles with one row per customer or city.

A profile needs metrics at two finer grains, such as (customer, city) and (customer, account).
Grouping sets compute both in one scan, and a second aggregation rolls them up into one row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics.functions import categories, money, text
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings


def profile_customers(
    payments: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each named customer's counts, totals, accounts, cities and latest payment."""
    partial_aggs = (
        payments.filter(text.all_non_empty("customer"))
        .groupingSets(
            [("customer", "city"), ("customer", "account")],
            "customer",
            "city",
            "account",
        )
        .agg(
            (F.grouping("account") == 0).alias("is_account"),
            F.count("*").alias("rows"),
            F.count_if(settings.is_high_value()).alias("high_value"),
            money.sum_cents().alias("total"),
            money.sum_cents(where=categories.is_leisure()).alias("leisure_total"),
            money.sum_cents(where=settings.is_in_period()).alias("period_total"),
            F.max("ts").alias("last_paid_at"),
        )
    )
    is_account = F.col("is_account")
    is_city = text.all_non_empty("city")

    def sum_over_accounts(name: str) -> Column:
        return F.sum(F.when(is_account, F.col(name)))

    total_columns = ("total", "leisure_total", "period_total")
    return partial_aggs.groupBy("customer").agg(
        sum_over_accounts("rows").alias("transactions"),
        sum_over_accounts("high_value").alias("high_value"),
        *(
            money.from_cents(sum_over_accounts(name)).alias(name)
            for name in total_columns
        ),
        F.count("account").alias("accounts"),
        F.count_if(is_city).alias("cities"),
        F.min(F.when(is_city, F.struct(-F.col("rows"), "city")))["city"].alias(
            "main_city"
        ),
        F.max("last_paid_at").alias("last_paid_at"),
    )


def profile_cities(
    payments: DataFrame, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise each city's counts, customers, total and top card brand by spend."""
    partial_aggs = payments.groupingSets(
        [("city", "card"), ("city", "customer")], "city", "card", "customer"
    ).agg(
        (F.grouping("card") == 0).alias("is_card"),
        F.count("*").alias("transactions"),
        F.count_if(settings.is_high_value()).alias("high_value"),
        F.count_if(categories.is_leisure()).alias("leisure"),
        money.sum_cents().alias("cents"),
    )

    def sum_over_cards(name: str) -> Column:
        return F.sum(F.when(F.col("is_card"), F.col(name)))

    card_total = money.from_cents("cents")
    top_card = F.min(
        F.when(
            text.all_non_empty("card"),
            F.struct(-card_total, "card", card_total.alias("total")),
        )
    )
    return partial_aggs.groupBy("city").agg(
        *(
            sum_over_cards(name).alias(name)
            for name in ("transactions", "high_value", "leisure")
        ),
        F.count_if(text.all_non_empty("customer")).alias("customers"),
        money.from_cents(sum_over_cards("cents")).alias("total"),
        top_card["card"].alias("top_card"),
        top_card["total"].alias("top_card_total"),
    )
