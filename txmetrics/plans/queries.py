"""Report entry points that query the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txmetrics import scratch
from txmetrics.plans import (
    estimates,
    identities,
    loyalty,
    patterns,
    places,
    profiles,
    rules,
    spend,
)
from txmetrics.plans.statements import build_statement_lines
from txmetrics.schema import flatten_geo, nest_geo
from txmetrics.sinks.folders import OutputFolder, new_run_label
from txmetrics.sources import export, ledger, register
from txmetrics.sources.tables import read_table


def _read_exported_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_geo(export.read_transactions(spark, data_dir))


def _append_run(df: DataFrame, output: str | None, *partition_by: str) -> DataFrame:
    """Append `df` as a new run to `output` (a scratch folder by default) and read it back."""
    spark = df.sparkSession
    run_label = new_run_label()
    path = output or scratch.create_scratch_folder(spark, "report")
    table = OutputFolder(spark, path, partition_by=partition_by)
    table.append(df, run_label)
    return table.read(run_label)


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ledger customer in one row."""
    columns = ("customer", "account", "city", "category", "ts", "amount")
    return profiles.profile_customers(ledger.read_payments(spark, data_dir, *columns))


def city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city in the ledger in one row."""
    columns = ("city", "card", "customer", "category", "amount")
    return profiles.profile_cities(ledger.read_payments(spark, data_dir, *columns))


def top_customers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten customers by spend in each city."""
    payments = ledger.read_payments(spark, data_dir, "city", "customer", "amount")
    return spend.rank_top_customers_per_city(payments)


def monthly_category_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare month-over-month spend per city and category."""
    payments = ledger.read_payments(spark, data_dir, "ts", "city", "category", "amount")
    return spend.compute_month_over_month_spend(payments)


def spend_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate exported payments by city, card and category, including all subtotals."""
    return spend.cube(_read_exported_payments(spark, data_dir))


def trailing_month_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's rolling 30-day spend."""
    return spend.compute_rolling_spend(
        ledger.read_payments(spark, data_dir, "customer", "ts", "amount")
    )


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend and compute the cumulative share at each rank."""
    return spend.compute_spend_concentration(
        ledger.read_payments(spark, data_dir, "customer", "amount")
    )


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new customers."""
    return loyalty.compute_cohort_retention(
        ledger.read_payments(spark, data_dir, "customer", "ts", "amount")
    )


def customer_value_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    return loyalty.assign_rfm_tiers(
        ledger.read_payments(spark, data_dir, "customer", "ts", "amount")
    )


def visitor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate visitor spend in each city by the customers' home city."""
    return loyalty.compute_visitor_spend(
        ledger.read_payments(spark, data_dir, "customer", "city", "amount")
    )


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each exported description with its category to identify gaps in rule coverage."""
    return rules.compute_rule_coverage(_read_exported_payments(spark, data_dir))


def rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a category for descriptions that fuzzy-match a standard rule."""
    return rules.find_fuzzy_rule_matches(_read_exported_payments(spark, data_dir))


def recategorise_by_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recategorise the ledger with the user-defined rule table and write the result."""
    transactions = nest_geo(ledger.read_transactions(spark, data_dir))
    categorised = rules.recategorise(
        transactions, read_table(spark, data_dir, "category_rules")
    )
    stored = _append_run(categorised, output)
    return stored.select("transaction_id", "description", "category", "rule_id")


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges that were repeated within five minutes."""
    payments = ledger.read_payments(
        spark, data_dir, "account", "amount", "description", "ts"
    )
    return patterns.find_duplicate_charges(payments)


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match ledger and service desk refunds to unrefunded purchases, with a match status."""
    payments = ledger.read_ledger_and_desk_payments(
        spark, data_dir, "account", "amount", "ts"
    )
    return patterns.match_refunds(payments)


def account_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each account's monthly statement lines with a running balance."""
    lines = build_statement_lines(
        ledger.read_payments(spark, data_dir, "account", "ts", "amount")
    )
    return _append_run(lines, output, "tx_month").select(lines.columns)


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive payments on an account that imply travel faster than 900 km/h."""
    columns = ("account", "ts", "latitude", "longitude")
    return patterns.find_impossible_travel(
        ledger.read_transactions(spark, data_dir, *columns)
    )


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rent and insurance premiums an account paid for at least three consecutive months."""
    columns = ("account", "description", "category", "ts", "amount")
    return patterns.find_recurring_payments(
        ledger.read_payments(spark, data_dir, *columns)
    )


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments of more than eight times the customer's median charge."""
    return patterns.find_amount_outliers(
        ledger.read_payments(spark, data_dir, "customer", "amount")
    )


def fill_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each ledger transaction's country from its city."""
    transactions = ledger.read_transactions(
        spark, data_dir, "city", "latitude", "longitude"
    )
    return places.look_up_countries(
        transactions, read_table(spark, data_dir, "city_places")
    )


def fill_missing_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing cities in ledger transactions using the nearest city within 50 km."""
    transactions = ledger.read_transactions(
        spark, data_dir, "city", "latitude", "longitude"
    )
    return places.impute_missing_cities(
        transactions, read_table(spark, data_dir, "city_places")
    )


def payment_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify shopping districts by clustering payment locations."""
    return places.find_hotspots(
        ledger.read_payments(spark, data_dir, "latitude", "longitude", "amount")
    )


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers who share accounts, such as households and businesses."""
    transactions = ledger.read_transactions(
        spark, data_dir, "account", "customer", "amount"
    )
    return identities.group_by_shared_accounts(
        register.read_holders(spark, data_dir), transactions
    )


def merge_customer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer name in the ledger to its canonical spelling."""
    transactions = ledger.read_transactions(spark, data_dir, "account", "customer")
    return identities.find_canonical_spellings(transactions)


def approx_city_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers per city and month."""
    return estimates.monthly_customers_per_city(ledger.read_rows(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of exported amounts per card and category."""
    return estimates.amount_quantiles(_read_exported_payments(spark, data_dir))


def approx_trailing_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a customer sketch per card and day, and estimate rolling 30-day distinct counts."""
    sketches = estimates.daily_customer_sketches(ledger.read_rows(spark, data_dir))
    return estimates.estimate_rolling_customers(_append_run(sketches, output))
