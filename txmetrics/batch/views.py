"""SQL access for analysts: three global temp views, and the seven metrics as SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from txmetrics import scratch
from txmetrics.batch import metrics
from txmetrics.functions import times
from txmetrics.functions.categories import LEISURE
from txmetrics.functions.money import TOTAL_SQL
from txmetrics.schema import TRANSACTION_COLUMNS
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings

VIEW_NAMES = ("customers", "accounts", "transactions")

METRIC_SQL = {
    "tx_by_city": """
        SELECT geo.city, count(geo.city) AS transactions
        FROM global_temp.transactions
        GROUP BY geo.city""",
    "high_value": """
        SELECT count(*) AS payments, customer
        FROM global_temp.transactions
        WHERE customer IS NOT NULL AND amount > :threshold AND NOT isnan(amount)
        GROUP BY customer, amount""",
    "city_customer": """
        SELECT geo.city, customer, count(*) AS transactions
        FROM global_temp.transactions
        WHERE customer IS NOT NULL
        GROUP BY geo.city, customer""",
    "leisure": f"""
        SELECT *
        FROM global_temp.transactions
        WHERE category = '{LEISURE}'""",
    "last_period": """
        SELECT DISTINCT customer, ts, amount
        FROM global_temp.transactions
        WHERE ts >= :period_start AND ts < :period_end
        SORT BY customer""",
    # Sorted in rank order, but omits the rank column, which in SQL would need a single partition.
    "top_customers": f"""
        SELECT customer, {TOTAL_SQL} AS total
        FROM global_temp.transactions
        WHERE customer IS NOT NULL
        GROUP BY customer
        ORDER BY total DESC, customer""",
    "card_city": f"""
        SELECT geo.city, card, {TOTAL_SQL} AS total
        FROM global_temp.transactions
        GROUP BY geo.city, card""",
}

# Aggregate each view to one row per customer before joining, to avoid fan-out from duplicate
# customer-account pairs and skew from high-volume customers.
CUSTOMER_REPORT_SQL = f"""
    WITH held AS (
        SELECT customer, count(DISTINCT account) AS accounts
        FROM global_temp.accounts
        GROUP BY customer
    ), paid AS (
        SELECT customer, count(*) AS transactions, count(DISTINCT geo.city) AS cities,
               {TOTAL_SQL} AS total
        FROM global_temp.transactions
        GROUP BY customer
    )
    SELECT customer, accounts, transactions, cities, total
    FROM global_temp.customers
    JOIN held USING (customer)
    JOIN paid USING (customer)"""


def register_views(transactions: DataFrame) -> None:
    """Create or replace the global temp views in `VIEW_NAMES`, visible to every session."""
    metrics.get_distinct_customers(transactions).createOrReplaceGlobalTempView(
        "customers"
    )
    metrics.select_customer_accounts(transactions).createOrReplaceGlobalTempView(
        "accounts"
    )
    transactions.select(*TRANSACTION_COLUMNS).createOrReplaceGlobalTempView(
        "transactions"
    )


def materialise_and_register_views(transactions: DataFrame) -> None:
    """Write a typed scratch table and register the views on it, so the input is parsed once."""
    register_views(
        scratch.store(transactions.select(*TRANSACTION_COLUMNS), "transactions")
    )


def run_sql(
    spark: SparkSession, sql: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a query, given as SQL or as a metric name, against the registered views.

    The query may use the parameters `:threshold`, `:period_start` and `:period_end`.
    """
    parameters = {
        "threshold": settings.threshold,
        "period_start": times.to_utc(settings.period_start),
        "period_end": times.to_utc(settings.period_end),
    }
    return spark.sql(METRIC_SQL.get(sql, sql), args=parameters)
