"""Queries that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from txmetrics.learning import anomalies, descriptions, forecast, propensity, segments
from txmetrics.sources import ledger
from txmetrics.sources.tables import read_table


def learn_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for the transactions that no standard rule matches."""
    transactions = ledger.read_transactions(spark, data_dir, "description", "category")
    labels = descriptions.get_latest_labels(
        read_table(spark, data_dir, "category_reviews")
    )
    return descriptions.predict_categories(transactions, labels)


def learn_customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into four segments by their category mix."""
    transactions = ledger.read_transactions(spark, data_dir, "customer", "category")
    return segments.assign_segments(segments.compute_category_shares(transactions))


def learn_city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days of daily transaction counts per city, alongside the actuals."""
    return forecast.forecast_cities(
        ledger.read_transactions(spark, data_dir, "city", "ts")
    )


def learn_high_value_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's probability of a high-value payment next month, with the outcome."""
    payments = ledger.read_payments(spark, data_dir, "customer", "ts", "amount")
    return propensity.score_customers(payments)


def learn_payment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's anomaly score and main reason from its customer's other payments."""
    columns = ("customer", "ts", "amount", "category", "latitude", "longitude")
    return anomalies.score_payments(ledger.read_payments(spark, data_dir, *columns))
