"""Schemas for raw payments and the typed transactions parsed from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The eleven string fields of a raw payment, in positional order.
RAW_FIELDS = (
    "transaction_date",
    "unused_1",
    "amount",
    "card",
    "customer",
    "city",
    "account",
    "unused_7",
    "latitude",
    "longitude",
    "description",
)
RAW_SCHEMA = ", ".join(f"{name} string" for name in RAW_FIELDS)

GEO_FIELDS = ("latitude", "longitude", "city", "country")
TRANSACTION_COLUMNS = (
    "transaction_id",
    "ts",
    "customer",
    "amount",
    "description",
    "category",
    "card",
    "account",
    "geo",
)


def nest_geo(transactions: DataFrame) -> DataFrame:
    """Nest the four location columns in the `geo` struct used by stored transactions."""
    return transactions.withColumn("geo", F.struct(*GEO_FIELDS)).drop(*GEO_FIELDS)


def flatten_geo(transactions: DataFrame) -> DataFrame:
    """Flatten the `geo` struct into four top-level columns."""
    return transactions.select("*", "geo.*").drop("geo")
