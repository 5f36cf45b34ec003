"""Schemas and readers for the bank's Parquet tables, which share one data directory."""

from pyspark.sql import DataFrame, SparkSession

from txmetrics.schema import RAW_SCHEMA

_LEDGER_SCHEMA = (
    "transaction_id bigint, ts timestamp, customer string, amount double, description string, "
    "card string, account bigint, "
    "geo struct<latitude: double, longitude: double, city: string, country: string>"
)

# Explicit schemas avoid a schema inference job on every query.
SCHEMAS = {
    "card_export": f"source_file string, line_no bigint, {RAW_SCHEMA}",
    "partner_csv": "source_file string, line_no bigint, line_text string",
    "topic_records": (
        "partition_id bigint, record_offset bigint, arrived_at timestamp, message string"
    ),
    "card_ledger": _LEDGER_SCHEMA,
    "desk_postings": _LEDGER_SCHEMA,
    "account_holders": "account bigint, customer string, opened_at timestamp",
    "category_reviews": (
        "review_id bigint, transaction_id bigint, reviewed_at timestamp, category string"
    ),
    "category_rules": "rule_id bigint, description string, category string",
    "city_places": (
        "place_id bigint, city string, country string, latitude double, longitude double"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, applying no transformations."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
