"""Ledger source: typed transactions with unnormalised text, nulls and duplicate rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txmetrics.functions import money, text
from txmetrics.functions.categories import STANDARD_RULES, categorise
from txmetrics.sources.tables import read_table

LEDGER_TYPES = {
    "transaction_id": "bigint",
    "ts": "timestamp",
    "customer": "string",
    "amount": "double",
    "description": "string",
    "card": "string",
    "account": "bigint",
    "geo.latitude": "double",
    "geo.longitude": "double",
    "geo.city": "string",
    "geo.country": "string",
}


def check_schema(table: DataFrame) -> None:
    """Raise a `ValueError` listing any transaction columns that are missing or mistyped."""
    actual_types = dict(table.dtypes)
    if "geo" in actual_types and isinstance(table.schema["geo"].dataType, StructType):
        for field in table.schema["geo"].dataType:
            actual_types[f"geo.{field.name}"] = field.dataType.simpleString()
    errors = [
        f"{name} should be {expected} but is {actual_types.get(name, 'absent')}"
        for name, expected in LEDGER_TYPES.items()
        if actual_types.get(name) != expected
    ]
    if errors:
        raise ValueError("not a transaction table: " + "; ".join(errors))


def normalise(table: DataFrame, rules: Mapping[str, str] = STANDARD_RULES) -> DataFrame:
    """Validate the schema, flatten `geo`, normalise string columns and add `category`."""
    check_schema(table)
    flat_df = table.select(*LEDGER_TYPES)
    normalised_columns = {
        name: text.normalise(name)
        for name, dtype in flat_df.dtypes
        if dtype == "string"
    }
    return flat_df.withColumns(normalised_columns).withColumn(
        "category", categorise(F.col("description"), rules)
    )


def deduplicate_transactions(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per `transaction_id` with the given columns (all columns by default).

    Rows that share an id are exact duplicates, so `distinct` is sufficient. Unlike `dropDuplicates`
    on the id, it allows filter pushdown to the scan. Passing `columns` reduces the shuffle size.
    """
    return (df.select("transaction_id", *columns) if columns else df).distinct()


def read_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and normalise the `card_ledger` table without deduplicating it."""
    return normalise(read_table(spark, data_dir, "card_ledger"))


def read_transactions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated ledger transactions without filtering on amount."""
    return deduplicate_transactions(read_rows(spark, data_dir), *columns)


def read_payments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read deduplicated ledger transactions that have a finite amount."""
    return deduplicate_transactions(
        read_rows(spark, data_dir).filter(money.is_finite()), *columns
    )


def read_ledger_and_desk_payments(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Like `read_payments`, but include service desk postings and tag the source in `book`."""
    desk_df = normalise(read_table(spark, data_dir, "desk_postings")).withColumn(
        "book", F.lit("desk")
    )
    combined_df = (
        read_rows(spark, data_dir).withColumn("book", F.lit("ledger")).union(desk_df)
    )
    return deduplicate_transactions(
        combined_df.filter(money.is_finite()), "book", *columns
    )
