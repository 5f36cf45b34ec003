"""Reconciliation of the bank's account holder register with observed payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions import money, text
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings
from txmetrics.sinks.keyed_table import KeyedTable

_REGISTER_KEYS = ("account", "customer")


class AccountRegister:
    """A persistent table of (account, customer) pairs, each with a `status`.

    A pair is 'dormant' if it is only registered, 'new' if it only appears in the ledger, and
    'active' if both. The ledger is append-only, so the highest count for a pair is the current
    one, which makes merging the same ledger idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, _merge_register_rows, snapshot_every=1)

    def add_holders(self, holders: DataFrame) -> None:
        """Upsert the bank's registered (account, customer) pairs."""
        self._table.merge(
            holders.filter(text.all_non_empty("customer")).select(
                *_REGISTER_KEYS,
                F.lit("dormant").alias("status"),
                "opened_at",
                F.lit(0).cast("bigint").alias("transactions"),
                F.lit(None).cast("timestamp").alias("last_paid_at"),
            )
        )

    def merge_ledger(self, transactions: DataFrame) -> None:
        """Upsert pairs from `transactions`, which must be the full ledger to date."""
        self._table.merge(
            transactions.filter(text.all_non_empty("customer"))
            .groupBy(*_REGISTER_KEYS)
            .agg(F.count("*").alias("transactions"), F.max("ts").alias("last_paid_at"))
            .withColumns(
                {"status": F.lit("new"), "opened_at": F.lit(None).cast("timestamp")}
            )
        )

    def read(self) -> DataFrame:
        """Return one row per (account, customer) pair."""
        return self._table.read()


def _merge_register_rows(rows: DataFrame) -> DataFrame:
    min_status = F.min("status")
    max_status = F.max("status")
    return rows.groupBy(*_REGISTER_KEYS).agg(
        F.when(min_status == max_status, min_status)
        .otherwise("active")
        .alias("status"),
        F.min("opened_at").alias("opened_at"),
        F.max("transactions").alias("transactions"),
        F.max("last_paid_at").alias("last_paid_at"),
    )


def compute_registered_customer_spend(
    transactions: DataFrame,
    holders: DataFrame,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute counts and spend for customers whose name is in `holders`, under any account.

    Aggregating first reduces the join input to one row per customer.
    """
    spend = transactions.groupBy("customer").agg(
        F.count("*").alias("transactions"),
        F.count_if(settings.is_high_value()).alias("high_value"),
        money.total().alias("total"),
    )
    registered = (
        holders.filter(text.all_non_empty("customer")).select("customer").distinct()
    )
    return spend.join(registered, "customer")
