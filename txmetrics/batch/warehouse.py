"""Star schema of transactions, with stable keys to customer, account and place dimensions."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.concurrency import run_concurrently
from txmetrics.operators.lookup import join_lookup
from txmetrics.operators.ordering import with_rank
from txmetrics.schema import flatten_geo
from txmetrics.sinks.folders import MetricFolders
from txmetrics.sources import export

# Maps each dimension table to its surrogate key and natural key columns.
DIMENSIONS = {
    "customers": ("customer_key", ["customer"]),
    "accounts": ("account_key", ["customer", "account"]),
    "places": ("place_key", ["city", "latitude", "longitude"]),
}
_SURROGATE_KEYS = [key for key, _ in DIMENSIONS.values()]
_FACT_COLUMNS = [
    *export.LINEAGE_COLUMNS,
    "ts",
    "amount",
    "card",
    "description",
    "category",
]


class Warehouse:
    """Append-only fact and dimension tables. Each load adds one partition to each table.

    Surrogate keys and transaction numbers are consecutive from 1, assigned by a distributed sort.
    The fact table is written last, so readers never see a key whose dimension row is missing.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._tables = MetricFolders(spark, path, "delivery")

    def table(self, name: str) -> DataFrame:
        """Read the `transactions` fact table or one of the `DIMENSIONS`."""
        return self._tables.read(name)

    def deliver(self, raw_df: DataFrame, label: str) -> None:
        """Append valid export rows from files not yet loaded. Reuse the label to retry."""
        if self._tables.folder("transactions").has(label):
            return
        if self._exists("transactions"):
            loaded_files_df = (
                self.table("transactions").select("source_file").distinct()
            )
            raw_df = join_lookup(raw_df, loaded_files_df, ["source_file"], "left_anti")
        staged_df = scratch.store(flatten_geo(export.transactions(raw_df)), "delivery")

        run_concurrently(
            self._spark,
            [partial(self._add_new, x, staged_df, label) for x in DIMENSIONS],
        )
        for name, (_, natural_key) in DIMENSIONS.items():
            staged_df = join_lookup(staged_df, self.table(name), natural_key)
        fact_df = staged_df.select(*_FACT_COLUMNS, *_SURROGATE_KEYS)
        self._append_numbered(
            "transactions", fact_df, export.LINEAGE_COLUMNS, "transaction_no", label
        )

    def check_references(self) -> None:
        """Raise a `ValueError` unless every foreign key matches exactly one dimension row."""

        def has_invalid_keys(name: str) -> bool:
            key, _ = DIMENSIONS[name]
            fact_keys_df = self.table("transactions").select(
                key, F.lit(0).alias("entities")
            )
            grouped = fact_keys_df.union(
                self.table(name).select(key, F.lit(1))
            ).groupBy(key)
            return (
                not grouped.agg(F.sum("entities").alias("found"))
                .filter("found <> 1")
                .isEmpty()
            )

        results = run_concurrently(
            self._spark, [partial(has_invalid_keys, name) for name in DIMENSIONS]
        )
        if invalid_tables := [
            name for name, is_invalid in zip(DIMENSIONS, results) if is_invalid
        ]:
            raise ValueError(
                f"keys without exactly one row in: {', '.join(invalid_tables)}"
            )

    def joined(self) -> DataFrame:
        """Return the fact table joined with all dimension tables."""
        df = self.table("transactions")
        for name, (key, natural_key) in DIMENSIONS.items():
            missing_columns = (
                column for column in natural_key if column not in df.columns
            )
            df = join_lookup(df, self.table(name).select(key, *missing_columns), [key])
        return df

    def _exists(self, name: str) -> bool:
        return bool(self._tables.folder(name).labels())

    def _add_new(self, name: str, staged_df: DataFrame, label: str) -> None:
        key, natural_key = DIMENSIONS[name]
        new_df = staged_df.select(natural_key).distinct()
        if self._exists(name):
            new_df = new_df.join(self.table(name), natural_key, "left_anti")
        # A retry may include more files than the failed attempt, so it writes its own partition.
        attempt = len(self._tables.folder(name).labels())
        self._append_numbered(name, new_df, natural_key, key, f"{label}.{attempt}")

    def _append_numbered(
        self,
        name: str,
        df: DataFrame,
        order_by: Sequence[str],
        id_column: str,
        label: str,
    ) -> None:
        offset = self.table(name).count() if self._exists(name) else 0
        numbered_df = with_rank(df, order_by, id_column).withColumn(
            id_column, F.col(id_column) + offset
        )
        self._tables.publish(name, numbered_df, label)
