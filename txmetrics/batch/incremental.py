"""Daily totals per city and card, updated incrementally as export files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions import money, times
from txmetrics.operators.lookup import prepare_lookup
from txmetrics.sinks.keyed_table import KeyedTable, sum_by_key
from txmetrics.sources import export

_DAY_KEYS = ("tx_day", "city", "card")


class DailyMetrics:
    """A persisted aggregate table that ingests each export file exactly once, even if redelivered.

    Alongside the daily aggregates, it holds one marker row per loaded file, identified by
    `source_file`. Both are committed in the same merge, so even if a run fails midway, a file is
    included in the totals if and only if it is marked as loaded.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(spark, path, sum_by_key("source_file", *_DAY_KEYS))

    def load(self, export_df: DataFrame) -> None:
        """Merge export rows from new files. Late-arriving rows update their transaction day."""
        export_df = self.unseen(export_df)
        daily_df = export.transactions(export_df).select(
            times.day(F.col("ts")).alias("tx_day"),
            "geo.city",
            "card",
            F.lit(1).cast("bigint").alias("transactions"),
            money.amount_in_cents().alias("cents"),
        )
        file_markers_df = export_df.select("source_file")
        self._table.merge(
            daily_df.unionByName(file_markers_df, allowMissingColumns=True)
        )

    def unseen(self, df: DataFrame) -> DataFrame:
        """Filter export rows or a file listing to rows whose `source_file` is not yet loaded."""
        if not self._table.exists():
            return df
        return df.join(prepare_lookup(self.loaded_files()), "source_file", "left_anti")

    def loaded_files(self) -> DataFrame:
        """Return the `source_file` of every file loaded so far."""
        return (
            self._table.read()
            .filter(F.col("source_file").isNotNull())
            .select("source_file")
        )

    def totals(self) -> DataFrame:
        """Return `transactions` and `total` per day, city and card."""
        daily_df = self._table.read().filter(F.col("source_file").isNull())
        return daily_df.select(
            *_DAY_KEYS, "transactions", money.from_cents("cents").alias("total")
        )
