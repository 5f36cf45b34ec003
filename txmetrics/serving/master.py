"""Master table of payments, deduplicated across the export files and the topic."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txmetrics.batch import loading
from txmetrics.concurrency import run_concurrently
from txmetrics.functions.categories import categorise
from txmetrics.schema import flatten_geo
from txmetrics.sinks.keyed_table import KeyedTable
from txmetrics.sources import export, messages
from txmetrics.sources.topic import Topic
from txmetrics.streaming import landing
from txmetrics.streaming.runner import run_stream

_PAYMENT_KEYS = ("ts", "account", "amount")
_TEXT_COLUMNS = ("customer", "card", "city", "description")
_COUNT_COLUMNS = ("export_copies", "topic_copies")


class MasterPayments:
    """Payments deduplicated by timestamp, account and amount.

    Each text column takes the first non-empty value among the duplicates: export rows first, by
    file and line, then topic records, by partition and offset. Values are stored with their source
    position, so files and micro-batches can be merged in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = path
        self._table = KeyedTable(spark, f"{path}/table", _merge_parts)

    def load(self, export_df: DataFrame, label: str) -> None:
        """Upsert valid export rows and quarantine malformed ones. Idempotent per `label`."""
        payments = export.transactions(export_df, missing="")
        deduped_df = _deduplicate_payments(
            payments, False, F.col("source_file"), F.lit(0), F.col("line_no")
        )
        steps = [
            lambda: self._table.merge_once(deduped_df, f"load-{label}", combined=True),
            lambda: loading.quarantine_rejected_rows(
                export_df, f"{self._folder}/files", label
            ),
        ]
        run_concurrently(self._spark, steps)

    def follow(self, topic: Topic) -> None:
        """Upsert valid topic records and quarantine invalid ones, resuming from the checkpoint."""
        stream_path = f"{self._folder}/topic"
        quarantine = landing.get_quarantine_folder(self._spark, stream_path)

        def merge_batch(records: DataFrame, batch_id: int) -> None:
            source_position = F.lit(""), F.col("partition_id"), F.col("record_offset")
            deduped_df = _deduplicate_payments(
                messages.transactions(records), True, *source_position
            )
            steps = [
                lambda: self._table.merge_once(
                    deduped_df, f"batch-{batch_id}", combined=True
                ),
                lambda: quarantine.append(messages.rejected_records(records), batch_id),
            ]
            run_concurrently(self._spark, steps)

        run_stream(topic, topic.records, stream_path, merge_batch)

    def read(self) -> DataFrame:
        """Return each payment with its text columns (null if absent), category and source counts."""
        text_values = {name: F.col(name)["text"] for name in _TEXT_COLUMNS}
        category = categorise(F.col("description")).alias("category")
        return (
            self._table.read()
            .withColumns(text_values)
            .select(*_PAYMENT_KEYS, *_TEXT_COLUMNS, category, *_COUNT_COLUMNS)
        )


def _deduplicate_payments(
    transactions: DataFrame,
    is_streamed: bool,
    file: Column,
    partition: Column,
    position: Column,
) -> DataFrame:
    """Aggregate the duplicates within a load or micro-batch into one row per payment.

    The aggregation sorts all rows in each task. Text values are paired with their source position
    only inside the aggregate, so a sorted row carries the position once, not once per text column.
    """
    source_position = (
        F.lit(is_streamed).alias("streamed"),
        file.alias("file"),
        partition.cast("bigint").alias("partition"),
        position.alias("position"),
    )
    first_values = (
        F.min(
            F.when(
                F.col(name) != "", F.struct(*source_position, F.col(name).alias("text"))
            )
        ).alias(name)
        for name in _TEXT_COLUMNS
    )
    counts = (
        F.count_if(F.lit(flag)).alias(name)
        for name, flag in zip(_COUNT_COLUMNS, (not is_streamed, is_streamed))
    )
    return flatten_geo(transactions).groupBy(*_PAYMENT_KEYS).agg(*first_values, *counts)


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Merge individually deduplicated parts into one row per payment.

    A window needs a single sort, whereas `groupBy` would add a redundant one before the shuffle.
    """
    payment_window = Window.partitionBy(*_PAYMENT_KEYS).orderBy(*_COUNT_COLUMNS)
    full_window = payment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_values = (F.min(name).over(full_window).alias(name) for name in _TEXT_COLUMNS)
    counts = (F.sum(name).over(full_window).alias(name) for name in _COUNT_COLUMNS)
    row_number = F.row_number().over(payment_window).alias("number")
    return (
        parts.select(*_PAYMENT_KEYS, *first_values, *counts, row_number)
        .filter("number = 1")
        .drop("number")
    )
