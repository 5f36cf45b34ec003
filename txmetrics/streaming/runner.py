"""Run checkpointed streaming queries that resume after a restart."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.session import STATE_SETTINGS
from txmetrics.sinks.keyed_table import KeyedTable, keep_latest
from txmetrics.sources.topic import Topic

BATCH_INTERVAL = timedelta(seconds=5)

_start_lock = threading.Lock()


def run_stream(
    topic: Topic,
    stream_df: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call `process_batch` with each micro-batch of `stream_df` and its batch ID.

    `stream_df` must derive from `topic`. Blocks until an archive is fully consumed or the query on
    a live topic is stopped. The checkpoint is stored in `<output_dir>/progress`. After a restart,
    the last micro-batch may be replayed with the same batch ID and rows. State is stored in
    RocksDB unless the session already configures a state store provider.
    """
    seconds = int(BATCH_INTERVAL.total_seconds())
    trigger = (
        {"processingTime": f"{seconds} seconds"}
        if topic.live
        else {"availableNow": True}
    )
    with _temporary_conf_defaults(topic.spark, STATE_SETTINGS):
        query = (
            stream_df.writeStream.foreachBatch(process_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{output_dir}/progress")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stateful_stream(
    topic: Topic,
    stream_df: DataFrame,
    output_dir: str,
    write_batch: Callable[[DataFrame, int], bool],
    output_mode: str,
) -> None:
    """Like `run_stream`, but for queries that use Spark's state store.

    `write_batch` returns False if it skips an already written micro-batch after a restart. That
    batch is still evaluated, because Spark only updates the state store when the batch is computed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not write_batch(batch_df, batch_id):
            batch_df.write.format("noop").mode("append").save()

    run_stream(topic, stream_df, output_dir, process_batch, output_mode)


def upsert_stream(
    topic: Topic, agg_df: DataFrame, output_dir: str, *keys: str
) -> DataFrame:
    """Upsert a streaming aggregate into `<output_dir>/table` and return the final table.

    Spark's state store holds the running values; each micro-batch writes only the changed keys.
    """
    table = KeyedTable(topic.spark, f"{output_dir}/table", keep_latest(*keys))

    def upsert(batch_df: DataFrame, batch_id: int) -> bool:
        return table.merge(
            batch_df.withColumn("revision", F.lit(batch_id).cast("bigint")), batch_id
        )

    run_stateful_stream(topic, agg_df, output_dir, upsert, "update")
    return table.read().drop("revision")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs so a starting query can copy them."""
    with _start_lock:
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
