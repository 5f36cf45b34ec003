"""Joins between a large DataFrame and a lookup table whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from txmetrics import scratch

BROADCAST_LIMIT_SETTING = "spark.txmetrics.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 << 20
# Join keys that account for this fraction of all rows are salted across tasks.
HOT_KEY_SHARE = 0.001


def estimate_size_bytes(table: DataFrame) -> int:
    """Estimate the in-memory size as 8 bytes per field plus all variable-length data."""
    row_bytes = F.lit(8 * (len(table.columns) + 1))
    for field in table.schema:
        if isinstance(field.dataType, StringType | ArrayType | MapType | StructType):
            row_bytes += F.coalesce(
                F.octet_length(table[field.name].cast("string")), F.lit(0)
            )
    return table.agg(F.sum(row_bytes)).first()[0] or 0


def prepare_lookup(table: DataFrame) -> DataFrame:
    """Checkpoint `table` and add a join hint for use as the right side of one or more joins.

    The table is broadcast only if its measured size is within the limit. Otherwise a sort-merge
    join is used. With its lineage truncated, the table then gets its own plain shuffle, which
    adaptive query execution (AQE) requires to split a skewed left-side key across tasks.
    """
    lookup_df = scratch.checkpoint(table)
    return (
        F.broadcast(lookup_df) if _can_broadcast(lookup_df) else lookup_df.hint("merge")
    )


class Lookup:
    """A lookup table of unknown size, for joining to DataFrames that may have skewed keys.

    Joins are null-safe. The table is checkpointed and broadcast if it is small enough. Otherwise
    an extra pass over the left side finds its hot keys, at most 1 / HOT_KEY_SHARE of them. These
    are salted by source partition id, and their lookup rows are replicated for every salt value.
    This does not rely on adaptive query execution.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self._keys = keys
        self._twins = [f"_lookup_{key}" for key in keys]
        self._table = scratch.checkpoint(
            table.withColumnsRenamed(dict(zip(keys, self._twins)))
        )
        self._is_small = _can_broadcast(self._table)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join `df`, as the left side, to the lookup table and drop the lookup's key columns."""
        conditions = [
            F.col(left).eqNullSafe(F.col(right))
            for left, right in zip(self._keys, self._twins)
        ]
        if self._is_small:
            return df.join(F.broadcast(self._table), conditions, how).drop(*self._twins)

        key_hashes = df.select(F.xxhash64(*self._keys).alias("key"))
        hot_key_hashes = key_hashes.freqItems(["key"], HOT_KEY_SHARE).first()[0]
        n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        key_types = [df.schema[key].dataType for key in self._keys]

        def get_salt_count(columns: Sequence[str]) -> Column:
            typed_keys = (
                F.col(name).cast(dtype) for name, dtype in zip(columns, key_types)
            )
            return F.when(
                F.xxhash64(*typed_keys).isin(hot_key_hashes), n_partitions
            ).otherwise(1)

        salted_df = df.withColumn(
            "_salt", F.spark_partition_id() % get_salt_count(self._keys)
        )
        salt_values = F.explode(F.sequence(F.lit(0), get_salt_count(self._twins) - 1))
        replicated_df = self._table.withColumn("_lookup_salt", salt_values).hint(
            "merge"
        )
        joined_df = salted_df.join(
            replicated_df, [*conditions, F.col("_salt") == F.col("_lookup_salt")], how
        )
        return joined_df.drop(*self._twins, "_salt", "_lookup_salt")


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `table` through a single-use `Lookup`."""
    return Lookup(table, keys).join(df, how)


def _can_broadcast(table: DataFrame) -> bool:
    limit = int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_BYTES)
        )
    )
    return estimate_size_bytes(table) <= limit
