"""Skew-resistant ranks, running totals, lags and quantiles.

A window function processes each key in a single task, and an unpartitioned window processes the
whole table in one. These operators use range partitioning instead, which spreads even a single key
over many partitions, and then propagate a small amount of state across partition boundaries. All
of them require a total ordering: no two rows may tie.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.operators.lookup import prepare_lookup, join_lookup

Order = Sequence[Column | str]

WINDOW_LIMIT_SETTING = "spark.txmetrics.windowRows"
DEFAULT_WINDOW_ROWS = 500_000


def get_window_row_limit(df: DataFrame) -> int:
    """Return the session's limit on rows per key that a single task may sort."""
    return int(df.sparkSession.conf.get(WINDOW_LIMIT_SETTING, str(DEFAULT_WINDOW_ROWS)))


def fits_in_window(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every key has few enough rows to be sorted in a single task."""
    return (
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > get_window_row_limit(df))
        .isEmpty()
    )


def _sort_into_partitions(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort and add each row's partition id (`_slice`) and zero-based index within it (`_index`).

    Range boundaries are sampled, so the result must be checkpointed if it is read more than once.
    """
    # The lower 33 bits of this id hold the row index within the partition.
    index = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return df.orderBy(*order_by).withColumns(
        {"_slice": F.spark_partition_id(), "_index": index}
    )


def _partition_prefix_sums(
    sorted_df: DataFrame, *measures: Column
) -> list[list[float]]:
    """Return each additive measure's exclusive prefix sums by partition, followed by its total."""
    sums_by_pid = {
        pid: sums for pid, *sums in sorted_df.groupBy("_slice").agg(*measures).collect()
    }
    zeros = [0] * len(measures)
    ordered_sums = (
        sums_by_pid.get(pid, zeros) for pid in range(max(sums_by_pid, default=0) + 1)
    )
    return [list(accumulate(sums, initial=0)) for sums in zip(*ordered_sums)]


def _value_for_partition(values: list[float], dtype: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{dtype}>")[F.col("_slice")]


def _global_row_number(row_offsets: list[float]) -> Column:
    return _value_for_partition(row_offsets, "bigint") + F.col("_index") + 1


def with_rank(df: DataFrame, order_by: Order, name: str) -> DataFrame:
    """Add a global row number starting at 1. The result is sorted by it."""
    sorted_df = scratch.checkpoint(_sort_into_partitions(df, order_by))
    (row_offsets,) = _partition_prefix_sums(sorted_df, F.count("*"))
    return sorted_df.select(*df.columns, _global_row_number(row_offsets).alias(name))


def with_rank_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    name: str,
    small_keys: bool = False,
) -> DataFrame:
    """Add a 1-based row number per non-null key. Each key's output rows are contiguous and sorted.

    Set `small_keys` to use a cheaper, regular window when `fits_in_window` has confirmed it fits.
    """
    if small_keys:
        key_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumn(name, F.row_number().over(key_window).cast("bigint"))
    ranked_df = with_rank(df, [*keys, *order_by], "_position")
    key_starts = ranked_df.groupBy(*keys).agg(F.min("_position").alias("_start"))
    return (
        join_lookup(ranked_df, key_starts, keys)
        .orderBy("_position")
        .select(*df.columns, (F.col("_position") - F.col("_start") + 1).alias(name))
    )


def with_running_share(
    df: DataFrame, order_by: Order, value: str, rank_name: str, share_name: str
) -> DataFrame:
    """Add a global row number and the cumulative sum of `value` as a fraction of its total."""
    sorted_df = scratch.checkpoint(_sort_into_partitions(df, order_by))
    row_offsets, value_offsets = _partition_prefix_sums(
        sorted_df, F.count("*"), F.sum(value)
    )
    local_window = Window.partitionBy("_slice").orderBy("_index")
    running_sum = F.sum(value).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    share = F.try_divide(
        _value_for_partition(value_offsets, "double") + running_sum,
        F.lit(value_offsets[-1]),
    )
    return sorted_df.select(
        *df.columns,
        _global_row_number(row_offsets).alias(rank_name),
        share.alias(share_name),
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, measures: Mapping[str, Column]
) -> DataFrame:
    """Add the running total of each non-null measure per non-null key, including the current row.

    Only a key that starts in an earlier partition needs an offset: at most one row per partition.
    """
    sorted_df = scratch.checkpoint(
        _sort_into_partitions(df.withColumns(dict(measures)), [*keys, *order_by])
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding = key_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets_df = (
        sorted_df.groupBy(*keys, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *keys,
            "_slice",
            *(F.sum(x).over(preceding).alias(f"_before_{x}") for x in measures),
        )
        .dropna()
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy("_index")
    totals = {
        x: F.coalesce(f"_before_{x}", F.lit(0)) + F.sum(x).over(local_window)
        for x in measures
    }
    joined_df = sorted_df.join(F.broadcast(offsets_df), [*keys, "_slice"], "left")
    return joined_df.withColumns(totals).select(*df.columns, *measures)


def exact_cut_points(df: DataFrame, value: Column, tie_break: str, parts: int) -> list:
    """Return the `parts - 1` exact quantile boundaries, or an empty list for empty input."""
    sorted_df = scratch.checkpoint(
        _sort_into_partitions(
            df.select(value.alias("_value"), tie_break), ["_value", tie_break]
        )
    )
    (row_offsets,) = _partition_prefix_sums(sorted_df, F.count("*"))
    cut_ranks = [math.ceil(row_offsets[-1] * part / parts) for part in range(1, parts)]
    row_num = _global_row_number(row_offsets)
    cut_values = dict(
        sorted_df.filter(row_num.isin(cut_ranks)).select(row_num, "_value").collect()
    )
    return [cut_values[rank] for rank in cut_ranks if rank in cut_values]


def with_previous(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add `previous`, a struct of the non-key columns of the key's preceding row, or null if none.

    Null keys compare equal. Each window is confined to one range partition, so the first row of
    each partition is also copied into the previous partition's window to find its predecessor.
    That partition is never empty, as it contains the sampled row that became its upper boundary.
    """
    pid = F.col("_slice")
    predecessor_pid = F.when(F.col("_index") == 0, pid - 1).otherwise(pid)
    non_key_struct = F.struct(*(name for name in df.columns if name not in keys))
    local_window = Window.partitionBy(*keys, "_visited").orderBy("_slice", "_index")
    return (
        _sort_into_partitions(df, [*keys, *order_by])
        .withColumn("_visited", F.explode(F.sequence(predecessor_pid, pid)))
        .withColumn("previous", F.lag(non_key_struct).over(local_window))
        .filter(F.col("_visited") == predecessor_pid)
        .select(*df.columns, "previous")
    )


def with_lower_median(
    df: DataFrame, key: str, value: str, tie_break: str, name: str, min_rows: int = 1
) -> DataFrame:
    """Add the exact lower median of `value` per key, dropping keys with under `min_rows` rows.

    Rows are ranked globally by key and value, so each key's first rank and row count determine
    the position of its median.
    """
    ranked_df = with_rank(df, [key, value, tie_break], "_position")
    median_positions = (
        ranked_df.groupBy(key)
        .agg(F.min("_position").alias("_start"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") >= min_rows)
        .select(
            (F.col("_start") + F.floor((F.col("_rows") - 1) / 2)).alias("_position")
        )
    )
    median_rows = ranked_df.join(
        prepare_lookup(median_positions), "_position", "left_semi"
    )
    medians = median_rows.select(key, F.col(value).alias(name))
    return join_lookup(ranked_df, medians, [key]).select(*df.columns, name)
