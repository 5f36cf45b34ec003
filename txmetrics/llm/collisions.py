"""Find the items that share a hash bucket, without shuffling a row per item and hash table.

With hundreds of tables nearly every bucket holds one item, and a row for each would be larger than
the input. Buckets are therefore partitioned into bounded-size shards (the `lane` column), and each
task sends a shard one packed row: a 32-bit key per bucket and delta-encoded sorted IDs, which
compress very well. Truncated keys may collide, causing false positives but never false negatives.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.llm.arrays import splitmix64, lengths_to_offsets

PACKET_SCHEMA = "lane bigint, surplus boolean, steps array<bigint>, keys array<int>"
MAX_KEYS_PER_SHARD = 1 << 20


def compute_num_shards(n_keys: int, n_tasks: int) -> int:
    """Return a shard count that keeps `n_tasks` busy and roughly respects `MAX_KEYS_PER_SHARD`."""
    return max(math.ceil(n_keys / MAX_KEYS_PER_SHARD), 4 * n_tasks)


def pack_bucket_keys(
    ids: np.ndarray, buckets: np.ndarray, n_shards: int, family: int = 0
) -> pa.RecordBatch:
    """Pack each ID's row of 64-bit `buckets` by shard within a task. Families never share a shard.

    Two members are enough to detect a collision. Any others are flagged as `surplus` and need not
    be shuffled to the bucket's shard, so a heavily skewed bucket stays distributed across tasks.
    """
    id_order = np.argsort(ids)
    ids = np.repeat(ids[id_order], buckets.shape[1])
    hashes = buckets[id_order].ravel()
    order = np.argsort(hashes)
    is_surplus = np.zeros(len(hashes), dtype=bool)
    is_surplus[order[2:]] = hashes[order[2:]] == hashes[order[:-2]]

    routing_keys = (hashes >> 32) % n_shards * 2 + is_surplus
    order = np.argsort(
        routing_keys.astype(np.min_scalar_type(2 * n_shards)), kind="stable"
    )
    ids = ids[order]
    routing_keys = routing_keys[order]
    starts = np.flatnonzero(np.diff(routing_keys, prepend=-1))
    deltas = np.diff(ids, prepend=0)
    deltas[starts] = ids[starts]
    offsets = np.append(starts, len(ids))
    return pa.record_batch(
        {
            "lane": family * n_shards + routing_keys[starts] // 2,
            "surplus": routing_keys[starts] % 2 == 1,
            "steps": pa.ListArray.from_arrays(offsets, deltas),
            "keys": pa.ListArray.from_arrays(offsets, hashes[order].astype(np.int32)),
        }
    )


def find_collisions(packed: DataFrame) -> DataFrame:
    """Return an (id, bucket) row for each member of a shared bucket in `pack_bucket_keys` output."""
    salt = F.when(F.col("surplus"), F.xxhash64("steps"))
    groups = packed.withColumn("spread", salt).groupBy("lane", "spread")
    return groups.applyInArrow(_find_shard_collisions, "id bigint, bucket bigint")


def _find_shard_collisions(lane: pa.Table) -> pa.Table:
    delta_lists = lane["steps"].combine_chunks()
    deltas = delta_lists.flatten().to_numpy()
    lengths = delta_lists.value_lengths().to_numpy()
    prefix_sums = np.cumsum(deltas)
    ids = prefix_sums - np.repeat(
        (prefix_sums - deltas)[lengths_to_offsets(lengths)], lengths
    )

    keys = lane["keys"].combine_chunks().flatten().to_numpy()
    _, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
    is_collision = (counts[codes] > 1) | lane["surplus"][0].as_py()
    shard_hash = splitmix64(lane["lane"].to_numpy()[:1].view(np.uint64)).view(np.int64)
    return pa.table(
        {"id": ids[is_collision], "bucket": shard_hash ^ keys[is_collision]}
    )
