"""Co-locate items that share a hash bucket for comparison, without materialising their pairs.

Each item has one primary bucket (`home`), normally its largest, which is split into blocks of
bounded weight. Each block is the build side (`hosts`) of one comparison group (`meeting`): a task
holds the build side in memory and streams the probe side against it. An item is shuffled once to
each of its comparison groups, however many buckets or candidate matches it has there.

A cluster (`circle`) is a set of items that need no further comparison with each other. A large
cluster acts as its own primary bucket, whose blocks are never compared with each other, so the
cost of a group of duplicates is linear in its size.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.llm.frames import get_shuffle_partitions
from txmetrics.operators.components import with_component
from txmetrics.operators.lookup import join_lookup

BLOCK_WEIGHT = 1000
# Pre-clustering is worthwhile for buckets above this weight.
HOT_BUCKET_WEIGHT = 64
NUM_REPRESENTATIVES = 8

Party = TypeVar("Party", bound=tuple)


def find_shared_buckets(members: DataFrame) -> DataFrame:
    """Filter (id, weight, bucket) rows to the buckets with more than one item.

    Adds the bucket's total weight as `size` and a pseudo-random member as its `leader`.
    """
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("weight").alias("size"),
        F.min_by("id", F.xxhash64("id")).alias("leader"),
        F.count("*").alias("items"),
    )
    shared_buckets = bucket_stats.filter(F.col("items") > 1).drop("items")
    return scratch.store(join_lookup(members, shared_buckets, ["bucket"]), "buckets")


def find_largest_hot_buckets(shared_buckets: DataFrame) -> DataFrame:
    """Return the `size`, `bucket` and `leader` of each item's largest hot bucket, if it has one."""
    largest = F.max(F.struct("size", "bucket", "leader")).alias("largest")
    hot_buckets = shared_buckets.filter(F.col("size") > HOT_BUCKET_WEIGHT)
    return hot_buckets.groupBy("id").agg(largest).select("id", "largest.*")


def assign_hot_bucket_groups(shared_buckets: DataFrame, block_weight: int) -> DataFrame:
    """Assign comparison groups for a cheap first pass that finds most hot-bucket connectivity.

    Items are only compared within their own block. A few representatives, sampled from the whole
    bucket, are replicated to all its blocks, linking these to each other and to overlapping hot
    buckets.
    """
    primary_buckets = find_largest_hot_buckets(shared_buckets)
    n_blocks = F.ceil(F.col("size") / block_weight)
    is_sampled = F.pmod(
        F.xxhash64("id", "bucket"), F.col("size")
    ) < NUM_REPRESENTATIVES * F.col("weight")
    representatives = shared_buckets.filter(is_sampled).join(
        primary_buckets.select("bucket").distinct(), "bucket", "left_semi"
    )
    return (
        primary_buckets.select("id", "bucket", _hash_to_block(n_blocks).alias("block"))
        .union(
            representatives.select("id", "bucket", _explode_blocks(F.lit(0), n_blocks))
        )
        .distinct()
        .select(
            "id",
            F.col("id").alias("circle"),
            *_build_assignment_columns("bucket", hosts=True)
        )
    )


def assign_exhaustive_groups(
    shared_buckets: DataFrame, clusters: DataFrame | None, block_weight: int
) -> DataFrame:
    """Assign comparison groups covering every pair of items that share a bucket but no cluster.

    No pair is compared twice. `clusters` has the columns id, circle and circle_size; an item that
    it does not list is a singleton cluster labelled with its own id.
    """
    members = _get_unresolved_members(shared_buckets, clusters)
    largest_bucket = F.max(F.struct("size", "bucket"))["bucket"]
    items = members.groupBy("id", "weight", "circle", "closed").agg(
        F.when(F.col("closed"), F.xxhash64("circle"))
        .otherwise(largest_bucket)
        .alias("home")
    )
    primary_weights = items.groupBy("home").agg(F.sum("weight").alias("load"))
    items = scratch.store(join_lookup(items, primary_weights, ["home"]), "homes")

    # When a bucket spans two primary buckets, the members of the lighter one are the probe side.
    sort_key = F.struct("load", "home")
    assigned_members = members.select("id", "bucket").join(items, "id")
    neighbours = assigned_members.select("bucket", sort_key.alias("other")).distinct()
    cross_bucket_probes = join_lookup(assigned_members, neighbours, ["bucket"]).filter(
        sort_key < F.col("other")
    )
    cross_bucket_probes = cross_bucket_probes.select(
        "id", "circle", "other.*"
    ).distinct()

    n_blocks = F.ceil(F.col("load") / block_weight)
    block_index = _hash_to_block(n_blocks)
    key_columns = "id", "circle", "home"
    same_bucket_probes = items.filter(~F.col("closed") & (block_index + 1 < n_blocks))
    probe_side = cross_bucket_probes.select(
        *key_columns, _explode_blocks(F.lit(0), n_blocks)
    ).union(
        same_bucket_probes.select(
            *key_columns, _explode_blocks(block_index + 1, n_blocks)
        )
    )
    build_side = items.withColumn("block", block_index).select(
        "id", "circle", *_build_assignment_columns("home", hosts=True)
    )
    return build_side.union(
        probe_side.select(
            "id", "circle", *_build_assignment_columns("home", hosts=False)
        )
    )


def run_comparisons(
    assignments: DataFrame,
    items: DataFrame,
    compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Repartition `items` by comparison group, apply `compare` and store the results."""
    partitioned = (
        items.join(assignments, "id")
        .repartition(get_shuffle_partitions(assignments), "meeting")
        .sortWithinPartitions("meeting", F.desc("hosts"), "id")
    )
    return scratch.store(partitioned.mapInArrow(compare, schema), "links")


def iter_comparison_groups(
    batches: Iterable[pa.RecordBatch],
    make_reader: Callable[[pa.RecordBatch], Callable[[slice], Party]],
) -> Iterator[tuple[Party, Iterable[Party]]]:
    """Yield the build block and a stream of probe blocks for each comparison group in a task.

    `make_reader` prepares a batch and returns a function that reads a slice of its rows as a named
    tuple of arrays.
    """

    def iter_blocks() -> Iterator[tuple[int, bool, Party]]:
        for batch in filter(len, batches):
            read_block = make_reader(batch)
            group_ids = batch["meeting"].to_numpy()
            is_build = batch["hosts"].to_numpy(zero_copy_only=False)
            boundaries = (
                np.flatnonzero(
                    (group_ids[1:] != group_ids[:-1]) | (is_build[1:] != is_build[:-1])
                )
                + 1
            )
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield group_ids[start], is_build[start], read_block(slice(start, end))

    for _, group_blocks in groupby(iter_blocks(), key=itemgetter(0)):
        build_blocks, probe_blocks = [], ()
        for _, is_build, block in group_blocks:
            if not is_build:
                probe_blocks = chain([block], map(itemgetter(2), group_blocks))
                break
            build_blocks.append(block)
        if build_blocks:
            yield build_blocks[0]._make(
                map(np.concatenate, zip(*build_blocks))
            ), probe_blocks


def find_connected_clusters(links: DataFrame) -> DataFrame:
    """Label each `id` in the links (a, b) with its connected component's smallest id and size."""
    nodes = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    labelled = with_component(nodes, "id", links.select("a", "b"))
    clusters = labelled.groupBy("component").agg(
        F.min("id").alias("circle"), F.count("*").alias("circle_size")
    )
    return join_lookup(labelled, clusters, ["component"]).drop("component")


def _get_unresolved_members(
    shared_buckets: DataFrame, clusters: DataFrame | None
) -> DataFrame:
    """Return the members of buckets with multiple clusters, flagging large clusters as `closed`."""
    if clusters is None:
        return shared_buckets.withColumns(
            {"circle": F.col("id"), "closed": F.lit(False)}
        )
    members = shared_buckets.join(
        clusters.select("id", "circle", "circle_size"), "id", "left"
    ).select(
        "id",
        "weight",
        "bucket",
        "size",
        F.coalesce("circle", "id").alias("circle"),
        (F.coalesce("circle_size", F.lit(1)) > HOT_BUCKET_WEIGHT).alias("closed"),
    )
    buckets = members.groupBy("bucket").agg(
        (F.min("circle") < F.max("circle")).alias("mixed")
    )
    unresolved_buckets = buckets.filter("mixed").select("bucket")
    return scratch.store(
        join_lookup(members, unresolved_buckets, ["bucket"], "left_semi"), "unsettled"
    )


def _hash_to_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _explode_blocks(first_block: Column, n_blocks: Column) -> Column:
    return F.explode(F.sequence(first_block, n_blocks - 1)).alias("block")


def _build_assignment_columns(bucket_column: str, hosts: bool) -> tuple[Column, Column]:
    return F.xxhash64(bucket_column, "block").alias("meeting"), F.lit(hosts).alias(
        "hosts"
    )
