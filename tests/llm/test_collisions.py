"""Tests for collision detection on packed bucket keys, checked against a naive group-by."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.support import create_df, rows_of
from txmetrics.llm import arrays, collisions


def hash_to_int64(values: np.ndarray) -> np.ndarray:
    return arrays.splitmix64(values.astype(np.uint64)).view(np.int64)


def bucket_members(spark, batches) -> Counter:
    packed_df = spark.createDataFrame(pa.Table.from_batches(batches))
    members_df = (
        collisions.find_collisions(packed_df)
        .groupBy("bucket")
        .agg(F.collect_list("id"))
    )
    return Counter(tuple(sorted(ids)) for _, ids in rows_of(members_df))


def test_returns_only_shared_buckets_with_all_members(spark):
    rng = np.random.default_rng(0)
    ids = rng.permutation([-(2**63), 2**63 - 1, *range(-100, 198)])
    buckets = hash_to_int64(rng.integers(400, size=(300, 5)) * 5 + np.arange(5))
    buckets[::3, 0] = 7
    expected = defaultdict(list)
    for item, item_buckets in zip(ids.tolist(), buckets):
        for bucket in item_buckets:
            expected[bucket].append(item)

    chunks = np.split(np.arange(300), [1, 8, 150])
    actual = bucket_members(
        spark, [collisions.pack_bucket_keys(ids[x], buckets[x], 3) for x in chunks]
    )
    assert actual == Counter(tuple(sorted(x)) for x in expected.values() if len(x) > 1)


def test_hot_bucket_marks_all_but_two_members_as_surplus():
    packets = collisions.pack_bucket_keys(
        np.arange(1000), np.full((1000, 1), 7), 3
    ).to_pylist()
    assert {packet["surplus"]: len(packet["keys"]) for packet in packets} == {
        False: 2,
        True: 998,
    }


def test_no_collisions_across_families_or_on_empty_input(spark):
    singleton_batches = [
        collisions.pack_bucket_keys(np.array([n]), np.array([[7]]), 3, family=n)
        for n in range(3)
    ]
    assert not bucket_members(spark, singleton_batches)
    assert collisions.find_collisions(
        create_df(spark, [], collisions.PACKET_SCHEMA)
    ).isEmpty()
