"""Tests for comparison groups: candidate pairs are compared once and assignments grow linearly."""

import itertools
import random
from collections import Counter, defaultdict

from tests.support import create_df, rows_of
from txmetrics.llm import meetings


def test_cross_cluster_candidate_pairs_are_compared_exactly_once(spark):
    rng = random.Random(0)
    buckets = {item: set(rng.sample(range(12), 2)) for item in range(160)}
    cluster_ids = {item: 0 if item < 90 else item for item in buckets}
    rows = [
        (item, 1, bucket)
        for item, item_buckets in buckets.items()
        for bucket in item_buckets
    ]
    shared_buckets = meetings.find_shared_buckets(
        create_df(spark, rows, "id bigint, weight int, bucket bigint")
    )
    clusters_df = spark.range(90).selectExpr("id", "0L AS circle", "90 AS circle_size")

    groups = defaultdict(dict)
    for item, _, group_id, is_anchor in rows_of(
        meetings.assign_exhaustive_groups(shared_buckets, clusters_df, 8)
    ):
        groups[group_id][item] = is_anchor
    comparison_counts = Counter(
        (a, b)
        for anchor_flags in groups.values()
        for a, b in itertools.combinations(anchor_flags, 2)
        if anchor_flags[a] or anchor_flags[b]
    )
    candidate_pairs = {
        (a, b) for a, b in itertools.combinations(buckets, 2) if buckets[a] & buckets[b]
    }
    assert {
        (a, b) for a, b in candidate_pairs if cluster_ids[a] != cluster_ids[b]
    } <= set(comparison_counts)
    assert set(comparison_counts.values()) == {1}
    assert max(sum(anchor_flags.values()) for anchor_flags in groups.values()) <= 3 * 8


def test_large_cluster_with_one_outlier_needs_about_one_assignment_per_item(spark):
    members_df = spark.range(5001).selectExpr(
        "id", "1 AS weight", "explode(array(1L, 2L)) AS bucket"
    )
    clusters_df = spark.range(5000).selectExpr(
        "id", "0L AS circle", "5000 AS circle_size"
    )
    assert (
        meetings.assign_exhaustive_groups(
            meetings.find_shared_buckets(members_df), clusters_df, 100
        ).count()
        == 5051
    )
