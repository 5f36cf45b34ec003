"""Check distributed operators against brute force on skewed data (1/3 or more on one key)."""

import itertools
import math
import random
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.support import (
    edit_distance,
    create_df,
    find_connected_components,
    collect_rows,
    rows_of,
)
from txmetrics.operators import ordering
from txmetrics.operators.components import with_component
from txmetrics.operators.lookup import prepare_lookup, join_lookup
from txmetrics.operators.nearby import join_within_radius
from txmetrics.operators.similar_names import link_similar_names

SCHEMA = "key string, value double, id bigint"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(1)
    keys = ["hot"] * 30 + [f"key {i}" for i in range(40)]
    return [(rng.choice(keys), float(rng.randint(1, 9)), i) for i in range(600)]


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] or "", *row[1:]))
    return [
        list(group)
        for _, group in itertools.groupby(sorted_rows, key=lambda row: row[0])
    ]


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_is_globally_ordered_across_partitions(spark, as_if_large, skewed):
    ranked_df = ordering.with_rank(
        create_df(spark, skewed, SCHEMA), [F.desc("value"), "id"], "rank"
    )
    expected = sorted(skewed, key=lambda row: (-row[1], row[2]))
    assert ranked_df.rdd.getNumPartitions() > 1
    assert collect_rows(ranked_df) == [
        (*row, rank) for rank, row in enumerate(expected, start=1)
    ]


def test_rank_per_key_resets_for_each_key(spark, as_if_large, skewed):
    ranked_df = ordering.with_rank_per_key(
        create_df(spark, skewed, SCHEMA), ["key"], ["value", "id"], "rank"
    )
    expected = [
        (*row, rank)
        for rows in group_by_key(skewed)
        for rank, row in enumerate(rows, start=1)
    ]
    assert collect_rows(ranked_df) == expected


def test_window_function_gives_same_ranks_for_small_groups(
    spark, as_if_large, configure, skewed
):
    df = create_df(spark, skewed, SCHEMA)
    max_group_size = max(map(len, group_by_key(skewed)))
    for limit, fits in ((max_group_size - 1, False), (max_group_size, True)):
        configure({ordering.WINDOW_LIMIT_SETTING: str(limit)})
        assert ordering.fits_in_window(df, ["key"]) == fits

    ranked_df = ordering.with_rank_per_key(
        df, ["key"], ["value", "id"], "rank", small_keys=True
    )
    expected = [
        (*row, rank)
        for rows in group_by_key(skewed)
        for rank, row in enumerate(rows, start=1)
    ]
    assert sorted(collect_rows(ranked_df), key=lambda row: row[0]) == expected


def test_running_share_ends_at_exactly_one(spark, as_if_large, skewed):
    shares_df = ordering.with_running_share(
        create_df(spark, skewed, SCHEMA), ["id"], "value", "n", "share"
    )
    running_totals = list(itertools.accumulate(value for _, value, _ in skewed))
    expected = [
        (rank, total / running_totals[-1])
        for rank, total in enumerate(running_totals, start=1)
    ]
    assert rows_of(shares_df.select("n", "share")) == expected


@pytest.mark.parametrize("slices", [1, 7, 150])
def test_lag_crosses_partition_boundaries(
    spark, as_if_large, configure, skewed, slices
):
    configure({"spark.sql.shuffle.partitions": str(slices)})
    rows = [*skewed, (None, 1.0, 1000), (None, 1.0, 1001)]
    lagged_df = ordering.with_previous(
        create_df(spark, rows, SCHEMA), ["key"], ["value", "id"]
    )
    expected = {
        row[2]: previous_row and previous_row[2]
        for group in group_by_key(rows)
        for previous_row, row in zip([None, *group], group)
    }
    result_df = lagged_df.select("id", F.col("previous.id").alias("earlier"))
    assert rows_of(result_df) == sorted(expected.items())


def test_lag_handles_single_row_partitions(spark, as_if_large):
    df = create_df(spark, [("hot", 1.0, i) for i in range(4)], SCHEMA)
    lagged_df = ordering.with_previous(df, ["key"], ["id"])
    result_df = lagged_df.select("id", F.col("previous.id").alias("earlier"))
    assert rows_of(result_df) == [(0, None), (1, 0), (2, 1), (3, 2)]


def test_lower_median_is_exact(spark, as_if_large, skewed):
    result_df = ordering.with_lower_median(
        create_df(spark, skewed, SCHEMA), "key", "value", "id", "mid", 8
    )
    expected = [
        (*row, median_low(value for _, value, _ in rows))
        for rows in group_by_key(skewed)
        if len(rows) >= 8
        for row in rows
    ]
    assert rows_of(result_df) == expected


def test_cut_points_are_exact(spark, as_if_large, skewed):
    id_squared = F.col("id") * F.col("id")
    cut_points = ordering.exact_cut_points(
        create_df(spark, skewed, SCHEMA), id_squared, "id", parts=4
    )
    assert cut_points == [149**2, 299**2, 449**2]


def test_ordering_operators_handle_empty_input(spark):
    empty_df = create_df(spark, [], SCHEMA)
    assert ordering.with_rank_per_key(empty_df, ["key"], ["id"], "rank").isEmpty()
    assert ordering.with_running_share(
        empty_df, ["id"], "value", "rank", "share"
    ).isEmpty()
    assert ordering.exact_cut_points(empty_df, F.col("value"), "id", parts=5) == []
    assert ordering.with_previous(empty_df, ["key"], ["id"]).isEmpty()
    assert ordering.with_lower_median(
        empty_df, "key", "value", "id", "median"
    ).isEmpty()


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    configure({"spark.txmetrics.broadcastBytes": "1000"})

    def get_join_plan(label: str) -> str:
        lookup_df = prepare_lookup(
            create_df(spark, [(1, label)], "id bigint, label string")
        )
        return get_executed_plan(spark.range(5).join(lookup_df, "id"))

    assert "BroadcastHashJoin" in get_join_plan("short")
    assert "BroadcastHashJoin" not in get_join_plan("long" * 1000)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, as_if_large, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 30_000, 1, 8).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "hash(id) AS x"
    )
    counts_df = prepare_lookup(df.groupBy("key").count())
    assert "SortMergeJoin(skew=true)" in get_executed_plan(df.join(counts_df, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_is_salted_when_aqe_is_disabled(spark, as_if_large, configure, how):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(0, 9000, 1, 8).selectExpr("if(id % 3 = 0, NULL, id) AS key", "id")
    lookup_df = df.filter("id < 100").groupBy("key").count()
    joined_df = join_lookup(df, lookup_df, ["key"], how)

    right_df = lookup_df.toDF("other", "count")
    expected_df = df.join(right_df, df["key"].eqNullSafe(right_df["other"]), how).drop(
        "other"
    )
    assert rows_of(joined_df) == rows_of(expected_df)
    partitions_df = (
        joined_df.selectExpr("key", "spark_partition_id()")
        .filter("key IS NULL")
        .distinct()
    )
    assert how == "left_anti" or partitions_df.count() > 3


def test_running_totals_reset_for_each_key(spark, as_if_large, skewed):
    df = create_df(spark, skewed, SCHEMA)
    result_df = ordering.with_running_totals(
        df, ["key"], ["value", "id"], {"sum": df["id"]}
    )
    expected = [
        (*row, total)
        for group in group_by_key(skewed)
        for row, total in zip(
            group, itertools.accumulate(record[2] for record in group)
        )
    ]
    assert rows_of(result_df) == sorted(expected)


@pytest.mark.parametrize(
    ("kind", "links_per_task"), [("bigint", 60), ("string", 150), ("string", 9999)]
)
def test_connected_components_handle_long_chains_and_stars(
    spark, as_if_large, kind, links_per_task
):
    rng = random.Random(2)
    nodes = [number if kind == "bigint" else f"é{number}" for number in range(700)]
    rng.shuffle(nodes)
    chain_edges = list(itertools.pairwise(nodes[:301]))
    star_edges = [(nodes[301], node) for node in nodes[301:500]]
    random_edges = [tuple(rng.sample(nodes[500:], 2)) for _ in range(90)]
    edges = chain_edges + star_edges + random_edges + chain_edges[:20]

    result_df = with_component(
        create_df(spark, [(node,) for node in nodes], f"node {kind}"),
        "node",
        create_df(spark, edges, f"a {kind}, b {kind}"),
        links_per_task,
    )
    components = rows_of(result_df.groupBy("component").agg(F.collect_list("node")))
    assert sum(len(group) for _, group in components) == len(nodes)
    assert {frozenset(group) for _, group in components} == find_connected_components(
        nodes, edges
    )


def test_isolated_nodes_form_singleton_components(spark):
    result_df = with_component(
        spark.range(2), "id", create_df(spark, [], "a bigint, b bigint")
    )
    assert rows_of(result_df) == [(0, 0), (1, 1)]


@pytest.mark.parametrize(
    ("max_edits", "crowded_block"), [(2, 0), (2, 1), (2, 1000), (1, 1), (3, 1000)]
)
def test_similar_name_clusters_match_brute_force(spark, max_edits, crowded_block):
    rng = random.Random(3)
    names, similar_pairs = set(), []
    for scope in range(400):
        # Use a separate alphabet per scope so an edge from another scope cannot mask a missed match.
        alphabet = [chr(0x400 + 3 * scope + offset) for offset in range(3)]
        base_name = rng.choices(alphabet, k=rng.randint(1, 12))
        variants = set()
        for _ in range(rng.choice([2, 2, 5])):
            name = list(base_name)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randint(0, len(name))
                inserted = rng.choices(alphabet, k=rng.randint(0, 1))
                name[pos : pos + rng.randint(0, 1)] = inserted
            variants.add("".join(name) or alphabet[0])
        names |= {(scope, name) for name in variants}
        pairs = itertools.combinations(variants, 2)
        similar_pairs += [pair for pair in pairs if edit_distance(*pair) <= max_edits]
    names |= {(-1, "ANNA"), (-2, "ANNE")}

    names_df = create_df(spark, sorted(names), "scope bigint, name string")
    edges = set(rows_of(link_similar_names(names_df, max_edits, crowded_block)))
    assert {frozenset(edge) for edge in edges} <= {
        frozenset(pair) for pair in similar_pairs
    }
    nodes = [name for _, name in names]
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, similar_pairs
    )


def test_similar_name_clusters_match_brute_force_in_oversized_blocks(spark):
    rng = random.Random(6)
    names, similar_pairs = [], []
    for scope in range(60):
        alphabet = [chr(0x4E00 + 40 * scope + offset) for offset in range(40)]
        base_name = rng.choices(alphabet, k=rng.randint(3, 9))
        edit_positions = sorted(rng.sample(range(len(base_name)), 3), reverse=True)
        variants = set()
        for _ in range(25):
            name = list(base_name)
            for pos in edit_positions:
                name[pos : pos + 1] = rng.choices(
                    alphabet, k=rng.choice([0, 1, 1, 1, 2, 2])
                )
            variants.add("".join(name) or alphabet[0])
        names += [(scope, name) for name in variants]
        similar_pairs += [
            pair
            for pair in itertools.combinations(variants, 2)
            if edit_distance(*pair) <= 2
        ]

    names_df = create_df(spark, names, "scope bigint, name string")
    edges = rows_of(link_similar_names(names_df, max_edits=2, crowded_block=2))
    nodes = [name for _, name in names]
    assert all(edit_distance(*edge) <= 2 for edge in edges)
    assert 60 < len(find_connected_components(nodes, similar_pairs)) < len(nodes)
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, similar_pairs
    )


def test_radius_join_handles_antimeridian_and_pole(spark, as_if_large):
    rng = random.Random(4)

    def generate_points(count):
        antimeridian_coords = [
            (rng.uniform(-1, 1), rng.uniform(359, 361) % 360 - 180)
            for _ in range(count)
        ]
        polar_coords = [
            (rng.uniform(89, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return [
            (i, *coords) for i, coords in enumerate(antimeridian_coords + polar_coords)
        ]

    def distance_km(start, end):
        lat_a, lon_a, lat_b, lon_b = map(math.radians, (*start, *end))
        cos_term = math.cos(lat_a) * math.cos(lat_b) * math.cos(lon_a - lon_b)
        return 6371 * math.acos(math.sin(lat_a) * math.sin(lat_b) + cos_term)

    points = [*generate_points(60), (999, 45.0, 0.0)]
    places = generate_points(15)
    result_df = join_within_radius(
        create_df(spark, points, "id int, latitude double, longitude double"),
        create_df(
            spark, places, "place int, place_latitude double, place_longitude double"
        ),
        radius_km=50,
    )
    expected = [
        (point_id, place)
        for point_id, *origin in points
        for place in [
            place for place, *target in places if distance_km(origin, target) <= 50
        ]
        or [None]
    ]
    assert rows_of(result_df.select("id", "place")) == expected
