"""Tests for SetSketch, and for near-duplicate detection against an all-pairs comparison."""

import itertools
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_document_texts,
    add_conflicting_columns,
)
from tests.support import create_df, find_connected_components, rows_of
from txmetrics.llm import queries, setsketch, text_dedup
from txmetrics.llm.text_dedup import SimilarityConfig


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return frozenset(b" ".join(words[start : start + size]) for start in starts)


def brute_force_dedup(
    texts: dict[int, str], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    sets = {doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()}
    ids_by_size = sorted(
        (doc_id for doc_id in sets if sets[doc_id]), key=lambda x: len(sets[x])
    )
    edges = [
        (a, b)
        for a, b in itertools.combinations(ids_by_size, 2)
        if 100 * len(sets[a]) >= threshold_pct * len(sets[b])
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    ]
    canonical_ids = {
        doc_id: min(component)
        for component in find_connected_components(sets, edges)
        for doc_id in component
    }
    return [
        (x, len(sets[x]), canonical_ids[x], canonical_ids[x] == x) for x in sorted(sets)
    ]


def mutate_text(text: str, n_changes: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = str(rng.random())
    return " ".join(words)


def build_sketches(*sets) -> np.ndarray:
    elements = np.concatenate([np.array(values, dtype=np.uint64) for values in sets])
    return setsketch.sketch(elements, np.array([len(values) for values in sets]))


def test_query_matches_brute_force(spark, data_dir):
    texts = read_document_texts(data_dir)
    assert rows_of(queries.text_duplicates(spark, data_dir)) == brute_force_dedup(
        texts, 3, 85
    )


def test_dense_clusters_chains_and_edge_cases_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    cluster = [
        mutate_text(generate_text(1, 100), rng.randint(1, 5), rng) for _ in range(400)
    ]
    chain = itertools.accumulate(
        [generate_text(2, 100)] * 31, lambda prev, _: mutate_text(prev, 2, rng)
    )
    shared_passage = [
        f"{generate_text(3, 90)} {generate_text(n, 12)}" for n in range(100, 200)
    ]
    # The first pair is exactly on the threshold, the second just below it.
    boundary_texts = [
        generate_text(4, 102),
        generate_text(4, 87),
        generate_text(5, 102),
        generate_text(5, 86),
    ]
    long_texts = [
        generate_text(6, 30_000),
        generate_text(6, 29_000),
        f"{generate_text(6, 15_000)} {generate_text(7, 15_000)}",
    ]
    case_variants = ["One  TWO", "one\ttwo", "two one", "É", "é"]
    texts = [
        *cluster,
        *chain,
        *shared_passage,
        *boundary_texts,
        *long_texts,
        *case_variants,
        *EDGE_CASE_TEXTS * 2,
    ]
    rng.shuffle(texts)

    result_df = text_dedup.group_near_duplicates(
        make_documents_df(spark, texts), SimilarityConfig(3, 0.85), 40
    )
    assert rows_of(result_df) == brute_force_dedup(dict(enumerate(texts)), 3, 85)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1)),
        (3, generate_text(1)),
        (4, generate_text(1) + " x"),
        (5, None),
        *[(None, generate_text(1))] * 2,
    ]
    df = add_conflicting_columns(
        create_df(spark, rows, "doc_id bigint, text string"), "id", "kept", "count"
    )
    deduplicated_df = text_dedup.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows_of(deduplicated_df.select("doc_id", "kept")) == [
        (x, "mine") for x in (None, None, 3, 5)
    ]


def test_empty_input_returns_empty_result(spark):
    assert text_dedup.group_near_duplicates(make_documents_df(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAé \n\x0b\x1c\xa0\0"), min_size=1), st.integers(1, 5)
)
def test_hashed_shingles_preserve_intersection_sizes(texts, size):
    hashed_sets = [
        set(hashes)
        for hashes in text_dedup.build_shingle_sets(pa.array(texts, pa.string()), size)
    ]
    exact_sets = [shingles(text, size) for text in texts]
    for a, b in itertools.product(range(len(texts)), repeat=2):
        assert len(hashed_sets[a] & hashed_sets[b]) == len(
            exact_sets[a] & exact_sets[b]
        )


def test_merged_sketches_match_union_sketch():
    small, large, union, empty = build_sketches(
        range(3), range(2, 9000), range(9000), []
    )
    assert (setsketch.merge(small, large) == union).all()
    assert (setsketch.merge(small, empty) == small).all()


@pytest.mark.parametrize(
    "other", [range(100, 1100), range(600), range(500, 3000), range(1000)]
)
def test_jaccard_estimate_maximises_likelihood_and_approximates_exact_value(other):
    reference = range(1000)
    first, second = build_sketches(reference, other)
    (estimate,) = setsketch.estimate_jaccard(
        first, len(reference), second[None], np.array([len(other)])
    )

    u, v = (
        len(values) / (len(reference) + len(other)) for values in (reference, other)
    )
    grid = np.linspace(1e-6, min(u / v, v / u) - 1e-6, 5000)
    p_greater, p_less = (
        -np.log1p(-exclusive_fraction * (1 - 1 / setsketch.BASE))
        / math.log(setsketch.BASE)
        for exclusive_fraction in (u - v * grid, v - u * grid)
    )
    observed_counts = [
        (first > second).sum(),
        (first < second).sum(),
        (first == second).sum(),
    ]
    grid_mle = grid[
        np.argmax(observed_counts @ np.log([p_greater, p_less, 1 - p_greater - p_less]))
    ]
    assert estimate == pytest.approx(grid_mle, abs=0.005)
    assert estimate == pytest.approx(
        len({*reference} & {*other}) / len({*reference, *other}), abs=0.08
    )
