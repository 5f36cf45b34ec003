"""Tests for quality rules: exact counts, mergeable sketches and per-group thresholds."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_text,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_results_equal, create_df, rows_of
from txmetrics.llm import crosscheck, quality_rules, queries

SCHEMA = "doc_id bigint, text string, lang string, source string"


def compute_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )


def test_query_matches_sql_counts_and_quality_labels(spark, duck, data_dir):
    result_df = queries.quality_rule_verdicts(spark, data_dir)
    expected = duck.sql(crosscheck.TEXT_COUNTS_SQL).to_arrow_table()
    assert_results_equal(result_df.drop("kept", "outliers"), expected)
    assert result_df.filter("base_failed AND kept").isEmpty()
    labelled_df = result_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.98


def test_counts_match_brute_force_on_edge_cases_and_long_texts(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab1#  \n\r\0", k=size)) for size in range(0, 300, 3)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        generate_text(1, 40_000) * 2,
        "x\n" * 50_000,
    ]
    df = create_df(
        spark, [(n, text, None, None) for n, text in enumerate(texts)], SCHEMA
    )
    actual = rows_of(quality_rules.measure(df).drop("lang", "source"))
    assert actual == [(n, *compute_text_stats(text)) for n, text in enumerate(texts)]


def test_merged_sketches_match_full_dataset_sketch(spark):
    ratios = np.random.default_rng(0).lognormal(size=1001) * (np.arange(1001) % 5 > 0)
    rows = [("en", str(n % 3), float(ratio), 1.0) for n, ratio in enumerate(ratios)]
    counts_df = create_df(
        spark, rows, "lang string, source string, top double, bottom double"
    )
    signals = [quality_rules.Signal("ratio", "top", "bottom", 0)]
    partial_sketches = [
        quality_rules.build_quantile_sketches(counts_df.filter(predicate), signals)
        for predicate in ("top < 1", "top >= 1")
    ]

    combined_df = partial_sketches[0].union(partial_sketches[1])
    expected_df = quality_rules.build_quantile_sketches(counts_df, signals)
    assert rows_of(
        quality_rules.merge(combined_df, quality_rules.GROUP_KEYS)
    ) == rows_of(expected_df)
    probabilities = (0.1, 0.25, 0.5, 0.99)
    exact = np.quantile(ratios, probabilities, method="inverted_cdf")
    ((_, _, n_documents, estimates),) = rows_of(
        quality_rules.estimate_quantiles(combined_df, ["lang"], probabilities)
    )
    assert n_documents == 1001 and estimates == pytest.approx(
        exact, rel=0.0101, abs=1e-8
    )


def test_verdict_for_same_text_depends_on_group_thresholds(spark, as_if_large):
    def generate_symbol_heavy_text(seed):
        return generate_text(seed).replace(" ", "* ")

    rows = [
        *((n, generate_text(n), "en", None) for n in range(200)),
        *((n, generate_symbol_heavy_text(n), "en", "wiki") for n in range(200, 240)),
        *[(900, generate_symbol_heavy_text(0), "en", None)] * 2,
        (901, generate_symbol_heavy_text(0), "en", "wiki"),
        (902, generate_symbol_heavy_text(0), "en", "too small to judge itself"),
        (903, generate_symbol_heavy_text(0), None, None),
        (None, None, "xx", None),
    ]
    result_df = quality_rules.evaluate_quality(
        add_conflicting_columns(create_df(spark, rows, SCHEMA), "words", "kept")
    )
    assert result_df.count() == len(rows)
    assert rows_of(
        result_df.filter("NOT kept").select("doc_id", "base_failed", "outliers")
    ) == [
        (None, True, ()),
        *((doc_id, False, ("symbols",)) for doc_id in (900, 900, 902)),
    ]


def test_moderate_ratios_are_outliers_when_group_baseline_is_zero(spark):
    def generate_multiline_text(seed, n_duplicates):
        return "\n".join(
            [generate_text(10 * seed + n, 20) for n in range(5)]
            + ["x"] * (1 + n_duplicates)
        )

    text_with_symbols = generate_text(0, 90) + "".join(
        f" {word}*" for word in generate_text(1, 10).split()
    )
    rows = [
        *((n, generate_multiline_text(n, 0), "en", "plain") for n in range(100)),
        *(
            (n, generate_multiline_text(n, 4 * (n % 10 == 0)), "en", "songs")
            for n in range(100, 200)
        ),
        (900, generate_multiline_text(0, 4), "en", "plain"),
        (901, text_with_symbols, "en", "plain"),
    ]
    actual = rows_of(
        quality_rules.evaluate_quality(create_df(spark, rows, SCHEMA)).select(
            "doc_id", "outliers"
        )
    )
    assert [doc_id for doc_id, outliers in actual if "duplicate_lines" in outliers] == [
        900
    ]
    assert [doc_id for doc_id, outliers in actual if "symbols" in outliers] == [901]


def test_empty_input_returns_empty_result(spark):
    assert quality_rules.evaluate_quality(create_df(spark, [], SCHEMA)).isEmpty()
