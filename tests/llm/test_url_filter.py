"""Tests for URL verdicts against reference SQL and brute-force rule matching."""

import itertools
import random

from pyspark.sql import functions as F

from tests.llm.texts import add_conflicting_columns
from tests.support import assert_results_equal, create_df, rows_of
from txmetrics.llm import crosscheck, queries, url_filter


def make_pages_df(spark, urls):
    return create_df(spark, [(url,) for url in urls], "url string")


def test_query_matches_reference_sql(spark, duck, data_dir):
    expected = duck.sql(crosscheck.URL_VERDICTS_SQL).to_arrow_table()
    assert set(expected["verdict"].to_pylist()) == {"allow", "block"}
    assert_results_equal(queries.url_verdicts(spark, data_dir), expected)


def test_handles_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    long_path = "/en/" + "a/" * 50_000
    expected = {
        None: ("", "", None, "block"),
        "": ("", "", None, "block"),
        "example.com/en/": ("", "", None, "block"),
        "http://example.com": ("example.com", "", None, "block"),
        "http://example.com?x=/en/": ("example.com", "", None, "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "HTTP://É.Example.COM/en/#a://b": (
            "É.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.net/ES/": ("example.net", "/ES/", None, "block"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
    }
    rules_df = url_filter.build_rule_table(spark, queries.URL_RULES)
    pages_df = add_conflicting_columns(
        make_pages_df(spark, [*expected] * 2), "Host", "digest", "match"
    )
    result_df = url_filter.apply_url_rules(pages_df, rules_df, default="block")
    actual = rows_of(
        result_df.select("url", "host", "path", "rule", "verdict", "digest")
    )
    assert len(actual) == 2 * len(expected)
    assert set(actual) == {(url, *fields, "mine") for url, fields in expected.items()}
    assert url_filter.apply_url_rules(pages_df.limit(0), rules_df).isEmpty()


def test_longest_matching_rule_applies_despite_short_prefix_collisions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(url_filter, "_short_prefix", lambda: F.crc32("digest") % 2)
    hosts = [
        ".".join(x) for n in (1, 2, 3) for x in itertools.product(("a", "ab"), repeat=n)
    ]
    paths = ["", "/", "/a", "/ab", "/a/", "/a/b", "/a/b/"]
    rng = random.Random(0)
    rules = [
        tuple(map(rng.choice, (("allow", "block"), hosts, paths))) for _ in range(40)
    ]

    def find_longest_match(host, path):
        matches = [
            (
                len(host_suffix + path_prefix),
                len(host_suffix),
                host_suffix + path_prefix,
                verdict,
            )
            for verdict, host_suffix, path_prefix in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        return max(matches)[2:] if matches else (None, "allow")

    host_path_pairs = list(itertools.product(hosts, paths))
    rules_df = url_filter.build_rule_table(
        spark, [*rules, (None, "a", "/a/b"), ("block", None, "/")]
    )
    result_df = url_filter.apply_url_rules(
        make_pages_df(spark, (f"x://{h}{p}" for h, p in host_path_pairs)), rules_df
    )
    assert rows_of(result_df.drop("url")) == [
        (*pair, *find_longest_match(*pair)) for pair in sorted(host_path_pairs)
    ]


def test_empty_rule_table_returns_default_verdict(spark):
    result_df = url_filter.apply_url_rules(
        make_pages_df(spark, ["x://a/"]), url_filter.build_rule_table(spark, [])
    )
    assert rows_of(result_df.select("rule", "verdict")) == [(None, "allow")]
