"""Edge-case tests for the reports, plus brute-force checks for results SQL cannot express."""

import itertools
import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    run_duckdb_query,
    edit_distance,
    create_df,
    find_connected_components,
    make_ledger_transactions,
    rows_of,
)
from txmetrics.plans import (
    estimates,
    identities,
    loyalty,
    patterns,
    places,
    profiles,
    queries,
    rules,
    spend,
    statements,
)

PLACE_SCHEMA = (
    "place_id bigint, city string, country string, latitude double, longitude double"
)


def noon_plus(**offset) -> datetime:
    return NOON + timedelta(**offset)


def test_customer_profile_ignores_blank_cities_and_breaks_ties_by_name(spark):
    tx_df = make_ledger_transactions(
        spark,
        dict(city="Zug", amount=600.0),
        dict(city="Évian", account=12, description="Rent", ts=datetime(2009, 1, 30)),
        *[dict(city=" ")] * 2,
        dict(customer="Bob", geo=None, description=None),
        dict(customer=""),
    )
    assert rows_of(profiles.profile_customers(tx_df)) == [
        ("ANN", 4, 1, 630.0, 620.0, 620.0, 2, 2, "ZUG", datetime(2009, 1, 30)),
        ("BOB", 1, 0, 10.0, 0.0, 10.0, 1, 0, None, NOON),
    ]


def test_city_profile_groups_null_and_empty_cities_separately(spark):
    tx_df = make_ledger_transactions(
        spark,
        dict(amount=0.1),
        dict(amount=0.2, customer=""),
        dict(amount=0.3, card="Amex", customer=None),
        dict(amount=999.0, card=None, description="Rent"),
        dict(city="", card=""),
        dict(city=None, amount=-5.0),
    )
    assert rows_of(profiles.profile_cities(tx_df)) == [
        (None, 1, 0, 1, 1, -5.0, "VISA", -5.0),
        ("", 1, 0, 1, 1, 10.0, None, None),
        ("MADRID", 4, 1, 3, 1, 999.6, "AMEX", 0.3),
    ]


def test_month_over_month_is_null_when_previous_month_is_missing(spark):
    timestamps = [
        datetime(2008, 12, 31, 23),
        datetime(2009, 1, 1),
        datetime(2009, 3, 1),
    ]
    result_df = spend.compute_month_over_month_spend(
        make_ledger_transactions(spark, *(dict(ts=ts, city=None) for ts in timestamps))
    )
    assert [row[-1] for row in rows_of(result_df)] == [None, 10.0, None]


def test_rolling_spend_covers_thirty_calendar_days(spark):
    tx_df = make_ledger_transactions(
        spark, *(dict(ts=noon_plus(days=days)) for days in (0, 0, 29, 30))
    )
    assert [row[2:] for row in rows_of(spend.compute_rolling_spend(tx_df))] == [
        (20.0, 2, 20.0),
        (10.0, 3, 30.0),
        (10.0, 2, 20.0),
    ]


def test_reactivated_customer_stays_in_original_cohort(spark):
    activity = [("Ann", 1), ("Ann", 1), ("Bob", 1), ("Ann", 3), ("Cid", 3), (None, 2)]
    entries = [
        dict(customer=name, ts=datetime(2009, month, 9)) for name, month in activity
    ]
    january = date(2009, 1, 1)
    march = date(2009, 3, 1)
    assert rows_of(
        loyalty.compute_cohort_retention(make_ledger_transactions(spark, *entries))
    ) == [
        (january, january, 2, 30.0, 1.0),
        (january, march, 1, 10.0, 0.5),
        (march, march, 1, 10.0, 1.0),
    ]


def test_tied_customers_share_rfm_tier(spark, as_if_large):
    amounts = dict(A=-1.0, B=7.0, C=7.0, D=7.0, E=9.0)
    entries = [
        dict(customer=name, amount=amount, ts=noon_plus(microseconds=-age))
        for age, (name, amount) in enumerate(amounts.items())
    ]
    actual = rows_of(
        loyalty.assign_rfm_tiers(make_ledger_transactions(spark, *entries))
    )
    assert [row[-3:] for row in actual] == [
        (5, 1, 1),
        (4, 1, 2),
        (3, 1, 2),
        (2, 1, 2),
        (1, 1, 5),
    ]


def test_home_city_is_most_frequent_non_blank_city_with_ties_broken_by_name(
    spark, as_if_large
):
    visits = {
        "Ann": ["Oslo", "Oslo", "Bern", "", "", ""],
        "Bob": ["Oslo", "Bern"],
        "Cid": ["Oslo"],
    }
    entries = [
        dict(customer=name, city=city) for name in visits for city in visits[name]
    ]
    assert rows_of(
        loyalty.compute_visitor_spend(make_ledger_transactions(spark, *entries))
    ) == [
        ("BERN", "OSLO", 1, 1, 10.0),
        ("OSLO", "BERN", 1, 1, 10.0),
    ]


def get_refund_matches(tx_df):
    matches_df = patterns.match_refunds(tx_df.withColumn("book", F.lit("ledger")))
    return rows_of(
        matches_df.select("transaction_id", "status", "purchase_id", "gap_seconds")
    )


def test_refund_matches_latest_unmatched_purchase(spark, as_if_large):
    amounts = [
        10.0,
        10.0,
        -10.0,
        -10.0,
        -10.0,
        *random.Random(3).choices([10.0, -10.0], k=300),
    ]
    entries = (
        dict(amount=value, ts=noon_plus(seconds=i)) for i, value in enumerate(amounts)
    )
    unmatched_ids, expected = [], []
    for tx_id, amount in enumerate(amounts, start=1):
        if amount > 0:
            unmatched_ids.append(tx_id)
        elif unmatched_ids:
            expected.append(
                (tx_id, "matched", unmatched_ids[-1], tx_id - unmatched_ids.pop())
            )
        else:
            expected.append((tx_id, "after_refund", None, None))
    assert get_refund_matches(make_ledger_transactions(spark, *entries)) == expected


def test_statement_opening_balance_equals_previous_closing_balance(spark, as_if_large):
    january_entries = [dict(amount=0.1)] * 40
    other_entries = [
        dict(amount=-5.0, ts=datetime(2009, 4, 1)),
        dict(account=12, amount=1e300),
    ]
    lines_df = statements.build_statement_lines(
        make_ledger_transactions(spark, *january_entries, *other_entries)
    )
    assert rows_of(
        lines_df.filter("account = 11").drop("account", "tx_month", "ts", "amount")
    ) == [
        *((i, i, i / 10, 0.0, 4.0) for i in range(1, 41)),
        (41, 1, -1.0, 4.0, -1.0),
    ]


def test_purchase_matches_at_most_one_refund_with_same_account_and_amount(
    spark, as_if_large
):
    tx_df = make_ledger_transactions(
        spark,
        dict(amount=-10.0),
        dict(amount=10.0),
        dict(amount=-10.0, ts=noon_plus(days=1)),
        dict(amount=-10.0, account=12),
        dict(amount=-20.0),
        dict(amount=20.0, ts=noon_plus(days=1)),
        dict(amount=-20.0, ts=noon_plus(days=2)),
    )
    assert get_refund_matches(tx_df) == [
        (1, "matched", 2, 0),
        (3, "after_refund", None, None),
        (4, "no_purchase", None, None),
        (5, "no_purchase", None, None),
        (7, "matched", 6, 86_400),
    ]


def test_fuzzy_match_counts_code_points_and_transposition_as_two_edits(spark):
    descriptions = ["Rént", "Rnet", "Cinema", "Car Insurance", "Cinemasss", "Re", None]
    tx_df = make_ledger_transactions(
        spark, *(dict(description=text) for text in descriptions)
    )
    assert rows_of(rules.find_fuzzy_rule_matches(tx_df)) == [
        ("CAR INSURANCE", "CAR INSURACE", 1, "SEGUROS", 1),
        ("RE", "RENT", 2, "ARRENDAMIENTO", 1),
        ("RNET", "RENT", 2, "ARRENDAMIENTO", 1),
        ("RÉNT", "RENT", 1, "ARRENDAMIENTO", 1),
    ]


def test_recategorise_applies_valid_rule_with_lowest_id(spark, as_if_large):
    custom_rules = [
        (1, "cinema", " "),
        (3, "CINEMA", "Art"),
        (2, " Cinema", "fun"),
        (4, "", "x"),
        (5, None, "x"),
    ]
    tx_df = make_ledger_transactions(
        spark, *(dict(description=text) for text in ("Cinema", "Rent", "", None))
    )
    rules_df = create_df(
        spark, custom_rules, "rule_id bigint, description string, category string"
    )
    result_df = rules.recategorise(tx_df, rules_df)
    assert rows_of(result_df.select("transaction_id", "category", "rule_id")) == [
        (1, "FUN", 2),
        *((tx_id, "NNN", None) for tx_id in (2, 3, 4)),
    ]


def test_duplicate_charges_chain_and_ignore_repeated_ids_and_refunds(spark):
    timestamps = [
        NOON,
        NOON,
        noon_plus(minutes=5),
        noon_plus(minutes=10, microseconds=1),
    ]
    tx_df = make_ledger_transactions(
        spark,
        *(dict(ts=ts, description=None) for ts in timestamps),
        *[dict(transaction_id=50)] * 2,
        *[dict(amount=-10.0)] * 2,
    )
    assert rows_of(patterns.find_duplicate_charges(tx_df)) == [
        (2, 1, 11, 10.0, 0),
        (3, 2, 11, 10.0, 300),
    ]


def test_impossible_travel_skips_invalid_coordinates_and_allows_flight_speed(spark):
    stops = [(10.0, 0), (999.0, 0), (11.0, 0), (11.5, 0), (19.5, 3600), (28.0, 7200.9)]
    tx_df = make_ledger_transactions(
        spark, *(dict(latitude=lat, ts=noon_plus(seconds=s)) for lat, s in stops)
    )
    km_per_degree = math.pi * 6371 / 180
    assert rows_of(patterns.find_impossible_travel(tx_df)) == [
        (3, 1, 11, pytest.approx(km_per_degree), 0),
        (6, 5, 11, pytest.approx(8.5 * km_per_degree), 3600),
    ]


def test_missed_month_ends_recurring_payment_streak(spark):
    months = [(2008, 8), (2008, 9), (2008, 11), (2008, 12), (2008, 12), (2009, 1)]
    entries = [dict(description="Rent", ts=datetime(*month, 1)) for month in months]
    refund = dict(description="Rent", ts=datetime(2008, 10, 1), amount=-10.0)
    assert rows_of(
        patterns.find_recurring_payments(
            make_ledger_transactions(spark, *entries, refund)
        )
    ) == [(11, "RENT", date(2008, 11, 1), date(2009, 1, 1), 3, 4, 40.0)]


def test_amount_outliers_require_ten_charges_and_use_lower_median(spark):
    amounts = [1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 3.0, 3.0, 16.0, 16.01, -5.0, 0.0]
    entries = [dict(amount=amount) for amount in amounts]
    entries += [dict(customer="Bob", amount=amount) for amount in amounts[1:]]
    assert rows_of(
        patterns.find_amount_outliers(make_ledger_transactions(spark, *entries))
    ) == [(10, "ANN", 16.01, 2.0)]


def test_country_lookup_resolves_ambiguous_city_to_nearest_place(spark, as_if_large):
    place_rows = [
        (1, "Madrid", "", 40.4, -3.7),
        (2, "Madrid", "Nowhere", 0.0, 0.0),
        (3, "Madrid", "Far", 4.7, -74.3),
        (5, "MADRID", "Twin", 40.0, -3.0),
        (4, " madrid", "near", 40.0, -3.0),
    ]
    tx_df = make_ledger_transactions(
        spark, {}, dict(latitude=None), dict(city="Oslo"), dict(geo=None)
    )
    assert rows_of(
        places.look_up_countries(tx_df, create_df(spark, place_rows, PLACE_SCHEMA))
    ) == [
        (1, "MADRID", 4, "NEAR"),
        (2, "MADRID", 2, "NOWHERE"),
        (3, "OSLO", None, "N/A"),
        (4, None, None, "N/A"),
    ]


def test_imputes_missing_city_across_antimeridian(spark):
    place_rows = [
        (1, "West", None, 0.0, 179.6),
        (2, "East", None, 0.0, -179.9),
        (3, "", "X", 0.0, 179.9),
    ]
    longitudes = [179.9, 170.0, 0.0, math.nan]
    tx_df = make_ledger_transactions(
        spark, *(dict(city=" ", latitude=0.0, longitude=lon) for lon in longitudes), {}
    )
    assert rows_of(
        places.impute_missing_cities(tx_df, create_df(spark, place_rows, PLACE_SCHEMA))
    ) == [
        (1, 2, "EAST", pytest.approx(0.2 * math.pi * 6371 / 180)),
        (2, None, None, None),
    ]


def test_hotspots_merge_diagonally_but_not_across_antimeridian(spark):
    antimeridian_column = 180 * 128
    cell_counts = {
        (-1, 5): 5,
        (0, 4): 6,
        (1, 3): 4,
        (2, 2): 5,
        (7, antimeridian_column): 5,
        (7, -antimeridian_column): 5,
        (8, -antimeridian_column): 5,
    }
    entries = [
        dict(latitude=(row + 0.5) / 128, longitude=column / 128)
        for (row, column), count in cell_counts.items()
        for _ in range(count)
    ]
    assert rows_of(places.find_hotspots(make_ledger_transactions(spark, *entries))) == [
        (-1, 5, 2, 11, 110.0),
        (2, 2, 1, 5, 50.0),
        (7, -antimeridian_column, 2, 10, 100.0),
        (7, antimeridian_column, 1, 5, 50.0),
    ]


def test_payment_links_customer_to_account_regardless_of_amount(spark):
    holders_df = create_df(
        spark,
        [(11, "BOB"), (12, "BOB"), (13, "DEE"), (13, ""), (11, "")],
        "account bigint, customer string",
    )
    tx_df = make_ledger_transactions(
        spark, {}, dict(customer="Cid", account=12, amount=math.nan)
    )
    assert rows_of(identities.group_by_shared_accounts(holders_df, tx_df)) == [
        *((name, "ANN", 3, 10.0) for name in ("ANN", "BOB", "CID")),
        ("DEE", "DEE", 1, 0.0),
    ]


def group_names_by_account(pairs) -> list[list[str]]:
    names_by_account = defaultdict(list)
    for account, customer in pairs:
        names_by_account[account].append(customer)
    return list(names_by_account.values())


def test_hotspots_match_brute_force_on_full_ledger(spark, duck, data_dir):
    sql = """
        SELECT floor(latitude * 128)::INT, floor(longitude * 128)::INT, count(*), sum(money)
        FROM ledger_payments WHERE usable GROUP BY ALL HAVING count(*) >= 5"""
    dense_cells = {
        (row, column): stats
        for row, column, *stats in rows_of(run_duckdb_query(duck, sql))
    }
    edges = [
        ((row, column), neighbour)
        for row, column in dense_cells
        for neighbour in itertools.product(
            range(row - 1, row + 2), range(column - 1, column + 2)
        )
        if neighbour in dense_cells
    ]
    expected = [
        (
            *min(component),
            len(component),
            sum(dense_cells[cell][0] for cell in component),
            float(sum(dense_cells[cell][1] for cell in component)),
        )
        for component in find_connected_components(dense_cells, edges)
    ]
    assert rows_of(queries.payment_hotspots(spark, data_dir)) == sorted(expected)


def test_customer_groups_match_brute_force_on_full_ledger(spark, duck, data_dir):
    account_customers_sql = """
        SELECT account, customer FROM ledger_transactions WHERE customer <> ''
        UNION SELECT account, customer FROM holders WHERE customer <> ''"""
    account_customers = rows_of(run_duckdb_query(duck, account_customers_sql))
    spend_by_customer = dict(
        rows_of(
            run_duckdb_query(
                duck, "SELECT customer, sum(money) FROM ledger_payments GROUP BY ALL"
            )
        )
    )
    edges = [
        pair
        for names in group_names_by_account(account_customers)
        for pair in itertools.pairwise(names)
    ]
    expected = []
    for group in find_connected_components(
        {customer for _, customer in account_customers}, edges
    ):
        stats = (
            min(group),
            len(group),
            float(sum(spend_by_customer.get(name, 0) for name in group)),
        )
        expected += [(name, *stats) for name in group]
    assert rows_of(queries.linked_customer_groups(spark, data_dir)) == sorted(expected)


def test_merged_spellings_match_brute_force_on_full_ledger(spark, duck, data_dir):
    from_clause = "FROM ledger_transactions WHERE customer <> ''"
    tx_counts = dict(
        rows_of(
            run_duckdb_query(
                duck, f"SELECT customer, count(*) {from_clause} GROUP BY ALL"
            )
        )
    )
    account_customers = rows_of(
        run_duckdb_query(duck, f"SELECT DISTINCT account, customer {from_clause}")
    )
    edges = [
        pair
        for names in group_names_by_account(account_customers)
        for pair in itertools.combinations(names, 2)
        if edit_distance(*pair) <= 2
    ]
    expected = [
        (
            name,
            tx_counts[name],
            min(group, key=lambda x: (-tx_counts[x], x)),
            len(group),
        )
        for group in find_connected_components(tx_counts, edges)
        for name in group
    ]
    assert edges
    assert rows_of(queries.merge_customer_spellings(spark, data_dir)) == sorted(
        expected
    )


DISTINCT_COUNTS = {
    queries.approx_city_customers: """
        SELECT city, date_trunc('month', ts)::DATE, count(DISTINCT customer)
        FROM ledger_transactions WHERE city <> '' AND customer <> '' GROUP BY ALL""",
    queries.approx_trailing_customers: """
        SELECT DISTINCT card, ts::DATE, count(DISTINCT customer)
            OVER (PARTITION BY card ORDER BY ts::DATE RANGE INTERVAL 29 DAY PRECEDING)
        FROM ledger_transactions WHERE card <> '' AND customer <> ''""",
}


@pytest.mark.parametrize("query", DISTINCT_COUNTS)
def test_approx_distinct_customer_counts_are_within_tolerance(
    spark, duck, data_dir, query
):
    approx = rows_of(query(spark, data_dir))
    exact = rows_of(run_duckdb_query(duck, DISTINCT_COUNTS[query]))
    assert [row[:2] for row in approx] == [row[:2] for row in exact]
    errors = [
        (abs(approx_row[2] - exact_row[2]), exact_row[2])
        for approx_row, exact_row in zip(approx, exact)
    ]
    assert all(error <= max(0.2 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_daily_sketches_merge_over_arbitrary_date_range(spark):
    entries = [
        dict(customer=f"C{day + i}", ts=noon_plus(days=day))
        for day in range(5)
        for i in range(10)
    ]
    sketches_df = estimates.daily_customer_sketches(
        make_ledger_transactions(spark, *entries)
    )
    result_df = estimates.estimate_customers_between(
        sketches_df, date(2009, 1, 11), date(2009, 1, 13)
    )
    assert rows_of(result_df) == [("VISA", 12)]


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(
    spark, duck, data_dir
):
    sql = "SELECT card, category, list(amount ORDER BY amount) FROM export_payments GROUP BY ALL"
    actual = rows_of(queries.approx_amount_quantiles(spark, data_dir))
    for (*key, amounts), row in zip(
        rows_of(run_duckdb_query(duck, sql)), actual, strict=True
    ):
        assert row[:3] == (*key, len(amounts))
        tolerance = 0.001 * len(amounts) + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(amounts) <= max_rank + tolerance
            )
