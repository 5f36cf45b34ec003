"""Tests for the ML models: holdout performance, data leakage and insufficient training data."""

import math
import random
from bisect import bisect_left, bisect_right
from datetime import UTC, date, datetime, timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    run_duckdb_query,
    create_df,
    make_ledger_transactions,
    rows_of,
)
from txmetrics.functions import times
from txmetrics.learning import (
    anomalies,
    descriptions,
    forecast,
    propensity,
    queries,
    segments,
)
from txmetrics.sources import ledger
from txmetrics.sources.tables import SCHEMAS


def test_category_predictions_are_accurate_and_calibrated_on_holdout(
    spark, duck, data_dir
):
    sql = """
        SELECT transaction_id, last(category ORDER BY reviewed_at, review_id)
        FROM category_reviews WHERE category IS NOT NULL
        GROUP BY ALL HAVING min(reviewed_at) >= TIMESTAMPTZ '2009-01-01 00:00:00+00'"""
    holdout = dict(rows_of(run_duckdb_query(duck, sql)))
    predictions = rows_of(queries.learn_missing_categories(spark, data_dir))

    uncategorised_sql = (
        "SELECT transaction_id FROM ledger_transactions WHERE category = 'NNN'"
    )
    assert [row[:1] for row in predictions] == rows_of(
        run_duckdb_query(duck, uncategorised_sql)
    )
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)
    holdout_results = [
        (holdout[key] == label, confidence)
        for key, label, confidence in predictions
        if key in holdout
    ]
    accuracy, mean_confidence = map(fmean, zip(*holdout_results))
    assert accuracy >= 0.85
    assert mean_confidence == pytest.approx(accuracy, abs=0.1)


def test_uses_latest_label_before_cutoff(spark):
    earlier = datetime(2008, 12, 1)
    later = datetime(2008, 12, 2)
    reviews = [
        (9, 1, earlier, "NNN"),
        (2, 1, later, "SEGUROS"),
        (3, 1, later, "OCIO"),
        (4, 1, later, None),
        (5, 1, datetime(2009, 1, 1), "NNN"),
        (6, 2, earlier, "OTHER"),
    ]
    labels_df = descriptions.get_latest_labels(
        create_df(spark, reviews, SCHEMAS["category_reviews"])
    )
    assert rows_of(labels_df) == [(1, "OCIO")]


@pytest.mark.parametrize(("labels", "expected"), [([], "NNN"), ([(1, "OCIO")], "OCIO")])
def test_predicts_categories_with_few_or_no_labels(spark, labels, expected):
    tx_df = make_ledger_transactions(
        spark, dict(description="Gym 12"), dict(description=None), {}
    )
    predictions_df = descriptions.predict_categories(
        tx_df, create_df(spark, labels, "transaction_id bigint, label string")
    )
    assert rows_of(
        predictions_df.filter("confidence BETWEEN 0 AND 1").drop("confidence")
    ) == [
        (1, expected),
        (2, expected),
    ]


def test_numeric_codes_and_null_descriptions_are_used_as_features(spark, as_if_large):
    categories = {
        "MCC 7832": "OCIO",
        "MCC 6300": "SEGUROS",
        "6513": "ARRENDAMIENTO",
        None: "OCIO",
    }
    tx_df = make_ledger_transactions(
        spark, *(dict(description=text) for text in categories for _ in range(5))
    )
    expected = list(
        enumerate((label for label in categories.values() for _ in range(5)), start=1)
    )
    labels_df = create_df(spark, expected[::2], "transaction_id bigint, label string")
    assert (
        rows_of(descriptions.predict_categories(tx_df, labels_df).drop("confidence"))
        == expected
    )


def test_segments_explain_most_variance_and_are_deterministic(spark, duck, data_dir):
    sql = """
        SELECT customer, avg((category = 'OCIO')::INT), avg((category = 'SEGUROS')::INT),
               avg((category = 'ARRENDAMIENTO')::INT), avg((category = 'NNN')::INT)
        FROM ledger_transactions WHERE customer <> '' GROUP BY ALL HAVING count(*) >= 5"""
    actual = rows_of(queries.learn_customer_segments(spark, data_dir))
    assert [row[:5] for row in actual] == rows_of(run_duckdb_query(duck, sql))
    assert actual == rows_of(queries.learn_customer_segments(spark, data_dir))

    shares = np.array([row[1:5] for row in actual])
    segment_ids = np.array([row[5] for row in actual])
    assert set(segment_ids) == {0, 1, 2, 3}
    within_cluster_sse = sum(
        shares[segment_ids == i].var(axis=0).sum() * (segment_ids == i).sum()
        for i in range(4)
    )
    assert within_cluster_sse <= 0.35 * shares.var(axis=0).sum() * len(shares)


@pytest.mark.parametrize(
    ("payments", "expected"), [(4, []), (5, [("ANN", 1.0, 0.0, 0.0, 0.0, 0)])]
)
def test_segmentation_handles_fewer_customers_than_segments(spark, payments, expected):
    shares_df = segments.compute_category_shares(
        make_ledger_transactions(spark, *[{}] * payments)
    )
    assert rows_of(segments.assign_segments(shares_df)) == expected


def test_forecast_outperforms_recent_mean_baseline(spark, large_data_dir):
    is_recent = times.day(F.col("ts")).between(date(2009, 1, 18), date(2009, 2, 14))
    history_df = ledger.read_transactions(spark, large_data_dir, "city", "ts").filter(
        is_recent
    )
    counts = dict(rows_of(history_df.groupBy("city").count()))
    forecasts = rows_of(queries.learn_city_forecast(spark, large_data_dir))

    model_sse = sum((predicted - actual) ** 2 for _, _, predicted, actual in forecasts)
    baseline_sse = sum(
        (counts.get(city, 0) / 28 - actual) ** 2 for city, _, _, actual in forecasts
    )
    assert model_sse <= 0.9 * baseline_sse


def test_forecast_captures_weekly_and_monthly_seasonality_without_leakage(spark):
    saturdays = [
        dict(ts=datetime(2009, 2, 14, 9) - timedelta(weeks=weeks))
        for weeks in range(16)
    ]
    rents = [
        dict(ts=datetime(*month, 20)) for month in ((2008, 11), (2008, 12), (2009, 1))
    ]
    future_payments = [
        dict(ts=datetime(2009, 2, 15), city=city) for city in ("Madrid", "Newtown")
    ]
    old_payment = dict(ts=datetime(2000, 1, 1), city="Oldtown")
    forecast_df = forecast.forecast_cities(
        make_ledger_transactions(
            spark, *saturdays, *rents, *future_payments, old_payment
        )
    )

    assert rows_of(forecast_df.groupBy("city").count()) == [
        ("MADRID", 14),
        ("OLDTOWN", 14),
    ]
    assert rows_of(forecast_df.filter("NOT (forecast <=> 0 AND actual <=> 0)")) == [
        ("MADRID", date(2009, 2, 15), 0.0, 1),
        *(
            ("MADRID", date(2009, 2, day), pytest.approx(1.0), 0)
            for day in (20, 21, 28)
        ),
    ]


def test_forecast_uses_full_history(spark):
    history = [
        dict(ts=datetime(2008, 7, 1, 9), city="Oldtown"),
        dict(ts=datetime(2009, 2, 10, 9)),
    ]
    forecast_df = forecast.forecast_cities(make_ledger_transactions(spark, *history))
    totals = dict(rows_of(forecast_df.groupBy("city").sum("forecast")))
    assert 0 < totals["OLDTOWN"] < totals["MADRID"]


def test_forecast_without_history_is_empty(spark):
    future_df = make_ledger_transactions(spark, dict(ts=datetime(2009, 3, 1)))
    assert forecast.forecast_cities(future_df).isEmpty()


def test_propensity_meets_auc_threshold_without_leakage(spark, duck, data_dir):
    sql = """
        SELECT customer, bool_or(amount > 500 AND date_trunc('month', ts) = DATE '2009-02-01')
        FROM ledger_payments WHERE customer <> '' GROUP BY ALL HAVING min(ts) < DATE '2009-02-01'"""
    predictions = rows_of(queries.learn_high_value_customers(spark, data_dir))
    assert [(name, actual) for name, _, actual in predictions] == rows_of(
        run_duckdb_query(duck, sql)
    )

    negative_scores = sorted(score for _, score, actual in predictions if not actual)
    doubled_ranks = [
        bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
        for _, score, actual in predictions
        if actual
    ]
    assert fmean(doubled_ranks) / 2 / len(negative_scores) >= 0.8

    history_df = ledger.read_payments(spark, data_dir).filter(
        F.col("ts") < datetime(2009, 2, 1, tzinfo=UTC)
    )
    history_only_predictions = rows_of(propensity.score_customers(history_df))
    assert [row[:2] for row in history_only_predictions] == [
        row[:2] for row in predictions
    ]


def test_propensity_uses_full_history(spark, data_dir):
    old_payments = [
        dict(ts=datetime(2001, 1, 1), customer=name) for name in ("Old A", "Old B")
    ]
    old_df = make_ledger_transactions(
        spark, old_payments[0], old_payments[1] | dict(amount=900.0)
    )
    scored_df = propensity.score_customers(
        ledger.read_payments(spark, data_dir).union(old_df)
    )
    scores = dict(rows_of(scored_df.select("customer", "score")))
    assert scores["OLD A"] < scores["OLD B"]


def test_propensity_falls_back_to_smoothed_base_rate_for_single_class(spark):
    tx_df = make_ledger_transactions(
        spark,
        dict(ts=datetime(2008, 12, 1)),
        dict(ts=datetime(2009, 2, 1), amount=501.0),
    )
    assert rows_of(propensity.score_customers(tx_df)) == [("ANN", 0.333333, True)]


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(5)
    profiles = {
        "Ann": dict(amount=20, hours=0, latitude=40.0, description="Cinema"),
        "Bob": dict(amount=900, hours=-9, latitude=-30.0, description="Rent"),
    }

    def generate_payment(customer, **overrides):
        profile = profiles[customer] | overrides
        return dict(
            customer=customer,
            amount=profile["amount"] * rng.uniform(0.9, 1.1),
            ts=NOON + timedelta(hours=profile["hours"] + rng.random()),
            latitude=profile["latitude"] + rng.uniform(-0.05, 0.05),
            description=profile["description"],
        )

    # Each outlier uses one feature of Bob's profile, so it is anomalous for Ann but not globally.
    outliers = {
        "amount": generate_payment("Ann", amount=900),
        "hour": generate_payment("Ann", hours=-9),
        "place": generate_payment("Ann", latitude=-30.0),
        "category": generate_payment("Ann", description="Rent", amount=900),
    }
    inliers = [generate_payment(customer) for customer in profiles for _ in range(100)]
    scored_df = anomalies.score_payments(
        make_ledger_transactions(spark, *outliers.values(), *inliers)
    )
    top_df = scored_df.orderBy(F.desc("anomaly_score")).limit(len(outliers))
    reasons = rows_of(top_df.select("transaction_id", "main_reason"))
    assert reasons == list(enumerate(outliers, start=1))


def test_every_payment_gets_a_finite_anomaly_score(spark, duck, data_dir):
    actual = rows_of(
        queries.learn_payment_anomalies(spark, data_dir).select(
            "transaction_id", "anomaly_score"
        )
    )
    expected_ids = rows_of(
        run_duckdb_query(duck, "SELECT transaction_id FROM ledger_payments")
    )
    assert [row[:1] for row in actual] == expected_ids
    assert all(0 <= score < math.inf for _, score in actual)
