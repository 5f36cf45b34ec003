"""Tests for the batch layer, using a small dataset with hand-computed expected results."""

import math
from datetime import date, datetime
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.example import LINES
from tests.support import (
    HEADER,
    make_export_df,
    collect_rows,
    make_raw_ledger_df,
    make_message,
    read_partner_rows,
    make_payment,
    rows_of,
)
from txmetrics import files
from txmetrics.batch import job, loading, metrics, quality, queries, views
from txmetrics.batch.incremental import DailyMetrics
from txmetrics.schema import RAW_FIELDS
from txmetrics.settings import MetricSettings
from txmetrics.sinks.folders import OutputFolder
from txmetrics.sources import csv_files, export

EXPECTED_METRICS = {
    "tx_by_city": [("MADRID", 4), ("NULL", 1), ("PARIS", 2)],
    "high_value": [(1, "ANN"), (2, "ANN"), (2, "BOB")],
    "city_customer": [("MADRID", "ANN", 4), ("NULL", "CID", 1), ("PARIS", "BOB", 2)],
    "last_period": [
        ("ANN", datetime(2009, 1, 1), 500.0),
        ("ANN", datetime(2009, 1, 2, 6, 17), 600.0),
        ("BOB", datetime(2009, 1, 29, 23, 59), 700.0),
        ("CID", datetime(2009, 1, 10, 5), 50.0),
    ],
    "top_customers": [("ANN", 2600.5, 1), ("BOB", 1400.0, 2), ("CID", 50.0, 3)],
    "card_city": [
        ("MADRID", "VISA", 2600.5),
        ("NULL", "DINERS", 50.0),
        ("PARIS", "AMEX", 1400.0),
    ],
}


@pytest.fixture
def rows(spark, tmp_path):
    """Read the example data from a CSV file with a repeated header and one malformed row."""
    lines = [HEADER, *LINES[:-1], HEADER, make_message(amount="n/a"), LINES[-1]]
    (tmp_path / "week.csv").write_text("\n".join(lines))
    return csv_files.read_export_files(spark, str(tmp_path / "week.csv"))


def fail_before_commit(monkeypatch, folder_name: str) -> None:
    original_rename = files.rename

    def rename_or_fail(spark, source, target):
        if f"/{folder_name}/" in target:
            raise OSError("made-up stop")
        original_rename(spark, source, target)

    monkeypatch.setattr(files, "rename", rename_or_fail)


def test_job_writes_seven_metrics_as_avro_and_quarantines_malformed_rows(
    spark, rows, tmp_path
):
    outputs = job.run_export_job(rows, job.BatchRun(str(tmp_path / "out")))

    assert {
        name: rows_of(outputs.read(name)) for name in EXPECTED_METRICS
    } == EXPECTED_METRICS
    assert rows_of(
        outputs.read("leisure").select("description", "geo.city", "geo.country")
    ) == [
        ("CINEMA", "MADRID", "N/A"),
        ("CINEMA", "MADRID", "N/A"),
        ("RESTAURANT", "PARIS", "N/A"),
        ("SPORTS", "NULL", "N/A"),
    ]
    assert (
        next(tmp_path.glob("out/leisure/*/*.avro")).read_bytes().startswith(b"Obj\x01")
    )
    quarantine_df = OutputFolder(spark, str(tmp_path / "out" / "quarantine")).read()
    assert rows_of(quarantine_df.select("reason", "raw_value")) == [("amount", "n/a")]


def test_retry_completes_run_that_failed_between_metrics(rows, tmp_path, monkeypatch):
    run = job.BatchRun(str(tmp_path / "out"), "monday", file_format="parquet")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        fail_before_commit(patch, "card_city")
        job.run_export_job(rows, run)
    outputs = job.run_export_job(rows, run)
    assert {
        name: rows_of(outputs.read(name)) for name in EXPECTED_METRICS
    } == EXPECTED_METRICS


def test_strict_mode_commits_no_output_for_malformed_input(rows, tmp_path):
    with pytest.raises(Exception, match="malformed amount 'n/a' in .*week.csv"):
        job.run_export_job(rows, job.BatchRun(str(tmp_path / "out")), strict=True)
    with pytest.raises(Exception, match="malformed amount"):
        loading.load_transactions(rows, str(tmp_path / "out"), "monday", strict=True)
    assert not list(tmp_path.glob("out/*/run_label=*"))


def test_threshold_period_and_rules_are_configurable(rows):
    settings = MetricSettings(
        700, datetime(2009, 1, 30), datetime(2009, 2, 1, 10), {"RENT": "OCIO"}
    )
    transactions_df = export.transactions(rows, rules=settings.rules)
    metric_fns = metrics.get_metric_functions(settings)
    assert rows_of(metric_fns["high_value"](transactions_df)) == [(1, "ANN")]
    assert rows_of(metric_fns["last_period"](transactions_df)) == [
        ("BOB", datetime(2009, 1, 30), 700.0)
    ]
    assert rows_of(metric_fns["leisure"](transactions_df).select("amount")) == [
        (500.0,)
    ]


def test_views_are_global_replaceable_and_support_all_metrics(spark, rows):
    transactions_df = export.transactions(rows)
    views.register_views(transactions_df.limit(1))
    views.register_views(transactions_df)
    other_session = spark.newSession()

    for name, metric_fn in metrics.get_metric_functions().items():
        expected = rows_of(metric_fn(transactions_df).drop("spend_rank"))
        assert rows_of(views.run_sql(other_session, name)) == expected
    assert other_session.table("global_temp.accounts").count() == 7
    assert rows_of(views.run_sql(other_session, views.CUSTOMER_REPORT_SQL)) == [
        ("ANN", 2, 4, 1, 2600.5),
        ("BOB", 1, 2, 1, 1400.0),
        ("CID", 1, 1, 1, 50.0),
    ]


def test_output_files_preserve_sort_order(spark, as_if_large, data_dir, tmp_path):
    run = job.BatchRun(str(tmp_path), file_format="parquet")
    for metric in ("top_customers", "last_period"):
        job.append_metric(export.read_rows(spark, data_dir), metric, run)

    def read_column_per_file(metric, column):
        paths = sorted(tmp_path.glob(f"{metric}/*/*.parquet"))
        assert len(paths) > 1
        return [collect_rows(pq.read_table(path, columns=[column])) for path in paths]

    ranks = [
        rank
        for part in read_column_per_file("top_customers", "spend_rank")
        for (rank,) in part
    ]
    assert ranks == list(range(1, len(ranks) + 1))
    assert all(
        part == sorted(part) for part in read_column_per_file("last_period", "customer")
    )


def test_table_job_preserves_ids_and_follows_sql_null_semantics(spark, tmp_path):
    null_entry = dict(
        transaction_id=70, customer=None, amount=600.0, card=None, geo=None
    )
    ledger_df = make_raw_ledger_df(
        spark, dict(description="Rent"), dict(amount=math.inf), null_entry, null_entry
    )
    outputs = job.run_table_job(ledger_df, job.BatchRun(str(tmp_path)))

    assert rows_of(outputs.read("tx_by_city")) == [(None, 0), ("MADRID", 1)]
    assert rows_of(outputs.read("high_value")) == []
    assert rows_of(outputs.read("top_customers")) == [("ANN", 10.0, 1)]
    assert rows_of(outputs.read("card_city")) == [
        (None, None, 600.0),
        ("MADRID", "VISA", 10.0),
    ]
    assert rows_of(outputs.read("leisure").select("transaction_id")) == [(70,)]
    assert outputs.read("last_period").count() == 2


def test_subtotals_preserve_null_keys_and_sub_cent_precision(
    spark, as_if_large, tmp_path
):
    values = product(
        ["Ann", "", None], ["Visa", None], ["Vigo", "Lugo", None], [0.004, -0.001]
    )
    entries = [
        dict(zip(("customer", "card", "city", "amount"), entry)) for entry in values
    ]
    duplicate_entry = dict(transaction_id=70, customer="Bob", amount=1e300, geo=None)
    ledger_df = make_raw_ledger_df(spark, *entries, duplicate_entry, duplicate_entry)
    outputs = job.run_table_job(ledger_df, job.BatchRun(str(tmp_path)))

    for name in ("tx_by_city", "city_customer", "top_customers", "card_city"):
        assert rows_of(outputs.read(name).drop("spend_rank")) == rows_of(
            views.run_sql(spark, name)
        )
    assert ("ANN", 0.02, 3) in rows_of(outputs.read("top_customers"))


@pytest.mark.parametrize("lines", [[], [RAW_FIELDS, make_payment(amount=None)]])
def test_job_writes_empty_metrics_when_no_rows_are_valid(spark, tmp_path, lines):
    run = job.BatchRun(str(tmp_path), file_format="parquet")
    assert job.read_all_metrics(
        job.run_export_job(make_export_df(spark, week=lines), run)
    ).isEmpty()
    for name in ("tx_by_city", "city_customer"):
        schema = pq.read_schema(next(tmp_path.glob(f"{name}/*/*.parquet")))
        assert not schema.field("transactions").nullable


def test_rejects_only_files_with_malformed_rows(spark, tmp_path):
    export_df = make_export_df(
        spark,
        bad=[
            RAW_FIELDS,
            make_payment(),
            make_payment(account=None),
            make_payment(amount="x"),
        ],
        bare=[RAW_FIELDS, RAW_FIELDS],
        sound=[
            RAW_FIELDS,
            make_payment(city=None),
            RAW_FIELDS,
            make_payment(amount="0.25"),
        ],
    )
    assert rows_of(loading.load_valid_files(export_df, str(tmp_path), "monday")) == [
        ("bad", False, 3, 3, 0, 0.0),
        ("bare", True, 0, None, 0, 0.0),
        ("sound", True, 2, None, 2, 10.25),
    ]


def test_file_quality_counts_duplicates_only_within_each_file(spark):
    malformed = make_payment(amount="x")
    incomplete = make_payment(customer=" ", city=None)
    swapped_nulls = [
        make_payment(unused_1=None, unused_7="a"),
        make_payment(unused_1="a", unused_7=None),
    ]
    export_df = make_export_df(
        spark,
        bare=[RAW_FIELDS] * 2,
        one=[RAW_FIELDS, *[make_payment()] * 3, malformed, malformed, *swapped_nulls],
        other=[make_payment(), incomplete],
    )
    assert rows_of(quality.compute_file_quality(export_df)) == [
        ("bare", 2, 0, 0, 0, 0, 0),
        ("one", 1, 2, 5, 2, 0, 0),
        ("other", 0, 0, 2, 0, 1, 1),
    ]


def test_partner_job_matches_metrics_from_python_parsed_csv(spark, data_dir, tmp_path):
    parsed_df = spark.createDataFrame(read_partner_rows(data_dir))
    expected = rows_of(
        job.read_all_metrics(job.run_export_job(parsed_df, job.BatchRun(str(tmp_path))))
    )
    assert {metric for metric, *_ in expected} == set(metrics.METRIC_VALUE_COLUMNS)
    assert rows_of(queries.partner_metrics_job(spark, data_dir)) == expected


def test_daily_totals_load_each_file_once_across_reruns_and_failures(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "daily")
    first = [RAW_FIELDS, make_payment(), make_payment()]
    second = [
        make_payment(transaction_date="1/11/09 0:00"),
        make_payment(amount="-0.5"),
    ]

    DailyMetrics(spark, path).load(
        make_export_df(spark, first=first, bare=[RAW_FIELDS])
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up stop"):
        fail_before_commit(patch, "daily")
        DailyMetrics(spark, path).load(make_export_df(spark, second=second))
    for _ in range(2):
        DailyMetrics(spark, path).load(
            make_export_df(spark, first=first, second=second)
        )

    assert rows_of(DailyMetrics(spark, path).loaded_files()) == [
        ("bare",),
        ("first",),
        ("second",),
    ]
    assert rows_of(DailyMetrics(spark, path).totals()) == [
        (date(2009, 1, 10), "MADRID", "VISA", 3, 19.5),
        (date(2009, 1, 11), "MADRID", "VISA", 1, 10.0),
    ]
