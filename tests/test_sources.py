"""Tests for the export, CSV, message and ledger sources. All malformed input is synthetic."""

import gzip
import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HEADER,
    NOON,
    make_export_df,
    create_df,
    collect_rows,
    make_raw_ledger_df,
    make_message,
    make_payment,
    rows_of,
)
from txmetrics.schema import RAW_FIELDS
from txmetrics.sources import csv_files, export, ledger, messages, payments
from txmetrics.sources.topic import RECORD_SCHEMA


def records(spark, *payloads):
    return create_df(
        spark,
        [(0, offset, NOON, payload) for offset, payload in enumerate(payloads)],
        RECORD_SCHEMA,
    )


def test_export_row_is_parsed_into_transaction(spark):
    row = make_payment(
        customer="\tjosé ", card=" ", city=None, description="Rent ", amount=" -6E2 "
    )
    result_df = export.transactions(
        make_export_df(spark, week=[RAW_FIELDS, row, RAW_FIELDS])
    )
    expected_geo = (40.4, -3.7, "NULL", "N/A")
    assert rows_of(result_df.drop("transaction_id")) == [
        ("week", 2, NOON, "JOSÉ", -600.0, "RENT", "ARRENDAMIENTO", "", 11, expected_geo)
    ]


def test_ids_are_unique_for_duplicate_rows_and_independent_of_partitioning(spark):
    export_df = make_export_df(
        spark, one=[make_payment()] * 20, other=[make_payment()] * 20
    )
    ids = rows_of(export.transactions(export_df).select("transaction_id"))
    assert len(set(ids)) == 40
    assert (
        rows_of(export.transactions(export_df.repartition(7)).select("transaction_id"))
        == ids
    )


def test_rejected_rows_report_first_error_and_keep_raw_fields(spark):
    invalid_rows = [
        make_payment(longitude=" x ", description=None),
        make_payment(amount=None, account="1.5", latitude=""),
        (*RAW_FIELDS[:-1], None),
    ]
    rejected_df = export.rejected_rows(
        make_export_df(spark, week=[RAW_FIELDS, make_payment(), *invalid_rows])
    )
    assert rows_of(rejected_df) == [
        ("week", 3, "longitude", " x ", 1, *invalid_rows[0]),
        ("week", 4, "amount", None, 3, *invalid_rows[1]),
        ("week", 5, "transaction_date", "transaction_date", 5, *invalid_rows[2]),
    ]


def test_screen_splits_valid_and_rejected_rows_like_separate_readers(spark):
    export_df = make_export_df(
        spark,
        week=[
            RAW_FIELDS,
            make_payment(),
            make_payment(transaction_date="2/30/09 0:00"),
        ],
    )
    validated_df = export.screen(export_df)
    transactions_df = export.transactions(export_df).drop(*export.LINEAGE_COLUMNS)
    assert rows_of(payments.filter_valid(validated_df)) == rows_of(transactions_df)
    assert rows_of(payments.filter_rejected(validated_df)) == rows_of(
        export_df.filter("line_no <> 2")
    )


def test_strict_mode_allows_headers_and_fails_on_malformed_row(spark):
    valid_rows = [RAW_FIELDS, make_payment(), RAW_FIELDS]
    assert (
        export.transactions(make_export_df(spark, week=valid_rows), strict=True).count()
        == 1
    )
    with pytest.raises(Exception, match="malformed amount 'abc' in week, line 4"):
        export.transactions(
            make_export_df(spark, week=[*valid_rows, make_payment(amount="abc")]), True
        ).count()


CSV_LINES = [
    make_message(city='"Madrid, ES"', customer='"Ann ""Jr"""', description="a\\b"),
    ",".join(
        f'"{field}"' for field in make_payment(city="", customer=" ", description="c\\")
    ),
    "",
    make_message(customer="#") + ",twelfth",
    make_message(customer="Short").rpartition(",")[0],
    "1/10/09 12:00,chip,10",
]
EXPECTED_TEXT_FIELDS = [
    ("", "NULL", "C\\"),
    ("#", "MADRID", "CINEMA"),
    ('ANN "JR"', "MADRID, ES", "A\\B"),
    ("SHORT", "MADRID", "NULL"),
]


@pytest.mark.parametrize(
    "read", [csv_files.read_export_files, csv_files.read_partner_files]
)
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_quoting_and_ragged_lines(spark, tmp_path, read, line_end):
    (tmp_path / "a.csv").write_bytes(
        line_end.join([HEADER, *CSV_LINES, HEADER]).encode()
    )
    export_df = read(spark, str(tmp_path))
    text_fields_df = export.transactions(export_df).select(
        "customer", "geo.city", "description"
    )
    assert rows_of(text_fields_df) == EXPECTED_TEXT_FIELDS
    assert rows_of(export.rejected_rows(export_df).select("reason")) == [("account",)]


@pytest.mark.parametrize("record_end", ["\n", "\r\n"])
def test_multiline_fields_do_not_drop_records(spark, tmp_path, record_end):
    lines = [
        make_message(customer='"A\rB"'),
        HEADER,
        make_message(customer='"C\nD"'),
        make_message(),
    ]
    (tmp_path / "a.csv").write_bytes(record_end.join(lines).encode())
    result_df = export.transactions(
        csv_files.read_export_files(spark, str(tmp_path), record_end), True
    )
    assert rows_of(result_df.select("customer")) == [("A\rB",), ("ANN",), ("C\nD",)]


def test_first_line_of_each_partner_file_is_skipped_even_when_split(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    ann = make_message(customer="Ann")
    bob = make_message(customer="Bob")
    (tmp_path / "a b.csv").write_text("\n".join([bob, ann] * 30))
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress("\n".join([ann, bob, ann]).encode())
    )
    (tmp_path / "c.csv").write_text("\n".join(["", bob]))
    (tmp_path / "d.csv").write_text(
        "\n".join(["﻿When,Sum", bob, "When,Sum"]), encoding="utf-8"
    )
    (tmp_path / "empty.csv").write_text("")
    result_df = export.transactions(
        csv_files.read_partner_files(spark, str(tmp_path)), strict=True
    )
    assert rows_of(result_df.groupBy("customer").count()) == [("ANN", 30), ("BOB", 3)]


@pytest.mark.parametrize(
    "read", [csv_files.read_export_files, csv_files.read_partner_files]
)
def test_carriage_return_in_field_does_not_drop_row(spark, tmp_path, read):
    lines = [
        "When,Sum",
        make_message(customer="Ann\r"),
        make_message(amount="\r7", city='"A\rB"'),
        make_message(),
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    result_df = export.transactions(read(spark, str(tmp_path)), strict=True)
    assert rows_of(result_df.select("line_no", "amount", "geo.city")) == [
        (2, 10.0, "MADRID"),
        (3, 7.0, "A\rB"),
        (4, 10.0, "MADRID"),
    ]


def test_line_numbers_and_ids_are_stable_across_paths_and_input_splits(
    spark, tmp_path, configure
):
    def read_rows(path):
        result_df = export.transactions(csv_files.read_export_files(spark, str(path)))
        return rows_of(
            result_df.select("source_file", "line_no", "account", "transaction_id")
        )

    file_names = ["a+b 5%.csv", "c.csv"]
    for folder in ("here", "far/away"):
        (tmp_path / folder).mkdir(parents=True)
        for name in file_names:
            lines = (
                make_message(account=line_no) if line_no % 9 else ""
                for line_no in range(1, 61)
            )
            (tmp_path / folder / name).write_text("\n".join(lines))
    baseline = read_rows(tmp_path / "here")
    assert [row[:3] for row in baseline] == [
        (x, n, n) for x in file_names for n in range(1, 61) if n % 9
    ]

    configure({"spark.sql.files.maxPartitionBytes": "700"})
    assert (
        read_rows(tmp_path / "far/away")
        == read_rows(tmp_path / "far/away/*.csv")
        == baseline
    )
    assert read_rows(tmp_path / "here/c.csv") == [
        row for row in baseline if row[0] == "c.csv"
    ]
    assert {row[0] for row in read_rows(tmp_path / "far/*/c.csv")} == {"away/c.csv"}


def test_parse_partner_lines_matches_file_readers(spark):
    lines = [
        ("a", line_no, line)
        for line_no, line in enumerate([make_message(), *CSV_LINES], start=5)
    ]
    lines_df = create_df(
        spark, lines[::-1], "source_file string, line_no bigint, line_text string"
    )
    result_df = export.transactions(csv_files.parse_partner_lines(lines_df))
    assert (
        rows_of(result_df.select("customer", "geo.city", "description"))
        == EXPECTED_TEXT_FIELDS
    )


def test_quoted_and_unquoted_last_field_parse_identically(spark):
    raw_lines = [
        HEADER,
        make_message(description="a\0b"),
        make_message(description='"a\0b"'),
    ]
    lines = [("a", line_no, line) for line_no, line in enumerate(raw_lines)]
    lines_df = create_df(
        spark, lines, "source_file string, line_no bigint, line_text string"
    )
    result_df = csv_files.parse_partner_lines(lines_df).select("description")
    assert rows_of(result_df) == [("a\0b",)] * 2


def test_messages_split_on_every_comma_and_keep_empty_strings(spark):
    records_df = records(
        spark,
        make_message(city="", description=""),
        make_message(customer='"Ann"', description="Cinema\r"),
        make_message(description='"Cinema, late",more'),
    )
    result_df = messages.transactions(records_df).select(
        "customer", "geo.city", "description", "category"
    )
    assert collect_rows(result_df) == [
        ("ANN", "", "", "NNN"),
        ('"ANN"', "MADRID", "CINEMA", "OCIO"),
        ("ANN", "MADRID", '"CINEMA', "NNN"),
    ]


def test_rejected_records_report_first_error(spark):
    expected_reasons = {
        None: "empty",
        " \t": "empty",
        make_message().rpartition(",")[0]: "short",
        "," * 10: "transaction_date",
        HEADER: "transaction_date",
        make_message(amount="NaN", latitude="x"): "amount",
        make_message(customer='"Ann, Jr"'): "account",
        make_message(latitude=""): "latitude",
        make_message(longitude="1e999"): "longitude",
    }
    records_df = records(spark, make_message(), *expected_reasons)
    assert (
        dict(
            collect_rows(
                messages.rejected_records(records_df).select("message", "reason")
            )
        )
        == expected_reasons
    )
    assert messages.transactions(records_df).count() == 1


def test_record_ids_are_unique_per_partition_and_offset(spark):
    boundary_values = (-1, 0, 1, 2**15, 2**48 - 1, 2**48, 2**63 - 1)
    rows = [
        (partition, offset, NOON, make_message())
        for partition in boundary_values
        for offset in boundary_values
    ]
    ids_df = messages.transactions(create_df(spark, rows, RECORD_SCHEMA)).select(
        "transaction_id"
    )
    assert len(set(rows_of(ids_df))) == len(rows)


def test_ledger_deduplicates_and_preserves_nulls(spark):
    duplicate = dict(transaction_id=7, customer=None, amount=math.nan, geo=None)
    ledger_df = make_raw_ledger_df(
        spark, dict(city=" ", ts=datetime(2009, 1, 1)), duplicate, duplicate
    )
    result_df = ledger.deduplicate_transactions(ledger.normalise(ledger_df))
    assert rows_of(result_df.select("transaction_id", "customer", "city")) == [
        (1, "ANN", ""),
        (7, None, None),
    ]


def test_ledger_schema_validation_reports_all_mismatches(spark):
    ledger_df = (
        make_raw_ledger_df(spark, {})
        .drop("card")
        .withColumns({"amount": F.lit("1"), "geo": F.col("geo").dropFields("city")})
    )
    with pytest.raises(
        ValueError, match="amount .* is string; card .* absent; geo.city .* absent"
    ):
        ledger.normalise(ledger_df)
