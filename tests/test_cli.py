"""End-to-end tests for the command-line interface."""

import gzip
import json
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.example import LINES
from tests.support import make_raw_ledger_df, make_message, rows_of
from txmetrics import cli
from txmetrics.sources.topic import RECORD_SCHEMA


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *arguments: cli.main([str(argument) for argument in arguments])


@pytest.fixture
def csv_file(tmp_path):
    path = tmp_path / "week.csv"
    path.write_text("\n".join(["When,Entry,Sum", *LINES]))
    return path


def stored(spark, path, *columns):
    return rows_of(spark.read.parquet(str(path)).select(*columns or "*"))


@pytest.mark.parametrize(
    "arguments", [[], ["batch"], ["batch", "in"], ["speed"], ["query", "x", "y"]]
)
def test_missing_arguments_print_usage(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: txmetrics")


@pytest.mark.parametrize(
    "arguments",
    [
        "batch in out --table --own-headers",
        "load in out --whole-files --strict",
        "speed in --source=archive --to-tables=out --kafka=kafka.acks=all",
        "stream in out --job=land --source=folder --servers=broker.invalid:1",
        "speed payments --kafka=no-value",
    ],
)
def test_rejects_flags_that_have_no_effect(capsys, arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2
    assert (
        arguments.split()[-1].partition("=")[0]
        in capsys.readouterr().err.splitlines()[-1]
    )


def test_list_prints_queries_with_descriptions(capsys):
    cli.main(["list"])
    assert (
        "batch_tx_by_city: Count card transactions per city." in capsys.readouterr().out
    )


def test_batch_with_custom_parameters_and_preview(
    spark, run, csv_file, tmp_path, capsys
):
    rules_path = tmp_path / "rules.json"
    output_dir = tmp_path / "out"
    rules_path.write_text(json.dumps({" car insurance": "ocio"}))
    flags = [
        "--own-headers",
        "--strict",
        "--preview",
        "--format=parquet",
        "--threshold=700",
    ]
    run(
        "batch",
        csv_file,
        output_dir,
        *flags,
        "--rules",
        rules_path,
        "--period-start=2009-01-29",
    )

    assert stored(spark, output_dir / "high_value", "payments", "customer") == [
        (1, "ANN")
    ]
    assert stored(spark, output_dir / "leisure", "amount") == [(900.5,)]
    assert stored(spark, output_dir / "last_period", "customer") == [("BOB",)]
    stdout_lines = set(capsys.readouterr().out.splitlines())
    assert {"customers", "accounts", "transactions", "card_city"} <= stdout_lines


def test_speed_resumes_from_default_work_folder(
    spark, run, topic, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(
        cli.scratch, "SHARED_FOLDER_SETTING", "spark.txmetrics.test.shared"
    )
    spark.conf.set("spark.txmetrics.test.shared", str(tmp_path))
    for seconds, city in ((0, "Oslo"), (5, "Rome")):
        topic.send((make_message(city=city), seconds))
        run(
            "speed",
            topic.path,
            "--source=archive",
            "--to-tables",
            tmp_path / "out",
            "--preview",
        )
    assert stored(spark, tmp_path / "out" / "tx_by_city", "city", "transactions") == [
        ("OSLO", 1),
        ("ROME", 1),
    ]
    assert "CINEMA" in capsys.readouterr().out


def test_kafka_options_are_passed_to_reader_and_writer(
    spark, run, topic, work, monkeypatch
):
    """Stub the connector with a file source and record its options, as no broker is available."""
    reader_options, writer_options = {}, {}

    def fake_load(reader, **options):
        reader_options.update(options)
        records_df = reader.schema(RECORD_SCHEMA).parquet(topic.path)
        return records_df.toDF("partition", "offset", "timestamp", "value")

    def fake_save(writer, *args, original_save=DataFrameWriter.save, **options):
        if options.get("format") != "kafka":
            return original_save(writer, *args, **options)
        writer_options.update(options)
        raise RuntimeError("made-up stop")

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    topic.send(make_message())
    flags = ["--kafka=kafka.security.protocol=SSL", "--kafka=kafka.max.request.size=5"]
    with pytest.raises(Exception, match="made-up stop"):
        run(
            "speed",
            "payments",
            "--work-folder",
            work,
            "--starting-offsets=0=7,1=-2",
            *flags,
        )
    assert reader_options["kafka.group.id"] == "transacciones"
    assert json.loads(reader_options["startingOffsets"]) == {
        "payments": {"0": 7, "1": -2}
    }
    assert (
        reader_options["kafka.security.protocol"]
        == writer_options["kafka.security.protocol"]
        == "SSL"
    )
    assert (
        writer_options["kafka.max.request.size"],
        writer_options["kafka.compression.type"],
    ) == ("5", "zstd")


def test_stream_job_runs_by_name_and_resumes(spark, run, topic, work, tmp_path):
    for output_name in ("first", "second"):
        topic.send(make_message())
        flags = ["--job=sessions", "--source=archive", "--save", tmp_path / output_name]
        run("stream", topic.path, work, *flags)
    assert stored(spark, tmp_path / "second", "account", "transactions") == [(11, 2)]


def test_guard_alerts_on_unknown_account(spark, run, topic, work, data_dir):
    topic.send(make_message(account=-1))
    run("guard", topic.path, data_dir, work, "--source=archive")
    assert stored(spark, f"{work}/alerts", "reason") == [("unknown_account",)]


def test_custom_headers_are_dropped_by_default(spark, run, csv_file, tmp_path):
    csv_file.write_text(
        "\n".join(["When,Entry,Sum", make_message(), "When,Entry,Sum", make_message()])
    )
    run("batch", csv_file, tmp_path / "out", "--strict", "--format=parquet")
    assert stored(spark, tmp_path / "out" / "tx_by_city", "transactions") == [(2,)]


def test_load_then_table_job_preserves_duplicates(spark, run, csv_file, tmp_path):
    csv_file.write_text("\n".join([make_message()] * 3))
    run("load", csv_file, tmp_path / "loaded")
    run(
        "batch",
        tmp_path / "loaded/transactions",
        tmp_path / "out",
        "--table",
        "--format=parquet",
    )
    assert stored(spark, tmp_path / "out" / "tx_by_city", "transactions") == [(3,)]


def test_load_reports_line_number_of_malformed_row(spark, run, csv_file, tmp_path):
    csv_file.write_text(
        "\n".join(["When,Entry,Sum", *LINES, make_message(amount="abc")])
    )
    run("load", csv_file, tmp_path / "out")
    assert len(stored(spark, tmp_path / "out" / "transactions")) == len(LINES)
    assert stored(spark, tmp_path / "out/quarantine", "source_file", "line_no") == [
        ("week.csv", 9)
    ]
    run(
        "load",
        csv_file,
        tmp_path / "strict",
        "--whole-files",
        "--save",
        tmp_path / "report",
    )
    report = stored(
        spark, tmp_path / "report", "accepted", "written_rows", "first_bad_line"
    )
    assert report == [(False, 0, 9)]


def test_strict_table_job_fails_on_nan_amount(spark, run, tmp_path):
    make_raw_ledger_df(spark, {}, dict(amount=float("nan"))).write.parquet(
        str(tmp_path / "table")
    )
    with pytest.raises(Exception, match="amount NaN in transaction 2"):
        run("batch", tmp_path / "table", tmp_path / "out", "--table", "--strict")
    assert not (tmp_path / "out").exists()


def test_warehouse_and_master_accept_same_input_files(
    spark, run, csv_file, topic, tmp_path
):
    run("warehouse", csv_file, tmp_path / "tables")
    customers = stored(spark, tmp_path / "tables/customers", "customer")
    assert customers == [("ANN",), ("BOB",), ("CID",)]
    topic.send(*LINES)
    flags = ["--source=archive", "--label=week", "--save", tmp_path / "result"]
    run("master", csv_file, topic.path, tmp_path / "master", *flags)
    copy_counts = stored(spark, tmp_path / "result", "export_copies", "topic_copies")
    assert list(map(sum, zip(*copy_counts))) == [len(LINES)] * 2


def test_daily_skips_already_loaded_file(spark, run, csv_file, tmp_path):
    run("daily", csv_file, tmp_path / "table")
    run("daily", csv_file, tmp_path / "table", "--save", tmp_path / "result")
    assert (date(2009, 1, 2), "MADRID", "VISA", 2, 1200.0) in stored(
        spark, tmp_path / "result"
    )


def test_daily_reads_only_new_files_despite_special_characters_in_names(
    spark, run, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for index, name in enumerate(["old [1].csv.gz", "new {a,b} 5%20.csv.gz"]):
        (input_dir / name).write_bytes(gzip.compress(make_message().encode()))
        run(
            "daily",
            input_dir,
            tmp_path / "table",
            "--save",
            tmp_path / f"result{index}",
        )
        # Corrupt the file so that any run that reads it again fails.
        (input_dir / name).write_bytes(b"not compressed")
    assert stored(spark, tmp_path / "result1", "transactions") == [(2,)]


def test_serve_merges_stream_with_batch_history(spark, run, csv_file, topic, tmp_path):
    topic.send(make_message(city="Paris", card="Amex"))
    flags = ["--source=archive", "--cutoff=2009-01-02", "--save", tmp_path / "result"]
    run("serve", csv_file, topic.path, tmp_path / "work", *flags)
    assert stored(spark, tmp_path / "result") == [
        ("MADRID", "VISA", 1, 500.0),
        ("PARIS", "AMEX", 1, 10.0),
    ]


def test_sql_resolves_views_and_binds_parameters(spark, run, csv_file, tmp_path):
    sql = "SELECT count(*) AS n FROM global_temp.transactions WHERE amount > :threshold"
    run("sql", csv_file, sql, "--threshold=600", "--save", tmp_path / "result")
    assert stored(spark, tmp_path / "result") == [(3,)]


def test_query_runs_by_name(run, data_dir, capsys):
    run("query", "city_profile", data_dir)
    assert "top_card" in capsys.readouterr().out


def test_query_output_flag_sets_path_and_is_rejected_for_read_only_queries(
    spark, run, data_dir, tmp_path
):
    run("query", "batch_rejected_rows", data_dir, "--output", tmp_path)
    assert stored(spark, tmp_path / "quarantine", "reason")
    with pytest.raises(SystemExit, match="stores nothing"):
        run("query", "city_profile", data_dir, "--output", tmp_path)
