"""Tests for the speed job: metrics, five-second windows, restarts and live topics."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from tests.example import LINES
from tests.support import (
    HEADER,
    NOON,
    FakeTopic,
    assert_results_equal,
    create_df,
    collect_rows,
    make_message,
    rows_of,
)
from txmetrics import crosscheck
from txmetrics.sinks.revisions import BatchTables
from txmetrics.sinks.topics import BrokerTopics, FolderTopics
from txmetrics.sources.tables import table_path
from txmetrics.sources.topic import from_archive, from_broker, from_folder
from txmetrics.streaming import job, landing, metrics, queries


class FailingBatchTables(BatchTables):
    """A sink that fails the job just before or just after writing a given revision."""

    def __init__(self, spark, root, revision, stored):
        super().__init__(spark, root)
        self.revision, self.stored = revision, stored

    def publish(self, metric, df, label):
        if self.stored or label != self.revision:
            super().publish(metric, df, label)
        if label == self.revision:
            raise RuntimeError("made-up stop")


@pytest.fixture
def outputs(spark, work):
    return BatchTables(spark, work)


@pytest.fixture
def counting(work):
    return job.SpeedRun(work, metric_names=["tx_by_city"], quarantine=False)


def get_counts_by_second(outputs):
    rows = rows_of(outputs.read("tx_by_city"))
    return [((start - NOON).total_seconds(), count) for start, _, count in rows]


def test_computes_all_seven_metrics_for_single_window(spark, topic, outputs, work):
    topic.send(*LINES, HEADER)
    job.run_speed_job(from_folder(spark, topic.path), outputs, job.SpeedRun(work))

    def read_metric(metric, *columns):
        return rows_of(outputs.read(metric).drop("batch_start").select(*columns or "*"))

    assert read_metric("tx_by_city") == [("", 1), ("MADRID", 4), ("PARIS", 2)]
    assert read_metric("high_value") == [("ANN", 3), ("BOB", 2)]
    assert read_metric("city_customer") == [
        ("", "CID", 1),
        ("MADRID", "ANN", 4),
        ("PARIS", "BOB", 2),
    ]
    assert read_metric("leisure", "record_offset") == [(0,), (2,), (5,), (6,)]
    assert read_metric(
        "last_period", "customer", "transactions", "payments.record_offset"
    ) == [
        ("ANN", 2, (0, 5)),
        ("BOB", 1, (3,)),
        ("CID", 1, (6,)),
    ]
    assert read_metric("top_customers") == [
        (50.0, "CID", 3),
        (1400.0, "BOB", 2),
        (2600.5, "ANN", 1),
    ]
    assert read_metric("card_city") == [
        ("", "DINERS", 50.0),
        ("MADRID", "VISA", 2600.5),
        ("PARIS", "AMEX", 1400.0),
    ]
    rejected_df = landing.get_quarantine_folder(spark, work).read()
    assert rows_of(rejected_df.select("reason", "message")) == [
        ("transaction_date", HEADER)
    ]


def test_large_batch_ranking_matches_window_function_ranking(
    spark, as_if_large, topic, outputs, work
):
    topic.send(
        *LINES, (make_message(customer="Cid"), 5), (make_message(customer="Bob"), 5)
    )
    config = job.SpeedRun(work, metric_names=["top_customers"])
    job.run_speed_job(from_folder(spark, topic.path), outputs, config)
    ranks = [row[2:] for row in rows_of(outputs.read("top_customers"))]
    assert ranks == [("CID", 3), ("BOB", 2), ("ANN", 1), ("BOB", 1), ("CID", 2)]


def test_large_payments_array_is_stored_in_single_row(spark, topic, outputs, work):
    topic.send(*[make_message()] * 100_001)
    config = job.SpeedRun(work, metric_names=["last_period"])
    job.run_speed_job(from_folder(spark, topic.path), outputs, config)
    result_df = spark.read.parquet(f"{work}/last_period")
    assert rows_of(result_df.selectExpr("transactions", "size(payments)")) == [
        (100_001, 100_001)
    ]


def test_archive_can_be_rate_limited_by_bytes(spark, topic, work):
    for _ in range(2):
        topic.send("short")
    landing.land_rejected_records(
        from_folder(spark, topic.path, bytes_per_batch=1), work
    )
    assert landing.get_quarantine_folder(spark, work).labels() == ["0", "1"]


def send_split_windows(topic):
    """Send three windows of 4, 2 and 1 records, split across files, with one partition lagging."""
    topic.send((make_message(), 0, 0), (make_message(), 1, 1), (make_message(), 5, 0))
    topic.send((make_message(), 2, 1))
    topic.send()
    topic.send(
        (make_message(), 4.999, 1), (make_message(), 9, 1), (make_message(), 10, 0)
    )


def test_window_split_across_micro_batches_has_one_complete_result(
    spark, topic, outputs, counting
):
    send_split_windows(topic)
    for _ in range(2):
        job.run_speed_job(
            from_folder(spark, topic.path, files_per_batch=1), outputs, counting
        )
        assert get_counts_by_second(outputs) == [(0, 4), (5, 2), (10, 1)]


@pytest.mark.parametrize("stored", [False, True])
@pytest.mark.parametrize("label", [0, 1, 3])
def test_job_recovers_from_any_failure_point(
    spark, topic, outputs, counting, label, stored
):
    send_split_windows(topic)
    rate_limited_source = from_folder(spark, topic.path, files_per_batch=1)
    with pytest.raises(Exception, match="made-up stop"):
        job.run_speed_job(
            rate_limited_source,
            FailingBatchTables(spark, counting.folder, label, stored),
            counting,
        )
    topic.send((make_message(), 15))
    job.run_speed_job(rate_limited_source, outputs, counting)
    assert get_counts_by_second(outputs) == [(0, 4), (5, 2), (10, 1), (15, 1)]


def test_incomplete_windows_survive_restart_without_rate_limit(
    spark, topic, outputs, counting
):
    send_split_windows(topic)
    failing_sink = FailingBatchTables(spark, counting.folder, 1, stored=True)
    with pytest.raises(Exception, match="made-up stop"):
        job.run_speed_job(
            from_folder(spark, topic.path, files_per_batch=1), failing_sink, counting
        )
    job.run_speed_job(from_folder(spark, topic.path), outputs, counting)
    assert get_counts_by_second(outputs) == [(0, 4), (5, 2), (10, 1)]


def test_restart_with_rate_limit_does_not_double_count(spark, topic, outputs, counting):
    send_split_windows(topic)
    failing_sink = FailingBatchTables(spark, counting.folder, 0, stored=True)
    with pytest.raises(Exception, match="made-up stop"):
        job.run_speed_job(from_folder(spark, topic.path), failing_sink, counting)
    job.run_speed_job(
        from_folder(spark, topic.path, files_per_batch=1), outputs, counting
    )
    assert get_counts_by_second(outputs) == [(0, 4), (5, 2), (10, 1)]


def test_late_record_updates_only_its_own_window(spark, topic, outputs, counting):
    topic.send((make_message(), 0), (make_message(), 30), (make_message(), 60))
    topic.send((make_message(), 1, 1), (make_message(), 65))
    job.run_speed_job(
        from_folder(spark, topic.path, files_per_batch=1), outputs, counting
    )
    assert get_counts_by_second(outputs) == [(0, 2), (30, 1), (60, 1), (65, 1)]
    assert [count for *_, count in rows_of(outputs.folder("tx_by_city").read(1))] == [
        2,
        1,
    ]


def test_journal_files_for_unaffected_windows_are_not_read(
    spark, topic, outputs, counting
):
    topic.send((make_message(), 0))
    topic.send((make_message(), 60))
    rate_limited_source = from_folder(spark, topic.path, files_per_batch=1)
    job.run_speed_job(rate_limited_source, outputs, counting)
    for path in Path(counting.folder).glob("journal/entry=0_*/*.parquet"):
        # Corrupt the file so that any micro-batch that reads it fails.
        path.write_bytes(b"not parquet")
    topic.send((make_message(), 61))
    job.run_speed_job(rate_limited_source, outputs, counting)
    assert get_counts_by_second(outputs) == [(0, 1), (60, 2)]


def test_partition_idle_for_one_trigger_does_not_duplicate_ranks(spark, topic, work):
    topic.send((make_message(), 0, 0), (make_message(), 1, 1))
    topic.send((make_message(), 20, 0))
    topic.send((make_message(customer="Bob", amount=99), 2, 1), (make_message(), 21, 1))
    topics = FolderTopics(spark, work)
    config = job.SpeedRun(work, metric_names=["top_customers"])
    job.run_speed_job(from_folder(spark, topic.path, files_per_batch=1), topics, config)
    fields = "spend_rank bigint", "customer string", "total double"
    assert rows_of(topics.current("topicoMejoresClientes", *fields)) == [
        (NOON, 1, "BOB", 99.0),
        (NOON, 2, "ANN", 20.0),
        (NOON + timedelta(seconds=20), 1, "ANN", 20.0),
    ]


def test_query_resumed_mid_window_returns_one_row_per_key(spark, tmp_path, work):
    archive = FakeTopic(Path(table_path(str(tmp_path), "topic_records")))
    for count in (1, 2):
        archive.send((make_message(), count))
        result_df = queries.speed_tx_by_city(spark, str(tmp_path), work)
        assert rows_of(result_df) == [(NOON, "MADRID", count)]


def test_out_of_order_input_matches_single_micro_batch_for_all_metrics(
    spark, duck, data_dir, topic, outputs, work, tmp_path
):
    records = pq.read_table(table_path(data_dir, "topic_records"))
    shuffled_indices = random.Random(1).sample(range(len(records)), len(records))
    for file_index in range(3):
        topic.send_table(records.take(shuffled_indices[file_index::3]))
    rate_limited_source = from_folder(spark, topic.path, files_per_batch=1)
    job.run_speed_job(rate_limited_source, outputs, job.SpeedRun(work))
    single_batch_config = job.SpeedRun(str(tmp_path / "at-once"))
    expected = BatchTables(spark, single_batch_config.folder)
    job.run_speed_job(from_archive(spark, data_dir), expected, single_batch_config)

    for metric in metrics.METRIC_VALUE_COLUMNS:
        assert rows_of(outputs.read(metric)) == rows_of(expected.read(metric))
    for key in ("customer", "spend_rank"):
        keys = rows_of(outputs.read("top_customers").select("batch_start", key))
        assert len(set(keys)) == len(keys)
    sql_result = duck.sql(
        crosscheck.load_statements()["speed_metrics_job"]
    ).to_arrow_table()
    assert_results_equal(job.build_metrics_overview(outputs), sql_result)


def test_last_window_is_published_when_live_topic_goes_idle(
    spark, topic, outputs, counting
):
    topic.send(make_message(), make_message())
    live_source = from_folder(spark, topic.path, live=True)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run_speed_job, live_source, outputs, counting)
        deadline = time.monotonic() + 120
        while not outputs.folder("tx_by_city").has(0) and time.monotonic() < deadline:
            time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert get_counts_by_second(outputs) == [(0, 2)]


def test_strict_mode_publishes_nothing_from_invalid_micro_batch(
    spark, topic, outputs, work
):
    topic.send(make_message(), make_message(account="x", description="Rent"))
    config = job.SpeedRun(work, metric_names=["leisure"], strict=True)
    with pytest.raises(
        StreamingQueryException, match=r"\(account\) in partition 0 at offset 1"
    ):
        job.run_speed_job(from_folder(spark, topic.path), outputs, config)
    assert outputs.folder("leisure").labels() == []


def test_control_totals_are_zero_for_a_metric_without_rows(spark, topic, outputs, work):
    topic.send(
        make_message(description="Rent", amount="0.1"),
        (make_message(description="", amount="0.2"), 5),
    )
    job.run_speed_job(from_folder(spark, topic.path), outputs, job.SpeedRun(work))
    assert dict(rows_of(job.control_totals(outputs))) == {
        "tx_by_city": 2,
        "high_value": 0,
        "city_customer": 2,
        "leisure": 0,
        "last_period": 2,
        "top_customers": 0.3,
        "card_city": 0.3,
    }


def test_topic_folders_contain_json_objects_in_rank_order(spark, topic, work):
    topic.send(
        make_message(customer='Zoé "Z"'),
        make_message(customer="Al"),
        make_message(customer="Mo", amount=11),
    )
    topics = FolderTopics(spark, work)
    config = job.SpeedRun(work, metric_names=["top_customers"])
    job.run_speed_job(from_folder(spark, topic.path), topics, config)
    payloads = [
        json.loads(value)
        for (value,) in collect_rows(topics.read("topicoMejoresClientes"))
    ]
    assert [(payload["spend_rank"], payload["customer"]) for payload in payloads] == [
        (1, "MO"),
        (2, "AL"),
        (3, 'ZOÉ "Z"'),
    ]
    assert payloads[0]["batch_start"] == "2009-01-10T12:00:00.000000Z"


def test_broker_records_are_mapped_to_topic_records(spark, monkeypatch):
    """Stub the Kafka source with a DataFrame of matching schema, as no broker is available."""
    captured_options = {}
    schema = "partition int, offset bigint, timestamp timestamp, value binary"

    def fake_load(reader, **options):
        captured_options.update(options)
        return create_df(
            spark, [(3, 9, NOON + timedelta(seconds=1), "é,1".encode())], schema
        )

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    security_options = {"kafka.security.protocol": "SSL"}
    live_source = from_broker(
        spark, "payments", "broker.invalid:9092", 100, security_options
    )
    assert rows_of(live_source.records) == [(3, 9, NOON + timedelta(seconds=1), "é,1")]
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "payments",
        "maxOffsetsPerTrigger": "100",
        **security_options,
    }


def test_broker_messages_have_a_value_and_no_key(spark, monkeypatch):
    """Stub the Kafka sink to capture writes, as no broker is available."""
    captured_writes = []

    def fake_save(writer, **options):
        captured_writes.append(
            (
                options["format"],
                options["topic"],
                writer._df.columns,
                rows_of(writer._df),
            )
        )

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    BrokerTopics("broker.invalid:9092").publish("card_city", spark.range(1), 4)
    assert captured_writes == [
        ("kafka", "topicoTarjetasCiudad", ["value"], [('{"id":0,"revision":4}',)])
    ]
