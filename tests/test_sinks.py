"""Tests for sinks: atomic commits, retries, upserts and message serialisation."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, rows_of
from txmetrics import files, scratch
from txmetrics.sinks import commits, formats
from txmetrics.sinks.day_table import DayPartitionedTable
from txmetrics.sinks.folders import OutputFolder
from txmetrics.sinks.keyed_table import KeyedTable, sum_by_key, keep_latest
from txmetrics.sinks.topics import from_messages, to_messages


@pytest.fixture(params=["rename", "marker"])
def either_commit(request, configure):
    configure({commits.COMMIT_SETTING: request.param})


def make_failing_df(spark):
    """Build a DataFrame whose last partition fails after the others have been written."""
    value = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    return spark.range(0, 100, 1, 20).select(F.lit("a").alias("key"), value.alias("n"))


def make_counts_df(spark, **counts):
    return create_df(spark, counts.items(), "key string, n bigint")


@pytest.mark.parametrize("name", ["parquet", "avro", "orc"])
@pytest.mark.usefixtures("either_commit")
def test_append_accumulates_runs_and_is_idempotent(spark, tmp_path, name):
    def open_folder():
        return OutputFolder(
            spark, str(tmp_path), file_format=formats.resolve_format(spark, name)
        )

    open_folder().append(make_counts_df(spark, a=1), "007")
    open_folder().append(make_counts_df(spark, a=2), "008")
    open_folder().append(make_counts_df(spark, a=3), "008")
    assert rows_of(open_folder().read_labelled()) == [("a", 1, "007"), ("a", 2, "008")]
    assert rows_of(open_folder().read("008")) == [("a", 2)]


def test_uncommitted_run_is_invisible_to_external_readers(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    folder.append(make_counts_df(spark, a=1), "first")
    folder.stage(make_counts_df(spark, a=2))
    with pytest.raises(Exception, match="made-up failure"):
        folder.append(make_failing_df(spark), "second")
    assert rows_of(spark.read.parquet(str(tmp_path))) == [("a", 1, "first")]

    folder.append(make_counts_df(spark, a=2), "second")
    assert rows_of(folder.read()) == [("a", 1), ("a", 2)]


def test_object_store_commits_without_rename_and_hides_uncommitted_runs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "scheme", lambda spark, path: "s3a")
    monkeypatch.delattr(files, "rename")
    folder = OutputFolder(spark, str(tmp_path))
    folder.append(make_counts_df(spark, a=1), "first")
    folder.stage(make_counts_df(spark, a=2))
    with pytest.raises(Exception, match="made-up failure"):
        folder.append(make_failing_df(spark), "second")
    assert rows_of(OutputFolder(spark, str(tmp_path)).read_labelled()) == [
        ("a", 1, "first")
    ]

    for staged_attempt in [folder.stage(make_counts_df(spark, a=2)) for _ in range(2)]:
        folder.commit(staged_attempt, "second")
    assert rows_of(folder.read_labelled()) == [("a", 1, "first"), ("a", 2, "second")]


@pytest.mark.parametrize("ways", [("rename", "marker"), ("marker", "rename")])
def test_folder_keeps_its_original_commit_protocol(spark, tmp_path, configure, ways):
    for protocol in ways:
        configure({commits.COMMIT_SETTING: protocol})
        OutputFolder(spark, str(tmp_path)).append(make_counts_df(spark, a=1), protocol)
    assert OutputFolder(spark, str(tmp_path)).labels() == ["marker", "rename"]
    assert (tmp_path / "_commits").exists() == (ways[0] == "marker")


def test_day_partitioned_table_compacts_and_expires_with_marker_commits(
    spark, tmp_path, configure
):
    configure({commits.COMMIT_SETTING: "marker"})
    table = DayPartitionedTable(spark, str(tmp_path))
    for batch_id in range(3):
        rows = [(batch_id, datetime(2009, 1, 1 + batch_id % 2, 12))]
        table.append(
            create_df(spark, rows, "transaction_id bigint, ts timestamp"), batch_id
        )
        table.compact()
        table.expire(versions_kept=1)
    assert rows_of(table.read().select("transaction_id")) == [(0,), (1,), (2,)]
    assert not list(tmp_path.glob("landed/*/*"))
    assert len(list(tmp_path.glob("days/**/*.parquet"))) == 2


@pytest.mark.parametrize("label", ["", "a/../../b", "a*", "a b"])
@pytest.mark.usefixtures("either_commit")
def test_append_rejects_path_unsafe_labels(spark, tmp_path, label):
    with pytest.raises(ValueError, match="label"):
        OutputFolder(spark, str(tmp_path)).append(make_counts_df(spark, a=1), label)


@pytest.mark.usefixtures("either_commit")
def test_reading_unwritten_folder_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing has been stored"):
        OutputFolder(spark, str(tmp_path / "absent")).read()


def test_default_format_is_avro_and_falls_back_to_parquet(spark, monkeypatch):
    assert "avro" in formats.resolve_format(spark)
    monkeypatch.setattr(formats, "_AVRO_PROVIDERS", ("no.such.Format",))
    assert formats.resolve_format(spark) == "parquet"
    with pytest.raises(ValueError, match="Avro"):
        formats.resolve_format(spark, "avro")


@pytest.mark.parametrize("snapshot_every", [1, 2, 32])
def test_merge_sums_by_key_and_is_idempotent_per_version(
    spark, tmp_path, snapshot_every
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), sum_by_key("key"), snapshot_every)

    open_table().merge(make_counts_df(spark, a=1, b=1), 0)
    first_version_df = open_table().read()
    for version in (1, 1, 2, 0, 3):
        open_table().merge(make_counts_df(spark, a=10, c=version), version)
    assert rows_of(open_table().read()) == [("a", 31), ("b", 1), ("c", 6)]
    assert rows_of(first_version_df) == [("a", 1), ("b", 1)]


@pytest.mark.usefixtures("either_commit")
def test_only_versions_written_by_current_run_expire(spark, tmp_path):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), sum_by_key("key"), snapshot_every=1, snapshots_kept=2
        )

    open_table().merge(make_counts_df(spark, a=1), 0)
    reopened_table = open_table()
    for version in range(1, 5):
        reopened_table.merge(make_counts_df(spark, a=1), version)
    assert [
        int(label.partition(".")[0]) for label in reopened_table.parts.labels()
    ] == [0, 3, 4]
    assert rows_of(open_table().read()) == [("a", 5)]


@pytest.mark.usefixtures("either_commit")
def test_merge_once_is_idempotent_across_interleaved_merges(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), sum_by_key("key"), snapshot_every=2)
    for name in ("week.1", "week", "other", "week.1", "week"):
        table.merge_once(make_counts_df(spark, a=1), name)
    assert rows_of(table.read()) == [("a", 3)]


@pytest.mark.usefixtures("either_commit")
def test_failed_merge_preserves_last_committed_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), sum_by_key("key"), snapshot_every=1)
    table.merge(make_counts_df(spark, a=1))
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(make_failing_df(spark))
    assert rows_of(table.read()) == [("a", 1)]


def test_upsert_keeps_latest_revision_per_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), keep_latest("key"), snapshot_every=2)
    for revision, counts in enumerate(
        [dict(a=9, b=9), dict(a=5), dict(c=1), dict(a=2)]
    ):
        table.merge(
            make_counts_df(spark, **counts).withColumn("revision", F.lit(revision))
        )
    assert rows_of(table.read().drop("revision")) == [("a", 2), ("b", 9), ("c", 1)]


def test_message_serialisation_round_trips(spark):
    timestamp = datetime(2009, 1, 2, 3, 4, 5, 678901)
    df = create_df(
        spark,
        [
            (timestamp, 'É "x",\\\n😀', 0.1, [{"id": 2**63 - 1, "ts": timestamp}]),
            (timestamp, "", None, []),
        ],
        "at timestamp, name string, total double, list array<struct<id: bigint, ts: timestamp>>",
    )
    messages_df = to_messages(df)
    assert all("\n" not in value for (value,) in rows_of(messages_df))
    assert rows_of(from_messages(messages_df, df.schema)) == rows_of(df)


def test_scratch_folders_are_created_under_shared_folder(spark):
    folder = scratch.create_scratch_folder(spark, "test")
    assert folder.startswith(spark.sparkContext.getCheckpointDir())
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING, "") in folder
