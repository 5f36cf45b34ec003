"""Run the card-payment jobs and reports from the command line."""

import inspect
import json
import re
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from txmetrics import scratch
from txmetrics.batch import job as batch_job
from txmetrics.batch import loading, views
from txmetrics.batch.incremental import DailyMetrics
from txmetrics.batch.warehouse import Warehouse
from txmetrics.catalog import get_all_queries
from txmetrics.serving import layers
from txmetrics.serving.master import MasterPayments
from txmetrics.session import build_session
from txmetrics.settings import DEFAULT_SETTINGS, PREVIEW_ROWS, MetricSettings
from txmetrics.sinks.folders import new_run_label
from txmetrics.sinks.revisions import BatchTables
from txmetrics.sinks.topics import BrokerTopics, FolderTopics, Publisher
from txmetrics.sources import csv_files, export, register, topic
from txmetrics.streaming import (
    alerts,
    customers,
    landing,
    resends,
    sessions,
    timeliness,
)
from txmetrics.streaming import job as speed_job
from txmetrics.streaming.compaction import land_compactly
from txmetrics.streaming.groups import DEFAULT_GROUP, ConsumerGroup

_LINE_SEPARATORS = {"lf": "\n", "crlf": "\r\n"}

_STREAM_JOBS = {
    "land": landing.land_transactions,
    "land-by-day": land_compactly,
    "rejects": landing.land_rejected_records,
    "drop-resends": resends.drop_resends,
    "running-spend": customers.track_running_spend,
    "busy-customers": customers.track_busy_customers,
    "hourly-totals": timeliness.track_hourly_city_totals,
    "feed-health": timeliness.track_feed_health,
    "bursts": alerts.alert_on_bursts,
    "sessions": sessions.track_sessions,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command. Wrong or missing arguments print the usage and start no Spark session."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    for complaint in _check_unused_flags(vars(options)):
        parser.error(complaint)
    options.command(options)


def _check_unused_flags(given: Mapping[str, object]) -> Iterator[str]:
    """A complaint for each flag that would have no effect beside the others."""
    if given.get("table") and (given["own_headers"] or given["multiline"]):
        yield "--own-headers and --multiline describe CSV files, not a --table"
    if given.get("whole_files") and given["strict"]:
        yield "--whole-files refuses a bad file where --strict stops at it; choose one"
    if "source" in given and given["source"] != "broker":
        sends = "to_tables" in given and not (
            given["to_tables"] or given["to_messages"]
        )
        if not sends and (given["kafka"] or given["servers"] != topic.DEFAULT_SERVERS):
            yield "--servers and --kafka need a broker as the source or the destination"


def _batch(options: Namespace) -> None:
    """Append the seven metrics of CSV files or a transaction table to output folders."""
    spark = build_session("txmetrics batch")
    run = batch_job.BatchRun(
        options.output,
        options.label,
        _build_metric_settings(options),
        options.format,
        options.preview,
    )
    if options.table:
        batch_job.run_table_job(spark.read.parquet(options.input), run, options.strict)
    else:
        batch_job.run_export_job(_read_csv(spark, options), run, options.strict)


def _speed(options: Namespace) -> None:
    """Publish seven metrics for every five seconds of a topic."""
    spark = build_session("txmetrics speed")
    group = ConsumerGroup(options.group, options.starting_offsets)
    root = options.work_folder or _get_persistent_work_folder(spark, options.topic)
    payments = _open_topic(spark, options, group.broker_options(options.topic))
    if options.source != "broker":
        payments = group.share_of(payments, root)
    run = speed_job.SpeedRun(
        group.folder(root),
        _build_metric_settings(options),
        strict=options.strict,
        preview=options.preview,
    )
    speed_job.run_speed_job(payments, _create_publisher(spark, options, group), run)


def _stream(options: Namespace) -> None:
    """Run one of the jobs that land, clean, sum up or watch a topic."""
    spark = build_session(f"txmetrics {options.job}")
    _save_or_show(
        _STREAM_JOBS[options.job](_open_topic(spark, options), options.output), options
    )


def _guard(options: Namespace) -> None:
    """Alert on a topic's payments whose payer is not a registered holder of the account."""
    spark = build_session("txmetrics guard")
    payments = _open_topic(spark, options)
    holders = register.read_holders(spark, options.data_dir)
    _save_or_show(
        alerts.alert_on_unregistered_use(payments, holders, options.output), options
    )


def _load(options: Namespace) -> None:
    """Store CSV files as a table of typed transactions."""
    rows = _read_csv(build_session("txmetrics load"), options)
    if options.whole_files:
        _save_or_show(
            loading.load_valid_files(rows, options.output, options.label), options
        )
    else:
        table = loading.load_transactions(
            rows, options.output, options.label, options.strict
        )
        _save_or_show(table.read(options.label), options)


def _warehouse(options: Namespace) -> None:
    """Add CSV files to linked tables of customers, accounts, places and numbered transactions."""
    spark = build_session("txmetrics warehouse")
    warehouse = Warehouse(spark, options.output)
    warehouse.deliver(_read_csv(spark, options), options.label)
    warehouse.check_references()


def _master(options: Namespace) -> None:
    """Merge CSV files and then a topic into one table that holds each payment once."""
    spark = build_session("txmetrics master")
    table = MasterPayments(spark, options.output)
    table.load(_read_csv(spark, options), options.label)
    table.follow(_open_topic(spark, options))
    _save_or_show(table.read(), options)


def _daily(options: Namespace) -> None:
    """Add the CSV files not seen before to a table of daily totals."""
    spark = build_session("txmetrics daily")
    table = DailyMetrics(spark, options.output)
    # Known files are not even opened, so a run costs as much as what is new in the folder.
    for new_files in csv_files.iter_path_batches(
        table.unseen(csv_files.list_files(spark, options.input))
    ):
        table.load(_read_csv(spark, options, new_files))
    _save_or_show(table.totals(), options)


def _serve(options: Namespace) -> None:
    """Keep totals per city and card from CSV history and a topic."""
    spark = build_session("txmetrics serve")
    history = export.transactions(_read_csv(spark, options))
    recent = _open_topic(spark, options)
    _save_or_show(
        layers.upsert_card_city_totals(history, recent, options.output, options.cutoff),
        options,
    )


def _sql(options: Namespace) -> None:
    """Run SQL over the views global_temp.customers, .accounts and .transactions of CSV files."""
    spark = build_session("txmetrics sql")
    settings = _build_metric_settings(options)
    views.materialise_and_register_views(
        export.transactions(_read_csv(spark, options), rules=settings.rules)
    )
    _save_or_show(views.run_sql(spark, options.text, settings), options)


def _query(options: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    query = get_all_queries()[options.name]
    if options.output:
        if "output" not in inspect.signature(query).parameters:
            raise SystemExit(f"{options.name} stores nothing by itself; use --save")
        query = partial(query, output=options.output)
    _save_or_show(
        query(build_session(f"txmetrics {options.name}"), options.data_dir), options
    )


def _list(options: Namespace) -> None:
    """List the named queries."""
    for name, query in get_all_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_metric_settings(options: Namespace) -> MetricSettings:
    period = options.period_start, options.period_end
    return MetricSettings(options.threshold, *period, options.rules)


def _read_rules(path: str) -> dict[str, str]:
    rules = json.loads(Path(path).read_text(encoding="utf-8"))
    return {
        key.strip().upper(): category.strip().upper() for key, category in rules.items()
    }


def _read_csv(
    spark: SparkSession, options: Namespace, only: list[str] | None = None
) -> DataFrame:
    paths = only or options.input
    if options.own_headers:
        return csv_files.read_partner_files(spark, paths)
    return csv_files.read_export_files(
        spark, paths, _LINE_SEPARATORS.get(options.multiline)
    )


def _read_option(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not (key and equals):
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _read_offsets(text: str) -> dict[int, int]:
    return {
        int(partition): int(offset)
        for partition, offset in map(_read_option, text.split(","))
    }


def _open_topic(
    spark: SparkSession,
    options: Namespace,
    group_options: Mapping[str, str] | None = None,
) -> topic.Topic:
    if options.source == "broker":
        wanted = {**(group_options or {}), **dict(options.kafka)}
        return topic.from_broker(
            spark, options.topic, options.servers, options.batch_limit, wanted
        )
    return topic.from_folder(
        spark, options.topic, options.source == "folder", options.batch_limit
    )


def _create_publisher(
    spark: SparkSession, options: Namespace, group: ConsumerGroup
) -> Publisher:
    root = options.to_tables or options.to_messages
    if not root:
        return BrokerTopics(options.servers, dict(options.kafka))
    # Groups number their revisions independently, so no two may share a folder.
    folder = root if group.name == DEFAULT_GROUP else group.folder(root)
    return (
        BatchTables(spark, folder) if options.to_tables else FolderTopics(spark, folder)
    )


def _get_persistent_work_folder(spark: SparkSession, topic_name: str) -> str:
    """A work folder that the next start of the job on the same topic finds again."""
    shared = spark.conf.get(scratch.SHARED_FOLDER_SETTING, None)
    if not shared:
        raise SystemExit(f"give --work-folder or set {scratch.SHARED_FOLDER_SETTING}")
    return f"{shared}/txmetrics-speed/{re.sub(r'[^A-Za-z0-9._-]', '+', topic_name)}"


def _save_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(PREVIEW_ROWS)


def _csv_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("input", help="a CSV file, folder or pattern")
    layout = parser.add_mutually_exclusive_group()
    layout.add_argument(
        "--own-headers", action="store_true", help="drop any first line"
    )
    layout.add_argument(
        "--multiline",
        choices=_LINE_SEPARATORS,
        help="quoted fields may span lines; records end thus",
    )


def _topic_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("topic", help="the topic's name, or the path of its stand-in")
    parser.add_argument(
        "--source",
        choices=("broker", "folder", "archive"),
        default="broker",
        help="follow Kafka, follow a folder of Parquet records, or read such a folder to its end",
    )
    parser.add_argument(
        "--servers", default=topic.DEFAULT_SERVERS, help="the Kafka brokers"
    )
    parser.add_argument(
        "--kafka",
        action="append",
        type=_read_option,
        default=[],
        metavar="KEY=VALUE",
        help="an option of Spark's Kafka connector, like kafka.security.protocol=SSL; repeatable",
    )
    parser.add_argument(
        "--batch-limit", type=int, help="most records or files per micro-batch"
    )


def _data_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("data_dir", help="the folder that holds the tables")


def _output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("output", help="the folder to store in")


def _run_arguments(parser: ArgumentParser) -> None:
    _output_arguments(parser)
    parser.add_argument(
        "--label", default=new_run_label(), help="repeat it to retry a stopped run"
    )
    parser.add_argument("--strict", action="store_true", help="stop at a malformed row")


def _metric_arguments(parser: ArgumentParser) -> None:
    usual = DEFAULT_SETTINGS
    parser.add_argument("--threshold", type=float, default=usual.threshold)
    parser.add_argument(
        "--period-start", type=datetime.fromisoformat, default=usual.period_start
    )
    parser.add_argument(
        "--period-end", type=datetime.fromisoformat, default=usual.period_end
    )
    parser.add_argument(
        "--rules",
        type=_read_rules,
        default=usual.rules,
        help="JSON file of description: category",
    )


def _result_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="txmetrics", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(command: Callable[[Namespace], None], *argument_groups) -> ArgumentParser:
        about = command.__doc__
        subparser = commands.add_parser(
            command.__name__.strip("_"), help=about, description=about
        )
        subparser.set_defaults(command=command)
        for add_arguments in argument_groups:
            add_arguments(subparser)
        return subparser

    batch = add(_batch, _csv_arguments, _run_arguments, _metric_arguments)
    batch.add_argument(
        "--table", action="store_true", help="the input is a typed Parquet table"
    )
    batch.add_argument(
        "--format", help="avro where available, else parquet, unless given"
    )
    batch.add_argument(
        "--preview", action="store_true", help="show ten rows of everything"
    )

    speed = add(_speed, _topic_arguments, _metric_arguments)
    destination = speed.add_mutually_exclusive_group()
    destination.add_argument(
        "--to-tables", help="publish Parquet below this folder, not to Kafka"
    )
    destination.add_argument(
        "--to-messages", help="publish JSON below this folder, not to Kafka"
    )
    speed.add_argument(
        "--work-folder", help="where to keep progress and rejected records"
    )
    speed.add_argument(
        "--strict", action="store_true", help="stop at an invalid message"
    )
    speed.add_argument(
        "--preview", action="store_true", help="show ten rows of each micro-batch"
    )
    speed.add_argument(
        "--group", default=DEFAULT_GROUP, help="each group has its own progress"
    )
    speed.add_argument(
        "--starting-offsets",
        type=_read_offsets,
        metavar="PARTITION=OFFSET,...",
        help="where the group begins if it has no saved progress",
    )

    stream = add(_stream, _topic_arguments, _output_arguments, _result_arguments)
    stream.add_argument("--job", choices=_STREAM_JOBS, required=True)

    add(_guard, _topic_arguments, _data_arguments, _output_arguments, _result_arguments)

    load = add(_load, _csv_arguments, _run_arguments, _result_arguments)
    load.add_argument(
        "--whole-files", action="store_true", help="refuse files with a bad row"
    )

    add(_daily, _csv_arguments, _output_arguments, _result_arguments)

    warehouse = add(_warehouse, _csv_arguments, _output_arguments)
    warehouse.add_argument(
        "--label", default=new_run_label(), help="the name of this delivery"
    )

    master = add(
        _master, _csv_arguments, _topic_arguments, _output_arguments, _result_arguments
    )
    master.add_argument(
        "--label", required=True, help="files are merged in once per label"
    )

    serve = add(
        _serve, _csv_arguments, _topic_arguments, _output_arguments, _result_arguments
    )
    serve.add_argument(
        "--cutoff", type=datetime.fromisoformat, default=layers.DEFAULT_CUTOFF
    )

    sql = add(_sql, _csv_arguments, _metric_arguments, _result_arguments)
    sql.add_argument("text", help="SQL text, or the name of one of the seven metrics")

    query = add(_query, _result_arguments)
    query.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see `txmetrics list`"
    )
    _data_arguments(query)
    query.add_argument(
        "--output", help="keep what the query stores here, not in a scratch folder"
    )

    add(_list)
    return parser
