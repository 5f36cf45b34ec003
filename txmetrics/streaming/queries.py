"""Speed layer queries that process the archived topic in a data directory to completion.

Each query writes under `output` (a new scratch directory by default) and returns the results read
back from there. Rerunning with the same `output` resumes the query and processes only new files.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.schema import flatten_geo
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings
from txmetrics.sinks.revisions import BatchTables
from txmetrics.sinks.topics import TOPIC_NAMES, FolderTopics
from txmetrics.sources import register
from txmetrics.sources.topic import from_archive
from txmetrics.streaming import (
    alerts,
    customers,
    job,
    landing,
    resends,
    sessions,
    timeliness,
)


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch.create_scratch_folder(spark, "stream")


def _publish_metric(
    spark: SparkSession,
    data_dir: str,
    metric: str,
    output: str | None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    folder = _folder(spark, output)
    config = job.SpeedRun(folder, settings, [metric], quarantine=False)
    metric_tables = BatchTables(spark, config.folder)
    job.run_speed_job(from_archive(spark, data_dir), metric_tables, config)
    return metric_tables.read(metric)


def speed_metrics_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the speed job and return the published results of all seven metrics."""
    config = job.SpeedRun(_folder(spark, output), settings)
    metric_tables = BatchTables(spark, config.folder)
    job.run_speed_job(from_archive(spark, data_dir), metric_tables, config)
    return job.build_metrics_overview(metric_tables)


def speed_topic_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the seven metrics as JSON messages and count the messages per batch and topic."""
    config = job.SpeedRun(_folder(spark, output))
    topics = FolderTopics(spark, config.folder)
    job.run_speed_job(from_archive(spark, data_dir), topics, config)
    topic_dfs = (
        topics.current(name).withColumn("topic", F.lit(name))
        for name in TOPIC_NAMES.values()
    )
    messages_df = reduce(DataFrame.unionByName, topic_dfs)
    return messages_df.groupBy("batch_start", "topic").agg(
        F.count("*").alias("messages")
    )


def speed_tx_by_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each five-second batch's transactions per city."""
    return _publish_metric(spark, data_dir, "tx_by_city", output)


def speed_high_value(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count each five-second batch's payments above the threshold per customer."""
    return _publish_metric(spark, data_dir, "high_value", output, settings)


def speed_city_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each five-second batch's transactions per city and customer."""
    return _publish_metric(spark, data_dir, "city_customer", output)


def speed_leisure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the leisure transactions in each five-second batch."""
    return flatten_geo(_publish_metric(spark, data_dir, "leisure", output))


def speed_last_period(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the payments in the reporting period per five-second batch and customer."""
    field_names = (
        "partition_id",
        "record_offset",
        "ts",
        "amount",
        "description",
        "card",
        "account",
    )

    def select_payment_fields(payment: Column) -> Column:
        fields = (payment[name].alias(name) for name in field_names)
        return F.struct(*fields, payment["geo"]["city"].alias("city"))

    last_period_df = _publish_metric(spark, data_dir, "last_period", output, settings)
    return last_period_df.withColumn(
        "payments", F.transform("payments", select_payment_fields)
    )


def speed_top_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank customers by total spend within each five-second batch."""
    return _publish_metric(spark, data_dir, "top_customers", output)


def speed_card_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum each five-second batch's payments per city and card brand."""
    return _publish_metric(spark, data_dir, "card_city", output)


def speed_load_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Store every valid topic record as a typed, categorised transaction."""
    topic = from_archive(spark, data_dir)
    return flatten_geo(landing.land_transactions(topic, _folder(spark, output), strict))


def speed_rejected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the topic's invalid records with their rejection reasons."""
    return landing.land_rejected_records(
        from_archive(spark, data_dir), _folder(spark, output)
    )


def stream_deduplicate_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the topic's valid messages."""
    return resends.drop_resends(from_archive(spark, data_dir), _folder(spark, output))


def stream_running_customer_spend(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Track each customer's running spend and latest city."""
    topic = from_archive(spark, data_dir)
    return customers.track_running_spend(topic, _folder(spark, output), settings)


def approx_stream_busy_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate each city's most frequent customers (heavy hitters) using bounded state."""
    return customers.track_busy_customers(
        from_archive(spark, data_dir), _folder(spark, output)
    )


def stream_hourly_city_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum payments per city and event-time hour, excluding late records."""
    topic = from_archive(spark, data_dir)
    return timeliness.track_hourly_city_totals(topic, _folder(spark, output))


def stream_delay_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the feed's volume, invalid messages and delays per hour and partition."""
    return timeliness.track_feed_health(
        from_archive(spark, data_dir), _folder(spark, output)
    )


def stream_high_value_bursts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Alert on accounts with three or more high-value payments in one hour."""
    return alerts.alert_on_bursts(
        from_archive(spark, data_dir), _folder(spark, output), settings
    )


def stream_unregistered_use(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert on payments where the account is unknown or the payer is not a registered holder."""
    topic = from_archive(spark, data_dir)
    holders_df = register.read_holders(spark, data_dir)
    return alerts.alert_on_unregistered_use(topic, holders_df, _folder(spark, output))


def stream_account_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionise each account's payments, splitting on inactivity gaps of over 30 minutes."""
    return sessions.track_sessions(
        from_archive(spark, data_dir), _folder(spark, output)
    )
