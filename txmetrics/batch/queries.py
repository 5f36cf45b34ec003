"""Batch layer queries over the tables in a data folder.

Queries that persist results write under `output`, which defaults to a new scratch folder, and
return the data read back from there.
"""

from pyspark.sql import DataFrame, SparkSession

from txmetrics import scratch
from txmetrics.batch import job, loading, metrics, quality, views
from txmetrics.schema import TRANSACTION_COLUMNS, flatten_geo
from txmetrics.settings import DEFAULT_SETTINGS, MetricSettings
from txmetrics.sinks.folders import new_run_label
from txmetrics.sources import csv_files, export
from txmetrics.sources.tables import read_table, table_path


def _folder(spark: SparkSession, output: str | None) -> str:
    return output or scratch.create_scratch_folder(spark, "batch")


def _append_metric(
    spark: SparkSession,
    data_dir: str,
    metric: str,
    output: str | None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    run = job.BatchRun(_folder(spark, output), settings=settings)
    return job.append_metric(export.read_rows(spark, data_dir), metric, run)


def batch_tx_by_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count card transactions per city."""
    return _append_metric(spark, data_dir, "tx_by_city", output)


def batch_high_value(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count payments above the threshold, grouped by customer and amount."""
    return _append_metric(spark, data_dir, "high_value", output, settings)


def batch_city_customer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count each customer's transactions in each city."""
    return _append_metric(spark, data_dir, "city_customer", output)


def batch_leisure(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the leisure transactions with all transaction columns."""
    return flatten_geo(_append_metric(spark, data_dir, "leisure", output))


def batch_last_period(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """List the distinct payments (customer, timestamp, amount) in the reporting period."""
    return _append_metric(spark, data_dir, "last_period", output, settings)


def batch_top_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank every customer by total spend."""
    return _append_metric(spark, data_dir, "top_customers", output)


def batch_card_city(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sum payment amounts per city and card brand."""
    return _append_metric(spark, data_dir, "card_city", output)


def batch_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct customers in the export files."""
    return metrics.get_distinct_customers(export.read_transactions(spark, data_dir))


def batch_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and account of each exported payment."""
    return metrics.select_customer_accounts(export.read_transactions(spark, data_dir))


def batch_load_transactions(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Load the export rows as typed, normalised and categorised transactions."""
    raw_df = export.read_rows(spark, data_dir)
    table = loading.load_transactions(
        raw_df, _folder(spark, output), new_run_label(), strict
    )
    return flatten_geo(table.read().select(*TRANSACTION_COLUMNS))


def batch_rejected_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine malformed export rows and return their lineage and rejection reasons."""
    raw_df = export.read_rows(spark, data_dir)
    quarantine = loading.quarantine_rejected_rows(
        raw_df, _folder(spark, output), new_run_label()
    )
    return quarantine.read().select(
        *export.LINEAGE_COLUMNS, "reason", "raw_value", "bad_fields"
    )


def batch_strict_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load only the export files that have no malformed rows, and report on every file."""
    raw_df = export.read_rows(spark, data_dir)
    return loading.load_valid_files(raw_df, _folder(spark, output), new_run_label())


def export_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's malformed, duplicate and incomplete rows."""
    return quality.compute_file_quality(export.read_rows(spark, data_dir))


def table_metrics_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the batch job on the ledger and return the output of all seven metrics."""
    run = job.BatchRun(_folder(spark, output), settings=settings)
    # Read without an explicit schema so the job validates the table's actual columns.
    ledger_df = spark.read.parquet(table_path(data_dir, "card_ledger"))
    return job.read_all_metrics(job.run_table_job(ledger_df, run))


def partner_metrics_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: MetricSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the batch job on partner banks' CSV lines, where each file has its own header."""
    run = job.BatchRun(_folder(spark, output), settings=settings)
    raw_df = csv_files.parse_partner_lines(read_table(spark, data_dir, "partner_csv"))
    return job.read_all_metrics(job.run_export_job(raw_df, run))


def sql_views_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three global temp views and query them for a per-customer summary."""
    views.materialise_and_register_views(export.read_transactions(spark, data_dir))
    return views.run_sql(spark, views.CUSTOMER_REPORT_SQL)
