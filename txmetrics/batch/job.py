"""Batch job that reads CSV files or a transaction table and writes seven metric folders.

The input is parsed once and materialised in a scratch table. Four metrics are derived from
subtotals computed in a single scan of that table. The other three filter it directly. All metrics
are computed concurrently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.batch import loading, metrics, views
from txmetrics.concurrency import run_concurrently
from txmetrics.functions import money, parsing
from txmetrics.schema import nest_geo
from txmetrics.settings import DEFAULT_SETTINGS, PREVIEW_ROWS, MetricSettings
from txmetrics.sinks.folders import RUN_LABEL, MetricFolders, new_run_label
from txmetrics.sinks.formats import resolve_format
from txmetrics.sinks.overview import union_metrics
from txmetrics.sources import export, ledger, payments


@dataclass(frozen=True)
class BatchRun:
    """Configuration for one batch job run. Reuse the same `label` to retry a failed run."""

    output: str
    label: str = field(default_factory=new_run_label)
    settings: MetricSettings = DEFAULT_SETTINGS
    file_format: str | None = None
    preview: bool = False

    def outputs(self, spark: SparkSession) -> MetricFolders:
        """Return the folders this run appends to. The format defaults to Avro where available."""
        return MetricFolders(
            spark, self.output, RUN_LABEL, resolve_format(spark, self.file_format)
        )


def run_export_job(
    export_df: DataFrame, run: BatchRun, strict: bool = False
) -> MetricFolders:
    """Run the job on export rows produced by the CSV readers.

    Malformed rows are written to a quarantine folder alongside the metrics. If `strict`, any
    malformed row fails the job instead, before anything is published.
    """
    validated_df = scratch.store(
        export.screen(export_df, strict, run.settings.rules), "transactions"
    )
    quarantine_step = partial(
        loading.quarantine_rejected_rows,
        payments.filter_rejected(validated_df),
        run.output,
        run.label,
    )
    return _publish_metrics(
        payments.filter_valid(validated_df), run, [] if strict else [quarantine_step]
    )


def run_table_job(
    ledger_df: DataFrame, run: BatchRun, strict: bool = False
) -> MetricFolders:
    """Run the job on a typed transaction table, preserving its IDs and nulls.

    Rows without a finite amount are dropped. If `strict`, any such row fails the job instead.
    """
    is_valid = money.is_finite()
    if strict:
        error_message = F.format_string(
            "amount %s in transaction %d", "amount", "transaction_id"
        )
        is_valid = F.when(is_valid, True).otherwise(F.raise_error(error_message))
    valid_df = ledger.normalise(ledger_df, run.settings.rules).filter(is_valid)
    return _publish_metrics(
        scratch.store(
            nest_geo(ledger.deduplicate_transactions(valid_df)), "transactions"
        ),
        run,
    )


def compute_metric(
    export_df: DataFrame, metric: str, settings: MetricSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute one metric directly from export rows; a single consumer needs no scratch table."""
    transactions_df = export.transactions(export_df, rules=settings.rules)
    if metric == "last_period":
        # Avoid re-parsing the timestamp for each bound of the period filter.
        transactions_df = parsing.with_column_computed_once(
            transactions_df, "parsed", F.col("ts")
        )
        transactions_df = transactions_df.withColumn("ts", F.col("parsed"))
    return metrics.get_metric_functions(settings)[metric](transactions_df)


def append_metric(export_df: DataFrame, metric: str, run: BatchRun) -> DataFrame:
    """Append one metric of the valid export rows to its folder and return this run's output."""
    folder = run.outputs(export_df.sparkSession).folder(metric)
    folder.append(compute_metric(export_df, metric, run.settings), run.label)
    return folder.read(run.label)


def read_all_metrics(outputs: MetricFolders) -> DataFrame:
    """Read the seven metric folders and union them into one DataFrame."""
    columns = ("metric", "city", "customer", "card", "ts", "figure")
    metric_dfs = {
        metric: outputs.read(metric) for metric in metrics.METRIC_VALUE_COLUMNS
    }
    return union_metrics(metric_dfs, metrics.METRIC_VALUE_COLUMNS, columns)


def _publish_metrics(
    transactions_df: DataFrame,
    run: BatchRun,
    extra_steps: Sequence[Callable[[], object]] = (),
) -> MetricFolders:
    spark = transactions_df.sparkSession
    outputs = run.outputs(spark)
    views.register_views(transactions_df)
    metric_functions = metrics.get_metric_functions(run.settings)
    pending_metrics = [
        metric
        for metric in metric_functions
        if not outputs.folder(metric).has(run.label)
    ]
    subtotal_metrics = [
        metric for metric in pending_metrics if metric in metrics.SUBTOTAL_METRICS
    ]

    def publish(metric: str, df: DataFrame) -> None:
        outputs.publish(metric, metric_functions[metric](df), run.label)

    def publish_subtotal_metrics() -> None:
        if subtotal_metrics:
            subtotals_df = scratch.store(
                metrics.compute_subtotals(transactions_df), "subtotals"
            )
            run_concurrently(
                spark,
                [partial(publish, metric, subtotals_df) for metric in subtotal_metrics],
            )

    steps = [
        partial(publish, metric, transactions_df)
        for metric in pending_metrics
        if metric not in subtotal_metrics
    ]
    run_concurrently(spark, [publish_subtotal_metrics, *steps, *extra_steps])
    if run.preview:
        preview_dfs = {
            view: spark.table(f"global_temp.{view}") for view in views.VIEW_NAMES
        }
        preview_dfs |= {
            metric: outputs.folder(metric).read(run.label)
            for metric in metric_functions
        }
        preview_dfs["top_customers"] = preview_dfs["top_customers"].orderBy(
            "spend_rank"
        )
        for name, df in preview_dfs.items():
            print(name)
            df.show(PREVIEW_ROWS)
    return outputs
