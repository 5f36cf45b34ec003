"""Speed layer job: compute seven metrics for each five-second batch of the payment topic."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.concurrency import run_concurrently
from txmetrics.functions import money
from txmetrics.settings import DEFAULT_SETTINGS, PREVIEW_ROWS, MetricSettings
from txmetrics.sinks.overview import union_metrics
from txmetrics.sinks.revisions import BatchTables
from txmetrics.sinks.topics import Publisher
from txmetrics.sources import messages, payments
from txmetrics.sources.topic import Topic
from txmetrics.streaming import landing, metrics, slots
from txmetrics.streaming.runner import run_stream


@dataclass(frozen=True)
class SpeedRun:
    """Speed job configuration. To resume a stopped job, reuse the same `folder` and metrics.

    If `quarantine` is set, invalid records are written to `<folder>/quarantine`. If `strict` is
    set, the first one fails the job instead, before anything in its micro-batch is published.
    """

    folder: str
    settings: MetricSettings = DEFAULT_SETTINGS
    metric_names: Sequence[str] = tuple(metrics.METRIC_VALUE_COLUMNS)
    strict: bool = False
    quarantine: bool = True
    preview: bool = False


def run_speed_job(topic: Topic, publisher: Publisher, run: SpeedRun) -> None:
    """Publish metrics for every batch until the archive ends or the live query is stopped.

    Each micro-batch is read and parsed once, then written to the journal. The metrics run
    concurrently, each reading only the columns it needs from the journal for the affected batches.
    """
    journal = slots.SlotJournal(topic.spark, f"{run.folder}/journal")
    quarantine_sink = landing.get_quarantine_folder(topic.spark, run.folder)
    should_quarantine = run.quarantine and not run.strict

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        journal_update = journal.add(batch_df, batch_id)
        batch_start = F.timestamp_seconds("slot")
        transactions_df = payments.filter_valid(journal_update.whole_slots).withColumn(
            "batch_start", batch_start
        )
        transforms = metrics.get_metric_transforms(
            run.settings, journal_update.most_rows
        )

        def publish_metric(metric: str) -> None:
            publisher.publish(metric, transforms[metric](transactions_df), batch_id)

        if run.preview:
            payments.filter_valid(journal_update.new).drop("slot").show(PREVIEW_ROWS)
        writers = [partial(publish_metric, metric) for metric in run.metric_names]
        if should_quarantine:
            writers.append(
                lambda: quarantine_sink.append(
                    messages.filter_rejected_records(journal_update.new), batch_id
                )
            )
        run_concurrently(topic.spark, writers)

    input_columns = dict.fromkeys(
        name
        for metric in run.metric_names
        for name in metrics.METRIC_INPUT_COLUMNS[metric]
    )
    validation_columns = ("fault", "raw") if should_quarantine else ("fault",)
    validated_df = messages.screen(topic.records, run.strict, run.settings.rules)
    run_stream(
        topic,
        validated_df.select(
            slots.arrival_slot_start(), *validation_columns, *input_columns
        ),
        run.folder,
        process_batch,
    )


def build_metrics_overview(metric_tables: BatchTables) -> DataFrame:
    """Union the current contents of the seven metric tables into one DataFrame."""
    metric_dfs = {
        metric: metric_tables.read(metric) for metric in metrics.METRIC_VALUE_COLUMNS
    }
    output_columns = ("batch_start", "metric", "city", "customer", "card", "figure")
    return union_metrics(metric_dfs, metrics.METRIC_VALUE_COLUMNS, output_columns)


def control_totals(metric_tables: BatchTables) -> DataFrame:
    """Return each metric's total record count or amount across all batches, or 0 if it is empty.

    Reconcile these totals against the topic to detect lost or duplicated records.
    """

    def compute_total(metric: str) -> DataFrame:
        measure = (
            F.lit(1)
            if metric == "leisure"
            else F.col(metrics.METRIC_VALUE_COLUMNS[metric])
        )
        amounts_df = metric_tables.read(metric).select(measure.alias("amount"))
        total = F.coalesce(money.total(), F.lit(0.0))
        return amounts_df.agg(F.lit(metric).alias("metric"), total.alias("total"))

    return reduce(
        DataFrame.unionByName, map(compute_total, metrics.METRIC_VALUE_COLUMNS)
    )
