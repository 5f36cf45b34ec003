"""Physical plan checks for performance problems that only show up on large inputs."""

import re

import pytest

from tests.support import make_export_df, make_payment
from txmetrics import scratch
from txmetrics.batch import job, metrics, queries
from txmetrics.serving.master import MasterPayments
from txmetrics.sinks.folders import OutputFolder
from txmetrics.sources import csv_files, export, ledger, messages
from txmetrics.sources.tables import read_table

MAX_JIT_METHOD_BYTES = 8000

SCANS = {
    "export transactions": ("card_export", export.transactions),
    "strict export transactions": (
        "card_export",
        lambda df: export.transactions(df, True),
    ),
    "screened export rows": ("card_export", export.screen),
    "rejected export rows": ("card_export", export.rejected_rows),
    "leisure": ("card_export", lambda df: metrics.leisure(export.transactions(df))),
    "topic transactions": ("topic_records", messages.transactions),
    "strict topic transactions": (
        "topic_records",
        lambda df: messages.transactions(df, True),
    ),
    "screened topic records": ("topic_records", messages.screen),
    "rejected topic records": ("topic_records", messages.rejected_records),
    "ledger rows": ("card_ledger", ledger.normalise),
}


@pytest.fixture
def plan_of(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    return lambda df: df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written(monkeypatch):
    """Capture the last DataFrame written to each output folder, keyed by folder name."""
    dfs_by_folder = {}
    original_stage = OutputFolder.stage

    def capture_and_stage(folder, df):
        dfs_by_folder[folder.path.rpartition("/")[2]] = df
        return original_stage(folder, df)

    monkeypatch.setattr(OutputFolder, "stage", capture_and_stage)
    return dfs_by_folder


def get_sort_input_columns(df) -> list[str]:
    """Return the DDL schema of each Sort node in execution order. Assumes a linear plan."""
    node = df._jdf.queryExecution().executedPlan()
    schemas = []
    while not node.children().isEmpty():
        if node.nodeName() == "Sort":
            schemas.insert(0, node.schema().toDDL())
        node = node.children().head()
    return schemas


def get_max_codegen_method_size(df) -> int:
    stages = df._jdf.queryExecution().debug().codegenToSeq()
    return max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size()))


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):(?!struct)", re.search(r"ReadSchema: (.*)", plan)[1]))


@pytest.mark.parametrize("scan", SCANS)
def test_codegen_method_size_is_below_jit_limit(spark, data_dir, scan):
    table, parse = SCANS[scan]
    assert (
        0
        < get_max_codegen_method_size(parse(read_table(spark, data_dir, table)))
        < MAX_JIT_METHOD_BYTES
    )


@pytest.mark.parametrize("strict", [False, True])
def test_csv_codegen_method_size_is_below_jit_limit(spark, tmp_path, configure, strict):
    configure({"spark.sql.adaptive.enabled": "false"})
    validated_df = export.screen(
        csv_files.read_export_files(spark, str(tmp_path)), strict
    )
    assert 0 < get_max_codegen_method_size(validated_df) < MAX_JIT_METHOD_BYTES


def test_metric_scan_is_pruned_to_validated_and_required_columns(
    spark, data_dir, plan_of
):
    plan = plan_of(metrics.tx_by_city(export.read_transactions(spark, data_dir)))
    validated_columns = {
        "transaction_date",
        "amount",
        "account",
        "latitude",
        "longitude",
    }
    assert get_scanned_columns(plan) == validated_columns | {"city"}
    assert "make_date" not in plan
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_filters_do_not_duplicate_parsing_expressions(spark, data_dir, plan_of):
    records_df = read_table(spark, data_dir, "topic_records")
    plan = plan_of(metrics.leisure(messages.transactions(records_df)))
    assert [plan.count(expr) for expr in ("split(", "RLIKE(", "make_date(")] == [
        1,
        1,
        1,
    ]
    plan = plan_of(job.compute_metric(export.read_rows(spark, data_dir), "last_period"))
    assert [plan.count(expr) for expr in ("RLIKE(", "make_date(")] == [1, 1]


def test_file_and_partition_filters_are_pushed_down_through_parsing(
    spark, data_dir, plan_of
):
    filtered_df = export.read_transactions(spark, data_dir).filter(
        "source_file = 'a.csv'"
    )
    assert "EqualTo(source_file,a.csv)" in plan_of(filtered_df)
    stream_df = messages.transactions(read_table(spark, data_dir, "topic_records"))
    assert "EqualTo(partition_id,3)" in plan_of(stream_df.filter("partition_id = 3"))


@pytest.mark.parametrize(
    ("metric", "condition"), [("high_value", "> 500"), ("leisure", "= OCIO")]
)
def test_metric_filter_runs_before_validation(
    spark, data_dir, plan_of, metric, condition
):
    plan = plan_of(job.compute_metric(export.read_rows(spark, data_dir), metric))
    assert plan.index("RLIKE(") < plan.index(condition)


def test_sql_views_scan_export_once(spark, data_dir, plan_of, monkeypatch):
    plans, store = [], scratch.store
    monkeypatch.setattr(
        scratch, "store", lambda *args: plans.append(plan_of(args[0])) or store(*args)
    )
    plans.append(plan_of(queries.sql_views_report(spark, data_dir)))
    assert [plan.count("card_export.parquet") for plan in plans] == [1, 0]


def test_four_job_metrics_share_one_scan(spark, work, plan_of, written, monkeypatch):
    plans, store = [], scratch.store
    monkeypatch.setattr(
        scratch, "store", lambda *args: plans.append(plan_of(args[0])) or store(*args)
    )
    for _ in range(2):
        job.run_export_job(
            make_export_df(spark, week=[make_payment()]), job.BatchRun(work, "retried")
        )

    assert [plan.count("/transactions-") for plan in plans] == [0, 1, 0]
    outputs_with_scan = {
        name for name, df in written.items() if "/transactions-" in plan_of(df)
    }
    assert outputs_with_scan == {"high_value", "leisure", "last_period", "quarantine"}
    assert "Exchange" not in plan_of(written["city_customer"]) + plan_of(
        written["card_city"]
    )


def test_ledger_filters_are_pushed_down_through_deduplication(spark, data_dir, plan_of):
    plan = plan_of(
        ledger.read_payments(spark, data_dir, "city", "amount").filter("amount > 500")
    )
    assert get_scanned_columns(plan) == {"transaction_id", "amount", "city"}
    assert "GreaterThan(amount,500.0)" in plan


def test_master_load_sorts_flat_rows_with_one_source_location(
    spark, data_dir, work, plan_of, written
):
    MasterPayments(spark, work).load(export.read_rows(spark, data_dir), "week")
    pre_shuffle_schema, _ = get_sort_input_columns(written["table"])
    assert "STRUCT" not in pre_shuffle_schema and pre_shuffle_schema.count("file") == 1
    plan = plan_of(written["table"])
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min"
    )


def test_master_table_read_does_not_sort_before_shuffle(spark, work, plan_of):
    table = MasterPayments(spark, work)
    for label in ("first", "second"):
        table.load(make_export_df(spark, week=[make_payment()]), label)
    plan = plan_of(table.read())
    assert plan.count("Exchange") == plan.count("Sort ") == 1
    assert plan.index("Sort ") < plan.index("Exchange")
