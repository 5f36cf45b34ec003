"""Load export rows into the transactions table and quarantine malformed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.concurrency import run_concurrently
from txmetrics.functions import money
from txmetrics.operators.lookup import prepare_lookup
from txmetrics.sinks.folders import OutputFolder
from txmetrics.sources import export, payments


def quarantine_rejected_rows(rows: DataFrame, output: str, label: str) -> OutputFolder:
    """Append malformed rows to `<output>/quarantine`, keeping all fields so they can be fixed."""
    quarantine = OutputFolder(rows.sparkSession, f"{output}/quarantine")
    quarantine.append(export.rejected_rows(rows), label)
    return quarantine


def load_transactions(
    rows: DataFrame, output: str, label: str, strict: bool = False
) -> OutputFolder:
    """Append the valid rows to `<output>/transactions` and quarantine the malformed ones.

    If `strict`, a malformed row fails the load instead, and nothing is written. The two outputs
    each scan the input, since sharing one scan would mean writing every transaction twice.
    """
    table = OutputFolder(rows.sparkSession, f"{output}/transactions")
    actions = [lambda: table.append(export.transactions(rows, strict), label)]
    if not strict:
        actions.append(lambda: quarantine_rejected_rows(rows, output, label))
    run_concurrently(rows.sparkSession, actions)
    return table


def load_valid_files(rows: DataFrame, output: str, label: str) -> DataFrame:
    """Load only fully valid files and return a load report covering every file.

    One malformed row rejects its entire file. All files are validated in one pass and the valid
    ones are written in a second, so files do not block each other and large files are still
    split across tasks.
    """
    is_data = ~F.col("is_header")
    is_malformed = is_data & ~payments.is_valid()
    file_status_df = scratch.checkpoint(
        payments.with_fault(rows)
        .withColumn("is_header", F.expr(export.HEADER_SQL))
        .groupBy("source_file")
        .agg(
            (~F.bool_or(is_malformed)).alias("accepted"),
            F.count_if(is_data).alias("data_rows"),
            F.min(F.when(is_malformed, F.col("line_no"))).alias("first_bad_line"),
        )
    )
    rejected_df = prepare_lookup(
        file_status_df.filter(~F.col("accepted")).select("source_file")
    )
    table = OutputFolder(rows.sparkSession, f"{output}/transactions")
    table.append(
        export.transactions(rows.join(rejected_df, "source_file", "left_anti")), label
    )

    write_stats_df = (
        table.read(label)
        .groupBy("source_file")
        .agg(F.count("*").alias("written_rows"), money.total().alias("written_amount"))
    )
    report_df = file_status_df.join(write_stats_df, "source_file", "left")
    return report_df.fillna(0, ["written_rows", "written_amount"])
