"""A job's stored metrics combined into one long-format table."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txmetrics.schema import flatten_geo


def union_metrics(
    metric_dfs: Mapping[str, DataFrame],
    value_columns: Mapping[str, str],
    output_columns: Sequence[str],
) -> DataFrame:
    """Union the metrics and select `output_columns`, filling missing columns with null.

    `metric` holds the metric name and `figure` the value of the column given in `value_columns`.
    """

    def project_metric(metric: str) -> DataFrame:
        df = metric_dfs[metric]
        flat_df = flatten_geo(df) if "geo" in df.columns else df
        value = F.col(value_columns[metric]).cast("double")
        labelled_df = flat_df.withColumns({"metric": F.lit(metric), "figure": value})
        return labelled_df.select(
            *(name for name in output_columns if name in labelled_df.columns)
        )

    def union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
        return left.unionByName(right, allowMissingColumns=True)

    return reduce(union_by_name, map(project_metric, value_columns)).select(
        *output_columns
    )
