"""Output folders made up of labelled, atomically committed parts."""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import cache, cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from txmetrics.operators.lookup import prepare_lookup
from txmetrics.sinks.commits import (
    Label,
    MarkerCommitter,
    RenameCommitter,
    get_committer,
)

RUN_LABEL = "run_label"
MICRO_BATCH = "micro_batch"


def new_run_label() -> str:
    """Generate a unique run label that sorts by start time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


class OutputFolder:
    """A folder to which each run or micro-batch appends one part, atomically and idempotently.

    Interrupted writes are never visible, and retrying a committed part is a no-op. Where renames
    are atomic, parts are named `<column>=<label>` and form a Hive-style partitioned table that
    other tools can read. Elsewhere they are committed with marker files; see `commits`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        label_column: str = RUN_LABEL,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        write_options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.label_column = label_column
        self.file_format = file_format
        self._partition_by = list(partition_by) or None
        self._write_options = write_options or {}
        self._schema: StructType | None = None

    @cached_property
    def _parts(self) -> RenameCommitter | MarkerCommitter:
        return get_committer(self.spark, self.path, f"{self.label_column}=")

    def labels(self) -> list[str]:
        """Return the sorted labels of all committed parts."""
        return sorted(self._parts.finished())

    def has(self, label: Label) -> bool:
        """Return whether the part with this label is committed."""
        return self._parts.find(label) is not None

    def stage(self, df: DataFrame) -> str:
        """Write `df` to a hidden staging path and return the path (first phase of `append`)."""
        self._schema = df.schema
        staging_path = self._parts.new_attempt()
        writer = df.write.options(**self._write_options)
        writer.save(staging_path, self.file_format, partitionBy=self._partition_by)
        return staging_path

    def commit(self, staging_path: str, label: Label) -> None:
        """Commit the output of `stage` as the part `label` (second phase of `append`)."""
        self._parts.commit(staging_path, label)

    def append(self, df: DataFrame, label: Label) -> bool:
        """Write `df` as the part `label` unless it exists. Return whether it was written."""
        self._schema = df.schema
        if self.has(label):
            return False
        self.commit(self.stage(df), label)
        return True

    def discard(self, label: Label, subfolder: str | None = None) -> bool:
        """Delete a part or one of its partitions, only if this instance wrote it."""
        return self._parts.discard(label, subfolder)

    def read(self, *labels: Label) -> DataFrame:
        """Read the given parts (all by default) without the label column."""
        return self._scan(self._folders(labels)).drop(self.label_column)

    def read_labelled(self, *labels: Label) -> DataFrame:
        """Like `read`, but include each row's label as a trailing string column."""
        df = self._scan(self._folders(labels))
        if isinstance(self._parts, RenameCommitter):
            return df
        paths_by_label = self._parts.finished()
        attempt_ids = [path.rpartition("=")[2] for path in paths_by_label.values()]
        columns = [
            pa.array(values, pa.string())
            for values in (attempt_ids, list(paths_by_label))
        ]
        labels_df = self.spark.createDataFrame(
            pa.table(columns, ["_attempt", self.label_column])
        )
        unlabelled_df = df.withColumnRenamed(self.label_column, "_attempt")
        return unlabelled_df.join(prepare_lookup(labels_df), "_attempt").drop(
            "_attempt"
        )

    def _folders(self, labels: Sequence[Label]) -> list[str]:
        if labels:
            return [self.part_path(label) for label in labels]
        if isinstance(self._parts, RenameCommitter):
            return [self.path]
        return list(self._parts.finished().values())

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = StructType(list(self._row_schema())).add(
            self.label_column, StringType()
        )
        return self.spark.read.load(
            paths, self.file_format, schema, basePath=self._parts.base
        )

    def _row_schema(self) -> StructType:
        if self._schema is None:
            labels = self.labels()
            if not labels:
                raise FileNotFoundError(f"nothing has been stored in {self.path}")
            self._schema = self.spark.read.load(
                self.part_path(labels[0]), self.file_format
            ).schema
        return self._schema

    def part_path(self, label: Label) -> str:
        """Return the path of the committed part with this label."""
        if (path := self._parts.find(label)) is None:
            raise FileNotFoundError(
                f"nothing has been stored as {label!r} in {self.path}"
            )
        return path


class MetricFolders:
    """One `OutputFolder` per metric under a common root, since each metric has its own schema."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        label_column: str = RUN_LABEL,
        file_format: str = "parquet",
    ):
        self.folder = cache(
            lambda metric: OutputFolder(
                spark, f"{root}/{metric}", label_column, file_format
            )
        )

    def publish(self, metric: str, df: DataFrame, label: Label) -> None:
        """Append a metric's rows for one run or micro-batch."""
        self.folder(metric).append(df, label)

    def read(self, metric: str) -> DataFrame:
        """Read all stored rows of a metric."""
        return self.folder(metric).read()
