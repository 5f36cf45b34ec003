"""A streaming sink whose small appended parts are compacted into large files partitioned by day."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics import files
from txmetrics.functions import times
from txmetrics.operators.lookup import join_lookup
from txmetrics.sinks.folders import MICRO_BATCH, OutputFolder

ROWS_PER_FILE = 2_000_000


class DayPartitionedTable:
    """Stores rows with a `ts` as `landed` micro-batches and versioned, compacted day partitions.

    Version n fully rewrites each partition affected by the micro-batches after the previous version
    up to n. The table is the latest version of each partition plus any uncompacted micro-batches.
    Versions are committed atomically, so an interrupted compaction leaves the table unchanged.
    """

    def __init__(
        self, spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_FILE
    ):
        self._spark = spark
        self._rows_per_file = rows_per_file
        self._landed = OutputFolder(spark, f"{path}/landed", MICRO_BATCH)
        write_options = {"maxRecordsPerFile": str(rows_per_file)}
        self._days = OutputFolder(
            spark,
            f"{path}/days",
            "version",
            partition_by=["tx_day"],
            write_options=write_options,
        )
        self._blank = OutputFolder(spark, f"{path}/schema")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch unless it has already been written or compacted."""
        self._blank.append(df.limit(0), "first")
        if batch_id > max(self._versions(), default=-1):
            self._landed.append(df, batch_id)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the current table, or the table as of an unexpired `version`."""
        if version is not None:
            return self._scan(self._day_paths(version).values())
        return self._scan(
            [*self._day_paths().values(), *map(self._landed.part_path, self._new())]
        )

    def compact(self) -> None:
        """Rewrite only the day partitions with new rows, splitting large ones across tasks."""
        if not (batch_ids := self._new()):
            return
        day = times.day(F.col("ts")).cast("string").alias("tx_day")
        new_paths = [self._landed.part_path(batch_id) for batch_id in batch_ids]
        affected_days = {
            row.tx_day for row in self._scan(new_paths).select(day).distinct().collect()
        }
        old_paths = [
            path
            for tx_day, path in self._day_paths().items()
            if tx_day in affected_days
        ]

        df = self._scan(new_paths + old_paths).select("*", day)
        n_files = F.ceil(F.count("*") / self._rows_per_file)
        file_counts = df.groupBy("tx_day").agg(n_files.alias("_files"))
        salt = F.pmod(F.xxhash64("transaction_id"), "_files")
        repartitioned_df = join_lookup(df, file_counts, ["tx_day"]).repartition(
            "tx_day", salt
        )
        self._days.append(
            repartitioned_df.drop("_files").sortWithinPartitions("tx_day", "ts"),
            batch_ids[-1],
        )

    def expire(self, versions_kept: int = 2) -> None:
        """Delete files written by this instance that no retained version references."""
        if versions_kept < 1:
            raise ValueError("the latest version must be kept")
        if not (versions := self._versions()):
            return
        oldest_retained = versions[-versions_kept:][0]
        referenced_paths = set(self._day_paths(oldest_retained).values())
        for version in versions[: versions.index(oldest_retained)]:
            for tx_day, path in self._days_of(version).items():
                if path not in referenced_paths:
                    self._days.discard(version, f"tx_day={tx_day}")
        for batch_id in map(int, self._landed.labels()):
            if batch_id <= oldest_retained:
                self._landed.discard(batch_id)

    def _versions(self) -> list[int]:
        return sorted(map(int, self._days.labels()))

    def _new(self) -> list[int]:
        """Return the sorted IDs of the micro-batches that have not been compacted yet."""
        last_compacted = max(self._versions(), default=-1)
        return sorted(
            batch_id
            for batch_id in map(int, self._landed.labels())
            if batch_id > last_compacted
        )

    def _days_of(self, version: int) -> dict[str, str]:
        version_path = self._days.part_path(version)
        names = (
            x
            for x in files.list_names(self._spark, version_path)
            if x.startswith("tx_day=")
        )
        return {
            name.removeprefix("tx_day="): f"{version_path}/{name}" for name in names
        }

    def _day_paths(self, as_of: int | None = None) -> dict[str, str]:
        paths = {}
        for version in self._versions():
            if as_of is None or version <= as_of:
                paths |= self._days_of(version)
        return paths

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        reader = self._spark.read.schema(self._blank.read().schema)
        return reader.load(list(paths), "parquet", recursiveFileLookup=True)
