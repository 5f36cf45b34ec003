"""Upserts on plain Parquet folders."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmetrics.functions import money
from txmetrics.sinks.folders import OutputFolder

CombineFn = Callable[[DataFrame], DataFrame]

SNAPSHOT_INTERVAL = 32
SNAPSHOTS_TO_RETAIN = 3


class KeyedTable:
    """A merge-on-read table updated by versioned merges.

    `combine` reduces any mix of stored and new rows to the table's rows and must give the same
    result however they are grouped. A merge writes only a delta, so its cost scales with the change
    rather than the table; reads combine the latest snapshot with subsequent deltas. Every
    `snapshot_every`-th merge writes a full snapshot instead. Each merge is one part of an
    `OutputFolder`, so readers always see the last committed version.

    Merges with an explicit version, as used by streams, also expire parts this instance wrote
    before the last `snapshots_kept` snapshots. Readers must finish within that retention window.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: CombineFn,
        snapshot_every: int = SNAPSHOT_INTERVAL,
        snapshots_kept: int = SNAPSHOTS_TO_RETAIN,
    ):
        if snapshots_kept < 1:
            raise ValueError("the latest snapshot must be kept")
        self.parts = OutputFolder(spark, path, "version")
        self.combine = combine
        self.snapshot_every = snapshot_every
        self.snapshots_kept = snapshots_kept
        self._after_own_merge: list[str] = []

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return bool(self._current_parts())

    def merge(self, df: DataFrame, version: int | None = None) -> bool:
        """Merge `df` as `version` (the next one by default). Return False if already applied."""
        # A caller that supplies versions, such as a stream, is the only writer. Reuse the cached
        # labels to avoid listing a folder that grows with every micro-batch.
        cached_labels = [] if version is None else self._after_own_merge
        current_labels = cached_labels or self._current_parts()
        if version is not None and version < _next_version(current_labels):
            return False
        self._store(
            df, current_labels, f"{version or _next_version(current_labels):012d}"
        )
        if version is not None and len(self._after_own_merge) == 1:
            self._expire()
        return True

    def merge_once(self, df: DataFrame, merge_id: str, combined: bool = False) -> bool:
        """Merge `df` idempotently by `merge_id`, for multiple sources that write sequentially.

        Set `combined` if `df` already has one row per key, to skip pre-aggregating it.
        """
        if any(
            label.partition(".")[2].rpartition(".")[0] == merge_id
            for label in self.parts.labels()
        ):
            return False
        current_labels = self._current_parts()
        self._store(
            df,
            current_labels,
            f"{_next_version(current_labels):012d}.{merge_id}",
            combined,
        )
        return True

    def read(self) -> DataFrame:
        """Read the table as of its last committed merge, isolated from later merges."""
        current_labels = self._current_parts()
        df = self.parts.read(*current_labels)
        return df if len(current_labels) == 1 else self.combine(df)

    def _current_parts(self) -> list[str]:
        """Return the labels of the latest snapshot and subsequent deltas."""
        labels = self.parts.labels()
        snapshot = max(
            (label for label in labels if label.endswith(".snapshot")), default=""
        )
        return [label for label in labels if label >= snapshot]

    def _store(
        self,
        df: DataFrame,
        current_labels: list[str],
        version: str,
        combined: bool = False,
    ) -> None:
        if len(current_labels) >= self.snapshot_every:
            df = df.unionByName(self.parts.read(*current_labels))
            current_labels = []
            combined = False
        label = f"{version}.{'change' if current_labels else 'snapshot'}"
        self.parts.append(df if combined else self.combine(df), label)
        self._after_own_merge = [*current_labels, label]

    def _expire(self) -> None:
        labels = self.parts.labels()
        retained_snapshots = [label for label in labels if label.endswith(".snapshot")][
            -self.snapshots_kept :
        ]
        for label in labels[: labels.index(retained_snapshots[0])]:
            self.parts.discard(label)


def _next_version(labels: list[str]) -> int:
    return int(labels[-1].partition(".")[0]) + 1 if labels else 0


def sum_by_key(*keys: str) -> CombineFn:
    """Return a combine function that groups by `keys` and sums all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in df.columns if name not in keys)
        return df.groupBy(*keys).agg(*sums)

    return combine


def keep_latest(*keys: str) -> CombineFn:
    """Return a combine function that keeps the row with the highest `revision` per key."""

    def combine(df: DataFrame) -> DataFrame:
        values = F.struct(*(name for name in df.columns if name not in keys))
        latest_df = df.groupBy(*keys).agg(F.max_by(values, "revision").alias("latest"))
        return latest_df.select(*keys, "latest.*")

    return combine


class TotalsTable(KeyedTable):
    """A keyed table of running `transactions` counts and `total` spend."""

    def __init__(self, spark: SparkSession, path: str, keys: tuple[str, ...]):
        super().__init__(spark, path, sum_by_key(*keys))
        self.keys = keys

    def add(self, payments: DataFrame, version: int | None = None) -> None:
        """Add payments to the running totals. Requires the key columns and `amount`."""
        row_count = F.lit(1).cast("bigint").alias("transactions")
        self.merge(
            payments.select(
                *self.keys, row_count, money.amount_in_cents().alias("cents")
            ),
            version,
        )

    def totals(self) -> DataFrame:
        """Return the `transactions` count and `total` spend per key."""
        total = money.from_cents("cents").alias("total")
        return self.read().select(*self.keys, "transactions", total)
