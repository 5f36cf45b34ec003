"""Business parameters shared by the batch and speed layers."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from txmetrics.functions import times
from txmetrics.functions.categories import STANDARD_RULES

PREVIEW_ROWS = 10


@dataclass(frozen=True)
class MetricSettings:
    """The high-value threshold, reporting period and description-to-category rules."""

    threshold: float = 500.0
    period_start: datetime = datetime(2009, 1, 1, tzinfo=UTC)
    period_end: datetime = datetime(2009, 1, 30, tzinfo=UTC)
    rules: Mapping[str, str] = field(default_factory=STANDARD_RULES.copy)

    def is_high_value(self) -> Column:
        """Check whether `amount` exceeds the threshold. Excludes NaN, which Spark ranks highest."""
        return (F.col("amount") > self.threshold) & ~F.isnan("amount")

    def is_in_period(self, include_start: bool = True) -> Column:
        """Check whether `ts` is within the reporting period. The end is always exclusive."""
        ts = F.col("ts")
        start = times.to_utc(self.period_start)
        start_condition = ts >= start if include_start else ts > start
        return start_condition & (ts < times.to_utc(self.period_end))


DEFAULT_SETTINGS = MetricSettings()
