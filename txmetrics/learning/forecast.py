"""Forecasts of daily transaction counts per city.

The forecast has two components. Standing orders, timestamped exactly at midnight, recur on the
same day of each month and are estimated per city. Ad hoc payments have weekly seasonality: each
city has its own volume, but the weekday pattern is pooled across cities because small ones have
too little history. All history is used, with exponential decay favouring recent days.
"""

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txmetrics import scratch
from txmetrics.functions import text, times

DEFAULT_FIRST_DAY = date(2009, 2, 15)
# A day's weight decays exponentially with age, but never reaches zero.
HALF_LIFE_DAYS = 56
MIN_WEIGHT = 1e-9


def forecast_cities(
    transactions: DataFrame, first_day: date = DEFAULT_FIRST_DAY, horizon: int = 14
) -> DataFrame:
    """Return `forecast` and `actual` for `horizon` days from `first_day`, per city seen earlier."""
    day = F.col("tx_day")
    at_midnight = times.second_of_day(F.col("ts")) == 0
    daily_counts = scratch.checkpoint(
        transactions.filter(text.all_non_empty("city"))
        .groupBy("city", times.day(F.col("ts")).alias("tx_day"))
        .agg(
            F.count_if(at_midnight).alias("standing"),
            F.count_if(~at_midnight).alias("casual"),
        )
    )
    is_past = day < first_day
    ad_hoc_by_day = _zero_fill_observed_weeks(
        dict(daily_counts.filter(is_past).groupBy(day).sum("casual").collect()),
        first_day,
    )
    weights = {
        past_day: _decay_weight((first_day - past_day).days)
        for past_day in ad_hoc_by_day
    }
    weight = _decay_weight(F.date_diff(F.lit(first_day), day))

    def sum_if(condition: Column, value: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    def forecast_day(target: date) -> Column:
        weight_sum = sum(
            w for past_day, w in weights.items() if past_day.day == target.day
        )
        standing = sum_if(
            is_past & (F.dayofmonth(day) == target.day), weight * F.col("standing")
        )
        share = _weekday_share(ad_hoc_by_day, weights, target)
        forecast = (
            standing / (weight_sum or 1)
            + sum_if(is_past, weight * F.col("casual")) * share
        )
        return F.struct(
            F.lit(target).alias("tx_day"),
            forecast.alias("forecast"),
            sum_if(day == target, F.col("standing") + F.col("casual")).alias("actual"),
        )

    forecasts = F.array(
        *(forecast_day(first_day + timedelta(offset)) for offset in range(horizon))
    )
    return (
        daily_counts.groupBy("city")
        .agg(F.min(day).alias("first_seen"), forecasts.alias("outlooks"))
        .filter(F.col("first_seen") < first_day)
        .select("city", F.inline("outlooks"))
    )


def _decay_weight(age_in_days: Column | int) -> Column | float:
    return 0.5 ** (age_in_days / HALF_LIFE_DAYS) + MIN_WEIGHT


def _zero_fill_observed_weeks(counts: Mapping[date, int], end: date) -> dict[date, int]:
    """Fill missing days with 0 in every week before `end` that has data.

    A week with no rows for any city is treated as missing data rather than zero payments.
    """
    weeks = {((end - day).days - 1) // 7 for day in counts}
    ages = (7 * week + offset for week in weeks for offset in range(1, 8))
    calendar = (end - timedelta(age) for age in ages if age < end.toordinal())
    return {day: counts.get(day, 0) for day in calendar}


def _weekday_share(
    counts: Mapping[date, int], weights: Mapping[date, float], target: date
) -> float:
    """Return the weighted mean count for `target`'s weekday as a share of the weighted total."""

    def weighted_sum(days: Iterable[date]) -> float:
        return sum(weights[day] * counts[day] for day in days)

    matching_days = [day for day in counts if day.weekday() == target.weekday()]
    if not weighted_sum(matching_days):
        return 0.0
    return (
        weighted_sum(matching_days)
        / sum(weights[day] for day in matching_days)
        / weighted_sum(counts)
    )
