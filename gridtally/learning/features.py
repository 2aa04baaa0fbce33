"""Shared ML helpers: calendar features and deterministic ordering of training data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, percentile, sin, weekday, when

from gridtally.functions import calendar
from gridtally.sources.schemas import DAY, PERIOD

# Round features so floating-point summation order cannot change a tree split or cluster assignment.
FEATURE_DECIMALS = 9

TRAINING_PARTITIONS = 8


def day_fraction() -> Column:
    """Return the period's start in London local time as a fraction of the day, in [0, 1)."""
    start = calendar.half_hour_start(calendar.half_hour_number(col(DAY), col(PERIOD)))
    return calendar.local_seconds(start) / calendar.DAY_SECONDS


def calendar_features(fraction_of_day: Column, harmonics: int = 6) -> list[Column]:
    """Return a weekend flag and Fourier terms that model daily seasonality."""
    angles = [fraction_of_day * (2 * math.pi * n) for n in range(1, harmonics + 1)]
    return [
        weekday(DAY) >= 5,
        *[trig_fn(angle) for angle in angles for trig_fn in (sin, cos)],
    ]


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to the range [low, high], preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def compute_price_quantiles(
    period_prices_df: DataFrame, *probabilities: float
) -> list[float]:
    """Return exact quantiles of the half-hourly `price`, or zeros if there are no prices."""
    quantiles = period_prices_df.agg(percentile("price", list(probabilities))).first()[
        0
    ]
    return quantiles or [0.0] * len(probabilities)


def repartition_deterministically(
    df: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Repartition and sort by a unique key so seeded sampling is reproducible on any cluster."""
    return df.repartition(num_partitions, key).sortWithinPartitions(key)
