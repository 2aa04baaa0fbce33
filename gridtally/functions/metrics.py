"""Metric expressions shared by marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

PERIODS_PER_HOUR = 2

# A load factor above this indicates an aggregator, whose registered capacity is not meaningful.
LOAD_FACTOR_LIMIT = 1.5

# Decimal places used when comparing a ratio with that limit, to ignore floating-point error.
RATIO_DECIMALS = 9

# Meters have kWh precision. Rounding sums to match removes order-dependent floating-point error.
METER_DECIMALS = 3


def average_mw(energy_mwh: Column) -> Column:
    """Convert the feed's half-hourly energy (MWh) to mean power (MW), comparable with capacity."""
    return energy_mwh * PERIODS_PER_HOUR


def capacity_ratio(output_mw: Column, capacity_mw: Column) -> Column:
    """Return output divided by capacity, or null if the capacity is not positive."""
    return when(capacity_mw > 0, try_divide(output_mw, capacity_mw))


def load_factor(
    output_mw: Column, capacity_mw: Column, limit: float = LOAD_FACTOR_LIMIT
) -> Column:
    """Return the capacity ratio, or null above `limit`, where nameplate capacity is implausible."""
    ratio = capacity_ratio(output_mw, capacity_mw)
    return when(ratio <= limit, ratio)


def herfindahl(total: Column, sum_of_squares: Column) -> Column:
    """Compute the Herfindahl-Hirschman index from two sums, avoiding a join back to the total."""
    return try_divide(sum_of_squares, total * total)


def metered(energy: Column) -> Column:
    """Round energy to the meter's resolution."""
    return F.round(energy, METER_DECIMALS)


def positive_part(quantity: Column) -> Column:
    """Return the quantity if it is positive, otherwise 0."""
    return greatest(quantity, lit(0.0))


def negative_part(quantity: Column) -> Column:
    """Return the absolute value of the quantity if it is negative, otherwise 0."""
    return when(quantity < 0, -quantity).otherwise(0.0)


def sum_where(condition: Column, value: Column) -> Column:
    """Sum `value` over the rows in a group that match `condition`; null if none match."""
    return F.sum(when(condition, value))


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has more than one distinct non-null value."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Return the Pearson correlation over a group, or null if either column is constant."""
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_product),
    )


def null_to_zero(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
