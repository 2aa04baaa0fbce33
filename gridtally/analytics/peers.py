"""Peer benchmarks for operators, controlling for technology and weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, try_divide

from gridtally.analytics.fuels import FUEL
from gridtally.functions.fuels import is_physical
from gridtally.functions.metrics import (
    LOAD_FACTOR_LIMIT,
    RATIO_DECIMALS,
    positive_part,
    average_mw,
    capacity_ratio,
    null_to_zero,
)
from gridtally.sources.schemas import NAME, PERIOD_KEY


def benchmark(readings: DataFrame, period_prices: DataFrame) -> DataFrame:
    """Compare output and market value per operator and fuel with peers scaled to equal capacity.

    Peers are other operators' domestic units with the same fuel in the same period, including idle
    units. Readings that are implausible for the unit's capacity, and periods with no peers, are
    excluded.
    """
    output = positive_part(col("quantity_mwh"))
    capacity = col("generation_capacity")
    ratio = capacity_ratio(average_mw(output), capacity)
    is_plausible = (ratio <= LOAD_FACTOR_LIMIT) | (
        F.round(ratio, RATIO_DECIMALS) <= LOAD_FACTOR_LIMIT
    )
    actual = col("output")
    expected = col("expected")
    price = col("price")
    peer_yield = try_divide(
        _leave_one_out_sum("output"), _leave_one_out_sum("capacity")
    )
    return (
        readings.dropna(subset=["quantity_mwh", NAME])
        .where(is_physical(col(FUEL)) & is_plausible)
        .groupBy(*PERIOD_KEY, FUEL, NAME)
        .agg(F.sum(output).alias("output"), F.sum(capacity).alias("capacity"))
        .withColumn("expected", col("capacity") * peer_yield)
        .where(expected.isNotNull())
        .join(period_prices, list(PERIOD_KEY), "left")
        .groupBy(NAME, FUEL)
        .agg(
            count("*").alias("periods"),
            F.sum(actual).alias("output_mwh"),
            F.sum(expected).alias("expected_mwh"),
            try_divide(F.sum(actual), F.sum(expected)).alias("performance"),
            F.sum(actual * price).alias("market_value_gbp"),
            F.sum(expected * price).alias("expected_value_gbp"),
        )
    )


def _leave_one_out_sum(column: str) -> Column:
    """Sum `column` over the operators sorted before and after the current row, excluding it.

    Each window partition covers one period and fuel, with one row per operator.
    """
    peer_window = Window.partitionBy(*PERIOD_KEY, FUEL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding, following = (
        F.sum(column).over(peer_window.orderBy(order(NAME))) for order in (asc, desc)
    )
    return null_to_zero(preceding) + null_to_zero(following)
