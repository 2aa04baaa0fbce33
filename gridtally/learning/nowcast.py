"""Nowcast output per fuel for settlement periods that have a price but no readings yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, desc, lit

from gridtally.analytics.fuels import FUEL, densify_fuel_periods
from gridtally.functions.metrics import positive_part, metered, null_to_zero
from gridtally.learning.features import (
    calendar_features,
    clip,
    day_fraction,
    compute_price_quantiles,
)
from gridtally.operators.align import union_all
from gridtally.operators.regression import dot, build_feature_array, fit_ridge
from gridtally.sources.schemas import DAY, PERIOD, PERIOD_KEY
from gridtally.sources.scratch import materialize


def build_market_features(periods: DataFrame, period_prices: DataFrame) -> DataFrame:
    """Add a `features` array to each period, using only price and calendar data.

    Plants start up above a high price and shut down below a low one, so both get a hinge feature.
    A missing price is imputed as the daily mean plus the average offset for that period.
    """
    floor, low, median, high, ceiling = compute_price_quantiles(
        period_prices, 0.02, 0.2, 0.5, 0.8, 0.98
    )
    price = col("price")
    centered_prices = period_prices.withColumn(
        "price", clip(price, floor, ceiling) - median
    )
    daily_means = centered_prices.groupBy(DAY).agg(avg(price).alias("level"))
    period_offsets = centered_prices.groupBy(PERIOD).agg(avg(price).alias("departure"))
    daily_mean = null_to_zero(col("level"))
    return (
        periods.join(centered_prices, list(PERIOD_KEY), "left")
        .join(daily_means, DAY, "left")
        .join(period_offsets, PERIOD, "left")
        .withColumn(
            "price",
            coalesce(price, daily_mean + null_to_zero(col("departure"))) + median,
        )
        .withColumn("clock", day_fraction())
        .select(
            *periods.columns,
            build_feature_array(
                price,
                daily_mean,
                positive_part(price - high),
                positive_part(low - price),
                *calendar_features(col("clock")),
            ),
        )
    )


def predict_unpublished_periods(
    fuel_periods: DataFrame, raw_readings: DataFrame, period_prices: DataFrame
) -> DataFrame:
    """Predict output for every priced period without readings, after the last date or in a gap."""
    metered_periods = raw_readings.select(*PERIOD_KEY).distinct()
    unpublished = period_prices.join(metered_periods, list(PERIOD_KEY), "left_anti")
    unpublished = unpublished.select(*PERIOD_KEY, lit(True).alias("hidden"))
    output = materialize(
        union_all([fuel_periods.withColumn("hidden", lit(False)), unpublished])
    )
    return _fit_and_predict(output, period_prices).drop("actual_mwh")


def backtest(
    fuel_periods: DataFrame, period_prices: DataFrame, holdout_days: int = 7
) -> DataFrame:
    """Hold out the latest dates with generation and return their actual and predicted output."""
    output = materialize(fuel_periods)
    holdout_dates = (
        output.select(DAY).distinct().dropna().orderBy(desc(DAY)).take(holdout_days)
    )
    is_holdout = col(DAY) >= min((row[DAY] for row in holdout_dates), default=date.max)
    return _fit_and_predict(output.withColumn("hidden", is_holdout), period_prices)


def _fit_and_predict(output: DataFrame, period_prices: DataFrame) -> DataFrame:
    """Fit a ridge model per fuel on the periods not marked `hidden`, and predict the rest."""
    is_holdout = col("hidden")
    periods = output.select(*PERIOD_KEY, is_holdout).distinct().dropna()
    features = materialize(build_market_features(periods, period_prices))
    train = features.where(~is_holdout)
    weights = fit_ridge(train, train.join(output, list(PERIOD_KEY)), FUEL, "output_mwh")
    prediction = metered(positive_part(dot(col("weights"), col("features"))))
    return (
        densify_fuel_periods(output)
        .join(features.where(is_holdout), list(PERIOD_KEY))
        .join(weights, FUEL, "left")
        .select(
            *PERIOD_KEY,
            FUEL,
            col("output_mwh").alias("actual_mwh"),
            prediction.alias("predicted_mwh"),
        )
    )
