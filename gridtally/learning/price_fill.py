"""Impute missing settlement period prices from the generation mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    dayofmonth,
    isnull,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from gridtally.analytics.fuels import FUEL
from gridtally.functions.metrics import null_to_zero, sum_where
from gridtally.learning.features import (
    calendar_features,
    clip,
    day_fraction,
    compute_price_quantiles,
)
from gridtally.operators.regression import dot, build_feature_array, fit_ridge
from gridtally.sources.schemas import DAY, NAME, PERIOD_KEY
from gridtally.sources.scratch import materialize

# Priced dates whose day of the month is a multiple of this are held out to measure the error.
_TEST_SPLIT_MODULUS = 4
_PENCE_DECIMALS = 2


def estimate_prices(fuel_periods: DataFrame, period_prices: DataFrame) -> DataFrame:
    """Return a `predicted_price` for each period with generation, fitted on the `train` split.

    Every fuel is a feature, since it is often small peaking plants that track the price.
    Training prices are clipped to the 2nd and 98th percentiles so spikes do not skew the fit.
    """
    output = materialize(fuel_periods)
    fuels = sorted(row[FUEL] for row in output.select(FUEL).distinct().collect())
    by_fuel = map_from_entries(collect_list(struct(FUEL, "output_mwh")))
    mix = transform(
        lit(fuels).cast("array<string>"),
        lambda fuel: null_to_zero(col("by_fuel")[fuel]),
    )
    split = (
        when(isnull("price"), "unpriced")
        .when(dayofmonth(DAY) % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    periods = materialize(
        output.groupBy(*PERIOD_KEY, day_fraction().alias("clock"))
        .agg(F.sum("output_mwh").alias("total"), by_fuel.alias("by_fuel"))
        .withColumn("mix", concat(array("total"), mix))
        .join(period_prices, list(PERIOD_KEY), "left")
        .select(
            *PERIOD_KEY,
            "price",
            split.alias("split"),
            concat(build_feature_array(*calendar_features(col("clock"))), "mix").alias(
                "features"
            ),
        )
    )
    train = periods.where(col("split") == "train")
    clipped = train.withColumn(
        "price", clip(col("price"), *compute_price_quantiles(train, 0.02, 0.98))
    )
    weights = fit_ridge(train, clipped, "split", "price").select("weights").scalar()
    prediction = F.round(dot(col("weights"), col("features")), _PENCE_DECIMALS)
    return periods.withColumn("weights", weights).select(
        *PERIOD_KEY,
        "split",
        col("price").alias("actual_price"),
        prediction.alias("predicted_price"),
    )


def estimate_daily_market_value(
    generation: DataFrame, estimated_prices: DataFrame
) -> DataFrame:
    """Return daily market value per operator, valuing unpriced output at the estimated price."""
    quantity = col("quantity_mwh")
    is_unpriced = isnull("actual_price")
    value = quantity * coalesce("actual_price", "predicted_price")
    return (
        generation.join(estimated_prices, list(PERIOD_KEY), "left")
        .groupBy(DAY, NAME)
        .agg(
            F.sum(quantity).alias("output_mwh"),
            F.sum(value).alias("market_value_gbp"),
            null_to_zero(sum_where(is_unpriced, quantity)).alias("unpriced_mwh"),
            sum_where(is_unpriced, value).alias("unpriced_value_gbp"),
        )
    )
