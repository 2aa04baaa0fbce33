"""The 27 data quality checks on live prices and the marts, and reports for diagnosing failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gridtally.functions.metrics import LOAD_FACTOR_LIMIT, capacity_ratio
from gridtally.operators.align import union_with_label
from gridtally.quality.checks import Checks, InRange, NotNull, find_duplicate_keys
from gridtally.sources.schemas import DAY, NAME, PERIOD, PERIOD_KEY

# Valid market price range in GBP per MWh. Negative prices are legitimate in windy or sunny hours.
PRICE_RANGE = InRange("price_gbp_per_mwh", -200, 5000)


def _not_null_checks(*column_names: str) -> list[NotNull]:
    return [NotNull(name) for name in column_names]


CHECKS = {
    "stage_prices": Checks([NotNull("price_gbp_per_mwh"), PRICE_RANGE]),
    "operator_period": Checks(
        [
            *_not_null_checks(DAY, PERIOD, NAME),
            InRange("load_factor", 0, LOAD_FACTOR_LIMIT),
        ],
        unique=[DAY, PERIOD, NAME],
    ),
    "fuel_mix": Checks(
        _not_null_checks(DAY, PERIOD, NAME, "fuel_type", "fuel_output_mwh"),
        unique=[DAY, PERIOD, NAME, "fuel_type", "fuel_output_mwh"],
    ),
    "national_period": Checks(
        [
            *_not_null_checks(DAY, PERIOD, "national_output_mwh"),
            InRange("hhi", 0, 1, decimals=9),
        ],
        unique=[DAY, PERIOD],
    ),
    "operator_revenue": Checks(
        _not_null_checks(NAME, "price_gbp_per_mwh", "estimated_revenue_gbp"),
        unique=[DAY, PERIOD, NAME],
    ),
    "operator_daily": Checks(
        [
            *_not_null_checks(DAY, NAME, "daily_output_mwh"),
            InRange("active_periods", 1, 50),
        ],
        unique=[DAY, NAME],
    ),
}

# Documented grain of each model in which duplicate keys would inflate market value.
VALUE_GRAINS = {
    "stage_prices": PERIOD_KEY,
    "operator_period": (*PERIOD_KEY, NAME),
    "operator_revenue": (*PERIOD_KEY, NAME),
    "operator_daily": (DAY, NAME),
}


def run_checks(models: Mapping[str, DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Run each model's checks and return one row per check, or per check and `by` group."""
    return union_with_label(
        {name: CHECKS[name].run(df, by) for name, df in models.items()}, "model"
    )


def offenders(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return every check violation, with date, period and name where the model has them."""
    context_cols = (*PERIOD_KEY, NAME)
    violations_by_model = {
        model: CHECKS[model].offenders(
            df, [name for name in context_cols if name in df.columns]
        )
        for model, df in models.items()
    }
    label_cols = ("model", "check_name", "column_name")
    return union_with_label(violations_by_model, "model").select(
        *label_cols, *context_cols, "value"
    )


def grain_violations(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys in each model. Columns outside a model's grain are null."""
    duplicates_by_model = {
        name: find_duplicate_keys(df, VALUE_GRAINS[name]) for name, df in models.items()
    }
    return union_with_label(duplicates_by_model, "model").select(
        "model", *PERIOD_KEY, NAME, "row_count"
    )


def load_factor_suppression(operator_period: DataFrame) -> DataFrame:
    """Summarize how often each operator's load factor is reported or suppressed, by reason."""
    capacity = col("running_capacity_mw")
    ratio = capacity_ratio(col("total_output_mw"), capacity)
    reason = (
        when(capacity.isNull(), "no_capacity")
        .when(capacity <= 0, "capacity_not_positive")
        .when(ratio > LOAD_FACTOR_LIMIT, "above_limit")
        .otherwise("reported")
    )
    return operator_period.groupBy(NAME, reason.alias("reason")).agg(
        count("*").alias("row_count"),
        F.sum("total_output_mwh").alias("output_mwh"),
        (count("*") / F.sum(count("*")).over(Window.partitionBy(NAME))).alias(
            "row_share"
        ),
        F.max(ratio).alias("peak_ratio"),
    )
