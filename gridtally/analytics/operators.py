"""Operator volume comparisons and market concentration metrics."""

from __future__ import annotations

import json
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    avg,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    element_at,
    explode,
    from_json,
    isnull,
    lit,
    row_number,
    sequence,
    sort_array,
    transform,
    unix_date,
    when,
)

from gridtally.functions.bits import bit, word
from gridtally.functions.metrics import (
    average_mw,
    correlation,
    metered,
    null_to_zero,
    sum_where,
)
from gridtally.operators.ranking import with_rank
from gridtally.operators.totals import left_join_null_safe, with_share
from gridtally.sources.schemas import DAY, NAME, PARTY, PERIOD, PERIOD_KEY

DAYS_PER_WEEK = 7


def build_league_table(
    operator_period: DataFrame, period_prices: DataFrame, by: str = NAME
) -> DataFrame:
    """Compute volume, share, rank, utilisation and market value over all dates, grouped by `by`.

    Output with a null grouping key is omitted from the result but still counts towards the market
    share denominator.
    """
    output = col("total_output_mwh")
    price = col("price")
    totals = (
        operator_period.join(period_prices, list(PERIOD_KEY), "left")
        .groupBy(by)
        .agg(
            F.sum(output).alias("output_mwh"),
            count_distinct(DAY).alias("active_days"),
            avg("load_factor").alias("avg_load_factor"),
            F.sum(output * price).alias("market_value_gbp"),
            sum_where(price.isNotNull(), output).alias("priced_mwh"),
        )
    )
    has_key = col(by).isNotNull()
    ranked = with_rank(
        totals, when(has_key, metered(col("output_mwh"))), by, "output_rank"
    )
    return ranked.where(has_key).select(
        by,
        "output_mwh",
        (col("output_mwh") / ranked.agg(F.sum("output_mwh")).scalar()).alias(
            "market_share"
        ),
        "output_rank",
        "active_days",
        "avg_load_factor",
        "market_value_gbp",
        (col("market_value_gbp") / col("priced_mwh")).alias("achieved_price"),
    )


def compute_period_shares(operator_period: DataFrame) -> DataFrame:
    """Compute operator market shares per period. Squared shares sum to the Herfindahl index."""
    output = operator_period.select(*PERIOD_KEY, NAME, PARTY, "total_output_mwh")
    shares = with_share(output, PERIOD_KEY, "total_output_mwh", "market_share")
    return shares.withColumn("share_squared", col("market_share") * col("market_share"))


def get_daily_top_operators(daily_output: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N named operators per day, with individual and cumulative market shares.

    Spark applies the limit map-side, so each date's window receives at most `top_n` rows per
    input partition.
    """
    rank_window = Window.partitionBy(DAY).orderBy(*_order_by_output_desc())
    cumulative_window = Window.partitionBy(DAY).orderBy("daily_rank")
    ranked = daily_output.withColumn("daily_rank", row_number().over(rank_window))
    top_operators = ranked.where(col("daily_rank") <= top_n).where(
        col(NAME).isNotNull()
    )
    totals = daily_output.groupBy(DAY).agg(F.sum("output_mwh").alias("total"))
    return left_join_null_safe(top_operators, totals, [DAY]).select(
        DAY,
        "daily_rank",
        NAME,
        "output_mwh",
        (col("output_mwh") / col("total")).alias("market_share"),
        (F.sum("output_mwh").over(cumulative_window) / col("total")).alias(
            "cumulative_share"
        ),
    )


def compare_top_operators(generation: DataFrame, top_n: int = 10) -> DataFrame:
    """Compare the top N operators pairwise on output correlation and how often each produces more.

    To avoid a self-join, each period is pivoted into one row with an array element per top
    operator. A fixed list of index pairs is then exploded against that row.
    """
    totals = generation.groupBy(NAME).agg(F.sum("quantity_mwh").alias("output_mwh"))
    top_operators = totals.orderBy(*_order_by_output_desc()).limit(top_n)
    top_names = top_operators.agg(sort_array(collect_list(NAME))).scalar()
    indices = range(1, top_n + 1)
    outputs = [
        sum_where(col("seat") == index, col("quantity_mwh")) for index in indices
    ]
    pivoted = (
        generation.withColumn("seat", array_position(top_names, col(NAME)))
        .groupBy(*PERIOD_KEY)
        .agg(
            transform(array(*outputs), lambda mwh: null_to_zero(metered(mwh))).alias(
                "outputs"
            )
        )
    )
    index_a = col("pair")[0]
    index_b = col("pair")[1]
    output_a = element_at("outputs", index_a)
    output_b = element_at("outputs", index_b)
    metrics = {
        "periods_both": count_if((output_a > 0) & (output_b > 0)),
        "periods_a_ahead": count_if(output_a > output_b),
        "periods_b_ahead": count_if(output_b > output_a),
        "correlation": correlation(output_a, output_b),
    }
    pairs = from_json(
        lit(json.dumps(list(combinations(indices, 2)))), "array<array<int>>"
    )
    return (
        pivoted.withColumn("pair", explode(pairs))
        .groupBy("pair")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .withColumn("leaders", top_names)
        .where(index_b <= array_size("leaders"))
        .select(
            element_at("leaders", index_a).alias("operator_a"),
            element_at("leaders", index_b).alias("operator_b"),
            *metrics,
        )
    )


def time_of_day_profile(generation: DataFrame) -> DataFrame:
    """Aggregate each operator's output by period number across all dates."""
    epoch_day = unix_date(DAY)
    partial_totals = generation.groupBy(NAME, PERIOD, word(epoch_day)).agg(
        F.sum("quantity_mwh").alias("mwh"),
        bit_count(bit_or(bit(epoch_day))).alias("days"),
    )
    output, active_days = F.sum("mwh"), F.sum("days")
    return partial_totals.groupBy(NAME, PERIOD).agg(
        output.alias("output_mwh"),
        active_days.alias("active_days"),
        (output / F.sum(output).over(Window.partitionBy(NAME))).alias("output_share"),
        (average_mw(output) / active_days).alias("avg_mw"),
    )


def concentration_by_time_of_day(national_period: DataFrame) -> DataFrame:
    """Summarise HHI, output and active operator count by period number across all dates."""
    return national_period.groupBy(PERIOD).agg(
        count("*").alias("day_count"),
        avg("hhi").alias("avg_hhi"),
        F.min("hhi").alias("min_hhi"),
        F.max("hhi").alias("max_hhi"),
        avg("national_output_mwh").alias("avg_output_mwh"),
        avg("active_operators").alias("avg_active_operators"),
    )


def compute_rolling_output(
    daily_output: DataFrame, window_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Compute rolling output and share per operator over calendar days, plus a 7-day output lag."""
    operator_window = Window.partitionBy(NAME).orderBy(unix_date(DAY))
    rolling_window = operator_window.rangeBetween(1 - window_days, 0)
    week_lag_window = operator_window.rangeBetween(-DAYS_PER_WEEK, -DAYS_PER_WEEK)
    # Explode each daily total into the windows containing it to avoid a single-partition window.
    national_totals = (
        daily_output.groupBy(DAY)
        .agg(F.sum("output_mwh").alias("mwh"))
        .withColumn("ahead", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add(DAY, "ahead").alias(DAY))
        .agg(F.sum("mwh").alias("national_mwh"))
    )
    rolling_output = F.sum("output_mwh").over(rolling_window)
    return left_join_null_safe(daily_output, national_totals, [DAY]).select(
        DAY,
        NAME,
        col("output_mwh").alias("daily_mwh"),
        rolling_output.alias("rolling_mwh"),
        count("*").over(rolling_window).alias("rolling_days"),
        (rolling_output / col("national_mwh")).alias("rolling_share"),
        F.sum("output_mwh").over(week_lag_window).alias("week_before_mwh"),
    )


def _order_by_output_desc() -> list:
    """Return sort keys for descending output, with null operator names last.

    Output is rounded so that floating-point summation order does not affect the ranking.
    """
    return [isnull(NAME), metered(col("output_mwh")).desc(), col(NAME)]
