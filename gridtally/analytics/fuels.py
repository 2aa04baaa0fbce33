"""Output and utilisation by fuel type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    inline,
    isnotnull,
    percentile_approx,
    struct,
    when,
)

from gridtally.functions.calendar import week_start
from gridtally.functions.fuels import is_interconnector, is_physical
from gridtally.functions.metrics import (
    positive_part,
    average_mw,
    negative_part,
    herfindahl,
    load_factor,
    metered,
    null_to_zero,
    sum_where,
)
from gridtally.operators.median import exact_median
from gridtally.operators.totals import left_join_null_safe
from gridtally.sources.schemas import DAY, NAME, PERIOD, PERIOD_KEY, UNIT
from gridtally.sources.scratch import materialize, scratch_tables

FUEL = "fuel_type"

DRILLDOWN_LEVELS = {
    "total": (),
    "week": ("week_start",),
    "week_fuel": ("week_start", FUEL),
    "week_operator": ("week_start", NAME),
    "week_fuel_operator": ("week_start", FUEL, NAME),
}


def compute_daily_shares(generation: DataFrame) -> DataFrame:
    """Compute each fuel's share of daily output and its operator concentration (HHI).

    Each unit has one operator, so per-operator distinct unit counts sum to the fuel's count.
    """
    operator_totals = generation.groupBy(DAY, _fuel_column(), NAME).agg(
        F.sum("quantity_mwh").alias("mwh"), count_distinct(UNIT).alias("units")
    )
    output = F.sum("mwh")
    return operator_totals.groupBy(DAY, FUEL).agg(
        output.alias("output_mwh"),
        (output / F.sum(output).over(Window.partitionBy(DAY))).alias("fuel_share"),
        F.sum("units").alias("active_units"),
        herfindahl(output, F.sum(col("mwh") * col("mwh"))).alias("hhi"),
    )


def summarise_operator_portfolios(generation: DataFrame) -> DataFrame:
    """Summarise each operator's main fuel and the concentration of its fuel mix."""
    mwh = col("mwh")
    fuel_totals = generation.groupBy(NAME, _fuel_column()).agg(
        F.sum("quantity_mwh").alias("mwh")
    )
    main_fuel = F.min(struct(-metered(mwh), FUEL, mwh))
    output = F.sum(mwh)
    return fuel_totals.groupBy(NAME).agg(
        output.alias("output_mwh"),
        count("*").alias("fuel_count"),
        main_fuel[FUEL].alias("main_fuel"),
        (main_fuel["mwh"] / output).alias("main_fuel_share"),
        (null_to_zero(sum_where(is_physical(col(FUEL)), mwh)) / output).alias(
            "physical_share"
        ),
        herfindahl(output, F.sum(mwh * mwh)).alias("fuel_hhi"),
    )


def densify_fuel_periods(fuel_periods: DataFrame) -> DataFrame:
    """Zero-fill missing (period, fuel) combinations and add the period total as `period_mwh`.

    `fuel_periods` holds output per period and fuel. It is read three times, so materialize it
    first. Fuel is free text with unbounded cardinality, so the periods, which are bounded by the
    calendar, are the side sent to every task.
    """
    period_totals = fuel_periods.groupBy(*PERIOD_KEY).agg(
        F.sum("output_mwh").alias("period_mwh")
    )
    all_periods = period_totals.agg(collect_list(struct("*"))).scalar()
    grid = (
        fuel_periods.select(FUEL).dropna().distinct().withColumn("periods", all_periods)
    )
    grid = grid.select(inline("periods"), FUEL)
    return left_join_null_safe(grid, fuel_periods, [*PERIOD_KEY, FUEL]).fillna(
        {"output_mwh": 0.0}
    )


def build_physical_stack(fuel_periods: DataFrame) -> DataFrame:
    """Build the domestic generation stack, with a row for every (period, fuel) combination."""
    return densify_fuel_periods(
        materialize(fuel_periods.where(is_physical(col(FUEL))))
    ).select(
        *PERIOD_KEY,
        FUEL,
        average_mw(col("output_mwh")).alias("output_mw"),
        (col("output_mwh") / col("period_mwh")).alias("physical_share"),
    )


def build_weekly_drilldown(generation: DataFrame) -> DataFrame:
    """Aggregate weekly output and active units, with fuel and operator subtotals and a grand total.

    Each unit has one fuel and one operator. After aggregating to one row per unit and week, a row
    count gives the distinct unit count at every weekly level. The grand total counts only each
    unit's first week.
    """
    keys = DRILLDOWN_LEVELS["week_fuel_operator"]
    is_first_week = col("week_start") == F.min("week_start").over(
        Window.partitionBy(UNIT)
    )
    unit_weeks = (
        generation.groupBy(
            UNIT, week_start(col(DAY)).alias("week_start"), _fuel_column(), NAME
        )
        .agg(F.sum("quantity_mwh").alias("mwh"))
        .withColumn("is_first_week", is_first_week)
    )
    level = coalesce(
        *[
            when(grouping_id() == _grouping_id(keys, grouping_set), name)
            for name, grouping_set in DRILLDOWN_LEVELS.items()
        ]
    )
    is_grand_total = grouping("week_start") == 1
    unit_count = when(is_grand_total, count_if("is_first_week")).otherwise(count("*"))
    return (
        unit_weeks.groupingSets(list(DRILLDOWN_LEVELS.values()), *keys)
        .agg(
            level.alias("level"),
            F.sum("mwh").alias("output_mwh"),
            unit_count.alias("active_units"),
        )
        .where(col("active_units") > 0)
        .select("level", *keys, "output_mwh", "active_units")
    )


def summarise_load_factors(generation: DataFrame) -> DataFrame:
    """Compute the mean, capacity-weighted and median load factor of running units per fuel."""
    is_usable = col("factor").isNotNull()
    usable_mw = average_mw(sum_where(is_usable, col("quantity_mwh")))
    usable_capacity = sum_where(is_usable, col("generation_capacity"))
    with scratch_tables(generation.sparkSession) as store:
        readings = store(
            generation.select(_fuel_column(), "quantity_mwh", "generation_capacity")
        )
        readings = readings.withColumn("factor", _unit_load_factor())
        means = readings.groupBy(FUEL).agg(
            count_if(is_usable).alias("usable_readings"),
            count_if(~is_usable).alias("withheld_readings"),
            avg("factor").alias("avg_load_factor"),
            (usable_mw / usable_capacity).alias("weighted_load_factor"),
        )
        summary = means.join(exact_median(readings, [FUEL], "factor"), FUEL, "left")
        return materialize(summary.withColumnRenamed("median", "median_load_factor"))


def estimate_load_factor_quantiles(
    generation: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p10, p50 and p90 unit load factor per fuel and period number.

    The relative rank error is at most 1 / `accuracy`. Sketches are merged map-side.
    """
    load_factors = generation.select(
        _fuel_column(), PERIOD, _unit_load_factor().alias("factor")
    )
    percentiles = (10, 50, 90)
    estimates = percentile_approx(
        "factor", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        load_factors.where(col("factor").isNotNull())
        .groupBy(FUEL, PERIOD)
        .agg(
            count("*").alias("reading_count"),
            *[estimates[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)],
        )
    )


def interconnector_flows(readings: DataFrame) -> DataFrame:
    """Aggregate daily imports and exports per interconnector. Positive readings are imports."""
    imports = F.sum(positive_part(col("quantity_mwh")))
    exports = F.sum(negative_part(col("quantity_mwh")))
    flows = readings.where(is_interconnector(col("fuel")) & isnotnull("quantity_mwh"))
    return flows.groupBy(DAY, "interconnector_id").agg(
        imports.alias("import_mwh"),
        exports.alias("export_mwh"),
        metered(imports - exports).alias("net_import_mwh"),
        count_distinct(UNIT).alias("unit_count"),
    )


def _fuel_column() -> Column:
    return col("fuel").alias(FUEL)


def _unit_load_factor() -> Column:
    return load_factor(average_mw(col("quantity_mwh")), col("generation_capacity"))


def _grouping_id(keys: tuple[str, ...], grouping_set: tuple[str, ...]) -> int:
    return sum(
        1 << bit for bit, key in enumerate(reversed(keys)) if key not in grouping_set
    )
