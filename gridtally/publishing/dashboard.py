"""Operator, fuel and national dashboard views for a date range, built only from stored marts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_distinct,
    explode,
    lit,
    map_from_arrays,
)

from gridtally.functions.metrics import average_mw
from gridtally.operators.align import union_all
from gridtally.operators.totals import left_join_null_safe
from gridtally.sources.dates import DateRange
from gridtally.sources.schemas import DAY, NAME, PERIOD
from gridtally.sources.scratch import scratch_tables
from gridtally.sources.stores import replace_table
from gridtally.sources.tables import table_path
from gridtally.warehouse.store import Warehouse

DEFAULT_DAYS = 7

_MARTS = ("operator_period", "operator_revenue", "fuel_mix", "national_period")


def refresh_views(
    spark: SparkSession,
    warehouse_dir: str,
    out_dir: str,
    from_date: date,
    to_date: date,
) -> DataFrame:
    """Overwrite the `dashboard_views` table with the views for a date range, and return it.

    Only partitions in the range are read. If a mart is missing or unreadable, the existing views
    are preserved.
    """
    marts = Warehouse(spark, warehouse_dir).read(
        _MARTS, DateRange(from_date, to_date).dates()
    )
    with scratch_tables(spark) as materialize:
        return replace_table(
            materialize(build_views(marts)), table_path(out_dir, "dashboard_views")
        )


def build_views(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute `value` and `day_count` for each view and operator, fuel or period number.

    A fuel's value is its mean power over all dates on which the market had that period.
    """
    operator_key = col(NAME).alias("series")
    total_output = F.sum("total_output_mwh")
    avg_load_factor = avg("load_factor")
    national_metrics = {
        "national_output": avg("national_output_mwh"),
        "concentration": avg("hhi"),
    }
    day_counts_df = marts["national_period"].groupBy(PERIOD).count()
    fuel_keys = col("fuel_type").alias("series"), PERIOD
    fuel_df = _aggregate_series(
        marts["fuel_mix"], *fuel_keys, fuel_mix=average_mw(F.sum("fuel_output_mwh"))
    )
    view_dfs = [
        _aggregate_series(
            marts["operator_period"],
            operator_key,
            operator_output=total_output,
            load_factor=avg_load_factor,
        ),
        _aggregate_series(
            marts["operator_revenue"],
            operator_key,
            market_value=F.sum("estimated_revenue_gbp"),
        ),
        left_join_null_safe(fuel_df, day_counts_df, [PERIOD]).withColumn(
            "value", col("value") / col("count")
        ),
        _aggregate_series(marts["national_period"], PERIOD, **national_metrics),
    ]
    return union_all(view_dfs).select(
        "view_name", "series", PERIOD, "value", "day_count"
    )


def _aggregate_series(
    mart: DataFrame, *keys: str | Column, **values: Column
) -> DataFrame:
    values_by_view = map_from_arrays(lit(list(values)), array(*values.values())).alias(
        "values"
    )
    aggregated_df = mart.groupBy(*keys).agg(
        values_by_view, count_distinct(DAY).alias("day_count")
    )
    return aggregated_df.select(
        "*", explode("values").alias("view_name", "value")
    ).drop("values")
