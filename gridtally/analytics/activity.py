"""Approximate distinct counts of active units for any date range, using daily HLL sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from gridtally.functions.calendar import week_start
from gridtally.operators.align import union_with_label
from gridtally.sources.changes import Manifest
from gridtally.sources.dates import DateRange
from gridtally.sources.schemas import DATE, DAY, UNIT, columns
from gridtally.sources.stores import DatePartitionedTable, replace_table
from gridtally.sources.tables import rename_reading_columns, read_table, table_path

# A HyperLogLog sketch of 2**14 buckets takes 16 kB and has a standard error below one percent.
HLL_LG_CONFIG_K = 14

_SKETCH_SCHEMA = columns(settlement_date=DATE, sketch=BinaryType())


def build_daily_sketches(raw_readings: DataFrame) -> DataFrame:
    """Build an HLL `sketch` per date of the units that reported positive output in any extract."""
    active = raw_readings.where(col("quantity_mwh") > 0)
    # Hash the unit id first, because HLL sketches ignore empty strings.
    return active.groupBy(DAY).agg(
        hll_sketch_agg(xxhash64(UNIT), HLL_LG_CONFIG_K).alias("sketch")
    )


def update_sketches(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Refresh the stored sketches for dates whose readings changed, and return all sketches.

    Sketches are retained for dates that have been removed from the raw store.
    """
    manifest_path = table_path(out_dir, "sketched_readings")
    table = DatePartitionedTable(
        spark, table_path(out_dir, "active_unit_sketches"), _SKETCH_SCHEMA
    )
    previous = Manifest.read(spark, manifest_path)
    current = previous.renewed(spark, data_dir, "readings")
    changed_dates = current.changed_dates(previous) & current.dates("readings")
    readings = read_table(
        spark, data_dir, "readings", changed_dates, current.folders(changed_dates)
    )
    table.replace_dates(
        build_daily_sketches(rename_reading_columns(readings)), covering=changed_dates
    )
    replace_table(current.rows(spark), manifest_path)
    return table.read()


def active_units(sketches: DataFrame, dates: DateRange) -> int:
    """Estimate the number of distinct active units in a date range."""
    return (
        sketches.where(col(DAY).between(dates.first, dates.last))
        .agg(_estimate_distinct_count())
        .first()[0]
    )


def estimate_active_units_by_level(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct active units per day, per week and overall."""
    grains = {"day": col(DAY), "week": week_start(col(DAY))}
    unit_count = _estimate_distinct_count().alias("active_units")
    by_level = {
        level: sketches.groupBy(key.alias("start_date")).agg(unit_count)
        for level, key in grains.items()
    }
    return union_with_label(by_level | {"all": sketches.agg(unit_count)}, "level")


def _estimate_distinct_count() -> Column:
    return hll_sketch_estimate(hll_union_agg("sketch"))
