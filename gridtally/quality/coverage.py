"""Completeness and join key coverage audits for the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from gridtally.functions.bits import WORD_BITS, bit, word
from gridtally.functions.metrics import null_to_zero, sum_where
from gridtally.operators.align import union_with_label
from gridtally.operators.sequences import summarize_runs
from gridtally.plans.periods import get_date_bounds, build_period_grid
from gridtally.sources.schemas import DAY, PERIOD, PERIOD_KEY, UNIT

# Maps each unit ID column in the output feed to its candidate join key in the unit register.
JOIN_KEY_CANDIDATES = {
    "bmUnit": "elexonBmUnit",
    "nationalGridBmUnitId": "nationalGridBmUnit",
}


def join_key_coverage(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Compute null and match rates per candidate join key. Both inputs use source column names."""
    coverage_by_key = {
        key: _compute_join_coverage(readings, key, units, register_key)
        for key, register_key in JOIN_KEY_CANDIDATES.items()
    }
    row_count = col("row_count")
    null_count = col("null_rows")
    matched_count = col("matched_rows")
    return union_with_label(coverage_by_key, "candidate").withColumns(
        {
            "null_share": try_divide(null_count, row_count),
            "match_share": try_divide(matched_count, row_count - null_count),
            "coverage": try_divide(matched_count, row_count),
        }
    )


def settlement_gaps(raw_readings: DataFrame, period_prices: DataFrame) -> DataFrame:
    """Return the settlement periods in the readings' date range with no readings or no price."""
    metered_df = (
        raw_readings.select(*PERIOD_KEY)
        .distinct()
        .withColumn("has_readings", lit(True))
    )
    priced_df = period_prices.select(*PERIOD_KEY, lit(True).alias("has_price"))
    return (
        build_period_grid(get_date_bounds(raw_readings))
        .join(metered_df, list(PERIOD_KEY), "left")
        .join(priced_df, list(PERIOD_KEY), "left")
        .fillna(False)
        .where(~(col("has_readings") & col("has_price")))
    )


def find_unit_reading_gaps(raw_readings: DataFrame) -> DataFrame:
    """Find runs of consecutive periods that are missing for a unit but present for other units.

    Only dates on which the unit has readings are checked. Each unit-day is shuffled as a bitmask
    instead of 48 rows, and only missing periods are expanded back into rows.
    """
    unit_masks_df = _build_period_bitmasks(raw_readings, UNIT, DAY)
    unit_days_df = unit_masks_df.groupBy(UNIT, DAY).agg(
        map_from_entries(collect_list(struct("word", "mask"))).alias("own_masks")
    )
    missing_mask = col("mask").bitwiseXOR(
        null_to_zero(try_element_at("own_masks", col("word")))
    )
    missing_periods_df = (
        unit_days_df.join(_build_period_bitmasks(raw_readings, DAY), DAY)
        .select(UNIT, DAY, "word", missing_mask.alias("missed"))
        .where(col("missed") != 0)
        .withColumn("bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
        .where(bit_get("missed", "bit") == 1)
        .select(
            UNIT, DAY, (col("word") * WORD_BITS + col("bit")).cast("int").alias(PERIOD)
        )
    )
    return summarize_runs(
        missing_periods_df,
        [UNIT, DAY],
        PERIOD,
        F.min(PERIOD).alias("first_period"),
        F.max(PERIOD).alias("last_period"),
        F.count("*").alias("missing_periods"),
    )


def _build_period_bitmasks(df: DataFrame, *keys: str) -> DataFrame:
    grouped = df.groupBy(*keys, word(col(PERIOD)).alias("word"))
    return grouped.agg(bit_or(bit(col(PERIOD))).alias("mask"))


def _compute_join_coverage(
    df: DataFrame, key: str, register_df: DataFrame, register_key: str
) -> DataFrame:
    # Aggregate before joining to avoid shuffling null-key rows, which are two thirds of the data.
    key_counts_df = df.groupBy(key).count()
    register_keys_df = register_df.select(register_key).distinct()
    count = col("count")
    return key_counts_df.join(
        register_keys_df, col(key) == col(register_key), "left"
    ).agg(
        null_to_zero(F.sum(count)).alias("row_count"),
        null_to_zero(sum_where(isnull(key), count)).alias("null_rows"),
        null_to_zero(sum_where(isnotnull(register_key), count)).alias("matched_rows"),
    )
