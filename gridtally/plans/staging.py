"""Staging transformations that turn raw rows into current, typed readings, units and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from gridtally.functions.fuels import fuel_bucket
from gridtally.functions.parsing import to_number
from gridtally.operators.latest import (
    get_latest_by_key,
    get_latest_by_key_repartitioned,
)
from gridtally.sources.schemas import NAME, PARTY, PERIOD_KEY, READING_KEY, UNIT

# The market index provider that still reports; the other one sends zeros.
LIVE_PROVIDER = "APXMIDP"


def stage_readings(raw_readings: DataFrame) -> DataFrame:
    """Keep the latest-ingested reading per date, period and unit, breaking ties by max quantity.

    Filter on quantity only after this step: a newer null, zero or negative value must be able
    to supersede an older positive one. The readings are counted eagerly to size the shuffle.
    """
    # Columns with values shared by a pull's rows compress better in the shuffle when adjacent.
    shared_columns = (*PERIOD_KEY, "ingested_at")
    other_columns = raw_readings.drop(*shared_columns, "quantity_mwh").columns
    reordered_df = raw_readings.select(*shared_columns, *other_columns, "quantity_mwh")
    latest_df = get_latest_by_key_repartitioned(
        reordered_df, READING_KEY, ["ingested_at", "quantity_mwh"], UNIT
    )
    return latest_df.select(raw_readings.columns)


def stage_units(raw_units: DataFrame) -> DataFrame:
    """Return the latest register row for each unit, with numeric capacities."""
    valid_df = raw_units.where(col("elexon_bm_unit").isNotNull())
    return with_numeric_capacities(
        get_latest_by_key(valid_df, ["elexon_bm_unit"], ["ingested_at"])
    )


def units_per_pull(raw_units: DataFrame) -> DataFrame:
    """Deduplicate the register to one row per unit and pull, with numeric capacities."""
    valid_df = raw_units.where(col("elexon_bm_unit").isNotNull())
    deduplicated_df = get_latest_by_key(
        valid_df, ["elexon_bm_unit", "ingested_at"], ["national_grid_bm_unit"]
    )
    return with_numeric_capacities(deduplicated_df)


def with_numeric_capacities(units: DataFrame) -> DataFrame:
    """Parse both capacity columns as numbers in MW."""
    return units.withColumns(
        {
            name: to_number(col(name))
            for name in ("generation_capacity", "demand_capacity")
        }
    )


def stage_prices(raw_prices: DataFrame, provider: str = LIVE_PROVIDER) -> DataFrame:
    """Filter prices to one provider, keeping negative, null and duplicate prices."""
    return raw_prices.where(col("data_provider") == provider)


def period_prices(prices: DataFrame) -> DataFrame:
    """Average the non-null prices per half hour as `price`, omitting periods with none."""
    non_null_df = prices.where(col("price_gbp_per_mwh").isNotNull())
    return non_null_df.groupBy(*PERIOD_KEY).agg(avg("price_gbp_per_mwh").alias("price"))


def select_unit_attributes(units: DataFrame) -> DataFrame:
    """Select the register columns used to enrich readings. `fuel` is the fuel or its bucket."""
    return units.select(
        col("elexon_bm_unit").alias(UNIT),
        NAME,
        PARTY,
        "fuel_type",
        "bm_unit_type",
        "generation_capacity",
        "interconnector_id",
        fuel_bucket(col("fuel_type"), col(NAME)).alias("fuel"),
    )


def attribute_readings(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Enrich current readings or blocks with their unit's current operator, fuel and capacity.

    The inner join is intentional: supplier and demand units are not in the register. The register
    grows with the data, so there is no broadcast hint; Spark broadcasts it while its size allows
    and shuffles otherwise. The key is not skewed, as staging leaves one row per unit and half hour.
    """
    return readings.join(select_unit_attributes(units), UNIT)


def attribute_staged_readings(readings: DataFrame, units: DataFrame) -> DataFrame:
    """`attribute_readings` for the rows of `stage_readings`, in the tasks that already hold them.

    Both sides come partitioned by unit, and Spark would move the one with fewer partitions, however
    large it is. Coalescing makes Spark forget the register's partitioning, so the register moves.
    """
    num_partitions = int(units.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return attribute_readings(readings, units.coalesce(num_partitions))


def generation(attributed_df: DataFrame) -> DataFrame:
    """Filter to positive attributed readings and select the columns used to analyse output."""
    return attributed_df.where(col("quantity_mwh") > 0).select(
        *READING_KEY, NAME, PARTY, "fuel", "generation_capacity", "quantity_mwh"
    )
