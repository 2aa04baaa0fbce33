"""Readers for the input tables in a data folder.

A table is a Parquet file, a folder of them, or a raw store partitioned by settlement date,
so anything that reads a data folder can also read ingestion output.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtally.sources.schemas import DATE, INPUT_SCHEMAS, columns
from gridtally.sources.stores import list_partition_dates, in_settlement_dates

Dates = Collection[date | None]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    dates: Dates | None = None,
    partition_dates: Dates | None = None,
) -> DataFrame:
    """Read a table with its declared schema and source column names.

    `dates` filters readings or prices on each record's `settlementDate`, with None matching a
    null date. A raw store is pruned to those dates' partitions, or to `partition_dates` if
    given, since a feed may return records for a date other than the one requested.
    """
    df = read_with_partition_date(
        spark, data_dir, name, dates if partition_dates is None else partition_dates
    )
    if dates is not None:
        record_date = col("settlementDate")
        matches_date = record_date.isin(
            [day.isoformat() for day in dates if day is not None]
        )
        df = df.where(
            matches_date | record_date.isNull() if None in dates else matches_date
        )
    return df.select(INPUT_SCHEMAS[name].names)


def read_with_partition_date(
    spark: SparkSession, data_dir: str, name: str, partition_dates: Dates | None = None
) -> DataFrame:
    """Read a table or selected date partitions, including the settlement_date partition column.

    A table without date partitions is read in full, and that column is null.
    """
    path = table_path(data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if "settlementDate" not in schema.names:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.schema(columns(schema, settlement_date=DATE)).parquet(path)
    if partition_dates is None or not list_partition_dates(spark, path):
        return df
    return df.where(in_settlement_dates(partition_dates))


def scan_readings(
    spark: SparkSession, data_dir: str, dates: Dates | None = None
) -> DataFrame:
    """Read meter readings, including restatements and duplicates."""
    return rename_reading_columns(read_table(spark, data_dir, "readings", dates))


def scan_prices(
    spark: SparkSession, data_dir: str, dates: Dates | None = None
) -> DataFrame:
    """Read market index prices from all providers."""
    return rename_price_columns(read_table(spark, data_dir, "prices", dates))


def scan_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all unit register rows, leaving capacities as strings."""
    return rename_unit_columns(read_table(spark, data_dir, "units"))


def rename_reading_columns(raw_df: DataFrame) -> DataFrame:
    """Standardize the column names of raw readings. The feed's `quantity` is energy in MWh."""
    return raw_df.select(
        col("settlementDate").cast("date").alias("settlement_date"),
        col("settlementPeriod").alias("settlement_period"),
        col("bmUnit").alias("bm_unit"),
        col("nationalGridBmUnitId").alias("national_grid_bm_unit"),
        col("quantity").alias("quantity_mwh"),
        col("psrType").alias("psr_type"),
        col("halfHourEndTime").alias("half_hour_end_time"),
        "ingested_at",
    )


def rename_price_columns(raw_df: DataFrame) -> DataFrame:
    """Standardize the column names of raw prices."""
    return raw_df.select(
        col("settlementDate").cast("date").alias("settlement_date"),
        col("settlementPeriod").alias("settlement_period"),
        col("dataProvider").alias("data_provider"),
        col("price").alias("price_gbp_per_mwh"),
        col("volume").alias("traded_volume_mwh"),
        "ingested_at",
    )


def rename_unit_columns(raw_df: DataFrame) -> DataFrame:
    """Standardize the column names of raw unit register rows."""
    return raw_df.select(
        col("elexonBmUnit").alias("elexon_bm_unit"),
        col("nationalGridBmUnit").alias("national_grid_bm_unit"),
        col("leadPartyName").alias("lead_party_name"),
        col("leadPartyId").alias("lead_party_id"),
        col("fuelType").alias("fuel_type"),
        col("bmUnitType").alias("bm_unit_type"),
        col("generationCapacity").alias("generation_capacity"),
        col("demandCapacity").alias("demand_capacity"),
        col("interconnectorId").alias("interconnector_id"),
        "ingested_at",
    )
