"""The dependency graph of all models for one data directory."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridtally.plans import blocks, marts, staging
from gridtally.sources import tables
from gridtally.sources.schemas import NAME, PERIOD_KEY
from gridtally.sources.scratch import materialize


class Models:
    """Lazy DataFrames for every model. A table is opened only when a model needs it.

    `dates` filters readings and prices by settlement date, reading either those dates' partitions
    or the ones in `filed_under`. `known_before` excludes readings and register rows ingested at or
    after that timestamp. Assigning a DataFrame to a model, such as its stored table, overrides it
    for downstream models. Accessing `stage_readings` or `attribute_readings` eagerly runs one job
    to count the readings.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        dates: tables.Dates | None = None,
        known_before: datetime | None = None,
        filed_under: tables.Dates | None = None,
    ):
        self.spark = spark
        self._data_dir = data_dir
        self._dates = dates
        self._known_before = known_before
        self._filed_under = filed_under

    @cached_property
    def raw_readings(self) -> DataFrame:
        return self._known(tables.rename_reading_columns(self._dated("readings")))

    @cached_property
    def raw_units(self) -> DataFrame:
        return self._known(tables.scan_units(self.spark, self._data_dir))

    @cached_property
    def raw_prices(self) -> DataFrame:
        return tables.rename_price_columns(self._dated("prices"))

    @cached_property
    def stage_readings(self) -> DataFrame:
        return staging.stage_readings(self.raw_readings)

    @cached_property
    def stage_units(self) -> DataFrame:
        return staging.stage_units(self.raw_units)

    @cached_property
    def stage_prices(self) -> DataFrame:
        return staging.stage_prices(self.raw_prices)

    @cached_property
    def units_per_pull(self) -> DataFrame:
        return staging.units_per_pull(self.raw_units)

    @cached_property
    def period_prices(self) -> DataFrame:
        return staging.period_prices(self.stage_prices)

    @cached_property
    def attribute_readings(self) -> DataFrame:
        return staging.attribute_staged_readings(self.stage_readings, self.stage_units)

    @cached_property
    def pull_blocks(self) -> DataFrame:
        return blocks.per_pull(self.raw_readings)

    @cached_property
    def current_blocks(self) -> DataFrame:
        return blocks.current(self.pull_blocks)

    @cached_property
    def quantities(self) -> DataFrame:
        """The keys and quantities of `stage_readings`, computed with a much smaller shuffle."""
        return blocks.explode_blocks(self.current_blocks)

    @cached_property
    def attributed_blocks(self) -> DataFrame:
        return staging.attribute_readings(self.current_blocks, self.stage_units)

    @cached_property
    def attributed_quantities(self) -> DataFrame:
        return blocks.explode_blocks(self.attributed_blocks)

    @cached_property
    def generation(self) -> DataFrame:
        return staging.generation(self.attributed_quantities)

    @cached_property
    def output(self) -> DataFrame:
        """Generation by half hour, name and fuel. The grain may be finer, so rely only on sums."""
        return self.generation.select(*PERIOD_KEY, NAME, "fuel", "quantity_mwh")

    @cached_property
    def operator_period(self) -> DataFrame:
        return marts.operator_period(self.attributed_blocks)

    @cached_property
    def fuel_mix(self) -> DataFrame:
        return marts.fuel_mix(self.attributed_blocks)

    @cached_property
    def national_period(self) -> DataFrame:
        return marts.national_period(self.operator_period)

    @cached_property
    def operator_revenue(self) -> DataFrame:
        return marts.operator_revenue(self.operator_period, self.stage_prices)

    @cached_property
    def plant_days(self) -> DataFrame:
        return marts.plant_days(self.attributed_blocks)

    @cached_property
    def operator_daily(self) -> DataFrame:
        return marts.operator_daily(
            self.operator_period, self.stage_prices, self.plant_days
        )

    def pick(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested models, keyed by name."""
        return {name: getattr(self, name) for name in names}

    def compute_once(self, *names: str) -> Models:
        """Eagerly materialize the named models, in order, for reuse by downstream jobs."""
        for name in names:
            setattr(self, name, materialize(getattr(self, name)))
        return self

    def _dated(self, table_name: str) -> DataFrame:
        return tables.read_table(
            self.spark, self._data_dir, table_name, self._dates, self._filed_under
        )

    def _known(self, df: DataFrame) -> DataFrame:
        if self._known_before is None:
            return df
        return df.where(col("ingested_at") < lit(self._known_before))
