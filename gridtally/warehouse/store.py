"""Read and write the tables in a warehouse directory."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, isnotnull

from gridtally.plans.models import Models
from gridtally.plans.staging import select_unit_attributes
from gridtally.session import run_concurrently
from gridtally.sources import files
from gridtally.sources.schemas import DATE, DAY, MART_SCHEMAS, TEXT, UNIT, columns
from gridtally.sources.scratch import scratch_tables
from gridtally.sources.stores import DatePartitionedTable
from gridtally.sources.tables import Dates, table_path


@dataclass(frozen=True)
class Warehouse:
    """A directory containing the five marts, partitioned by settlement date, and their reports."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return table_path(self.folder, name)

    def mart(self, name: str) -> DatePartitionedTable:
        """Return the table for the named mart."""
        return DatePartitionedTable(self.spark, self.path(name), MART_SCHEMAS[name])

    @property
    def plant_days(self) -> DatePartitionedTable:
        """Operators with active plant per date. Needed for the dates a refresh does not rebuild."""
        schema = columns(settlement_date=DATE, lead_party_name=TEXT)
        return DatePartitionedTable(self.spark, self.path("plant_days"), schema)

    @property
    def unit_days(self) -> DatePartitionedTable:
        """Active units per date, registered or not. Maps register changes to affected dates."""
        schema = columns(settlement_date=DATE, bm_unit=TEXT)
        return DatePartitionedTable(self.spark, self.path("unit_days"), schema)

    def dates(self) -> set[date | None]:
        """Return the dates that have a partition in any table."""
        tables = [self.plant_days, self.unit_days, *map(self.mart, MART_SCHEMAS)]
        return set().union(*(table.dates() for table in tables))

    def read(
        self, names: Iterable[str] = tuple(MART_SCHEMAS), dates: Dates | None = None
    ) -> dict[str, DataFrame]:
        """Read the named marts, optionally filtered to `dates`. Each mart must already exist."""
        tables = {name: self.mart(name) for name in names}
        for table in tables.values():
            files.require_path(self.spark, table.path)
        return {name: table.read(dates) for name, table in tables.items()}

    def store(self, models: Models, *names: str, dates: Dates | None = None) -> None:
        """Write marts concurrently, in full or for `dates`, for downstream models to read back."""

        def write_mart(name: str, rows: DataFrame) -> None:
            _replace(self.mart(name), rows, dates)
            setattr(models, name, self.mart(name).read(dates))

        run_concurrently(
            self.spark,
            *[partial(write_mart, *item) for item in models.pick(names).items()],
        )

    def store_all(self, models: Models, dates: Dates | None = None) -> None:
        """Write all five marts in dependency order, in full or for `dates`.

        Restatement resolution and the register join run once and are shared by all marts.
        """
        unit_attributes_df = select_unit_attributes(models.stage_units)
        with scratch_tables(self.spark) as materialize:
            active_df = models.current_blocks.where(array_max("quantity_mwh") > 0)
            active_df = materialize(active_df.join(unit_attributes_df, UNIT, "left"))
            models.attributed_blocks = active_df.where(isnotnull("fuel"))
            run_concurrently(
                self.spark,
                lambda: self.store(models, "operator_period", "fuel_mix", dates=dates),
                lambda: _replace(self.plant_days, models.plant_days, dates),
                lambda: _replace(
                    self.unit_days, active_df.select(DAY, UNIT).distinct(), dates
                ),
            )
            del models.attributed_blocks
        models.plant_days = self.plant_days.read()
        self.store(
            models, "national_period", "operator_revenue", "operator_daily", dates=dates
        )


def _replace(table: DatePartitionedTable, rows: DataFrame, dates: Dates | None) -> None:
    table.replace_dates(rows, covering=table.dates() if dates is None else dates)
