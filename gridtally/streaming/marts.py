"""Streaming marts: rerun a mart's batch definition on the partitions a micro-batch affects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtally.analytics.value import add_market_value
from gridtally.operators.align import union_with_label
from gridtally.plans import rollups, staging
from gridtally.plans.models import Models
from gridtally.session import run_concurrently
from gridtally.sources.schemas import (
    DOUBLE,
    HALF_HOUR_SCHEMA,
    MART_SCHEMAS,
    TEXT,
    columns,
)
from gridtally.sources.scratch import cached
from gridtally.sources.stores import BatchLog, in_settlement_dates
from gridtally.sources.tables import rename_price_columns
from gridtally.streaming.parts import QuarterDayPartition, collect_partitions
from gridtally.streaming.state import DerivedTableJob


class StreamingMart(DerivedTableJob):
    """A mart that derives each partition from its readings and the register at processing time."""

    def derive(
        self, state_df: DataFrame, partitions: set[QuarterDayPartition]
    ) -> DataFrame:
        return getattr(self.models_of(state_df), self.name)

    def models_of(self, current_blocks: DataFrame) -> Models:
        """Build the models from the given blocks of current readings."""
        models = Models(self.spark, self.data_dir)
        models.current_blocks = current_blocks
        return models


class StreamingOperatorPeriod(StreamingMart):
    """Maintains the half-hourly operator mart."""

    name = "operator_period"
    schema = MART_SCHEMAS[name]


class StreamingNationalPeriod(StreamingMart):
    """Maintains national output and market concentration."""

    name = "national_period"
    schema = MART_SCHEMAS[name]


class StreamingMarketValue(StreamingMart):
    """Maintains each operator's half-hourly output and market value, whichever feed arrives first.

    Both feeds share one query, so the table has a single writer and one checkpoint covers both.
    """

    name = "market_value"
    schema = columns(
        HALF_HOUR_SCHEMA,
        lead_party_name=TEXT,
        output_mwh=DOUBLE,
        price_gbp_per_mwh=DOUBLE,
        market_value_gbp=DOUBLE,
    )

    @property
    def prices(self) -> BatchLog:
        """The log of all live prices. Duplicates are kept, as they count toward a period's mean."""
        return self.log(
            "live_prices", columns(HALF_HOUR_SCHEMA, price_gbp_per_mwh=DOUBLE)
        )

    def stream(self) -> DataFrame:
        staged_prices = staging.stage_prices(
            rename_price_columns(self.arriving("prices"))
        )
        feeds = {
            "readings": super().stream(),
            "prices": staged_prices.select(self.prices.schema.names),
        }
        return union_with_label(feeds, "feed")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_prices() -> set[QuarterDayPartition]:
            with cached(batch_df.where(col("feed") == "prices")) as prices:
                self.prices.append(prices, batch_id)
                return collect_partitions(prices)

        readings = batch_df.where(col("feed") == "readings")
        reading_partitions, price_partitions = run_concurrently(
            self.spark, lambda: self.state.merge(self, readings), append_prices
        )
        self.rebuild(reading_partitions | price_partitions)

    def derive(
        self, state_df: DataFrame, partitions: set[QuarterDayPartition]
    ) -> DataFrame:
        models = self.models_of(state_df)
        dates = {partition.day for partition in partitions}
        prices = staging.period_prices(
            self.prices.read().where(in_settlement_dates(dates))
        )
        market_value_df = add_market_value(
            rollups.sum_output_by_operator_period(models.attributed_blocks), prices
        )
        return market_value_df.withColumnsRenamed(
            {"price": "price_gbp_per_mwh", "value_gbp": "market_value_gbp"}
        )
