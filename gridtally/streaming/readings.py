"""Streaming jobs for the latest readings, their restatements and feed metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, isnull, window
from pyspark.sql.streaming import StreamingQuery

from gridtally.functions.calendar import utc_date
from gridtally.history.restatements import build_revision_log
from gridtally.plans import blocks
from gridtally.session import setting
from gridtally.sources.schemas import (
    DATE,
    DAY,
    DOUBLE,
    HALF_HOUR_SCHEMA,
    INT,
    LONG,
    READING_VALUE_SCHEMA,
    TEXT,
    TIME,
    columns,
)
from gridtally.sources.stores import read_if_present, replace_table_atomically
from gridtally.sources.tables import table_path
from gridtally.streaming.jobs import StreamingJob
from gridtally.streaming.parts import QuarterDayPartition
from gridtally.streaming.state import PULL_BLOCKS, DerivedTableJob

_REVISIONS_SCHEMA = columns(
    HALF_HOUR_SCHEMA,
    bm_unit=TEXT,
    revised_at=TIME,
    previous_at=TIME,
    old_mwh=DOUBLE,
    new_mwh=DOUBLE,
)
_FEED_METRICS_SCHEMA = columns(
    window_start=TIME,
    row_count=LONG,
    null_quantities=LONG,
    oldest_date=DATE,
    newest_date=DATE,
    min_lag_days=INT,
    max_lag_days=INT,
)


class LatestReadings(DerivedTableJob):
    """Maintains the latest value of each reading, by pull time rather than arrival order."""

    name = "current_readings"
    schema = READING_VALUE_SCHEMA

    def derive(
        self, state_df: DataFrame, partitions: set[QuarterDayPartition]
    ) -> DataFrame:
        return blocks.explode_blocks(state_df)


class RestatementLog(DerivedTableJob):
    """Maintains a log of every change to a reading.

    An out-of-order pull can fall between processed ones and invalidate their entries, so every
    pull's values are retained and the log is recomputed from them for the affected partitions.
    """

    name = "restatement_log"
    schema = _REVISIONS_SCHEMA
    state = PULL_BLOCKS

    def derive(
        self, state_df: DataFrame, partitions: set[QuarterDayPartition]
    ) -> DataFrame:
        return build_revision_log(state_df)


class FeedMonitor(StreamingJob):
    """Tracks the feed's volume and lag per UTC ingestion date.

    This is a plain streaming aggregation. Its state is one row per day, so it needs no watermark.
    """

    output_mode = "complete"
    state_partitions = 4

    def start(self, every: str | None = None) -> StreamingQuery:
        # Each shuffle partition gets a state store; a cluster-sized setting would create thousands.
        with setting(
            self.spark, "spark.sql.shuffle.partitions", str(self.state_partitions)
        ):
            return super().start(every)

    def stream(self) -> DataFrame:
        ingestion_date = utc_date(col("window.start"))
        return (
            self.arriving_readings()
            .groupBy(window("ingested_at", "1 day"))
            .agg(
                col("window.start").alias("window_start"),
                count("*").alias("row_count"),
                count_if(isnull("quantity_mwh")).alias("null_quantities"),
                F.min(DAY).alias("oldest_date"),
                F.max(DAY).alias("newest_date"),
                datediff(ingestion_date, F.max(DAY)).alias("min_lag_days"),
                datediff(ingestion_date, F.min(DAY)).alias("max_lag_days"),
            )
            .drop("window")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        replace_table_atomically(batch_df, table_path(self.out_dir, "feed_monitor"))

    def result(self) -> DataFrame:
        return read_if_present(
            self.spark, table_path(self.out_dir, "feed_monitor"), _FEED_METRICS_SCHEMA
        )
