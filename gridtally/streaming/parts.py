"""Tables partitioned by quarter-day, so that a micro-batch rewrites only the hours it affects."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, floor, lit, pmod
from pyspark.sql.types import StructType

from gridtally.plans.blocks import SLOTS_PER_BLOCK
from gridtally.sources import files
from gridtally.sources.schemas import DAY, PERIOD
from gridtally.sources.stores import (
    date_partition_path,
    list_partition_dates,
    create_literal_df,
    read_if_present,
    overwrite_partitions,
)

QUARTER = "quarter"


class QuarterDayPartition(NamedTuple):
    """A six-hour partition spanning one block. A 25-hour DST day's extra hour maps to quarter 0."""

    day: date | None
    quarter: int

    def folder(self, path: str) -> str:
        """Return this partition's path within a table."""
        return f"{date_partition_path(path, self.day)}/{QUARTER}={self.quarter}"

    def __str__(self) -> str:
        return "/".join(str(value) for value in self if value is not None)


def collect_partitions(df: DataFrame) -> set[QuarterDayPartition]:
    """Collect the distinct partitions of half-hourly rows or blocks (at most four per date)."""
    return {
        QuarterDayPartition(*row)
        for row in _with_quarter(df).select(DAY, QUARTER).distinct().collect()
    }


@dataclass(frozen=True)
class PartitionedTable:
    """A table whose partitions can be recomputed, and so are overwritten without versioning."""

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the whole table."""
        return read_if_present(self.spark, self.path, self.schema)

    def replace(
        self, df: DataFrame, partitions: Collection[QuarterDayPartition]
    ) -> None:
        """Overwrite the given partitions with `df`, truncating any that receive no rows."""
        existing_dates = list_partition_dates(self.spark, self.path)
        partition_paths = [
            partition.folder(self.path)
            for partition in partitions
            if partition.day in existing_dates
        ]
        stale_paths = [
            path for path in partition_paths if files.exists(self.spark, path)
        ]
        overwrite_partitions(
            _gathered(df, self.schema), self.path, [DAY, QUARTER], stale_paths
        )


@dataclass(frozen=True)
class StateTable:
    """A table whose partitions derive from their previous version, which must survive failures.

    Each partition is double-buffered. A new version is written once, to the inactive `side`, and is
    committed by updating the table's index. The index alternates between two files in the same way.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, partitions: Collection[QuarterDayPartition]) -> DataFrame:
        """Read the committed rows of the given partitions, without listing any others."""
        _, active_sides = self._index()
        committed_partitions = [
            partition for partition in partitions if str(partition) in active_sides
        ]
        if not committed_partitions:
            return create_literal_df(self.spark, self.schema)
        partition_paths = sorted(
            f"{partition.folder(self.path)}/side={active_sides[str(partition)]}"
            for partition in committed_partitions
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(self.schema.names)

    def replace(
        self, df: DataFrame, partitions: Collection[QuarterDayPartition]
    ) -> None:
        """Commit `df` as the next version of `partitions`. It must have rows for each of them."""
        version, active_sides = self._index()
        inactive_sides = {
            str(partition): 1 - active_sides.get(str(partition), 1)
            for partition in partitions
        }
        target_side = concat_ws("/", DAY, QUARTER).isin(
            [key for key in inactive_sides if inactive_sides[key]]
        )
        output_df = _gathered(df, self.schema).withColumn(
            "side", target_side.cast("int")
        )
        overwrite_partitions(output_df, self.path, [DAY, QUARTER, "side"])
        index_json = json.dumps([version + 1, active_sides | inactive_sides])
        files.write_text(self.spark, self._index_file(version + 1), index_json + "\n")

    def _index(self) -> tuple[int, dict[str, int]]:
        """Return the latest fully written index version and each partition's active side."""
        index_texts = [
            files.read_text(self.spark, self._index_file(slot)) for slot in (0, 1)
        ]
        complete_indexes = [
            json.loads(text) for text in index_texts if text.endswith("\n")
        ]
        version, active_sides = max(complete_indexes, default=(0, {}))
        return version, active_sides

    def _index_file(self, version: int) -> str:
        return f"{self.path}/_INDEX_{version % 2}"


def _with_quarter(df: DataFrame) -> DataFrame:
    period = col(PERIOD if PERIOD in df.columns else "first_period").cast("long")
    quarter = pmod(floor((period - 1) / SLOTS_PER_BLOCK), lit(4)).cast("int")
    return df.withColumn(QUARTER, coalesce(quarter, lit(0)))


def _gathered(df: DataFrame, schema: StructType) -> DataFrame:
    return _with_quarter(df.select(schema.names)).hint("rebalance", DAY, QUARTER)
