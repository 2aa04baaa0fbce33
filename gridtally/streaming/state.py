"""Reading state that the streaming jobs persist between micro-batches."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from gridtally.plans import blocks
from gridtally.sources.schemas import READING_VALUE_SCHEMA, TIME, columns
from gridtally.sources.tables import table_path
from gridtally.streaming.jobs import StreamingJob
from gridtally.streaming.parts import (
    QuarterDayPartition,
    PartitionedTable,
    StateTable,
    collect_partitions,
)


@dataclass(frozen=True)
class ReadingState:
    """A state table that aggregates all readings processed so far.

    `reduce` aggregates readings into blocks. It is insensitive to order and duplicates, which
    makes replaying a batch idempotent.
    """

    name: str
    schema: StructType
    reduce: Callable[[DataFrame], DataFrame]

    def table(self, job: StreamingJob) -> StateTable:
        """Return the job's own copy of this state table."""
        return StateTable(job.spark, table_path(job.out_dir, self.name), self.schema)

    def merge(self, job: StreamingJob, readings: DataFrame) -> set[QuarterDayPartition]:
        """Merge new readings into the state and return the affected partitions."""
        table = self.table(job)
        affected_partitions = collect_partitions(readings)
        combined_df = readings.select(READING_VALUE_SCHEMA.names).unionByName(
            blocks.explode_blocks(table.read(affected_partitions))
        )
        table.replace(self.reduce(combined_df), affected_partitions)
        return affected_partitions


def _build_current_blocks(readings: DataFrame) -> DataFrame:
    return blocks.current(blocks.per_pull(readings), "ingested_at")


PULL_BLOCKS = ReadingState(
    "pull_blocks", columns(blocks.BLOCK_SCHEMA, ingested_at=TIME), blocks.per_pull
)
CURRENT_BLOCKS = ReadingState(
    "current_blocks",
    columns(blocks.BLOCK_SCHEMA, ingested_at=ArrayType(TIME)),
    _build_current_blocks,
)


class DerivedTableJob(StreamingJob):
    """A job that recomputes each affected partition of its output table from the reading state.

    Restatements therefore overwrite earlier values, and rows no longer backed by state are deleted.
    """

    name: ClassVar[str]
    schema: ClassVar[StructType]
    state: ClassVar[ReadingState] = CURRENT_BLOCKS

    @abstractmethod
    def derive(
        self, state_df: DataFrame, partitions: set[QuarterDayPartition]
    ) -> DataFrame:
        """Compute the output rows for the given partitions from their state blocks."""

    @property
    def table(self) -> PartitionedTable:
        """The output table maintained by this job."""
        return PartitionedTable(
            self.spark, table_path(self.out_dir, self.name), self.schema
        )

    def stream(self) -> DataFrame:
        return self.arriving_readings()

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.rebuild(self.state.merge(self, batch))

    def rebuild(self, partitions: set[QuarterDayPartition]) -> None:
        """Recompute and overwrite the given partitions of the output table."""
        self.table.replace(
            self.derive(self.state.table(self).read(partitions), partitions), partitions
        )

    def result(self) -> DataFrame:
        return self.table.read()
