"""Base class for streaming jobs: a file source, an output folder and a micro-batch handler."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gridtally.sources import files
from gridtally.sources.schemas import INPUT_SCHEMAS, READING_VALUE_SCHEMA
from gridtally.sources.stores import BatchLog
from gridtally.sources.tables import rename_reading_columns, table_path

BYTES_PER_BATCH = 8 << 30


class StreamingJob(ABC):
    """A job that streams the tables in `data_dir` and writes its output tables and checkpoint to
    `out_dir`. Each job needs its own output folder. Batches are limited to `files_per_batch` files
    if set, otherwise to `BYTES_PER_BATCH`, so a large backlog is processed incrementally.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.files_per_batch = files_per_batch
        self.checkpoint = f"{out_dir}/checkpoint"

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the job's input stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        `every` is the trigger interval, such as "5 minutes". If omitted, the job processes all
        available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all available data and return the result."""
        self.start().awaitTermination()
        return self.result()

    def arriving(self, table: str) -> DataFrame:
        """Read an input table as a file stream with its declared schema."""
        files.require_path(self.spark, table_path(self.data_dir, table))
        # Include files of any age; by default Spark skips those older than a week.
        options = {"recursiveFileLookup": True, "maxFileAge": "36500d"}
        if self.files_per_batch is None:
            options["maxBytesPerTrigger"] = BYTES_PER_BATCH
        else:
            options["maxFilesPerTrigger"] = self.files_per_batch
        # A glob pattern lets the path be either a single file or a folder.
        pattern = table_path(self.data_dir, "{" + table + "}")
        return (
            self.spark.readStream.schema(INPUT_SCHEMAS[table])
            .options(**options)
            .parquet(pattern)
        )

    def arriving_readings(self) -> DataFrame:
        """Stream the readings, selecting columns here because a batch cannot prune its scan."""
        return rename_reading_columns(self.arriving("readings")).select(
            READING_VALUE_SCHEMA.names
        )

    def log(self, name: str, schema: StructType) -> BatchLog:
        """Return an append-only table in the job's output folder."""
        return BatchLog(self.spark, table_path(self.out_dir, name), schema)
