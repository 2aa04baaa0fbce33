"""Parquet tables with idempotent writes.

Replacing a date partition relies on atomic folder renames, as provided by HDFS, POSIX and
object stores with a hierarchical namespace. Each table supports one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.session import setting
from gridtally.sources import files
from gridtally.sources.schemas import DAY

logger = logging.getLogger(__name__)

# The partition column of an atomically replaced table, which has a single partition.
SNAPSHOT = "stored_snapshot"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Minimum number of rows per task and date that justifies a separate file.
_MIN_ROWS_PER_FILE = 100_000
# A task with this many open files falls back to sorting its remaining rows.
_MAX_OPEN_FILES = 16


def create_literal_df(
    spark: SparkSession, schema: StructType, rows: Sequence[Mapping] = ()
) -> DataFrame:
    """Create a small or empty DataFrame that can be read without a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return create_literal_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(schema.names)


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned table and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_table_atomically(df: DataFrame, path: str) -> None:
    """Replace a table without exposing partial writes to readers. Empty input is a no-op."""
    overwrite_partitions(df.withColumn(SNAPSHOT, lit("current")), path, [SNAPSHOT])


def overwrite_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    stale_paths: Collection[str] = (),
) -> None:
    """Overwrite only the partitions present in `df`.

    Existing partitions listed in `stale_paths` are truncated if they receive no rows.
    """
    spark = df.sparkSession
    for partition_path in stale_paths:
        files.mark(spark, f"{partition_path}/_OUTDATED")
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_cols).parquet(path)
    for partition_path in stale_paths:
        if files.exists(spark, f"{partition_path}/_OUTDATED"):
            replace_table(df.drop(*partition_cols).limit(0), partition_path)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable concurrent output writers so that tasks need not buffer and sort their rows.

    The setting is session-wide, so concurrent steps must share one enclosing context.
    """
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
    )


def in_settlement_dates(dates: Collection[date | None]) -> Column:
    """Return whether a row's settlement date is in `dates`; None matches a null date."""
    matches_date = col(DAY).isin([day for day in dates if day is not None])
    return matches_date | col(DAY).isNull() if None in dates else matches_date


def collect_distinct_dates(df: DataFrame) -> set[date | None]:
    """Collect the distinct settlement dates. The result is small: at most one value per day."""
    return {row[DAY] for row in df.select(DAY).distinct().collect()}


def date_partition_path(path: str, day: date | None) -> str:
    """Return the path of one partition in a date-partitioned table."""
    return f"{path}/{DAY}={_NULL_PARTITION if day is None else day.isoformat()}"


def list_partition_dates(spark: SparkSession, path: str) -> set[date | None]:
    """List the partition dates of a date-partitioned table."""
    names = files.list_names(spark, path)
    return {_parse_partition_date(name) for name in names if name.startswith(f"{DAY}=")}


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by settlement date and updated at partition granularity.

    Spark stages the files and swaps each partition in when the job commits, so
    readers never see a partially written date.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self, dates: Collection[date | None] | None = None) -> DataFrame:
        """Read the whole table, or only `dates` without listing other partitions' files."""
        if dates is None:
            return read_if_present(self.spark, self.path, self.schema)
        partition_paths = [
            date_partition_path(self.path, day)
            for day in self.dates().intersection(dates)
        ]
        if not partition_paths:
            return create_literal_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*sorted(partition_paths)).select(self.schema.names)

    def dates(self) -> set[date | None]:
        """Return the dates that have a partition."""
        return list_partition_dates(self.spark, self.path)

    def replace_dates(
        self, df: DataFrame, covering: Collection[date | None] = ()
    ) -> None:
        """Overwrite only the date partitions present in `df`.

        `covering` lists the dates for which `df` is complete: any of them with no
        rows in `df` are truncated.
        """
        self.recover()
        self._swap_in(df, self.dates().intersection(covering))

    def add_missing_dates(self, df: DataFrame) -> None:
        """Insert the rows for dates that have no partition yet.

        Dates already in large input chunks are written by the tasks that read them. Only small
        or fragmented dates are shuffled, to avoid producing many small files.
        """
        self.recover()
        missing_df = df.where(
            ~in_settlement_dates(self.dates()).eqNullSafe(True)
        ).select(self.schema.names)
        direct_write_dates, fragmented_dates = _split_dates_by_layout(missing_df)
        if not direct_write_dates:
            # If no dates are missing, create the table folder without rescanning the input.
            self._swap_in(missing_df if fragmented_dates else missing_df.limit(0))
            return
        if fragmented_dates:
            needs_shuffle = in_settlement_dates(fragmented_dates).eqNullSafe(True)
            missing_df = missing_df.where(~needs_shuffle).union(
                self._gathered(missing_df.where(needs_shuffle))
            )
        with unsorted_writes(self.spark):
            overwrite_partitions(missing_df, self.path, [DAY])

    def append_once(self, df: DataFrame, staging_dir: str, batch_id: int) -> None:
        """Idempotently append a micro-batch to its date partitions.

        Files are written to `staging_dir` and then moved. A replay moves only the remaining files.
        """
        self.recover()
        batch_marker = f"{staging_dir}/_BATCH_{batch_id}"
        if not files.exists(self.spark, batch_marker):
            self._gathered(df).write.mode("overwrite").partitionBy(DAY).parquet(
                staging_dir
            )
            files.mark(self.spark, batch_marker)
        files.make_folder(self.spark, self.path)
        files.hand_over(self.spark, f"{staging_dir}/{DAY}=*/part-*", self.path)

    def rewrite_dates(
        self,
        dates: Collection[date | None],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given date partitions by applying `transform` to their stored rows.

        The new rows cannot be recomputed after a failure mid-swap, so they are first written to a
        journal, which the next writer uses to complete the swap.
        """
        self.recover()
        transformed_df = transform(self.read(dates))
        if self.dates().isdisjoint(dates):
            self._swap_in(transformed_df)
            return
        journal = files.ManagedFolder(
            self.spark, f"{self.path}/_journal/{uuid.uuid4().hex}"
        )
        journaled_df = replace_table(transformed_df, f"{journal.path}/rows")
        files.mark(self.spark, f"{journal.path}/_READY")
        self._swap_in(journaled_df)
        files.mark(self.spark, f"{journal.path}/_DONE")
        journal.remove()

    def recover(self) -> None:
        """Complete any interrupted rewrite from its journal."""
        for name in files.list_names(self.spark, f"{self.path}/_journal"):
            journal_path = f"{self.path}/_journal/{name}"
            contents = files.list_names(self.spark, journal_path)
            if "_READY" in contents and "_DONE" not in contents:
                logger.warning("Finishing an interrupted rewrite of %s", self.path)
                self._swap_in(
                    read_if_present(self.spark, f"{journal_path}/rows", self.schema)
                )
                files.mark(self.spark, f"{journal_path}/_DONE")

    def _swap_in(
        self, df: DataFrame, stale_dates: Collection[date | None] = ()
    ) -> None:
        stale_paths = [date_partition_path(self.path, day) for day in stale_dates]
        overwrite_partitions(self._gathered(df), self.path, [DAY], stale_paths)

    def _gathered(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces a small date into one file and splits a large one across tasks.
        return df.select(self.schema.names).hint("rebalance", DAY)


@dataclass(frozen=True)
class BatchLog:
    """An append-only table partitioned by micro-batch ID.

    A batch replayed after a restart overwrites its own partition, so no rows are duplicated.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_if_present(self.spark, self.path, self.schema)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch to its partition."""
        rebalanced_df = df.select(self.schema.names).hint("rebalance")
        overwrite_partitions(
            rebalanced_df.withColumn("batch_id", lit(batch_id)), self.path, ["batch_id"]
        )


def _split_dates_by_layout(df: DataFrame) -> tuple[set[date | None], set[date | None]]:
    """Split dates into those in large chunks that tasks can write without sorting, and the rest.

    Only the date column is read, and only one row per date is collected.
    """
    task_counts = df.groupBy(spark_partition_id().alias("task"), DAY).count()
    task_counts = task_counts.withColumn(
        "open_files", count("*").over(Window.partitionBy("task"))
    )
    can_write_directly = (avg("count") >= _MIN_ROWS_PER_FILE) & (
        F.max("open_files") < _MAX_OPEN_FILES
    )
    is_direct_by_date = dict(task_counts.groupBy(DAY).agg(can_write_directly).collect())
    direct_write_dates = {
        day for day, is_direct in is_direct_by_date.items() if is_direct
    }
    return direct_write_dates, is_direct_by_date.keys() - direct_write_dates


def _parse_partition_date(name: str) -> date | None:
    value = name.removeprefix(f"{DAY}=")
    return None if value == _NULL_PARTITION else date.fromisoformat(value)
