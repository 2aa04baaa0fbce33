"""Scratch storage that lets intermediate results survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.files import ManagedFolder

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return _create_folder(spark, prefix).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates lineage and survives executor loss. Unlike a checkpoint, the table is compressed,
    supports column pruning, and gives Spark size statistics for join planning. It is kept until the
    application exits, so use it for results and `scratch_tables` for intermediate steps.
    """
    return _store(rows, f"{create_scratch_folder(rows.sparkSession, 'step')}/rows")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are removed when the context exits."""
    folder = _create_folder(spark, "steps")
    try:
        yield lambda rows: _store(rows, f"{folder.path}/{uuid.uuid4().hex}")
    finally:
        folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _create_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    folder = ManagedFolder(
        spark, f"{_get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def _store(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtally-"))
    return sc.getCheckpointDir()
