"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default encoding, this one has statistics, so time filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most jobs begin with the same stages. These three settings let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}

LOCAL_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    # Readings compress about 20x, so the default would leave most cores without an input split.
    "spark.sql.files.openCostInBytes": "256k",
}

MAX_CONCURRENT_JOBS = 16


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session if `local_cores` is set, otherwise use the spark-submit master.

    These settings do not affect results, so the library also works with any existing session.
    """
    conf = dict(SETTINGS)
    if local_cores is not None:
        conf |= LOCAL_SETTINGS
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
    conf |= settings or {}
    return SparkSession.builder.appName("gridtally").config(map=conf).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in input order.

    This overlaps one job's final tasks and commit with other jobs. All steps finish before the
    first failure is raised, so no writes are in progress when the caller handles it.
    """
    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark SQL setting for actions run inside the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
