"""Entry points that run each streaming job over all available data in a data folder.

Each resumes from the checkpoint and tables in `out_dir`. If it is omitted, the job starts fresh
in a scratch folder that is removed when the application exits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.sources.scratch import create_scratch_folder
from gridtally.streaming.jobs import StreamingJob
from gridtally.streaming.marts import (
    StreamingMarketValue,
    StreamingNationalPeriod,
    StreamingOperatorPeriod,
)
from gridtally.streaming.readings import FeedMonitor, LatestReadings, RestatementLog
from gridtally.streaming.responses import ResponseIngest


def stream_ingest_responses(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Append the output feed's landed responses to the raw history and summarize each pull."""
    return _run_until_caught_up(ResponseIngest, spark, data_dir, out_dir)


def stream_latest_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest readings, handling late, duplicate and out-of-order pulls."""
    return _run_until_caught_up(LatestReadings, spark, data_dir, out_dir)


def stream_operator_period(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain the half-hourly operator mart, updating it whenever a reading is restated."""
    return _run_until_caught_up(StreamingOperatorPeriod, spark, data_dir, out_dir)


def stream_national_period(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update national output and market concentration."""
    return _run_until_caught_up(StreamingNationalPeriod, spark, data_dir, out_dir)


def stream_market_value(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute the market value of operator output from the reading and price streams."""
    return _run_until_caught_up(StreamingMarketValue, spark, data_dir, out_dir)


def stream_restatement_log(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Maintain a change log of readings, with old and new values."""
    return _run_until_caught_up(RestatementLog, spark, data_dir, out_dir)


def stream_feed_monitor(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Monitor the output feed's daily volume and lag to help detect low-volume or stale runs."""
    return _run_until_caught_up(FeedMonitor, spark, data_dir, out_dir)


def _run_until_caught_up(
    job_cls: type[StreamingJob], spark: SparkSession, data_dir: str, out_dir: str | None
) -> DataFrame:
    return job_cls(
        spark, data_dir, out_dir or create_scratch_folder(spark, "stream")
    ).catch_up()
