"""Validate ingestion runs so that a failing feed is never mistaken for one with no new data.

A run consists of all pulls on one UTC date. It passes if all three feeds were pulled and no pull
was rejected. A feed that returns empty lists has no new data and still passes.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    isnull,
    lit,
    max_by,
    when,
)

from gridtally.functions.calendar import utc_date, utc_midnight
from gridtally.functions.metrics import null_to_zero, sum_where
from gridtally.ingestion import pulls
from gridtally.operators.align import union_all
from gridtally.sources.responses import FEEDS, parse_responses
from gridtally.sources.scratch import cached
from gridtally.sources.stores import read_if_present, overwrite_partitions
from gridtally.sources.tables import table_path

logger = logging.getLogger(__name__)

_FEED_PULL_KEY = ("feed", *pulls.PULL_KEY)


@dataclass(frozen=True)
class RunValidationResult:
    """One report row per run and feed, and whether the latest run passed (False if none exists)."""

    report: DataFrame
    passed: bool


def validate_runs(
    responses_df: DataFrame, output_dir: str, run_date: date | None = None
) -> RunValidationResult:
    """Validate all runs, or the one expected on `run_date`, and write to `run_verdicts`.

    `responses_df` holds the responses of all feeds, labelled by `feed`. A warning is logged for
    each rejected pull, with its rejection reasons, and for each pull without records.
    """
    spark = responses_df.sparkSession
    path = table_path(output_dir, "run_verdicts")
    expected_date = lit(run_date).cast("date")
    pulled_at = col("pulled_at")
    if run_date is not None:
        start = utc_midnight(expected_date)
        end = utc_midnight(date_add(expected_date, 1))
        responses_df = responses_df.where((pulled_at >= start) & (pulled_at < end))
    reasons = collect_set(when(isnull("record_count"), col("outcome"))).alias("reasons")
    pull_stats_df = pulls.count_responses(
        pulls.get_response_statuses(parse_responses(responses_df), _FEED_PULL_KEY),
        _FEED_PULL_KEY,
        reasons,
    )
    with cached(
        pull_stats_df.withColumn("run_date", utc_date(pulled_at))
    ) as pull_stats_df:
        runs_df = (
            pull_stats_df.select("run_date")
            .union(spark.range(1).select(expected_date))
            .dropna()
            .distinct()
        )
        run_statuses_df = _compute_run_statuses(pull_stats_df, runs_df)
        overwrite_partitions(run_statuses_df, path, ["run_date"])
        _log_pull_warnings(pull_stats_df)
    stored_df = read_if_present(spark, path, run_statuses_df.schema)
    report_df = (
        stored_df
        if run_date is None
        else stored_df.where(col("run_date") == expected_date)
    )
    return RunValidationResult(
        report_df, bool(report_df.agg(max_by("run_passed", "run_date")).first()[0])
    )


def _compute_run_statuses(pull_stats_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    expected_df = runs_df.withColumn(
        "feed", explode(lit([feed.name for feed in FEEDS]))
    )
    is_rejected = pulls.is_rejected()
    pull_count = count("pulled_at")
    rejected_count = count_if(is_rejected)
    record_count = null_to_zero(sum_where(~is_rejected, col("records")))
    status = (
        when(pull_count == 0, "absent")
        .when(rejected_count == pull_count, "dead")
        .when(rejected_count > 0, "broken")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    passed = bool_and(col("status").isin("ok", "empty")).over(
        Window.partitionBy("run_date")
    )
    return (
        union_all([pull_stats_df, expected_df])
        .groupBy("run_date", "feed")
        .agg(
            pull_count.alias("pulls"),
            rejected_count.alias("rejected_pulls"),
            record_count.alias("records"),
            status.alias("status"),
            F.min(when(is_rejected, col("request_date").cast("date"))).alias(
                "first_failed_date"
            ),
        )
        .withColumn("run_passed", passed)
    )


def _log_pull_warnings(pull_stats_df: DataFrame) -> None:
    unusable_df = pull_stats_df.where(pulls.is_rejected() | (col("records") == 0))
    for pull in unusable_df.orderBy(
        "pulled_at", "feed", "request_date"
    ).toLocalIterator():
        log_args = pull.feed, pull.request_date or "the register", pull.run_date
        if pull.reasons:
            logger.warning(
                "%s, %s: pull of %s rejected: %s", *log_args, sorted(pull.reasons)
            )
        else:
            logger.warning("%s, %s: pull of %s has no records", *log_args)
