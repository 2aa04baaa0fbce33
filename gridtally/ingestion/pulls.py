"""Validate pulls based on the outcomes of their responses."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from gridtally.functions.metrics import null_to_zero
from gridtally.sources.responses import record_count

PULL_KEY = ("request_date", "pulled_at")


class Pull(NamedTuple):
    """A pull of one date, timestamped in epoch microseconds to be independent of time zone."""

    request_date: str
    micros: int


def get_response_statuses(
    parsed_df: DataFrame, pull_key: Sequence[str] = PULL_KEY
) -> DataFrame:
    """Select the status columns of each response. `record_count` is null for bad responses."""
    return parsed_df.select(
        *pull_key,
        "response_id",
        "http_status",
        "outcome",
        record_count().alias("record_count"),
    )


def bad_responses(statuses_df: DataFrame) -> DataFrame:
    """Return the responses that cause their pulls to be rejected."""
    return statuses_df.where(col("record_count").isNull()).drop("record_count")


def count_responses(
    statuses_df: DataFrame, group_keys: Sequence[str] = PULL_KEY, *extra_aggs: Column
) -> DataFrame:
    """Count `responses`, `bad_responses` and `records` by `group_keys` (per pull by default)."""
    return statuses_df.groupBy(*group_keys).agg(
        count("*").alias("responses"),
        count_if(col("record_count").isNull()).alias("bad_responses"),
        null_to_zero(F.sum("record_count")).alias("records"),
        *extra_aggs,
    )


def is_rejected() -> Column:
    """Return whether a pull aggregated by `count_responses` has any bad responses."""
    return col("bad_responses") > 0


def usable_pull_micros() -> Column:
    """Return an aggregated pull's epoch microseconds if it is complete and non-empty, else null."""
    return when(~is_rejected() & (col("records") > 0), unix_micros("pulled_at"))


def pulled_at(*micros: int) -> Column:
    """Return whether a response was pulled at any of the given times, in epoch microseconds."""
    return col("pulled_at").isin(
        [timestamp_micros(lit(timestamp)) for timestamp in micros]
    )


def filter_responses_by_pulls(
    responses_df: DataFrame, pulls: Collection[Pull]
) -> DataFrame:
    """Filter responses to the given pulls, using predicate pushdown on time to skip other bodies."""
    pull_id = concat_ws("@", "request_date", unix_micros("pulled_at"))
    selected_ids = [f"{pull.request_date}@{pull.micros}" for pull in pulls]
    return responses_df.where(
        pulled_at(*{pull.micros for pull in pulls}) & pull_id.isin(selected_ids)
    )
