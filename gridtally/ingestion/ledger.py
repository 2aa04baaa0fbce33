"""Incrementally load landed readings pulls in time order, checkpointing progress to a ledger."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros, when

from gridtally.functions.metrics import null_to_zero
from gridtally.ingestion import pulls
from gridtally.ingestion.loaders import get_raw_store, store_pulls
from gridtally.ingestion.pulls import PULL_KEY, Pull
from gridtally.operators.latest import get_latest_by_key
from gridtally.sources.responses import READINGS, parse_responses
from gridtally.sources.schemas import DAY, LONG, TEXT, TIME, columns
from gridtally.sources.scratch import cached
from gridtally.sources.stores import read_if_present
from gridtally.sources.tables import table_path

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = columns(
    request_date=TEXT, pulled_at=TIME, responses=LONG, bad_responses=LONG, records=LONG
)
PULLS_PER_BATCH = 200


class IncrementalLoader:
    """Load landed pulls into a raw store in resumable batches.

    A batch is committed to the ledger only after its date partitions are written. After any
    interruption, a new run therefore repeats at most that batch and never reparses a finished pull.
    A response that arrives after its pull was committed causes that pull to be reprocessed.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, data_dir: str):
        self._spark = spark
        self._responses = READINGS.responses(spark, landing_dir)
        self._store = get_raw_store(spark, data_dir, READINGS)
        self._ledger_path = table_path(data_dir, "reading_pulls")

    def run(self, batch_size: int = PULLS_PER_BATCH) -> int:
        """Process all pending pulls and return the number processed."""
        return sum(len(batch) for batch in self.steps(batch_size))

    def steps(self, batch_size: int = PULLS_PER_BATCH) -> Iterator[list[Pull]]:
        """Process pending pulls, oldest first, and yield each batch once it is committed."""
        while batch := self._oldest_unfinished(batch_size):
            self._apply(batch)
            logger.info("Finished %d pull(s)", len(batch))
            yield batch
            if len(batch) < batch_size:
                return

    def finished(self) -> DataFrame:
        """Return the latest ledger entry for each finished pull."""
        return _get_latest_entries(
            read_if_present(self._spark, self._ledger_path, LEDGER_SCHEMA)
        )

    def report(self) -> DataFrame:
        """Return each finished pull's status and its current row count in the store."""
        ledger_df = self.finished()
        stored_by_pull = self._store.read().groupBy(
            col(DAY).cast("string").alias("request_date"),
            col("ingested_at").alias("pulled_at"),
        )
        status = (
            when(pulls.is_rejected(), "rejected")
            .when(col("records") == 0, "empty")
            .when(unix_micros("pulled_at") < col("micros"), "superseded")
            .otherwise("stored")
        )
        return (
            ledger_df.join(_get_latest_usable_pulls(ledger_df), "request_date")
            .join(stored_by_pull.count(), list(PULL_KEY), "left")
            .select(
                col("request_date").cast("date"),
                "pulled_at",
                status.alias("status"),
                "responses",
                "bad_responses",
                "records",
                null_to_zero(col("count")).alias("stored_rows"),
            )
        )

    def _oldest_unfinished(self, limit: int) -> list[Pull]:
        landed_df = self._responses.groupBy(*PULL_KEY).agg(count("*").alias("landed"))
        joined_df = landed_df.join(self.finished(), list(PULL_KEY), "left")
        pending_df = joined_df.where(col("landed") > null_to_zero(col("responses")))
        pull_keys_df = pending_df.select(
            "request_date", unix_micros("pulled_at").alias("micros")
        )
        return [
            Pull(*row)
            for row in pull_keys_df.orderBy("micros", "request_date").take(limit)
        ]

    def _apply(self, batch: list[Pull]) -> None:
        statuses_df = pulls.get_response_statuses(
            parse_responses(pulls.filter_responses_by_pulls(self._responses, batch))
        )
        with cached(pulls.count_responses(statuses_df)) as pull_stats_df:
            # A late-arriving pull must not overwrite a newer one from an earlier batch. If a late
            # response invalidates a pull, fall back to the previous usable pull or clear the date.
            committed_df = self.finished().where(
                col("request_date").isin([day for day, _ in batch])
            )
            latest_df = _get_latest_usable_pulls(
                _get_latest_entries(committed_df.unionByName(pull_stats_df))
            )
            pull_times = latest_df.join(
                _get_latest_usable_pulls(committed_df), "request_date", "left"
            ).collect()
            updates = [
                Pull(day, new)
                for day, new, old in pull_times
                if new != old or (day, new) in batch
            ]
            selected_pulls = [pull for pull in updates if pull.micros is not None]
            dates_to_clear = [
                date.fromisoformat(day) for day, micros in updates if micros is None
            ]
            store_pulls(
                self._responses, selected_pulls, READINGS, self._store, dates_to_clear
            )
            # Write a single small file so the batch's ledger entries are committed atomically.
            pull_stats_df.coalesce(1).write.mode("append").parquet(self._ledger_path)


def _get_latest_entries(ledger_df: DataFrame) -> DataFrame:
    return get_latest_by_key(ledger_df, PULL_KEY, ["responses"])


def _get_latest_usable_pulls(pull_stats_df: DataFrame) -> DataFrame:
    return pull_stats_df.groupBy("request_date").agg(
        F.max(pulls.usable_pull_micros()).alias("micros")
    )
