"""Streaming ingestion of output responses from the landing table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from gridtally.functions.metrics import null_to_zero
from gridtally.ingestion.loaders import get_raw_store
from gridtally.ingestion.pulls import PULL_KEY
from gridtally.operators.align import union_all
from gridtally.session import run_concurrently
from gridtally.sources.responses import (
    READINGS,
    is_valid_response,
    extract_raw_rows,
    parse_responses,
)
from gridtally.sources.schemas import DAY, INPUT_SCHEMAS, LONG, TEXT, TIME, columns
from gridtally.sources.scratch import cached
from gridtally.sources.stores import BatchLog, DatePartitionedTable
from gridtally.streaming.jobs import StreamingJob


class ResponseIngest(StreamingJob):
    """Appends records from valid responses to a raw history table and quarantines invalid responses.

    A stream cannot tell when a pull is complete, so each response is validated independently. The
    history table is a regular raw store, so loads and compaction may modify it between batches.
    """

    @property
    def history(self) -> DatePartitionedTable:
        """All ingested records, partitioned by request date."""
        return get_raw_store(self.spark, self.out_dir, READINGS)

    @property
    def quarantine(self) -> BatchLog:
        """Invalid responses as received, each with a rejection `reason`."""
        schema = columns(INPUT_SCHEMAS[READINGS.landing_table], reason=TEXT)
        return self.log("quarantine", schema)

    @property
    def receipts(self) -> BatchLog:
        """Valid response counts per pull and batch. Empty responses are recorded only here."""
        return self.log(
            "receipts", columns(request_date=TEXT, pulled_at=TIME, good=LONG)
        )

    def stream(self) -> DataFrame:
        return self.arriving(READINGS.landing_table)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        records_df = extract_raw_rows(batch, READINGS.record)
        staging_dir = f"{self.checkpoint}/staged_readings"
        run_concurrently(
            self.spark,
            lambda: self.history.append_once(records_df, staging_dir, batch_id),
            lambda: self._account_for(batch, batch_id),
        )

    def result(self) -> DataFrame:
        key_cols = [col("request_date").cast("date"), "pulled_at"]
        history_df = self.history.read().withColumnsRenamed(
            {DAY: "request_date", "ingested_at": "pulled_at"}
        )
        source_dfs = [
            self.receipts.read().select(*key_cols, "good"),
            self.quarantine.read().select(*key_cols, "reason"),
            history_df.select(*key_cols, "quantity", lit(True).alias("is_record")),
        ]
        return (
            union_all(source_dfs)
            .groupBy(*PULL_KEY)
            .agg(
                null_to_zero(F.sum("good")).alias("good_responses"),
                count("reason").alias("bad_responses"),
                count("is_record").alias("records"),
                F.sum("quantity").alias("quantity_mwh"),
            )
        )

    def _account_for(self, batch: DataFrame, batch_id: int) -> None:
        # Retain the body only for invalid responses to keep the cache small.
        quarantine_cols = {"reason": when(~is_valid_response(), col("outcome"))}
        quarantine_cols["body"] = when(~is_valid_response(), col("body"))
        with cached(
            parse_responses(batch).withColumns(quarantine_cols).drop("records")
        ) as parsed_df:
            valid_counts_df = parsed_df.groupBy(*PULL_KEY).agg(
                count_if(isnull("reason")).alias("good")
            )
            self.quarantine.append(parsed_df.where(isnotnull("reason")), batch_id)
            self.receipts.append(valid_counts_df, batch_id)
