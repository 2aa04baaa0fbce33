"""Tests that streaming jobs converge to the batch results regardless of how input arrives."""

import os
from pathlib import Path
from random import Random

import pytest

from gridtally.sources import files
from gridtally.sources.schemas import NAME
from gridtally.sources.tables import scan_readings
from gridtally.streaming.marts import (
    StreamingMarketValue,
    StreamingNationalPeriod,
    StreamingOperatorPeriod,
)
from gridtally.streaming.readings import FeedMonitor, LatestReadings, RestatementLog
from gridtally.streaming.responses import ResponseIngest
from tests.compare import assert_rows_equal
from tests.stops import stopping
from tests.tables import (
    FIRST,
    MONDAY,
    SECOND,
    THIRD,
    TUESDAY,
    list_data_files,
    land_file,
    price,
    make_reading,
    record,
    make_response,
    make_unit,
)

JOBS = {
    "stream_ingest_responses": ResponseIngest,
    "stream_latest_readings": LatestReadings,
    "stream_operator_period": StreamingOperatorPeriod,
    "stream_national_period": StreamingNationalPeriod,
    "stream_market_value": StreamingMarketValue,
    "stream_restatement_log": RestatementLog,
    "stream_feed_monitor": FeedMonitor,
}


def test_row_restated_to_no_generation_is_deleted_without_rewriting_other_dates(
    spark, data_dir, out_dir
):
    readings = [make_reading("A", 5), make_reading("A", 6, TUESDAY)]
    input_dir = data_dir(readings=readings, units=[make_unit("A", "Alder")])
    job = StreamingOperatorPeriod(spark, input_dir, out_dir)
    assert job.catch_up().count() == 2
    mart_path = job.table.path
    files_before = list_data_files(mart_path)
    land_file(input_dir, "readings", [make_reading("A", None, pulled=SECOND)])
    assert_rows_equal(job.catch_up().select("total_output_mwh"), [(6.0,)])
    assert list_data_files(mart_path)[TUESDAY] == files_before[TUESDAY]


@pytest.mark.parametrize(
    "kind", [LatestReadings, StreamingOperatorPeriod, RestatementLog]
)
def test_new_reading_writes_only_affected_state_and_table_partitions_once(
    spark, data_dir, out_dir, kind
):
    monday_readings = [make_reading("A", 5, period=period) for period in range(1, 49)]
    input_dir = data_dir(
        readings=[*monday_readings, make_reading("A", 6, TUESDAY)],
        units=[make_unit("A", "Alder")],
    )
    job = kind(spark, input_dir, out_dir)
    job.catch_up()
    files_before = set(Path(out_dir).rglob("part-*"))
    land_file(input_dir, "readings", [make_reading("A", 7, period=20, pulled=SECOND)])
    job.catch_up()
    new_files = set(Path(out_dir).rglob("part-*")) - files_before
    assert len(new_files) == 2
    assert all(
        f"settlement_date={MONDAY}/quarter=1/" in str(file) for file in new_files
    )


def test_state_recovers_from_partial_index_write(spark, data_dir, out_dir):
    input_dir = data_dir()
    job = LatestReadings(spark, input_dir, out_dir)
    for unit_id in "AB":
        land_file(input_dir, "readings", [make_reading(unit_id, 1)])
        job.catch_up()
    land_file(input_dir, "readings", [make_reading("C", 1)])
    with stopping(files, "write_text"):
        job.catch_up()
    files.write_text(spark, f"{job.state.table(job).path}/_INDEX_1", '[3, {"2026')
    assert_rows_equal(job.catch_up().select("bm_unit"), [("A",), ("B",), ("C",)])


def test_backlog_is_processed_in_bounded_micro_batches(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr("gridtally.streaming.jobs.BYTES_PER_BATCH", 1)
    input_dir = data_dir(readings=[make_reading("A", 1)])
    land_file(input_dir, "readings", [make_reading("B", 2)])
    query = LatestReadings(spark, input_dir, out_dir).start()
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 1


def test_late_arriving_price_updates_market_value(spark, data_dir, out_dir):
    input_dir = data_dir(
        readings=[make_reading("A", 5)], units=[make_unit("A", "Alder")]
    )
    job = StreamingMarketValue(spark, input_dir, out_dir)
    assert_rows_equal(
        job.catch_up().select(NAME, "market_value_gbp"), [("Alder", None)]
    )
    for late_price, expected_value in [(40, 200.0), (60, 250.0)]:
        land_file(input_dir, "prices", [price(late_price)])
        assert_rows_equal(
            job.catch_up().select(NAME, "market_value_gbp"), [("Alder", expected_value)]
        )


def test_out_of_order_reading_corrects_restatement_log(spark, data_dir, out_dir):
    input_dir = data_dir(
        readings=[
            make_reading("A", 1, pulled=FIRST),
            make_reading("A", 2, pulled=THIRD),
        ]
    )
    job = RestatementLog(spark, input_dir, out_dir)
    assert_rows_equal(
        job.catch_up().select("previous_at", "revised_at"), [(FIRST, THIRD)]
    )
    land_file(input_dir, "readings", [make_reading("A", 2, pulled=SECOND)])
    assert_rows_equal(
        job.catch_up().select("previous_at", "revised_at"), [(FIRST, SECOND)]
    )
    land_file(input_dir, "readings", [make_reading("A", 2, pulled=FIRST)])
    assert job.catch_up().isEmpty()


def test_file_with_old_modification_time_is_processed(spark, data_dir, out_dir):
    input_dir = data_dir(readings=[make_reading("A", 1)])
    job = LatestReadings(spark, input_dir, out_dir)
    job.catch_up()
    os.utime(land_file(input_dir, "readings", [make_reading("B", 2)]), (1e9, 1e9))
    assert job.catch_up().count() == 2


def test_polling_job_processes_files_as_they_arrive(spark, data_dir, out_dir):
    input_dir = data_dir(units=[make_unit("A", "Alder")])
    job = StreamingNationalPeriod(spark, input_dir, out_dir)
    query = job.start(every="100 milliseconds")
    try:
        for quantity, pulled_at in [(5.0, FIRST), (7.0, SECOND)]:
            land_file(
                input_dir, "readings", [make_reading("A", quantity, pulled=pulled_at)]
            )
            # Call twice: the first call may return after a poll that began before the file arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(job.result().select("national_output_mwh"), [(quantity,)])
    finally:
        query.stop()


def test_start_raises_when_source_path_is_missing(spark, tmp_path, out_dir):
    with pytest.raises(FileNotFoundError):
        LatestReadings(spark, str(tmp_path), out_dir).start()


def test_invalid_responses_are_quarantined_with_body_and_reason(
    spark, data_dir, out_dir
):
    responses = [
        make_response([record("A", "2.5")]),
        make_response("<html>"),
        make_response("[]", status=503),
    ]
    job = ResponseIngest(spark, data_dir(reading_responses=responses), out_dir)
    job.catch_up()
    quarantined_df = job.quarantine.read().select("body", "reason")
    assert_rows_equal(quarantined_df, [("<html>", "bad_json"), ("[]", "retryable")])
    readings_df = scan_readings(spark, out_dir).select(
        "bm_unit", "quantity_mwh", "ingested_at"
    )
    assert_rows_equal(readings_df, [("A", 2.5, FIRST)])
