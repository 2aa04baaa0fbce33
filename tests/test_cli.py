from pathlib import Path

import pytest

from gridtally.cli import main
from gridtally.publishing.editions import PublishedTab
from gridtally.publishing.tabs import OPERATOR_DAILY
from gridtally.sources.csv_files import read_csv
from gridtally.sources.schemas import NAME
from gridtally.sources.tables import scan_readings, table_path
from tests.compare import assert_rows_equal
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
    make_sheet_row,
    make_unit,
)

PULLS = {1: FIRST, 2: SECOND, 3: THIRD}


@pytest.fixture
def landing(data_dir):
    return data_dir(
        unit_responses=[make_response([make_unit("A", "Alder")])],
        reading_responses=[make_response([record("A", 10)])],
        price_responses=[make_response([price(50)])],
        sheet_operator_daily=[
            make_sheet_row("sheet_operator_daily", lead_party_name="Gone")
        ],
    )


@pytest.fixture
def run(spark):
    return lambda command: main(command.split(), spark)


def published(spark, tabs_dir):
    return (
        PublishedTab(spark, OPERATOR_DAILY, tabs_dir)
        .read()
        .select(NAME, "daily_revenue_gbp")
    )


def test_subcommands_produce_exports_and_tabs_from_landed_responses(
    spark, run, landing, out_dir
):
    data_arg = f"--data {out_dir}/raw"
    warehouse_arg = f"--warehouse {out_dir}/marts"
    for command in [
        f"load units --landing {landing} {data_arg}",
        f"load readings --landing {landing} {data_arg} --from {MONDAY} --to {MONDAY}",
        f"load prices --landing {landing} {data_arg} --lookback-days 25 --today 2026-11-01",
        f"compact {data_arg}",
        f"build {data_arg} {warehouse_arg}",
        f"refresh {data_arg} {warehouse_arg}",
        f"check {data_arg} {warehouse_arg}",
        f"export {warehouse_arg} --out {out_dir}/csv",
        f"dashboard {warehouse_arg} --out {out_dir}/views --from {MONDAY} --to {MONDAY}",
        f"publish {warehouse_arg} --tabs {out_dir}/tabs",
    ]:
        assert run(command) == 0, command
    exported = read_csv(spark, f"{out_dir}/csv/national_period")
    assert_rows_equal(exported, [(MONDAY, "1", "10.0", "1", "1.0")])
    assert_rows_equal(published(spark, f"{out_dir}/tabs"), [("Alder", 500.0)])


def test_daily_job_seeds_tabs_from_existing_sheets(spark, run, landing, out_dir):
    dir_args = " ".join(
        f"--{name} {out_dir}/{name}" for name in ("data", "warehouse", "tabs")
    )
    assert run(f"daily --landing {landing} --sheets {landing} {dir_args}") == 0
    assert_rows_equal(
        published(spark, f"{out_dir}/tabs"), [("Alder", 500.0), ("Gone", None)]
    )


def test_replay_stream_and_import_produce_same_readings(spark, run, landing, out_dir):
    replay_dir, stream_dir, import_dir, copy_dir = (
        f"{out_dir}/{name}" for name in "abcd"
    )
    run(f"replay --landing {landing} --data {replay_dir}")
    run(f"stream responses --data {landing} --out {stream_dir}")
    run(
        f"import readings --source {table_path(replay_dir, 'readings')} --data {import_dir}"
    )
    run(f"import readings --source {stream_dir} --data {copy_dir}")
    for folder in (replay_dir, stream_dir, import_dir, copy_dir):
        assert_rows_equal(
            scan_readings(spark, folder).select("bm_unit", "quantity_mwh"),
            [("A", 10.0)],
        )


def test_stream_load_compact_and_build_share_raw_store(spark, run, landing, out_dir):
    def run_and_read_quantities(command, *responses) -> list[float]:
        land_file(landing, "reading_responses", list(responses))
        assert run(command) == 0
        return sorted(
            row.quantity_mwh for row in scan_readings(spark, out_dir).collect()
        )

    stream_command = f"stream responses --data {landing} --out {out_dir}"
    dir_args = f"--landing {landing} --data {out_dir}"
    monday_args = f"--from {MONDAY} --to {MONDAY}"
    restated = make_response([record("A", 20)], pulled=SECOND)
    tuesday_responses = [
        make_response([record("A", n, TUESDAY)], TUESDAY, pulled=ts)
        for n, ts in PULLS.items()
    ]
    assert run_and_read_quantities(stream_command, *tuesday_responses[:2]) == [1, 2, 10]
    assert run_and_read_quantities(
        f"load readings {dir_args} {monday_args}", restated
    ) == [1, 2, 20]
    assert run_and_read_quantities(f"compact --data {out_dir}") == [2, 20]
    assert run_and_read_quantities(stream_command, tuesday_responses[2]) == [
        2,
        3,
        20,
        20,
    ]
    run(f"load units {dir_args}")
    run(f"load prices {dir_args} {monday_args}")
    assert run(f"build --data {out_dir} --warehouse {out_dir}/marts") == 0
    national_df = spark.read.parquet(table_path(f"{out_dir}/marts", "national_period"))
    assert_rows_equal(national_df.select("national_output_mwh"), [(20.0,), (3.0,)])


def test_strict_daily_job_completes_then_exits_nonzero_on_feed_failure(
    spark, run, landing, out_dir
):
    dir_args = " ".join(
        f"--{name} {out_dir}/{name}" for name in ("data", "warehouse", "tabs")
    )
    assert run(f"daily --strict --landing {landing} {dir_args}") == 0
    land_file(landing, "reading_responses", [make_response("<html>", pulled=SECOND)])
    land_file(landing, "price_responses", [make_response([price(70)], pulled=SECOND)])
    assert run(f"daily --strict --landing {landing} {dir_args}") == 1
    assert_rows_equal(published(spark, f"{out_dir}/tabs"), [("Alder", 700.0)])
    mart_files = list_data_files(table_path(f"{out_dir}/warehouse", "operator_period"))
    assert run(f"daily --landing {landing} {dir_args}") == 0
    assert (
        list_data_files(table_path(f"{out_dir}/warehouse", "operator_period"))
        == mart_files
    )


def test_gated_build_exits_nonzero_on_failed_check(run, awkward_dir, out_dir):
    assert run(f"build --gated --data {awkward_dir} --warehouse {out_dir}") == 1


def test_report_does_not_overwrite_existing_output(spark, run, landing, out_dir):
    command = f"report response_audit --data {landing} --out {out_dir} --format csv"
    run(command)
    written_files = set(Path(out_dir).iterdir())
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(command)
    assert set(Path(out_dir).iterdir()) == written_files
    assert read_csv(spark, out_dir).count() == 3


def test_report_accepts_only_supported_options(spark, run, data_dir, out_dir):
    readings = [make_reading("A", 1, pulled=FIRST), make_reading("A", 2, pulled=SECOND)]
    folder = data_dir(readings=readings, units=[make_unit("A", "Alder")])
    command = f"report operator_period_as_known --data {folder} --out {out_dir} --set"
    with pytest.raises(SystemExit):
        run(f"{command} lookback_days=3")
    run(f"{command} moment=2026-10-27T04:59")
    assert_rows_equal(spark.read.parquet(out_dir).select("total_output_mwh"), [(1.0,)])


@pytest.mark.parametrize("dates", ["", f"--from {MONDAY}", "--lookback-days 0"])
def test_missing_or_invalid_date_range_is_usage_error(run, dates):
    with pytest.raises(SystemExit) as exc_info:
        run(f"load readings --landing a --data b {dates}")
    assert exc_info.value.code == 2
