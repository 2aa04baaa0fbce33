from datetime import date
from pathlib import Path

import pytest

from gridtally.ingestion.loaders import import_history, load_readings
from gridtally.sources.changes import Manifest
from gridtally.sources.responses import READINGS
from gridtally.sources.schemas import MART_SCHEMAS
from gridtally.sources.stores import DatePartitionedTable, date_partition_path
from gridtally.sources.tables import table_path
from gridtally.warehouse.build import build, check_stored_marts
from gridtally.warehouse.gated import build_gated
from gridtally.warehouse.refresh import refresh
from gridtally.warehouse.store import Warehouse
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.costs import counting
from tests.stops import stopping
from tests.tables import (
    FIRST,
    MONDAY,
    SECOND,
    THIRD,
    TUESDAY,
    list_data_files,
    land_file,
    make_unreadable,
    price,
    make_reading,
    record,
    make_response,
    make_unit,
)


@pytest.fixture
def market(data_dir):
    """Two days of data that pass all checks. Alder trades on both but generates only on Tuesday."""
    unit_outputs = [("TRADE", 5, MONDAY), ("TRADE", 6, TUESDAY), ("WIND", 7, TUESDAY)]
    return data_dir(
        readings=[make_reading(*args, pulled=SECOND) for args in unit_outputs],
        units=[
            make_unit("TRADE", "Alder", fuel=None),
            make_unit("WIND", "Alder", fuel="WIND"),
        ],
        prices=[price(50, MONDAY), price(60, TUESDAY)],
    )


@pytest.fixture
def warehouse(spark, out_dir):
    return Warehouse(spark, out_dir)


def assert_up_to_date(warehouse, data_dir):
    for name, mart_df in warehouse.read().items():
        assert_matches_sql(mart_df, data_dir, f"FROM {name}")


def refreshed(warehouse, data_dir) -> set[str]:
    """Run a refresh, assert that the marts match a full build, and return the rebuilt dates."""
    rebuilt_dates = refresh(warehouse.spark, data_dir, warehouse.folder)
    assert_up_to_date(warehouse, data_dir)
    return set(map(str, rebuilt_dates))


def make_table_matcher(table_name):
    return lambda table, *args, **kwargs: table.path.endswith(f"/{table_name}.parquet")


def test_build_overwrites_previous_and_interrupted_builds(
    spark, awkward_dir, market, warehouse
):
    assert not build(spark, awkward_dir, warehouse.folder).passed
    with stopping(
        DatePartitionedTable, "replace_dates", make_table_matcher("operator_revenue")
    ):
        build(spark, market, warehouse.folder)
    assert build(spark, market, warehouse.folder).passed
    assert_up_to_date(warehouse, market)
    assert spark.read.parquet(warehouse.path("quality_report")).count() == 27


def test_check_stored_marts_raises_when_marts_are_missing(spark, market, warehouse):
    with pytest.raises(FileNotFoundError):
        check_stored_marts(spark, market, warehouse.folder)


def test_failed_check_blocks_only_downstream_marts(spark, market, warehouse):
    assert build_gated(spark, market, warehouse.folder).passed
    assert_up_to_date(warehouse, market)
    before = {name: list_data_files(warehouse.path(name)) for name in MART_SCHEMAS}
    land_file(market, "prices", [price(9000, MONDAY, 2)])
    result = build_gated(spark, market, warehouse.folder)
    assert not result.passed
    assert_matches_sql(result.report, market, "FROM gated_build")
    unchanged = {
        name
        for name in MART_SCHEMAS
        if list_data_files(warehouse.path(name)) == before[name]
    }
    assert unchanged == {"operator_revenue", "operator_daily"}


def test_refresh_rebuilds_affected_dates_and_updates_flag_on_other_dates(
    market, warehouse
):
    assert refreshed(warehouse, market) == {MONDAY, TUESDAY}
    before = {
        name: list_data_files(warehouse.path(name))[MONDAY] for name in MART_SCHEMAS
    }
    land_file(
        market,
        "readings",
        [
            make_reading(unit_id, 0, TUESDAY, pulled=THIRD)
            for unit_id in ("TRADE", "WIND")
        ],
    )
    assert refreshed(warehouse, market) == {TUESDAY}
    changed = {
        name
        for name in MART_SCHEMAS
        if list_data_files(warehouse.path(name))[MONDAY] != before[name]
    }
    assert changed == {"operator_daily"}
    assert refreshed(warehouse, market) == set()


@pytest.mark.parametrize(
    ("table", "row", "touched"),
    [
        pytest.param(
            "readings",
            make_reading("WIND", 3, pulled=FIRST),
            {MONDAY},
            id="late old pull",
        ),
        pytest.param(
            "prices", price(70, TUESDAY, pulled=THIRD), {TUESDAY}, id="new price"
        ),
        pytest.param(
            "units", make_unit("WIND", "Birch", pulled=THIRD), {TUESDAY}, id="sale"
        ),
        pytest.param(
            "units", make_unit("NEW", "Birch", pulled=THIRD), set(), id="silent unit"
        ),
        pytest.param(
            "units",
            make_unit("WIND", "Alder", fuel="WIND", pulled=THIRD),
            set(),
            id="same",
        ),
    ],
)
def test_refresh_detects_changes_in_every_feed(market, warehouse, table, row, touched):
    refresh(warehouse.spark, market, warehouse.folder)
    land_file(market, table, [row])
    assert refreshed(warehouse, market) == touched


def test_interrupted_refresh_completes_on_next_run(spark, market, warehouse):
    refresh(spark, market, warehouse.folder)
    land_file(market, "readings", [make_reading("WIND", None, TUESDAY, pulled=THIRD)])
    with stopping(
        DatePartitionedTable,
        "replace_dates",
        make_table_matcher("operator_daily"),
        after=True,
    ):
        refresh(spark, market, warehouse.folder)
    assert refreshed(warehouse, market) == {TUESDAY}


def test_refresh_is_incremental_after_full_build(spark, market, warehouse):
    build(spark, market, warehouse.folder)
    land_file(market, "readings", [make_reading("TRADE", 8, MONDAY, pulled=THIRD)])
    assert refreshed(warehouse, market) == {MONDAY}


def test_refresh_repairs_marts_after_register_error_is_reverted(
    spark, market, warehouse
):
    build(spark, market, warehouse.folder)
    land_file(market, "units", [make_unit("WIND", None, fuel="WIND", pulled=SECOND)])
    assert not build_gated(spark, market, warehouse.folder).passed
    land_file(market, "units", [make_unit("WIND", "Alder", fuel="WIND", pulled=THIRD)])
    assert refreshed(warehouse, market) == {MONDAY, TUESDAY}


def test_refresh_rolls_back_interrupted_run_when_source_file_is_deleted(
    spark, market, warehouse
):
    build(spark, market, warehouse.folder)
    source_file = land_file(
        market, "readings", [make_reading("WIND", 9, "2026-10-21", pulled=THIRD)]
    )
    with stopping(
        DatePartitionedTable, "replace_dates", make_table_matcher("operator_daily")
    ):
        refresh(spark, market, warehouse.folder)
    source_file.unlink()
    assert refreshed(warehouse, market) == {"2026-10-21"}


def test_refresh_detects_corrected_value_with_same_pull_timestamp(market, warehouse):
    bad_price_file = land_file(market, "prices", [price(9000, MONDAY)])
    refresh(warehouse.spark, market, warehouse.folder)
    bad_price_file.unlink()
    land_file(market, "prices", [price(90, MONDAY)])
    assert refreshed(warehouse, market) == {MONDAY}


def test_late_unit_registration_rebuilds_only_dates_with_output(market, warehouse):
    land_file(
        market,
        "readings",
        [make_reading("LATE", 4, MONDAY), make_reading("LATE", 0, TUESDAY)],
    )
    refresh(warehouse.spark, market, warehouse.folder)
    land_file(market, "units", [make_unit("LATE", "Birch", pulled=THIRD)])
    assert refreshed(warehouse, market) == {MONDAY}


def test_refresh_reads_only_required_raw_partitions(spark, market, warehouse, tmp_path):
    def load_and_refresh(*records):
        land_file(
            market,
            "reading_responses",
            [make_response(list(records), "2026-10-21", pulled=THIRD)],
        )
        load_readings(spark, market, raw_dir, lookback_days=1, today=date(2026, 10, 21))
        return set(map(str, refresh(spark, raw_dir, warehouse.folder)))

    raw_dir = str(tmp_path / "raw")
    import_history(spark, market, raw_dir, READINGS)
    land_file(raw_dir, "units", [make_unit("TRADE", "Alder")])
    land_file(raw_dir, "prices", [])
    refresh(spark, raw_dir, warehouse.folder)
    make_unreadable(
        date_partition_path(table_path(raw_dir, "readings"), date.fromisoformat(MONDAY))
    )
    assert load_and_refresh() == set()
    # Wednesday's response contains a record dated Tuesday, which belongs in Tuesday's partition.
    assert load_and_refresh(record("TRADE", 9, TUESDAY, period=2)) == {TUESDAY}
    daily_df = warehouse.mart("operator_daily").read()
    assert_rows_equal(daily_df.select("daily_output_mwh"), [(5.0,), (15.0,)])


def test_advancing_cutoff_skips_applied_readings_and_register_rewrite(
    spark, market, warehouse
):
    land_file(market, "readings", [make_reading("TRADE", 1, pulled=FIRST)] * 5000)
    land_file(market, "readings", [make_reading("WIND", 9, TUESDAY, pulled=THIRD)])
    refresh(spark, market, warehouse.folder, readings_before=THIRD)
    register_dir = Path(warehouse.path("applied_register"))
    files_before = set(register_dir.iterdir())
    with counting(spark) as metrics:
        assert refreshed(warehouse, market) == {TUESDAY}
    assert 0 < metrics["inputRecords"] < 5000
    assert set(register_dir.iterdir()) == files_before


@pytest.mark.parametrize("by_date", [False, True])
def test_manifest_matches_full_recompute_after_cutoff_change(
    spark, data_dir, out_dir, by_date
):
    edge_cases = [
        ("A", 1, MONDAY),
        ("A", 1, f"{MONDAY} "),
        (None, None, MONDAY),
        ("A", 2, None),
    ]
    rows = [
        make_reading(*args, pulled=pulled_at)
        for args in edge_cases
        for pulled_at in (FIRST, SECOND, SECOND, None)
    ]
    source_dir = data_dir(readings=[*rows, make_reading("B", 3, TUESDAY, pulled=THIRD)])
    if by_date:
        import_history(spark, source_dir, out_dir, READINGS)
        source_dir = out_dir
    manifest = Manifest()
    for cutoff in (SECOND, THIRD, None, SECOND):
        manifest = manifest.renewed(spark, source_dir, "readings", cutoff)
        assert manifest == Manifest().renewed(spark, source_dir, "readings", cutoff)


def test_manifest_detects_late_arriving_pull_when_cutoff_changes(spark, market):
    previous = Manifest().renewed(spark, market, "readings", THIRD)
    assert previous.renewed(spark, market, "readings").changed_dates(previous) == set()
    land_file(market, "readings", [make_reading("WIND", 3, pulled=FIRST)])
    assert previous.renewed(spark, market, "readings").changed_dates(previous) == {
        date(2026, 10, 19)
    }
