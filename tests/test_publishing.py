import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridtally import daily
from gridtally.plans.models import Models
from gridtally.publishing import editions
from gridtally.publishing.editions import PublishedTab, publish_tabs
from gridtally.publishing.exports import EXPORTED_MARTS
from gridtally.publishing.queries import (
    daily_run,
    export_marts_csv,
    publish_operator_daily,
)
from gridtally.publishing.tabs import FUEL_MIX, TABS
from gridtally.session import setting
from gridtally.sources import files
from gridtally.sources.csv_files import read_csv
from gridtally.sources.schemas import INPUT_SCHEMAS, MART_SCHEMAS, NAME
from gridtally.sources.stores import date_partition_path
from gridtally.sources.tables import table_path
from gridtally.warehouse.store import Warehouse
from tests.compare import assert_matches_sql, assert_rows_equal, run_sql
from tests.stops import stopping
from tests.tables import (
    create_df,
    land_file,
    make_unreadable,
    make_reading,
    make_sheet_row,
    make_unit,
)

ONE, TWO = date(2026, 10, 1), date(2026, 10, 2)

# SQL for the rows the daily job is expected to load, matching the raw table schemas.
LOADED_TABLE_SQL = {
    "units": "FROM ingest_units",
    "readings": """
        SELECT settlement_date::VARCHAR, settlement_period, record ->> 'bmUnit', NULL, quantity,
            NULL, NULL, pulled_at
        FROM winning_records WHERE feed = 'readings' AND request_date BETWEEN today - 24 AND today
    """,
    "prices": """
        SELECT settlement_date::VARCHAR, settlement_period, record ->> 'dataProvider', price,
            volume, pulled_at
        FROM winning_records WHERE feed = 'prices' AND request_date BETWEEN today - 24 AND today
    """,
}


@pytest.fixture
def tab(spark, out_dir):
    return PublishedTab(spark, FUEL_MIX, out_dir)


def publish(tab, *rows):
    mart_df = create_df(tab.spark, MART_SCHEMAS["fuel_mix"].toDDL(), rows)
    return tab.publish(mart_df, FUEL_MIX.sheet(tab.spark, tab.tabs_dir))


def list_csv_files(*folders) -> list[Path]:
    return [path for folder in folders for path in sorted(Path(folder).glob("*.csv"))]


def read_csv_rows(*folders) -> list[dict]:
    """Read all CSV rows from the given folders in file order, using Python's csv module."""
    rows = []
    for path in list_csv_files(*folders):
        with path.open(encoding="utf-8", newline="") as file:
            rows += csv.DictReader(file)
    return rows


def test_csv_export_overwrites_previous_export_and_matches_marts(
    spark, sample_dir, awkward_dir, out_dir
):
    export_marts_csv(spark, sample_dir("sf0.001"), export_dir=out_dir)
    summary_df = export_marts_csv(spark, awkward_dir, export_dir=out_dir)
    expected = []
    for name in EXPORTED_MARTS:
        csv_dir = f"{out_dir}/{name}"
        assert_matches_sql(
            read_csv(spark, csv_dir, MART_SCHEMAS[name]), awkward_dir, f"FROM {name}"
        )
        mart = run_sql(awkward_dir, f"FROM {name}").to_pydict()
        operators = mart.get(NAME, [])
        output_mwh = next(
            values for column, values in mart.items() if column.endswith("output_mwh")
        )
        counts = (
            len(read_csv_rows(csv_dir)),
            len(set(operators) - {None}),
            operators.count(None),
        )
        expected.append((name, ",".join(mart), *counts, sum(output_mwh)))
    assert_rows_equal(summary_df, expected)


def test_publish_sorts_by_key_nulls_last_and_writes_nulls_as_empty_cells(tab):
    keys = [
        (TWO, 1, "Alder"),
        (ONE, 10, None),
        (ONE, 10, 'Birch, "North"'),
        (ONE, 9, "Cedar"),
    ]
    publish(tab, *[(*key, "WIND", None, 1) for key in keys])
    assert [list(row.values()) for row in read_csv_rows(*tab.current_folders())] == [
        ["2026-10-01", "9", "Cedar", "WIND", "", "1"],
        ["2026-10-01", "10", 'Birch, "North"', "WIND", "", "1"],
        ["2026-10-01", "10", "", "WIND", "", "1"],
        ["2026-10-02", "1", "Alder", "WIND", "", "1"],
    ]


def test_publish_upserts_rows_and_preserves_history(tab):
    existing = (ONE, 1, "Alder", "WIND", 1.0, 1)
    restated = (TWO, 1, None, "WIND", 2.5, 2)
    publish(tab, existing)
    publish(tab, (TWO, 1, None, "WIND", 9.0, 1))
    metrics = publish(tab, restated)
    assert_rows_equal(
        tab.read(), [(str(day), *rest) for day, *rest in (existing, restated)]
    )
    assert list(metrics.values()) == [2, 1, 2, 0, 1, 1, "2026-10-01", "2026-10-02"]


def test_uncommitted_tab_version_is_ignored(tab):
    rows = [(ONE, period, "Alder", "WIND", 1.0, 1) for period in (1, 2, 3, 4)]
    publish(tab, rows[0])
    publish(tab, rows[1])
    with stopping(editions, "write_csv", after=True):
        publish(tab, rows[2])
    assert_rows_equal(tab.read().select("settlement_period"), [(1,), (2,)])
    publish(tab, rows[3])
    assert_rows_equal(tab.read().select("settlement_period"), [(1,), (2,), (4,)])


def test_tab_stays_sorted_across_partitions_and_files_with_malformed_dates(
    spark, tab, data_dir
):
    days = [
        "2026-10-01",
        "2026-10-01 x",
        "2026-10-0",
        "2026-10-0x",
        "2026-10-1",
        "2026-10-10",
    ]
    days += [
        "2026/10/01",
        "2026,10",
        "20261001",
        "01/10/2026",
        " 2026",
        "today",
        "été",
        "*/..",
    ]
    keys = [
        (day, str(period)) for day in [*sorted(days), ""] for period in range(1, 49)
    ]
    rows = [
        make_sheet_row("sheet_fuel_mix", settlement_date=day, settlement_period=period)
        for day, period in keys
    ]
    history = FUEL_MIX.sheet(spark, data_dir(sheet_fuel_mix=rows[::-1]))
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        tab.publish(create_df(spark, MART_SCHEMAS["fuel_mix"].toDDL(), []), history)
    assert [
        tuple(row.values())[:2] for row in read_csv_rows(*tab.current_folders())
    ] == keys
    assert tab.read().count() == len(keys)


def test_publish_does_not_read_or_rewrite_unchanged_dates(tab):
    publish(tab, (ONE, 1, "Alder", "WIND", 1.0, 1), (TWO, 1, "Alder", "WIND", 2.0, 1))
    unchanged_file, _ = list_csv_files(*tab.current_folders())
    content = unchanged_file.read_bytes()
    unchanged_file.write_bytes(bytes(len(content)))
    metrics = publish(tab, (TWO, 1, "Alder", "WIND", 3.0, 1))
    assert list(metrics.values()) == [2, 1, 2, 0, 1, 1, "2026-10-01", "2026-10-02"]
    assert list_csv_files(*tab.current_folders())[0] == unchanged_file
    unchanged_file.write_bytes(content)
    assert_rows_equal(tab.read().select("fuel_output_mwh"), [(1.0,), (3.0,)])


def test_manually_edited_date_moves_row_without_data_loss(spark, tab):
    publish(tab, (ONE, 1, "Alder", "WIND", 1.0, 1), (TWO, 2, "Alder", "WIND", 2.0, 1))
    _, edited_file = list_csv_files(*tab.current_folders())
    files.write_text(
        spark, str(edited_file), edited_file.read_text().replace(str(TWO), str(ONE))
    )
    publish(tab, (TWO, 3, "Alder", "WIND", 3.0, 1))
    actual_df = tab.read().select("settlement_date", "settlement_period")
    assert_rows_equal(actual_df, [(str(ONE), 1), (str(ONE), 2), (str(TWO), 3)])


def test_incremental_publish_merges_only_changed_dates_after_interruption(
    spark, data_dir, tmp_path
):
    readings = [make_reading("A", 1, str(ONE)), make_reading("A", 2, str(TWO))]
    input_dir = data_dir(readings=readings, units=[make_unit("A", "Alder")])
    warehouse = Warehouse(spark, str(tmp_path / "marts"))
    tabs_dir = str(tmp_path / "tabs")
    warehouse.store_all(Models(spark, input_dir))
    publish_tabs(warehouse, tabs_dir, changed_only=True)
    land_file(input_dir, "readings", [make_reading("A", 5, str(TWO))])
    warehouse.store_all(Models(spark, input_dir, {TWO}), {TWO})
    for tab_spec in TABS:
        make_unreadable(date_partition_path(warehouse.path(tab_spec.name), ONE))
    with stopping(editions, "write_csv", after=True):
        publish_tabs(warehouse, tabs_dir, changed_only=True)
    for expected_fresh_rows in (1, 0):
        metrics = publish_tabs(warehouse, tabs_dir, changed_only=True)["fuel_mix"]
        assert (metrics["fresh_rows"], metrics["combined_rows"]) == (
            expected_fresh_rows,
            2,
        )
        published_df = PublishedTab(spark, FUEL_MIX, tabs_dir).read()
        assert_rows_equal(published_df.select("fuel_output_mwh"), [(1.0,), (5.0,)])


def test_publish_is_idempotent(spark, awkward_dir, out_dir):
    publish_operator_daily(spark, awkward_dir, tabs_dir=out_dir)
    republished_df = publish_operator_daily(spark, awkward_dir, tabs_dir=out_dir)
    assert_matches_sql(republished_df, awkward_dir, "FROM publish_operator_daily")


def assert_tabs_match_landed_data(spark, landing_dir, out_dir, data_dir):
    tables = {
        name: run_sql(landing_dir, sql)
        .rename_columns(INPUT_SCHEMAS[name].names)
        .to_pylist()
        for name, sql in LOADED_TABLE_SQL.items()
    }
    for name in (f"sheet_{tab_spec.name}" for tab_spec in TABS):
        tables[name] = pq.read_table(table_path(landing_dir, name)).to_pylist()
    loaded_dir = data_dir(**tables)
    for tab_spec in TABS:
        published_df = PublishedTab(spark, tab_spec, f"{out_dir}/tabs").read()
        assert_matches_sql(published_df, loaded_dir, f"FROM publish_{tab_spec.name}")


def test_daily_run_publishes_landed_data(spark, sample_dir, data_dir, out_dir):
    daily_run(spark, sample_dir("sf0.01"), out_dir=out_dir)
    assert_tabs_match_landed_data(spark, sample_dir("sf0.01"), out_dir, data_dir)


def test_daily_run_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, data_dir, out_dir
):
    for module, function_name in [(daily, "load_readings"), (editions, "write_csv")]:
        with stopping(module, function_name, after=True):
            daily_run(spark, awkward_dir, out_dir=out_dir)
    for _ in range(2):
        daily_run(spark, awkward_dir, out_dir=out_dir)
        assert_tabs_match_landed_data(spark, awkward_dir, out_dir, data_dir)
