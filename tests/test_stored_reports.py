"""Tests for reports and dashboard views computed from the stored marts."""

import inspect
from datetime import date

import pytest

from gridtally.catalog import queries
from gridtally.plans.models import Models
from gridtally.publishing.dashboard import refresh_views
from gridtally.sources.schemas import MART_SCHEMAS
from gridtally.sources.stores import date_partition_path
from gridtally.sources.tables import table_path
from gridtally.warehouse.store import Warehouse
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.market import generate_edge_case_market
from tests.tables import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    make_unreadable,
    price,
    make_reading,
    make_unit,
    write_tables,
)

TOPICS = ("analytics", "quality", "identity", "learning")
REPORTS = {
    name: query
    for name, query in queries(*TOPICS).items()
    if "warehouse_dir" in inspect.signature(query).parameters
}
DATE_RANGE = {"from_date": date(2026, 3, 27), "to_date": date(2026, 3, 31)}


@pytest.fixture(scope="module")
def stored(spark, awkward_dir, tmp_path_factory):
    """Return the paths of a populated warehouse and a copy of its input data with no readings."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("marts")))
    warehouse.store_all(Models(spark, awkward_dir))
    no_readings_dir = write_tables(
        tmp_path_factory.mktemp("rest"),
        **generate_edge_case_market() | {"readings": []}
    )
    return warehouse.folder, no_readings_dir


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_stored_marts_matches_report_from_raw_readings(
    spark, awkward_dir, stored, name
):
    warehouse_dir, no_readings_dir = stored
    actual = REPORTS[name](
        spark, no_readings_dir, warehouse_dir=warehouse_dir, **DATE_RANGE
    ).toArrow()
    assert actual.num_rows
    assert_rows_equal(actual, REPORTS[name](spark, awkward_dir, **DATE_RANGE))


def test_date_range_filter_uses_inclusive_bounds(spark, awkward_dir):
    expected_sql = "FROM operator_share WHERE settlement_date BETWEEN '2026-03-27' AND '2026-03-31'"
    assert_matches_sql(
        REPORTS["operator_share"](spark, awkward_dir, **DATE_RANGE),
        awkward_dir,
        expected_sql,
    )


def test_dashboard_views_match_expected_rows_and_survive_failed_refresh(
    spark, data_dir, out_dir, tmp_path
):
    output = [
        ("A", 30, MONDAY),
        ("B", 10, MONDAY),
        ("A", 20, TUESDAY),
        ("A", 99, WEDNESDAY),
    ]
    input_dir = data_dir(
        readings=[make_reading(*args) for args in output],
        units=[
            make_unit("A", "Alder"),
            make_unit("B", None, capacity=None, fuel="WIND"),
        ],
        prices=[price(2), price(2)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "marts"))
    warehouse.store_all(Models(spark, input_dir))
    for name in MART_SCHEMAS:
        make_unreadable(
            date_partition_path(warehouse.path(name), date.fromisoformat(WEDNESDAY))
        )
    date_bounds = date.fromisoformat(MONDAY), date.fromisoformat(TUESDAY)
    expected = [
        ("operator_output", "Alder", None, 50.0, 2),
        ("operator_output", None, None, 10.0, 1),
        ("load_factor", "Alder", None, 0.5, 2),
        ("load_factor", None, None, None, 1),
        ("market_value", "Alder", None, 120.0, 1),
        ("market_value", None, None, 40.0, 1),
        ("fuel_mix", "CCGT", 1, 50.0, 2),
        ("fuel_mix", "WIND", 1, 10.0, 1),
        ("national_output", None, 1, 30.0, 2),
        ("concentration", None, 1, 0.8125, 2),
    ]
    assert_rows_equal(
        refresh_views(spark, warehouse.folder, out_dir, *date_bounds), expected
    )
    with pytest.raises(FileNotFoundError):
        refresh_views(spark, input_dir, out_dir, *date_bounds)
    assert_rows_equal(
        spark.read.parquet(table_path(out_dir, "dashboard_views")), expected
    )
