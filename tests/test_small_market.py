"""Report tests on a shared market dataset small enough to calculate expected results by hand.

Monday, period 1 (price 10, duplicated): Alder gas 30 and wind 10, Birch gas 40, unnamed trader 20.
Monday, period 2 (null price): Alder wind 20, with both gas units idle.
Tuesday, period 1 (price -5): Birch gas 80, restated from 50, and an interconnector export of 7.
"""

from datetime import date

import pytest

from gridtally.catalog import queries
from tests.compare import assert_rows_equal
from tests.tables import (
    FIRST,
    MONDAY,
    SECOND,
    TUESDAY,
    price,
    make_reading,
    make_sheet_row,
    make_unit,
    write_tables,
)

MON = date.fromisoformat(MONDAY)
TUE = date.fromisoformat(TUESDAY)
TRADING = "TRADING/AGGREGATOR"

EXPECTED = {
    "time_of_day_profile": [
        ("Alder", 1, 40.0, 1, 2 / 3, 80.0),
        ("Alder", 2, 20.0, 1, 1 / 3, 40.0),
        ("Birch", 1, 120.0, 2, 1.0, 120.0),
        (None, 1, 20.0, 1, 1.0, 40.0),
    ],
    "concentration_by_time_of_day": [
        (1, 2, 0.68, 0.36, 1.0, 90.0, 1.5),
        (2, 1, 1.0, 1.0, 1.0, 20.0, 1.0),
    ],
    "fuel_share_daily": [
        (MON, "CCGT", 70.0, 7 / 12, 2, 25 / 49),
        (MON, "WIND", 30.0, 0.25, 1, 1.0),
        (MON, TRADING, 20.0, 1 / 6, 1, 1.0),
        (TUE, "CCGT", 80.0, 1.0, 1, 1.0),
    ],
    "achieved_price_priced_only": [
        (MON, "Alder", 60.0, 40.0, 2 / 3, 400.0, 10.0),
        (MON, "Birch", 40.0, 40.0, 1.0, 400.0, 10.0),
        (MON, None, 20.0, 20.0, 1.0, 200.0, 10.0),
        (TUE, "Birch", 80.0, 80.0, 1.0, -400.0, -5.0),
    ],
    "operator_fuel_portfolio": [
        ("Alder", 60.0, 2, "CCGT", 0.5, 1.0, 0.5),
        ("Birch", 120.0, 1, "CCGT", 1.0, 1.0, 1.0),
        (None, 20.0, 1, TRADING, 1.0, 0.0, 1.0),
    ],
    "unit_capacity_shortfalls": [
        ("B_GAS", "Birch", "CCGT", 100.0, 160.0, 2, 1, 80.0, 0.5),
        ("TRADER", None, TRADING, None, 40.0, 1, 1, 20.0, 1.0),
    ],
    "operator_peer_benchmark": [
        ("Alder", "CCGT", 2, 30.0, 16.0, 1.875, 300.0, 160.0),
        ("Birch", "CCGT", 2, 40.0, 75.0, 8 / 15, 400.0, 750.0),
    ],
    "top_operators_daily": [
        (MON, 1, "Alder", 60.0, 0.5, 0.5),
        (MON, 2, "Birch", 40.0, 1 / 3, 5 / 6),
        (TUE, 1, "Birch", 80.0, 1.0, 1.0),
    ],
    "physical_fuel_view": [
        (MON, 1, "CCGT", 140.0, 0.875),
        (MON, 1, "WIND", 20.0, 0.125),
        (MON, 2, "CCGT", 0.0, 0.0),
        (MON, 2, "WIND", 40.0, 1.0),
        (TUE, 1, "CCGT", 160.0, 1.0),
        (TUE, 1, "WIND", 0.0, 0.0),
    ],
    "fuel_capture_price": [
        ("CCGT", 150.0, 2.0, 2.5, 0.8),
        ("WIND", 10.0, 10.0, 2.5, 4.0),
        (TRADING, 20.0, 10.0, 2.5, 4.0),
    ],
    "negative_price_exposure": [("Birch", 1, 80.0, -400.0, 2 / 3)],
    "interconnector_flows": [(TUE, "FRANCE", 0.0, 7.0, -7.0, 1)],
    "join_key_coverage": [
        ("bmUnit", 11, 0, 10, 0.0, 10 / 11, 10 / 11),
        ("nationalGridBmUnitId", 11, 9, 1, 9 / 11, 0.5, 1 / 11),
    ],
    "load_factor_suppression": [
        ("Alder", "reported", 2, 60.0, 1.0, 4 / 7),
        ("Birch", "reported", 1, 40.0, 0.5, 0.8),
        ("Birch", "above_limit", 1, 80.0, 0.5, 1.6),
        (None, "no_capacity", 1, 20.0, 1.0, None),
    ],
    "lookback_yield": [(6, 1, 2, 2, 0, 0.0, 1.0), (7, 2, 9, 8, 1, 30.0, 1.0)],
    "restatement_impact": [(TUE, "Birch", 1, 50.0, 80.0, 30.0)],
    "check_failures_by_date": [
        ("stage_prices", MON, "not_null", "price_gbp_per_mwh", 1),
        ("operator_revenue", MON, "not_null", "price_gbp_per_mwh", 1),
        ("operator_revenue", MON, "not_null", "estimated_revenue_gbp", 1),
        ("operator_period", MON, "not_null", "lead_party_name", 1),
        ("fuel_mix", MON, "not_null", "lead_party_name", 1),
        ("operator_revenue", MON, "not_null", "lead_party_name", 2),
        ("operator_revenue", MON, "unique", "*", 3),
        ("operator_daily", MON, "not_null", "lead_party_name", 1),
    ],
    "check_offenders": [
        ("stage_prices", "not_null", "price_gbp_per_mwh", MON, 2, None, None),
        ("operator_revenue", "not_null", "price_gbp_per_mwh", MON, 2, "Alder", None),
        (
            "operator_revenue",
            "not_null",
            "estimated_revenue_gbp",
            MON,
            2,
            "Alder",
            None,
        ),
        ("operator_period", "not_null", "lead_party_name", MON, 1, None, None),
        ("fuel_mix", "not_null", "lead_party_name", MON, 1, None, None),
        *[("operator_revenue", "not_null", "lead_party_name", MON, 1, None, None)] * 2,
        *[
            ("operator_revenue", "unique", "*", MON, 1, name, 2.0)
            for name in ("Alder", "Birch", None)
        ],
        ("operator_daily", "not_null", "lead_party_name", MON, None, None, None),
    ],
    "load_factor_by_fuel": [
        ("CCGT", 2, 1, 1.15, 1.0, 1.15),
        ("WIND", 2, 0, 0.3, 0.3, 0.3),
        (TRADING, 0, 1, None, None, None),
    ],
    "unit_daily_utilisation": [
        ("A_GAS", MON, 2, 1, 30.0, 40.0, 1.5, 0.75),
        ("A_WIND", MON, 2, 2, 30.0, 100.0, 0.3, 0.3),
        ("B_GAS", MON, 2, 1, 40.0, 100.0, 0.8, 0.4),
        ("B_GAS", TUE, 1, 1, 80.0, 100.0, None, None),
        ("TRADER", MON, 1, 1, 20.0, None, None, None),
        ("LINK", TUE, 1, 0, 0.0, 100.0, None, 0.0),
    ],
    "operator_head_to_head": [("Alder", "Birch", 1, 1, 1, -0.5)],
    "output_drilldown": [
        ("total", None, None, None, 200.0, 4),
        ("week", MON, None, None, 200.0, 4),
        ("week_fuel", MON, "CCGT", None, 150.0, 2),
        ("week_fuel", MON, "WIND", None, 30.0, 1),
        ("week_fuel", MON, TRADING, None, 20.0, 1),
        ("week_operator", MON, None, "Alder", 60.0, 2),
        ("week_operator", MON, None, "Birch", 120.0, 1),
        ("week_operator", MON, None, None, 20.0, 1),
        ("week_fuel_operator", MON, "CCGT", "Alder", 30.0, 1),
        ("week_fuel_operator", MON, "WIND", "Alder", 30.0, 1),
        ("week_fuel_operator", MON, "CCGT", "Birch", 120.0, 1),
        ("week_fuel_operator", MON, TRADING, None, 20.0, 1),
    ],
    "unit_register_reconciliation": [
        ("A_GAS", "matched", "Alder", 2, 30.0, 0.0, MON, MON),
        ("A_WIND", "matched", "Alder", 2, 30.0, 0.0, MON, MON),
        ("B_GAS", "matched", "Birch", 3, 120.0, 1.0, MON, TUE),
        ("TRADER", "matched", None, 1, 20.0, 0.0, MON, MON),
        ("LINK", "matched", "Cable", 1, 0.0, 7.0, TUE, TUE),
        ("SHOP", "unregistered", None, 1, 9.0, 0.0, MON, MON),
    ],
    "grain_violations": [
        ("stage_prices", MON, 1, None, 2),
        *[("operator_revenue", MON, 1, name, 2) for name in ("Alder", "Birch", None)],
    ],
    "raw_store_compaction": [(MON, 1, FIRST, 8, 0, 0), (TUE, 2, SECOND, 1, 2, 1)],
    "warehouse_build": [
        row
        for mart, monday_rows, monday_mwh, failed_checks in [
            ("operator_period", 4, 120.0, 1),
            ("fuel_mix", 5, 120.0, 1),
            ("national_period", 2, 120.0, 0),
            ("operator_revenue", 7, 220.0, 4),
            ("operator_daily", 3, 120.0, 1),
        ]
        for row in [
            (mart, MON, monday_rows, monday_mwh, failed_checks),
            (mart, TUE, 1, 80.0, failed_checks),
        ]
    ],
    "publish_summary": [
        ("operator_daily", 1, 4, 4, 3, 1, 0, MONDAY, TUESDAY),
        ("fuel_mix", 0, 6, 6, 6, 0, 0, MONDAY, TUESDAY),
    ],
    "publish_preview": [
        (TUESDAY, "Birch", "daily_output_mwh", 50.0, 80.0),
        (TUESDAY, "Birch", "avg_load_factor", 1.0, None),
        (TUESDAY, "Birch", "daily_revenue_gbp", None, -400.0),
    ],
}


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    published_row = {
        "settlement_date": TUESDAY,
        "lead_party_name": "Birch",
        "daily_output_mwh": "50",
        "peak_active_units": "1.0",
        "peak_capacity_mw": "1e2",
        "avg_load_factor": "1",
        "active_periods": "1",
        "daily_revenue_gbp": "#REF!",
        "avg_price_achieved": "-5",
    }
    return write_tables(
        tmp_path_factory.mktemp("small"),
        readings=[
            make_reading("A_GAS", 30, nationalGridBmUnitId="GAS-1"),
            make_reading("A_WIND", 10),
            make_reading("B_GAS", 40),
            make_reading("TRADER", 20),
            make_reading("SHOP", 9, nationalGridBmUnitId="SHOP-1"),
            make_reading("A_WIND", 20, period=2),
            make_reading("A_GAS", 0, period=2),
            make_reading("B_GAS", -1, period=2),
            make_reading("B_GAS", 50, TUESDAY),
            make_reading("B_GAS", 80, TUESDAY, pulled=SECOND),
            make_reading("LINK", -7, TUESDAY),
        ],
        units=[
            make_unit("A_GAS", "Alder", capacity="40", nationalGridBmUnit="GAS-1"),
            make_unit("A_WIND", "Alder", fuel="WIND"),
            make_unit("B_GAS", "Birch"),
            make_unit("TRADER", None, capacity=None, fuel=None),
            make_unit("LINK", "Cable", fuel="INTFR", interconnectorId="FRANCE"),
        ],
        prices=[
            *[price(10)] * 2,
            price(None, period=2),
            price(8, period=3),
            price(-5, TUESDAY),
        ],
        sheet_operator_daily=[make_sheet_row("sheet_operator_daily", **published_row)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, market, name):
    assert_rows_equal(queries()[name](spark, market), EXPECTED[name])


def test_settlement_gaps_include_every_period_missing_readings_or_price(spark, market):
    partial_gaps = [(MON, 2, True, False), (MON, 3, False, True)]
    full_gaps = [(MON, period, False, False) for period in range(4, 49)]
    full_gaps += [(TUE, period, False, False) for period in range(2, 49)]
    assert_rows_equal(
        queries()["settlement_gaps"](spark, market), partial_gaps + full_gaps
    )
