"""Boundary tests for the raw value, response and cell audits, with hand-calculated expected results."""

from datetime import date, timedelta
from itertools import pairwise

import pytest

from gridtally.catalog import queries
from tests.compare import assert_rows_equal
from tests.tables import (
    FIRST,
    MONDAY,
    SECOND,
    TUESDAY,
    parse_utc,
    price,
    make_reading,
    record,
    make_response,
    make_sheet_row,
    make_unit,
)

MON = date.fromisoformat(MONDAY)
TUE = date.fromisoformat(TUESDAY)
LONG_DAY = date(2026, 10, 25)


@pytest.fixture
def run(spark, data_dir):
    """Return a function that runs a named query on tables given as lists of rows."""
    return lambda name, **tables: queries()[name](spark, data_dir(**tables))


def test_end_time_check_applies_first_matching_rule(run):
    # During BST, Monday's first period ends at 23:30 UTC on Sunday.
    end_times = [
        ("A", MONDAY, 1, "2026-10-18T23:30:00"),
        ("A", MONDAY, 1, "2026-10-18T23:30:00Z"),
        ("A", MONDAY, 1, "2026-10-19T00:30:00"),
        ("A", MONDAY, 1, "2026-10-19T00:30:01"),
        ("A", MONDAY, 1, "2026-10-18 23:30:00"),
        ("B", MONDAY, 1, "2026-02-30T00:00:00"),
        ("A", MONDAY, 48, None),
        ("A", MONDAY, 49, None),
        ("B", MONDAY, 0, "2026-10-18T23:00:00"),
        ("A", str(LONG_DAY), 50, "2026-10-26T00:00:00"),
    ]
    readings = [
        make_reading(unit_id, 1, day, n, halfHourEndTime=end)
        for unit_id, day, n, end in end_times
    ]
    expected = [
        (MON, "match", 2, 1),
        (MON, "hour_ahead", 1, 1),
        (MON, "other", 1, 1),
        (MON, "unreadable", 2, 2),
        (MON, "missing", 1, 1),
        (MON, "bad_period", 2, 2),
        (LONG_DAY, "match", 1, 1),
    ]
    assert_rows_equal(run("end_time_check", readings=readings), expected)


def test_calendar_is_contiguous_across_dst_end_without_readings(run):
    readings = [make_reading("A", 1, "2026-10-24"), make_reading("A", 1, "2026-10-26")]
    rows = (
        run("settlement_calendar", readings=readings)
        .sort("start_time")
        .toArrow()
        .to_pylist()
    )
    assert [row["periods_in_day"] for row in rows] == [48] * 48 + [50] * 50 + [48] * 48
    assert rows[0]["start_time"] == parse_utc("2026-10-23T23:00")
    assert all(
        row["end_time"] == next_row["start_time"] for row, next_row in pairwise(rows)
    )
    assert [row["local_start"] for row in rows[50:55]] == ["01:00", "01:30"] * 2 + [
        "02:00"
    ]


def test_null_profile_treats_empty_string_and_zero_as_non_null(run):
    readings = [make_reading("A", 0, psrType=""), *[make_reading("A", None)] * 3]
    readings.append(
        make_reading("A", None, pulled=parse_utc("2026-10-24T23:30"), psrType="Wind")
    )
    profile = run("raw_null_profile", readings=readings)
    expected = [
        ("readings", FIRST.date(), "quantity", 4, 3, 0.75),
        ("readings", FIRST.date(), "psrType", 4, 3, 0.75),
        ("readings", date(2026, 10, 24), "quantity", 1, 1, 1.0),
        ("readings", date(2026, 10, 24), "psrType", 1, 0, 0.0),
    ]
    assert_rows_equal(profile.where("column_name IN ('quantity', 'psrType')"), expected)


def test_provider_is_live_if_any_price_is_nonzero(run):
    prices = [
        price(value, period=n, provider="ONE") for n, value in [(1, 0), (1, 0), (2, -3)]
    ]
    prices += [price(value, provider="one") | {"volume": None} for value in (0, None)]
    expected = [
        (MON, "ONE", 3, 2, 0, 2, 750.0, True),
        (MON, "one", 2, 1, 1, 1, None, False),
    ]
    assert_rows_equal(run("price_provider_health", prices=prices), expected)


def test_price_response_uses_inclusive_price_bounds_and_requires_48_observations(run):
    price_by_period = dict(enumerate([-200, 500, *range(46)], 1))
    prices = [price(value, period=n) for n, value in price_by_period.items()] + [
        price(501, TUESDAY)
    ]
    readings = [make_reading(unit_id, 7, TUESDAY) for unit_id in "ABC"]
    for n, value in price_by_period.items():
        outputs = {"A": 300 + value, "B": 5, "C": n - 1}
        readings += [
            make_reading(unit_id, mwh, period=n) for unit_id, mwh in outputs.items()
        ]
    units = [make_unit("A", "Alder"), make_unit("B", "Birch"), make_unit("C", "Cedar")]
    result = run(
        "operator_price_response", readings=readings, units=units, prices=prices
    )
    assert_rows_equal(
        result, [("Alder", 48, 2.0, 600.0, 1.0), ("Birch", 48, 0.0, 10.0, None)]
    )


def test_field_inventory_lists_paths_and_types_from_valid_responses_only(run):
    responses = [
        make_response(
            '[{"a": {"b": 1, "c": {}}, "A": [1]}, {"a": {"b": "1"}, "d": null}]'
        ),
        make_response('{"data": [{"a": {"b": 2.5}, "d": true}]}', pulled=SECOND),
        make_response('[{"refused": 1}]', status=500),
        make_response('[{"mixed": 1}, 2]'),
    ]
    expected = [
        ("units", "a.b", "number", 2, FIRST, SECOND),
        ("units", "a.b", "string", 1, FIRST, FIRST),
        ("units", "A", "list", 1, FIRST, FIRST),
        ("units", "d", "null", 1, FIRST, FIRST),
        ("units", "d", "boolean", 1, SECOND, SECOND),
    ]
    assert_rows_equal(run("feed_field_inventory", unit_responses=responses), expected)


def test_spillover_price_is_recovered_only_if_missing_from_own_date_responses(run):
    spillover_prices = [
        price(None, TUESDAY),
        price("-4", TUESDAY),
        price(6, TUESDAY, 2),
    ]
    responses = [
        make_response(
            [*spillover_prices, price(1, provider="OTHER")], MONDAY, pulled=SECOND
        ),
        make_response([price(9, TUESDAY, 2)], TUESDAY),
    ]
    expected = [(TUE, 1, -4.0, SECOND, True), (TUE, 2, 6.0, SECOND, False)]
    assert_rows_equal(
        run("price_spillover_recovery", price_responses=responses), expected
    )


def test_request_plan_counts_only_responses_pulled_today(run):
    records = [record("A", 1)]
    oldest_date = SECOND.date() - timedelta(24)
    responses = [
        make_response(records * 2, period=1, pulled=SECOND),
        make_response([], period=2, pulled=SECOND),
        make_response(records, period=3, pulled=SECOND),
        make_response(records, period=3, pulled=SECOND, status=None),
        make_response(records, period=4),
        make_response(records, period=49, pulled=SECOND),
        make_response(records, str(oldest_date), pulled=SECOND),
        make_response(records, str(oldest_date - timedelta(1)), pulled=SECOND),
    ]
    plan = run("request_plan", reading_responses=responses)
    attempted = [
        (MON, 1, 1, 2, "done"),
        (MON, 2, 1, 0, "empty"),
        (MON, 3, 2, 1, "failed"),
    ]
    assert_rows_equal(
        plan.where("state != 'missing'"), [*attempted, (oldest_date, 1, 1, 1, "done")]
    )
    assert plan.count() == 24 * 48 + 50


def test_cell_audit_counts_numeric_blank_and_unparseable_cells(run):
    texts = ["-3", " 3.0 ", "1.2e1", "", "  ", "nan", "inf", "1,204.5", "12 MWh"]
    sheet_rows = [
        make_sheet_row("sheet_fuel_mix", fuel_output_mwh=text) for text in texts
    ]
    expected = [
        ("fuel_mix", "fuel_output_mwh", 3, 2, 4, -3.0, 12.0, sheet_rows[5]["row_no"]),
        ("fuel_mix", "settlement_period", 0, 9, 0, None, None, None),
        ("fuel_mix", "active_units", 0, 9, 0, None, None, None),
    ]
    assert_rows_equal(
        run("sheet_cell_audit", sheet_fuel_mix=sheet_rows).where("tab = 'fuel_mix'"),
        expected,
    )


def test_publish_normalises_period_keys_and_keeps_existing_keys_on_refreshed_dates(run):
    key = {"settlement_date": MONDAY, "lead_party_name": "Alder", "fuel_type": "CCGT"}
    stored = [("1.0", "99"), ("7", "1"), (" 7 ", "2"), ("7.5", "3"), ("", "nan")]
    sheet_rows = [
        make_sheet_row(
            "sheet_fuel_mix", **key, settlement_period=period, fuel_output_mwh=mwh
        )
        for period, mwh in stored
    ]
    market = {"readings": [make_reading("A", 5)], "units": [make_unit("A", "Alder")]}
    expected = [
        (MONDAY, 1, "Alder", "CCGT", 5.0, 1),
        (MONDAY, 7, "Alder", "CCGT", 2.0, None),
        (MONDAY, None, "Alder", "CCGT", None, None),
    ]
    assert_rows_equal(
        run("publish_fuel_mix", sheet_fuel_mix=sheet_rows, **market), expected
    )
