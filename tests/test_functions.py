from datetime import date

import pytest
from pyspark.sql.functions import col

from gridtally.functions import calendar, fuels, metrics, parsing
from gridtally.functions.names import name_words
from gridtally.session import setting
from gridtally.sources.schemas import INT
from tests.tables import parse_utc, create_df


def assert_function_outputs(spark, function, schema: str, cases: dict):
    """Assert that a column function maps each input in `cases` to its expected value."""
    df = create_df(
        spark, schema, [key if isinstance(key, tuple) else (key,) for key in cases]
    )
    actual = df.select(function(*map(col, df.columns))).toArrow()[0].to_pylist()
    assert dict(zip(cases, actual, strict=True)) == cases


def test_to_number_accepts_only_decimal_and_scientific_notation(spark):
    valid = {"7": 7.0, " 7 ": 7.0, "-3": -3.0, "+.5": 0.5, "2.": 2.0, "1.2e1": 12.0}
    invalid = (
        None,
        "",
        " ",
        "nan",
        "inf",
        "1e999",
        "1,204.5",
        "12 MWh",
        "12d",
        "0x1p3",
        "7\n",
        "٧",
    )
    assert_function_outputs(
        spark, parsing.to_number, "text string", valid | dict.fromkeys(invalid)
    )


def test_to_integer_rejects_fractions_and_overflow(spark):
    cases = {
        "7": 7,
        "7.0": 7,
        "1.2e1": 12,
        "7.5": None,
        "3000000000": None,
        "#REF!": None,
    }
    assert_function_outputs(
        spark, lambda text: parsing.to_integer(text, INT), "text string", cases
    )


def test_to_iso_date_requires_valid_complete_date(spark):
    invalid = ("2026", "2026-1-5", "2026-02-30", "2026-10-25T00:00", " 2026-10-25")
    cases = {"2026-10-25": date(2026, 10, 25)} | dict.fromkeys(invalid)
    assert_function_outputs(spark, parsing.to_iso_date, "text string", cases)


def test_to_epoch_seconds_requires_valid_complete_timestamp(spark):
    invalid = (
        "1970-01-02 00:00:01",
        "1970-01-02T24:00:00",
        "1970-01-02T00:00:01+01:00",
        "soon",
    )
    cases = {
        "1970-01-02T00:00:01": 86401,
        "1970-01-02T00:00:01Z": 86401,
    } | dict.fromkeys(invalid)
    assert_function_outputs(spark, parsing.to_epoch_seconds, "text string", cases)


@pytest.mark.parametrize("zone", ["UTC", "Europe/London", "America/Los_Angeles"])
def test_settlement_periods_use_london_time_in_any_session_time_zone(spark, zone):
    dst_start = date(2026, 3, 29)
    summer_day = date(2026, 7, 1)
    dst_end = date(2026, 10, 25)
    start_times = {
        (dst_start, 1): parse_utc("2026-03-29T00:00"),
        (dst_start, 46): parse_utc("2026-03-29T22:30"),
        (summer_day, 1): parse_utc("2026-06-30T23:00"),
        (dst_end, 50): parse_utc("2026-10-25T23:30"),
    }
    local_times = {
        (dst_start, 3): "02:00",
        (dst_end, 3): "01:00",
        (dst_end, 5): "01:00",
        (dst_end, 50): "23:30",
    }

    def get_period_start(day, period):
        return calendar.half_hour_start(calendar.half_hour_number(day, period))

    with setting(spark, "spark.sql.session.timeZone", zone):
        assert_function_outputs(
            spark,
            calendar.periods_in_day,
            "day date",
            {dst_start: 46, summer_day: 48, dst_end: 50},
        )
        assert_function_outputs(
            spark, get_period_start, "day date, period int", start_times
        )
        assert_function_outputs(
            spark,
            lambda *cols: calendar.local_clock(get_period_start(*cols)),
            "d date, p int",
            local_times,
        )


def test_weeks_start_on_monday(spark):
    monday = date(2026, 10, 19)
    cases = {
        monday: monday,
        date(2026, 10, 25): monday,
        date(2026, 10, 26): date(2026, 10, 26),
    }
    assert_function_outputs(spark, calendar.week_start, "day date", cases)


def test_fuel_bucket_falls_back_to_operator_name_when_fuel_is_null(spark):
    cases = {
        ("WIND", "Dune Interconnector Ltd"): "WIND",
        ("", "Dune Ltd"): "",
        (None, "Dune INTERCONNECTORS"): "INTERCONNECTOR",
        (None, "Dune Market Coupling"): "INTERCONNECTOR",
        (None, "Dune Market  Coupling"): "TRADING/AGGREGATOR",
        (None, None): "TRADING/AGGREGATOR",
    }
    assert_function_outputs(spark, fuels.fuel_bucket, "fuel string, name string", cases)


def test_is_physical_excludes_interconnectors_and_trading(spark):
    non_physical = ("INTFR", "INTERCONNECTOR", "TRADING/AGGREGATOR", "UNCLASSIFIED")
    cases = {"CCGT": True, "intertidal": True} | dict.fromkeys(non_physical, False)
    assert_function_outputs(spark, fuels.is_physical, "fuel string", cases)


def test_load_factor_is_null_for_missing_or_implausible_capacity(spark):
    invalid = [(15.1, 10.0), (5.0, 0.0), (5.0, -10.0), (5.0, None)]
    cases = {(5.0, 10.0): 0.5, (15.0, 10.0): 1.5} | dict.fromkeys(invalid)
    assert_function_outputs(
        spark, metrics.load_factor, "output double, capacity double", cases
    )


def test_name_words_lowercases_and_strips_accents_qualifiers_and_legal_suffixes(spark):
    # The company names are fictional.
    cases = {
        "ALDER Énergie Øst S.à r.l. ": ["alder", "energie", "ost"],
        'Birch Peaking, "North" & Co.': ["birch", "peaking", "north"],
        "Cedar Wind\n(in administration)": ["cedar", "wind"],
        "Dune Ltd, acting for Elm LLP": ["dune"],
        "": [],
    }
    assert_function_outputs(spark, name_words, "name string", cases)
