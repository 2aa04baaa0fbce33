"""Tests for mart business rules, using datasets small enough to verify by hand."""

import pytest

from gridtally.plans.models import Models
from gridtally.quality.checks import Checks, InRange, NotNull
from gridtally.quality.suite import CHECKS, run_checks
from gridtally.sources.schemas import MART_SCHEMAS, NAME, PARTY
from tests.compare import assert_rows_equal
from tests.tables import (
    FIRST,
    SECOND,
    THIRD,
    TUESDAY,
    create_df,
    price,
    make_reading,
    make_unit,
)


@pytest.fixture
def models(spark, data_dir):
    return lambda **tables: Models(spark, data_dir(**tables))


def test_marts_match_declared_schemas(models):
    for name, df in models().pick(MART_SCHEMAS).items():
        assert df.schema.simpleString() == MART_SCHEMAS[name].simpleString()


def test_load_factor_is_one_at_full_capacity(models):
    marts = models(
        readings=[make_reading("A", 300)], units=[make_unit("A", "Alder", "600")]
    )
    assert_rows_equal(
        marts.operator_period.select("total_output_mw", "load_factor"), [(600.0, 1.0)]
    )


def test_aggregator_has_output_but_null_load_factor(models):
    marts = models(
        readings=[make_reading("A", 30)], units=[make_unit("A", "Alder", "10", None)]
    )
    assert_rows_equal(
        marts.operator_period.select("total_output_mwh", "load_factor"), [(30.0, None)]
    )


def test_capacity_is_counted_once_per_active_unit(models):
    marts = models(
        readings=[
            make_reading(*args)
            for args in [("A", 10), ("A", 10), ("B", 10), ("C", 5), ("D", 0)]
        ],
        units=[
            *[make_unit(unit_id, "Alder", "50") for unit_id in "AABD"],
            make_unit("C", "Alder", "unknown"),
        ],
    )
    metrics_df = marts.operator_period.select(
        "active_units", "running_capacity_mw", "load_factor"
    )
    assert_rows_equal(metrics_df, [(3, 100.0, 0.5)])


@pytest.mark.parametrize("restated", [None, 0, -4])
def test_null_or_non_positive_restatement_excludes_unit(models, restated):
    marts = models(
        readings=[
            make_reading("A", restated, pulled=SECOND),
            make_reading("A", 9),
            make_reading("B", 1),
        ],
        units=[make_unit("A", "Alder"), make_unit("B", "Birch")],
    )
    assert_rows_equal(marts.operator_period.select(NAME), [("Birch",)])


def test_national_grid_unit_id_is_not_used_as_join_key(models):
    marts = models(
        readings=[make_reading("SHOP", 5, nationalGridBmUnitId="N1")],
        units=[make_unit("A", "Alder", nationalGridBmUnit="N1")],
    )
    assert marts.attribute_readings.isEmpty()


def test_concentration_is_one_for_monopoly_and_half_for_equal_duopoly(models):
    marts = models(
        readings=[
            make_reading("A", 7),
            make_reading("A", 3, period=2),
            make_reading("B", 3, period=2),
        ],
        units=[make_unit("A", "Alder"), make_unit("B", None)],
    )
    national_df = marts.national_period.drop("settlement_date")
    assert_rows_equal(national_df, [(1, 7.0, 1, 1.0), (2, 6.0, 1, 0.5)])


def test_negative_price_gives_negative_revenue_and_passes_checks(models):
    marts = models(
        readings=[make_reading("A", 10)],
        units=[make_unit("A", "Alder")],
        prices=[price(-25)],
    )
    assert_rows_equal(
        marts.operator_revenue.select("estimated_revenue_gbp"), [(-250.0,)]
    )
    assert [row.passed for row in run_checks(marts.pick(CHECKS)).collect()] == [
        True
    ] * 27


def test_party_ids_sharing_a_name_divide_combined_revenue_by_own_total_output(models):
    marts = models(
        readings=[
            make_reading("A", 10),
            make_reading("A", 10, period=2),
            make_reading("B", 30),
        ],
        units=[
            make_unit("A", "Alder", party="ONE"),
            make_unit("B", "Alder", party="TWO"),
        ],
        prices=[price(60)],
    )
    daily_df = marts.operator_daily.select(
        PARTY, "daily_revenue_gbp", "avg_price_achieved"
    )
    assert_rows_equal(daily_df, [("ONE", 2400.0, 120.0), ("TWO", 2400.0, 80.0)])


def test_physical_generation_on_any_date_flags_operator_on_all_dates(models):
    marts = models(
        readings=[
            make_reading("A", 1),
            make_reading("B", 1, TUESDAY),
            make_reading("C", 1),
            make_reading("D", 0),
        ],
        units=[
            make_unit("A", "Alder", fuel=None),
            make_unit("B", "Alder", fuel="WIND"),
            make_unit("C", "Cedar", fuel="INTFR"),
            make_unit("D", "Cedar", fuel="WIND"),
        ],
    )
    flags_df = marts.operator_daily.select(NAME, "is_physical_generator")
    assert_rows_equal(flags_df, [("Alder", 1), ("Alder", 1), ("Cedar", 0)])


def test_point_in_time_view_excludes_later_restatements_and_ownership_changes(
    spark, data_dir
):
    input_dir = data_dir(
        readings=[
            make_reading("A", 1, pulled=FIRST),
            make_reading("A", 2, pulled=SECOND),
        ],
        units=[
            make_unit("A", "Alder", pulled=FIRST),
            make_unit("A", "Birch", pulled=THIRD),
        ],
    )
    as_of_df = Models(spark, input_dir, known_before=SECOND).operator_period
    assert_rows_equal(as_of_df.select(NAME, "total_output_mwh"), [("Alder", 1.0)])


def test_row_checks_count_failing_rows_and_unique_check_counts_duplicate_keys(spark):
    rows = [(None, 0), (None, 10), (None, 11), ("a", None), ("b", -1)]
    checks = Checks([NotNull("key"), InRange("value", 0, 10)], unique=["key"])
    assert_rows_equal(
        checks.run(create_df(spark, "key string, value int", rows)),
        [
            ("not_null", "key", 3, False),
            ("range", "value", 2, False),
            ("unique", "*", 1, False),
        ],
    )
