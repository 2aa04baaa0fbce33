"""Test that each query matches its reference SQL definition run on a second engine."""

from datetime import timedelta
from random import Random

import pytest

from gridtally.catalog import queries
from gridtally.definitions import list_definition_names
from gridtally.session import setting
from tests.compare import assert_matches_sql
from tests.tables import FIRST, make_reading, make_unit

QUERIES = queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & list_definition_names())
QUERIES_WITHOUT_SQL = sorted(QUERIES.keys() - list_definition_names())


def check(spark, name, folder) -> int:
    """Assert that a query matches its SQL definition and return the row count."""
    result = QUERIES[name](spark, folder).toArrow()
    assert_matches_sql(result, folder, f"FROM {name}")
    return result.num_rows


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    check(spark, name, sample_dir("sf0.001"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_in_non_utc_time_zone(spark, awkward_dir, name):
    with setting(spark, "spark.sql.session.timeZone", "Pacific/Auckland"):
        assert check(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "restatements",
        "publication_lag",
        "lookback_yield",
        "stream_restatement_log",
        "unit_register_history",
        "operator_output_as_owned",
    ],
)
def test_matches_sql_with_many_pulls_per_time_bucket(spark, data_dir, name):
    rng = Random(3)
    pull_times = [
        FIRST + timedelta(minutes=7 * n + 600 * (n // 40)) for n in range(200)
    ]
    days = ["2026-10-25", "2026-10-26", "2026-10-28"]
    readings = [
        make_reading(
            "A", rng.choice([1, 1, 2, None]), day, rng.choice([1, 1, 2, 12, 13]), pulled
        )
        for pulled in pull_times
        for day in rng.choices(days, k=3)
    ]
    constant_readings = [make_reading("B", 5, pulled=pulled) for pulled in pull_times]
    units = [
        make_unit("A", rng.choice(["Alder", "Birch", None]), pulled=pulled)
        for pulled in pull_times
    ]
    assert (
        check(spark, name, data_dir(readings=readings + constant_readings, units=units))
        > 0
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    check(spark, name, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_queries_without_sql_run_on_empty_tables(spark, empty_dir, name):
    expected_counts = {"export_marts_csv": 4, "approx_active_units": 1}
    assert len(QUERIES[name](spark, empty_dir).collect()) == expected_counts.get(
        name, 0
    )
