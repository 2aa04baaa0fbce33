"""Test that block operations match a per-reading reference implementation."""

from collections import defaultdict
from datetime import date
from random import Random

import pytest

from gridtally.plans import blocks
from gridtally.sources.schemas import READING_KEY, READING_VALUE_SCHEMA
from tests.compare import assert_rows_equal
from tests.tables import FIRST, SECOND, THIRD, create_df

PERIODS = [None, -(2**31), -13, -1, 0, *range(1, 27), 48, 49, 50, 2**31 - 1]


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    choices = [
        [None, date(2026, 10, 19)],
        PERIODS,
        [None, "A", "B"],
        [None, -1e300, -2.5, 0.0, 1e-300, 7.125],
        [FIRST, SECOND, THIRD],
    ]
    return [tuple(map(rng.choice, choices)) for _ in range(600)]


@pytest.fixture(scope="module")
def histories(rows):
    """Map each reading key to its (pull time, maximum quantity) pairs, oldest first."""
    quantities_by_key = defaultdict(lambda: defaultdict(set))
    for *key, quantity, pulled in rows:
        quantities_by_key[tuple(key)][pulled].add(quantity)
    return {
        key: [
            (pulled, max(pulls[pulled] - {None}, default=None))
            for pulled in sorted(pulls)
        ]
        for key, pulls in quantities_by_key.items()
    }


@pytest.fixture(scope="module")
def pull_blocks(spark, rows):
    return blocks.per_pull(
        create_df(spark, READING_VALUE_SCHEMA.toDDL(), rows).repartition(5)
    )


def explode_to_readings(blocks_df, *columns):
    return blocks.explode_blocks(blocks_df).select(*READING_KEY, *columns)


def test_current_returns_latest_and_first_values(pull_blocks, histories):
    result = blocks.current(pull_blocks, "ingested_at", "first_mwh")
    expected = [(*key, *pulls[-1], pulls[0][1]) for key, pulls in histories.items()]
    assert_rows_equal(
        explode_to_readings(result, "ingested_at", "quantity_mwh", "first_mwh"),
        expected,
    )


def test_previous_pull_skips_pulls_missing_the_reading(pull_blocks, histories):
    result = blocks.with_previous_pull(pull_blocks)
    expected = [
        (*key, *pull, *previous_pull)
        for key, pulls in histories.items()
        for pull, previous_pull in zip(pulls, [(None, None), *pulls], strict=False)
    ]
    columns = ("ingested_at", "quantity_mwh", "previous_at", "previous_mwh")
    assert_rows_equal(explode_to_readings(result, *columns), expected)


def test_previous_period_crosses_block_boundaries(pull_blocks, histories):
    latest_mwh = {key: pulls[-1][1] for key, pulls in histories.items()}
    expected = [
        (
            day,
            period,
            unit,
            None if period is None else latest_mwh.get((day, period - 1, unit)),
        )
        for day, period, unit in latest_mwh
    ]
    result = blocks.with_previous_period(blocks.current(pull_blocks))
    assert_rows_equal(explode_to_readings(result, "previous_mwh"), expected)


def test_conflicting_blocks_contain_all_restated_readings(pull_blocks, histories):
    restated_keys = {
        key for key, pulls in histories.items() if len(set(dict(pulls).values())) > 1
    }
    conflicting_keys = set(
        map(
            tuple,
            explode_to_readings(blocks.find_conflicting_blocks(pull_blocks)).collect(),
        )
    )
    assert restated_keys <= conflicting_keys < set(histories)


def test_explode_and_repack_round_trip(pull_blocks):
    assert_rows_equal(blocks.per_pull(blocks.explode_blocks(pull_blocks)), pull_blocks)
