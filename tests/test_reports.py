"""Edge case tests for the reports, using small inputs and hand-calculated expected results."""

from datetime import date

from gridtally.analytics import queries as analytics
from gridtally.history import queries as history
from gridtally.quality import queries as quality
from gridtally.sources.schemas import DAY, NAME, READING_KEY
from tests.compare import assert_rows_equal
from tests.tables import (
    FIRST,
    MONDAY,
    SECOND,
    THIRD,
    TUESDAY,
    parse_utc,
    price,
    make_reading,
    make_unit,
)

LONG_DAY, DAY_AFTER = "2026-10-25", "2026-10-26"


def test_unit_run_continues_across_midnight_when_dst_ends(spark, data_dir):
    output = [
        (4, LONG_DAY, 48),
        (0, LONG_DAY, 49),
        (1, LONG_DAY, 50),
        (2, DAY_AFTER, 1),
    ]
    input_dir = data_dir(
        readings=[make_reading("A", *args) for args in [*output, (9, DAY_AFTER, 49)]]
    )
    assert_rows_equal(
        analytics.unit_run_spells(spark, input_dir),
        [
            (
                "A",
                parse_utc("2026-10-25T22:30"),
                parse_utc("2026-10-25T23:00"),
                1,
                4.0,
                8.0,
            ),
            (
                "A",
                parse_utc("2026-10-25T23:30"),
                parse_utc("2026-10-26T00:30"),
                2,
                3.0,
                4.0,
            ),
        ],
    )


def test_ramps_do_not_span_gaps_or_midnight(spark, data_dir):
    mwh_by_period = {11: -1, 12: 5, 13: 3, 14: None, 15: 90, 48: 70}
    rows = [
        make_reading("A", mwh, period=period) for period, mwh in mwh_by_period.items()
    ]
    input_dir = data_dir(readings=[*rows, make_reading("A", 0, TUESDAY, 1)])
    assert_rows_equal(
        analytics.unit_ramps(spark, input_dir), [("A", 2, 12.0, 4.0, 8.0, 1)]
    )


def test_null_or_zero_price_ends_negative_price_episode(spark, data_dir):
    prices = [(-1, MONDAY, 46), (None, MONDAY, 47), (-4, MONDAY, 48), (-2, TUESDAY, 1)]
    input_dir = data_dir(
        prices=[price(*args) for args in [*prices, (0, TUESDAY, 2)]],
        readings=[make_reading("A", 10, TUESDAY, 1)],
        units=[make_unit("A", "Alder")],
    )
    assert_rows_equal(
        analytics.negative_price_episodes(spark, input_dir).drop("end_time"),
        [
            (parse_utc("2026-10-19T21:30"), 1, -1.0, 0.0, 0.0),
            (parse_utc("2026-10-19T22:30"), 2, -4.0, 10.0, -20.0),
        ],
    )


def test_rolling_week_window_uses_calendar_days_not_rows(spark, data_dir):
    mwh_by_date = {"2026-10-12": 1, "2026-10-13": 2, MONDAY: 4}
    input_dir = data_dir(
        readings=[
            make_reading("B", 6, "2026-10-15"),
            *[make_reading("A", mwh, day) for day, mwh in mwh_by_date.items()],
        ],
        units=[make_unit("A", "Alder"), make_unit("B", "Birch")],
    )
    monday_df = analytics.rolling_operator_output(spark, input_dir).where(
        f"{DAY} = '{MONDAY}'"
    )
    assert_rows_equal(monday_df.drop(DAY), [("Alder", 4.0, 6.0, 2, 0.5, 1.0)])


def test_null_operator_counts_toward_market_share_but_is_not_ranked(spark, data_dir):
    input_dir = data_dir(
        readings=[make_reading("A", 2), make_reading("B", 2), make_reading("C", 6)],
        units=[make_unit("A", "alder"), make_unit("B", "Birch"), make_unit("C", None)],
    )
    top_operators_df = analytics.top_operators_daily(spark, input_dir).drop(
        DAY, "output_mwh"
    )
    assert_rows_equal(
        top_operators_df, [(1, "Birch", 0.2, 0.2), (2, "alder", 0.2, 0.4)]
    )
    ranking_df = analytics.operator_league_table(spark, input_dir).select(
        NAME, "output_rank"
    )
    assert_rows_equal(ranking_df, [("Birch", 1), ("alder", 1)])


def test_spikes_exceed_five_times_baseline_and_exclude_superseded_readings(
    spark, data_dir
):
    baseline = [
        make_reading("A", 2, day, period)
        for day in (MONDAY, TUESDAY)
        for period in range(4, 49)
    ]
    candidates = [
        make_reading("A", mwh, period=period)
        for period, mwh in enumerate([10, 11, 99], 1)
    ]
    input_dir = data_dir(
        readings=[*baseline, *candidates, make_reading("A", 2, period=3, pulled=SECOND)]
    )
    assert_rows_equal(
        quality.reading_spikes(spark, input_dir).drop(DAY), [(2, "A", 11.0, 2.0, 5.5)]
    )


def test_period_missing_for_all_units_splits_reading_gap(spark, data_dir):
    other_readings = [make_reading("B", 1, period=period) for period in (1, 2, 3, 5, 6)]
    input_dir = data_dir(readings=[make_reading("A", None, period=1), *other_readings])
    gaps_df = quality.unit_reading_gaps(spark, input_dir).drop(DAY)
    assert_rows_equal(gaps_df, [("A", 2, 3, 2), ("A", 5, 6, 2)])


def test_huge_reading_does_not_reduce_precision_of_other_reconciliation_categories(
    spark, data_dir
):
    rows = [
        make_reading("A", 0.001),
        make_reading("A", -2, pulled=SECOND),
        make_reading("SHOP", 1e15),
    ]
    input_dir = data_dir(readings=rows, units=[make_unit("A", "Alder")])
    assert_rows_equal(
        quality.volume_reconciliation(spark, input_dir).drop(DAY),
        [
            ("superseded", 1, 0.001),
            ("not_positive", 1, -2.0),
            ("unregistered", 1, 1e15),
        ],
    )


def test_small_reading_keeps_precision_when_superseded_by_huge_value(spark, data_dir):
    input_dir = data_dir(
        readings=[make_reading("A", 0.011), make_reading("A", 1e15, pulled=SECOND)]
    )
    assert_rows_equal(
        quality.volume_reconciliation(spark, input_dir).drop(DAY),
        [("superseded", 1, 0.011), ("unregistered", 1, 1e15)],
    )


def test_price_quarantine_marks_one_copy_of_latest_valid_price_clean(spark, data_dir):
    prices = [
        (50, FIRST),
        (-200, SECOND),
        (-200, SECOND),
        (5000.5, THIRD),
        (None, THIRD),
    ]
    input_dir = data_dir(
        prices=[price(value, pulled=pulled_at) for value, pulled_at in prices]
    )
    verdicts = ["repeated", "clean", "repeated", "out_of_range", "missing"]
    assert_rows_equal(
        quality.price_quarantine(spark, input_dir).select("ingested_at", "verdict"),
        [
            (pulled_at, verdict)
            for (_, pulled_at), verdict in zip(prices, verdicts, strict=True)
        ],
    )


def test_reverted_value_counts_as_two_revisions(spark, data_dir):
    versions = [
        ("A", 1, FIRST),
        ("A", None, SECOND),
        ("A", 1, THIRD),
        ("B", 1, FIRST),
        ("B", 2, FIRST),
    ]
    input_dir = data_dir(
        readings=[
            make_reading(unit_id, mwh, pulled=pulled_at)
            for unit_id, mwh, pulled_at in versions
        ]
    )
    restatements_df = history.restatements(spark, input_dir).drop(*READING_KEY)
    assert_rows_equal(restatements_df, [(3, 2, 1.0, 1.0, 0.0, THIRD)])


def test_output_is_attributed_to_new_owner_from_sale_date(spark, data_dir):
    input_dir = data_dir(
        readings=[make_reading("A", 1, MONDAY), make_reading("A", 2, "2026-10-27")],
        units=[
            make_unit("A", "Alder", pulled=FIRST),
            make_unit("A", "Birch", pulled=SECOND),
        ],
    )
    pre_sale_date = date(2026, 10, 19)
    sale_date = date(2026, 10, 27)
    assert_rows_equal(
        history.operator_output_as_owned(spark, input_dir),
        [
            (pre_sale_date, "Alder", 1.0, 0.0),
            (pre_sale_date, "Birch", 0.0, 1.0),
            (sale_date, "Birch", 2.0, 2.0),
        ],
    )
