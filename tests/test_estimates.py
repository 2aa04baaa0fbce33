"""Test sketches and ML models against exact results, naive baselines and held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date
from itertools import product

import numpy as np
import pytest

from gridtally.analytics.activity import active_units
from gridtally.analytics.queries import (
    approx_active_units,
    approx_load_factor_quantiles,
)
from gridtally.learning import queries as learning
from gridtally.learning.bands import TYPICAL_LOAD_FACTORS
from gridtally.session import setting
from gridtally.sources.dates import DateRange
from gridtally.sources.schemas import NAME, PERIOD_KEY
from gridtally.sources.tables import table_path
from tests.compare import as_tuples, assert_matches_sql, assert_rows_equal, run_sql
from tests.market import generate_edge_case_market
from tests.tables import list_data_files, land_file, price, make_reading, make_unit

UNIT_LABELS_SQL = """
    SELECT bm_unit, if(starts_with(fuel_type, 'INT'), 'INT', fuel_type) AS label
    FROM attribute_readings GROUP BY ALL HAVING count(quantity_mwh) >= 48
"""
UNMETERED_PERIODS_SQL = """
    SELECT settlement_date, settlement_period FROM period_prices
    EXCEPT SELECT settlement_date, settlement_period FROM stage_readings
"""
FUEL_GRID_SQL = """
    SELECT
        settlement_date, settlement_period, fuel_type,
        coalesce(sum(quantity_mwh), 0) AS actual_mwh,
        dense_rank() OVER (ORDER BY settlement_date DESC) <= 7 AS hidden
    FROM (
        SELECT *, unnest((SELECT list(DISTINCT fuel_type) FROM generation)) AS fuel_type
        FROM national_period
    )
    LEFT JOIN generation USING (settlement_date, settlement_period, fuel_type)
    GROUP BY settlement_date, settlement_period, fuel_type
"""
PRICE_SPLITS_SQL = """
    SELECT
        settlement_date, settlement_period,
        if(price IS NULL, 'unpriced', if(day(settlement_date) % 4 = 0, 'test', 'train')) AS split,
        price AS actual_price
    FROM national_period LEFT JOIN period_prices USING (settlement_date, settlement_period)
"""


@pytest.fixture(params=["awkward", "sf0.01", "sf0.1"])
def folder(request, sample_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


@pytest.fixture
def has_patterns(folder, awkward_dir):
    """Return whether the dataset has a learnable signal. The edge-case dataset is random noise."""
    return folder != awkward_dir


def test_approx_active_units_are_within_five_percent(spark, folder, out_dir):
    query = "SELECT DISTINCT settlementDate::DATE AS day, bmUnit FROM readings WHERE quantity > 0"
    active = run_sql(folder, query).to_pandas()
    week_starts = active.day.map(
        lambda day: date.fromordinal(day.toordinal() - day.weekday())
    )
    exact_counts = {("all", None): active.bmUnit.nunique()}
    for level, start in {"day": active.day, "week": week_starts}.items():
        exact_counts |= {
            (level, day): n for day, n in active.groupby(start).bmUnit.nunique().items()
        }
    estimates = approx_active_units(spark, folder, out_dir=out_dir).collect()
    assert {(level, day): n for level, day, n in estimates} == pytest.approx(
        exact_counts, rel=0.05
    )

    sketches = spark.read.parquet(table_path(out_dir, "active_unit_sketches"))
    dates = DateRange(date(2026, 3, 30), date(2026, 10, 20))
    count_in_range = active[active.day.isin(dates.dates())].bmUnit.nunique()
    assert active_units(sketches, dates) == pytest.approx(count_in_range, rel=0.05)


def test_quantile_rank_error_is_within_one_percent(spark, folder):
    groups = run_sql(
        folder,
        """SELECT fuel_type, settlement_period, list_sort(list(unit_load_factor))
        FROM generation WHERE unit_load_factor IS NOT NULL GROUP BY ALL""",
    )
    values_by_group = {
        (fuel, period): values for fuel, period, values in as_tuples(groups)
    }
    for row in approx_load_factor_quantiles(spark, folder).collect():
        values = values_by_group.pop((row.fuel_type, row.settlement_period))
        assert row.reading_count == len(values)
        tolerance = len(values) / 100 + 1
        for quantile, estimate in {0.1: row.p10, 0.5: row.p50, 0.9: row.p90}.items():
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance
            )
    assert not values_by_group


def test_bands_match_reference_k_means(spark, folder):
    names, factors = run_sql(
        folder,
        """SELECT lead_party_name, avg(load_factor) FROM operator_period
        WHERE lead_party_name IS NOT NULL AND load_factor IS NOT NULL GROUP BY ALL""",
    ).columns
    factors, centroids = factors.to_numpy(), np.array(
        list(TYPICAL_LOAD_FACTORS.values())
    )
    bands = None
    while (
        nearest := abs(factors[:, None] - centroids).argmin(axis=1).tolist()
    ) != bands:
        bands = nearest
        for band in set(bands):
            centroids[band] = factors[np.equal(bands, band)].mean()
    expected = [
        (
            name,
            factor,
            list(TYPICAL_LOAD_FACTORS)[band],
            centroids[band],
            bands.count(band),
        )
        for name, factor, band in zip(names.to_pylist(), factors, bands, strict=True)
    ]
    assert_rows_equal(learning.business_model_bands(spark, folder), expected)


def test_operators_are_assigned_to_nearest_centroid(spark, folder, has_patterns):
    output = run_sql(
        folder,
        """FROM time_of_day_profile
        WHERE lead_party_name IS NOT NULL AND settlement_period BETWEEN 1 AND 48""",
    ).to_pandas()
    profiles = output.pivot(
        index=NAME, columns="settlement_period", values="output_mwh"
    ).fillna(0)
    profiles = profiles.div(profiles.sum(axis=1), axis=0)
    result = learning.operator_shape_clusters(spark, folder).toPandas().set_index(NAME)
    assert sorted(result.index) == sorted(profiles.index)
    assert set(result.cluster_id) == {0, 1, 2, 3}

    points = profiles.loc[result.index].to_numpy()
    centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert list(result.distance) == pytest.approx(
        distances[range(len(result)), result.cluster_id]
    )
    assert (result.distance <= distances.min(axis=1) + 0.001).all()
    if has_patterns:
        assert (result.distance**2).sum() <= (
            (points - points.mean(axis=0)) ** 2
        ).sum() / 2


def test_cluster_count_is_capped_by_distinct_profiles(spark, data_dir):
    folder = data_dir(
        readings=[
            make_reading(id_, n + 1, period=1 + n % 2) for n, id_ in enumerate("ABCDE")
        ],
        units=[make_unit(id_, id_) for id_ in "ABCDE"],
    )
    expected = [(name, n % 2, 0.0) for n, name in enumerate("ABCDE")]
    assert_rows_equal(learning.operator_shape_clusters(spark, folder), expected)


def test_fuel_classifier_is_accurate_on_held_out_units(spark, folder):
    result = learning.fuel_type_inference(spark, folder)
    assert_matches_sql(result.select("bm_unit", "label"), folder, UNIT_LABELS_SQL)
    units = result.toPandas()
    train, test = (units[units.split == split] for split in ("train", "test"))
    assert set(units.predicted_fuel) <= set(train.label)
    assert units.label.isna().equals(units.split == "unlabelled")
    accuracy = (test.predicted_fuel == test.label).mean()
    assert len(test) < 10 or accuracy >= (test.label == train.label.mode()[0]).mean()
    assert len(test) < 100 or accuracy >= 0.8


def test_nowcast_beats_per_fuel_mean_baseline(spark, folder, has_patterns):
    result = learning.fuel_output_nowcast(spark, folder)
    held_out_sql = f"SELECT * EXCLUDE (hidden) FROM ({FUEL_GRID_SQL}) WHERE hidden"
    assert_matches_sql(result.drop("predicted_mwh"), folder, held_out_sql)
    rows = result.toPandas()
    assert (rows.predicted_mwh >= 0).all()
    if has_patterns:
        train = run_sql(folder, f"FROM ({FUEL_GRID_SQL}) WHERE NOT hidden").to_pandas()
        baseline = rows.fuel_type.map(train.groupby("fuel_type").actual_mwh.mean())
        model_error, baseline_error = (
            abs(pred - rows.actual_mwh).sum() for pred in (rows.predicted_mwh, baseline)
        )
        assert model_error <= 0.9 * baseline_error


def test_price_gap_fill_beats_median_baseline(spark, folder, has_patterns):
    result = learning.price_gap_fill(spark, folder)
    assert_matches_sql(result.drop("predicted_price"), folder, PRICE_SPLITS_SQL)
    rows = result.toPandas()
    assert np.isfinite(rows.predicted_price).all()
    if has_patterns:
        train, test = (rows[rows.split == split] for split in ("train", "test"))
        predictions = (test.predicted_price, train.actual_price.median())
        model_error, baseline_error = (
            abs(pred - test.actual_price).median() for pred in predictions
        )
        assert model_error <= 0.85 * baseline_error


def test_unpublished_date_estimates_match_backtest_predictions(
    spark, awkward_dir, data_dir
):
    market = generate_edge_case_market()
    published = [
        row for row in market["readings"] if row["settlementDate"] < "2026-03-30"
    ]
    truncated_dir = data_dir(**market | {"readings": published})
    estimates = learning.fuel_output_unpublished(spark, truncated_dir)
    assert_matches_sql(
        estimates.select(*PERIOD_KEY).distinct(), truncated_dir, UNMETERED_PERIODS_SQL
    )
    backtest = learning.fuel_output_nowcast(spark, awkward_dir).toPandas()
    joined = backtest.merge(estimates.toPandas(), on=[*PERIOD_KEY, "fuel_type"])
    assert len(joined) > 1000
    assert list(joined.predicted_mwh_x) == pytest.approx(list(joined.predicted_mwh_y))


def test_estimates_include_gaps_before_last_metered_date(spark, sample_dir):
    estimates = learning.fuel_output_unpublished(spark, sample_dir("sf0.01"))
    periods = estimates.dropna().select(*PERIOD_KEY).distinct().toArrow()
    assert periods.num_rows == 146
    assert_matches_sql(periods, sample_dir("sf0.01"), UNMETERED_PERIODS_SQL)


def test_price_model_learns_signal_from_smallest_of_forty_fuels(spark, data_dir):
    rng = np.random.default_rng(1)
    readings = []
    prices = []
    for day, period in product(range(1, 17), range(1, 49)):
        period_key = f"2026-10-{day:02}", period
        outputs = (rng.uniform(1, 2, 40) * np.arange(1, 41)).tolist()
        readings += [
            make_reading(f"U{n}", mwh, *period_key) for n, mwh in enumerate(outputs)
        ]
        prices.append(price(100 * outputs[0], *period_key))
    units = [make_unit(f"U{n}", "Alder", fuel=f"FUEL{n}") for n in range(40)]
    folder = data_dir(readings=readings, prices=prices, units=units)
    test = learning.price_gap_fill(spark, folder).where("split = 'test'").toPandas()
    assert abs(test.predicted_price - test.actual_price).median() < 1


def test_sketches_update_incrementally_and_retain_dates_deleted_from_source(
    spark, data_dir, out_dir
):
    folder = data_dir(readings=[make_reading("A", 1, "2026-10-19")])
    file_to_delete = land_file(folder, "readings", [make_reading("B", 1, "2026-10-18")])
    approx_active_units(spark, folder, out_dir=out_dir)
    files_before = list_data_files(table_path(out_dir, "active_unit_sketches"))
    file_to_delete.unlink()
    land_file(folder, "readings", [make_reading("C", 1, "2026-10-20")])
    overall = approx_active_units(spark, folder, out_dir=out_dir).where("level = 'all'")
    assert overall.first().active_units == 3
    assert (
        files_before.items()
        <= list_data_files(table_path(out_dir, "active_unit_sketches")).items()
    )


def test_imputed_prices_apply_only_to_unpriced_output(spark, data_dir):
    folder = data_dir(
        readings=[make_reading("A", 10, period=n) for n in (1, 2, 3)]
        + [make_reading("B", 5)],
        units=[make_unit("A", "Alder"), make_unit("B", None)],
        prices=[price(40, period=1), price(40, period=2), price(None, period=3)],
    )
    values = learning.operator_value_gap_filled(spark, folder).drop("settlement_date")
    assert_rows_equal(
        values, [("Alder", 30.0, 1200.0, 10.0, 400.0), (None, 5.0, 200.0, 0.0, None)]
    )


def assert_same_predictions(spark, query, folder, other_folder, label_col: str):
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        other_predictions = query(spark, other_folder).drop(label_col).toArrow()
    assert_rows_equal(query(spark, folder).drop(label_col), other_predictions)


def test_held_out_labels_do_not_leak_into_fuel_classifier(spark, awkward_dir, data_dir):
    held_out = learning.fuel_type_inference(spark, awkward_dir).where("split = 'test'")
    held_out_ids = {row.bm_unit for row in held_out.collect()}
    market = generate_edge_case_market()
    assert held_out_ids
    for row in market["units"]:
        if row["elexonBmUnit"] in held_out_ids:
            row["fuelType"] = "TIDAL"
    perturbed_dir = data_dir(**market)
    assert_same_predictions(
        spark, learning.fuel_type_inference, awkward_dir, perturbed_dir, "label"
    )


def test_held_out_readings_do_not_leak_into_nowcast(spark, awkward_dir, data_dir):
    market = generate_edge_case_market()
    for row in market["readings"]:
        if row["settlementDate"] >= "2026-03-30" and row["quantity"]:
            row["quantity"] *= 3
    perturbed_dir = data_dir(**market)
    assert_same_predictions(
        spark, learning.fuel_output_nowcast, awkward_dir, perturbed_dir, "actual_mwh"
    )


def test_held_out_prices_do_not_leak_into_price_model(spark, awkward_dir, data_dir):
    market = generate_edge_case_market()
    for row in market["prices"]:
        if date.fromisoformat(row["settlementDate"]).day % 4 == 0 and row["price"]:
            row["price"] += 500
    perturbed_dir = data_dir(**market)
    assert_same_predictions(
        spark, learning.price_gap_fill, awkward_dir, perturbed_dir, "actual_price"
    )
