from datetime import date

import pytest

from gridtally.ingestion import ledger
from gridtally.ingestion.audits import read_all_responses, profile_stored_fields
from gridtally.ingestion.compaction import compact
from gridtally.ingestion.ledger import IncrementalLoader
from gridtally.ingestion.loaders import (
    import_history,
    load_prices,
    load_readings,
    load_units,
)
from gridtally.ingestion.queries import ingest_all_fields
from gridtally.ingestion.runs import validate_runs
from gridtally.sources.responses import READINGS
from gridtally.sources.stores import DatePartitionedTable
from gridtally.sources.tables import scan_prices, scan_readings, scan_units, table_path
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.costs import counting, spilling_beyond
from tests.stops import stopping
from tests.tables import (
    FIRST,
    MONDAY,
    SECOND,
    THIRD,
    TUESDAY,
    WEDNESDAY,
    list_data_files,
    create_df,
    land_file,
    price,
    make_reading,
    record,
    make_response,
    make_unit,
)

WEEK = {"from_date": date(2026, 10, 19), "to_date": date(2026, 10, 25)}


def make_reading_response(quantity, day, pulled_at):
    return make_response([record("A", quantity, day)], day, pulled=pulled_at)


def quantities(spark, store_dir):
    return sorted(row.quantity_mwh for row in scan_readings(spark, store_dir).collect())


def test_loads_latest_complete_non_empty_pull_per_date(spark, data_dir, out_dir):
    timeout_response = make_response(None, MONDAY, 2, THIRD, status=None)
    landing_dir = data_dir(
        reading_responses=[
            *[
                make_reading_response(n, MONDAY, pulled_at)
                for n, pulled_at in enumerate([FIRST, SECOND, THIRD], 1)
            ],
            timeout_response,
            make_reading_response(10, TUESDAY, FIRST),
            make_response([], TUESDAY, pulled=SECOND),
            make_response([], WEDNESDAY),
        ]
    )
    result = load_readings(spark, landing_dir, out_dir, **WEEK)
    assert quantities(spark, out_dir) == [2, 10]
    assert list_data_files(table_path(out_dir, "readings")).keys() == {MONDAY, TUESDAY}
    assert (result.dates, result.rejected_pulls) == (
        [date(2026, 10, 19), date(2026, 10, 20)],
        1,
    )
    bad_responses_df = result.bad_responses.select(
        "pulled_at", "response_id", "outcome"
    )
    assert_rows_equal(
        bad_responses_df, [(THIRD, timeout_response["response_id"], "no_reply")]
    )


def test_lookback_overwrites_only_partitions_with_new_records(spark, data_dir, out_dir):
    landing_dir = data_dir(
        readings=[
            make_reading("A", n, day)
            for n, day in enumerate([MONDAY, TUESDAY, WEDNESDAY], 1)
        ],
        reading_responses=[
            make_reading_response(10, MONDAY, SECOND),
            make_reading_response(20, TUESDAY, SECOND),
            make_response("<html>", WEDNESDAY, pulled=SECOND),
        ],
    )
    table = import_history(spark, landing_dir, out_dir, READINGS)
    files_before = list_data_files(table.path)
    for _ in range(2):
        load_readings(
            spark, landing_dir, out_dir, lookback_days=2, today=date(2026, 10, 21)
        )
        import_history(spark, landing_dir, out_dir, READINGS)
        assert quantities(spark, out_dir) == [1, 3, 20]
    assert {
        day
        for day, files in list_data_files(table.path).items()
        if files != files_before[day]
    } == {TUESDAY}


def test_load_into_unpartitioned_table_raises_and_preserves_rows(spark, data_dir):
    store_dir = data_dir(
        readings=[make_reading("A", 1)],
        reading_responses=[make_reading_response(2, TUESDAY, SECOND)],
    )
    with pytest.raises(ValueError, match="not stored by date"):
        load_readings(spark, store_dir, store_dir, **WEEK)
    assert quantities(spark, store_dir) == [1]


def test_date_range_requires_both_bounds(spark, empty_dir, out_dir):
    with pytest.raises(ValueError, match="both"):
        load_readings(spark, empty_dir, out_dir, from_date=WEEK["from_date"])


def test_next_day_prices_are_dropped_and_do_not_supersede_earlier_pull(
    spark, data_dir, out_dir
):
    landing_dir = data_dir(
        price_responses=[
            make_response(
                [price(50, MONDAY, 48), price(60, TUESDAY, 1)], MONDAY, pulled=FIRST
            ),
            make_response([price(70, TUESDAY, 1)], MONDAY, pulled=SECOND),
        ]
    )
    load_prices(spark, landing_dir, out_dir, **WEEK)
    assert_rows_equal(
        scan_prices(spark, out_dir).select("price_gbp_per_mwh"), [(50.0,)]
    )


def test_register_is_fully_overwritten_unless_pull_is_rejected(
    spark, data_dir, out_dir
):
    def load_and_get_unit_ids() -> list[str]:
        load_units(spark, landing_dir, out_dir)
        return [row.elexon_bm_unit for row in scan_units(spark, out_dir).collect()]

    landing_dir = data_dir(
        unit_responses=[make_response([make_unit("A", "Alder")], pulled=FIRST)]
    )
    assert load_and_get_unit_ids() == ["A"]
    nested_unit = make_unit("B", "Birch", site={"link": {"kv": 400}}, flags=["metered"])
    land_file(
        landing_dir, "unit_responses", [make_response([nested_unit], pulled=SECOND)]
    )
    assert load_and_get_unit_ids() == ["B"]
    truncated_pull = [
        make_response([make_unit("C", "Cedar")], pulled=THIRD),
        make_response("[{", pulled=THIRD),
    ]
    land_file(landing_dir, "unit_responses", truncated_pull)
    assert load_and_get_unit_ids() == ["B"]
    stored_row = spark.read.parquet(table_path(out_dir, "units")).first()
    assert (stored_row["site.link.kv"], stored_row["flags"]) == ("400", ["metered"])


def test_restart_skips_completed_pulls_and_matches_uninterrupted_run(
    spark, awkward_dir, out_dir
):
    def make_loader():
        return IncrementalLoader(spark, awkward_dir, out_dir)

    completed_pulls = next(make_loader().steps(3))
    with stopping(ledger, "store_pulls", after=True):
        make_loader().run(3)
    resumed_pulls = [pull for batch in make_loader().steps(4) for pull in batch]
    assert not set(completed_pulls) & set(resumed_pulls)
    assert make_loader().run() == 0
    assert_matches_sql(make_loader().report(), awkward_dir, "FROM ingest_restart")


def test_late_arriving_pull_does_not_overwrite_newer_pull(spark, data_dir, out_dir):
    landing_dir = data_dir(reading_responses=[make_reading_response(2, MONDAY, SECOND)])
    IncrementalLoader(spark, landing_dir, out_dir).run()
    land_file(
        landing_dir, "reading_responses", [make_reading_response(1, MONDAY, FIRST)]
    )
    loader = IncrementalLoader(spark, landing_dir, out_dir)
    assert loader.run() == 1
    assert quantities(spark, out_dir) == [2]
    statuses_df = loader.report().select("pulled_at", "status")
    assert_rows_equal(statuses_df, [(FIRST, "superseded"), (SECOND, "stored")])


def test_late_arriving_response_triggers_reprocessing_of_its_pull(
    spark, data_dir, out_dir
):
    def ingest_and_get_quantities(late_response) -> list[float]:
        land_file(landing_dir, "reading_responses", [late_response])
        assert IncrementalLoader(spark, landing_dir, out_dir).run() == 1
        return quantities(spark, out_dir)

    landing_dir = data_dir(
        reading_responses=[
            make_reading_response(1, MONDAY, FIRST),
            make_reading_response(2, MONDAY, SECOND),
        ]
    )
    IncrementalLoader(spark, landing_dir, out_dir).run()
    assert ingest_and_get_quantities(make_reading_response(3, MONDAY, SECOND)) == [2, 3]
    assert ingest_and_get_quantities(make_response("<html>", pulled=SECOND)) == [1]
    assert ingest_and_get_quantities(make_response("<html>", pulled=FIRST)) == []
    report_df = (
        IncrementalLoader(spark, landing_dir, out_dir)
        .report()
        .select("status", "responses")
    )
    assert_rows_equal(report_df, [("rejected", 2), ("rejected", 3)])


def test_load_preserves_rejections_for_other_dates(spark, data_dir, out_dir):
    landing_dir = data_dir(
        reading_responses=[make_response("<html>", day) for day in (MONDAY, TUESDAY)]
    )
    for day in (MONDAY, TUESDAY, TUESDAY):
        load_readings(
            spark, landing_dir, out_dir, lookback_days=1, today=date.fromisoformat(day)
        )
    rejected_df = spark.read.parquet(table_path(out_dir, "rejected_readings"))
    assert_rows_equal(rejected_df.select("request_date"), [(MONDAY,), (TUESDAY,)])


def test_wide_register_is_stored_with_all_fields(spark, data_dir, out_dir):
    wide_unit = make_unit("A", "Alder", **{f"extra{n}": n for n in range(2500)})
    load_units(spark, data_dir(unit_responses=[make_response([wide_unit])]), out_dir)
    stored_df = spark.read.parquet(table_path(out_dir, "units"))
    assert_rows_equal(
        stored_df.select("leadPartyName", "extra0", "extra2499"),
        [("Alder", "0", "2499")],
    )


def test_undeclared_fields_are_stored_and_profiled(spark, data_dir, out_dir):
    first_record = {
        "n": 1.5,
        "N": "2e1",
        "a": {"b": {"c": "\u00e9"}, "none": {}},
        "list": [1],
        "no": None,
    }
    second_record = {"n": "007", "a.b.c": True, "a": {"b": {"c": " x"}}, "list": "[1]"}
    landing_dir = data_dir(
        reading_responses=[
            make_response([first_record, second_record]),
            make_response([{"late": -2}], TUESDAY),
        ],
        price_responses=[
            make_response([{"settlementDate": MONDAY}, price(9, TUESDAY)])
        ],
    )
    monday = WEEK["from_date"]
    tuesday = date.fromisoformat(TUESDAY)
    assert_rows_equal(
        ingest_all_fields(spark, landing_dir, store_dir=out_dir),
        [
            ("readings", monday, "n", 2, 1.5, "007", "007"),
            ("readings", monday, "N", 1, 20.0, None, None),
            ("readings", monday, "a.b.c", 2, None, " x", "\u00e9"),
            ("readings", monday, "list", 2, None, "[1]", "[1]"),
            ("readings", tuesday, "late", 1, -2.0, None, None),
            ("prices", monday, "settlementDate", 1, None, MONDAY, MONDAY),
        ],
    )


def test_storing_and_profiling_records_does_not_spill(spark, data_dir, out_dir):
    records = [{"bmUnit": f"U{n % 10}", "quantity": n} for n in range(5000)]
    landing_dir = data_dir(
        reading_responses=[make_response([*records, {"site": {"kv": 400}}])]
    )
    with spilling_beyond(spark, 1000), counting(spark) as metrics:
        profile_df = ingest_all_fields(spark, landing_dir, store_dir=out_dir)
    assert metrics["diskBytesSpilled"] == 0
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert_rows_equal(
        profile_df.drop("feed", "request_date"),
        [
            ("bmUnit", 5000, None, "U0", "U9"),
            ("quantity", 5000, 12_497_500.0, None, None),
            ("site.kv", 1, 400.0, None, None),
        ],
    )


def test_field_profile_counts_duplicates_and_skips_nulls_and_empty_objects(spark):
    nested_json = '{"a": {"b": {"c": {"d": ""}}, "n": 2, "list": [{"x": {"y": 1}}]}}'
    records = [
        nested_json,
        nested_json,
        None,
        "{}",
        '{"a": {"n": null}, "hollow": {"still": {}}}',
    ]
    rows = [("readings", None, text) for text in records]
    stored_df = create_df(
        spark, "feed string, settlement_date date, record string", rows
    )
    assert_rows_equal(
        profile_stored_fields(stored_df),
        [
            ("readings", None, "a.b.c.d", 2, None, "", ""),
            ("readings", None, "a.n", 2, 4.0, None, None),
            ("readings", None, "a.list", 2, None, None, None),
        ],
    )
    assert profile_stored_fields(stored_df.limit(0)).isEmpty()


def test_run_validation_passes_on_empty_lists_and_fails_on_any_bad_response(
    spark, data_dir, out_dir, caplog
):
    landing_dir = data_dir(
        reading_responses=[
            make_response("<html>", TUESDAY),
            *[make_reading_response(1, day, FIRST) for day in (MONDAY, TUESDAY)],
            make_reading_response(1, MONDAY, SECOND),
        ],
        price_responses=[make_response([], pulled=SECOND)],
        unit_responses=[
            make_response("[]", status=503),
            make_response([], pulled=SECOND),
        ],
    )
    result = validate_runs(read_all_responses(spark, landing_dir), out_dir)
    assert result.passed
    assert_rows_equal(
        result.report,
        [
            (
                FIRST.date(),
                "readings",
                2,
                1,
                1,
                "broken",
                date.fromisoformat(TUESDAY),
                False,
            ),
            (FIRST.date(), "prices", 0, 0, 0, "absent", None, False),
            (FIRST.date(), "units", 1, 1, 0, "dead", None, False),
            (SECOND.date(), "readings", 1, 0, 1, "ok", None, True),
            (SECOND.date(), "prices", 1, 0, 0, "empty", None, True),
            (SECOND.date(), "units", 1, 0, 0, "empty", None, True),
        ],
    )
    assert [
        caplog.text.count(message)
        for message in ("bad_json", "retryable", "no records")
    ] == [1, 1, 2]
    assert not validate_runs(
        read_all_responses(spark, landing_dir), out_dir, THIRD.date()
    ).passed
    assert spark.read.parquet(table_path(out_dir, "run_verdicts")).count() == 9


def test_compaction_recovers_from_interruption_and_skips_single_pull_partitions(
    spark, data_dir, out_dir
):
    latest_reading = make_reading("A", 3, pulled=SECOND)
    history = [
        make_reading("A", 1),
        make_reading("B", 2),
        latest_reading,
        latest_reading,
        make_reading("A", 4, TUESDAY),
    ]
    table = import_history(spark, data_dir(readings=history), out_dir, READINGS)
    files_before = list_data_files(table.path)
    with stopping(DatePartitionedTable, "_swap_in"):
        compact(table)
    compact(table)
    compacted_files = list_data_files(table.path)
    assert quantities(spark, out_dir) == [3, 3, 4]
    assert compacted_files[TUESDAY] == files_before[TUESDAY]
    compact(table)
    assert list_data_files(table.path) == compacted_files
