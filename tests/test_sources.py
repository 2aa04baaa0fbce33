import json
from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from gridtally.sources import scratch
from gridtally.sources import files
from gridtally.sources.csv_files import read_csv, write_csv
from gridtally.sources.dates import DateRange
from gridtally.sources.drift import read_with_schema_drift
from gridtally.sources.responses import (
    record_count,
    extract_typed_records,
    parse_responses,
)
from gridtally.sources.schemas import READING_RECORD_SCHEMA
from gridtally.sources.stores import (
    BatchLog,
    DatePartitionedTable,
    date_partition_path,
    read_if_present,
    replace_table_atomically,
)
from tests.compare import assert_rows_equal
from tests.costs import counting
from tests.stops import stopping
from tests.tables import list_data_files, create_df

ONE, TWO, THREE = (date(2026, 10, day) for day in (1, 2, 3))
DATED_SCHEMA = "settlement_date date, value int"

# Synthetic response bodies, most deliberately malformed, mapped to (outcome, record count).
RESPONSE_BODY_CASES = {
    "[]": ("list", 0),
    ' \n[{"a": 1}, {"a": 1}, {}]\n': ("list", 3),
    '{"meta": {"data": 1}, "data": [{"a": [1]}]}': ("envelope", 1),
    '{"data": []}': ("envelope", 0),
    "{}": ("no_data", None),
    '{"data": null}': ("no_data", None),
    '{"Data": [{}]}': ("no_data", None),
    '{"data": {}}': ("bad_type", None),
    '{"data": "[]"}': ("bad_type", None),
    '{"data": [{}, null]}': ("bad_type", None),
    "[{}, 1]": ("bad_type", None),
    "[[{}]]": ("bad_type", None),
    "null": ("bad_type", None),
    '"text"': ("bad_type", None),
    '""': ("bad_type", None),
    "42": ("bad_type", None),
    None: ("bad_json", None),
    "": ("bad_json", None),
    "<html>busy</html>": ("bad_json", None),
    '{"data": [{"a": 1}': ("bad_json", None),
    '{"data": []} and more': ("bad_json", None),
    "[], []": ("bad_json", None),
    "[]]": ("bad_json", None),
    '[]], "more": [1': ("bad_json", None),
    "[], null": ("bad_json", None),
    '[],null],"x":[1': ("bad_json", None),
    '[]],"list":[[]': ("bad_json", None),
    '[{"bmUnit":"A"}],null],"end":true} <html>': ("bad_json", None),
    "[{},]": ("bad_json", None),
    "[{'a': 1}]": ("bad_json", None),
    '[{"a": NaN}]': ("bad_json", None),
}


def with_task_failure(df):
    """Return a DataFrame that raises an error inside a Spark task when evaluated."""
    return df.repartition(2).withColumn("value", raise_error("lost").cast("int"))


@pytest.fixture
def table(spark, out_dir):
    seeded_table = DatePartitionedTable(
        spark, out_dir, StructType.fromDDL(DATED_SCHEMA)
    )
    seeded_table.replace_dates(
        create_df(spark, DATED_SCHEMA, [(ONE, 1), (TWO, 2), (TWO, 2), (None, 0)])
    )
    return seeded_table


def classify_bodies(spark, bodies) -> dict:
    responses_df = create_df(
        spark, "http_status int, body string", [(200, body) for body in bodies]
    )
    parsed_rows = (
        parse_responses(responses_df)
        .select("body", "outcome", record_count())
        .collect()
    )
    return {body: tuple(classification) for body, *classification in parsed_rows}


def test_malformed_body_is_not_classified_as_empty(spark):
    assert classify_bodies(spark, RESPONSE_BODY_CASES) == RESPONSE_BODY_CASES


def classify_body_in_python(body: str) -> tuple[str, int | None]:
    try:
        payload = json.loads(body)
    except ValueError:
        return "bad_json", None
    shape, records = (
        ("envelope", payload.get("data"))
        if isinstance(payload, dict)
        else ("list", payload)
    )
    if isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    ):
        return shape, len(records)
    return "no_data" if (shape, records) == ("envelope", None) else "bad_type", None


def test_fuzzed_body_classification_matches_python_json_parser(spark):
    # Fuzz synthetic bodies by deleting substrings and inserting random tokens.
    rng, bodies = Random(2), set()
    valid_bodies = [
        '{"data":[{"settlementDate":"x","a":{"b":[1.5]}},{}],"c":[true]}',
        '[{"a":null},{}]',
    ]
    for body in rng.choices(valid_bodies, k=5000):
        for _ in range(rng.randint(1, 3)):
            start = rng.randrange(len(body) + 1)
            delete_count = rng.choice([0, 1, 2, 5, 30])
            token = rng.choice(["", "null", "{}", "[]", *'[]{},:"\\ 1-.e\n'])
            body = body[:start] + token + body[start + delete_count :]
        bodies.add(body)
    assert classify_bodies(spark, bodies) == {
        body: classify_body_in_python(body) for body in bodies
    }


def test_http_status_takes_precedence_over_body(spark):
    outcomes = {None: "no_reply", 429: "retryable", 504: "retryable", 204: "http_error"}
    responses_df = create_df(
        spark, "http_status int, body string", [(status, "[{}]") for status in outcomes]
    )
    parsed_df = parse_responses(responses_df).select(
        "http_status", "outcome", record_count()
    )
    assert_rows_equal(parsed_df, [(*outcome, None) for outcome in outcomes.items()])


def test_unparseable_field_does_not_affect_other_fields(spark):
    body = """[
        {"quantity": "12.5", "settlementPeriod": "7", "bmUnit": " \\u00d8 ", "extra": {"a": 1}},
        {"settlementDate": "2026-10-19", "settlementPeriod": 1.5, "quantity": {"value": 3}},
        {"settlementDate": "19/10/2026", "BMUNIT": "A", "quantity": 1e2}
    ]"""
    responses_df = create_df(spark, "http_status int, body string", [(200, body)])
    records_df = extract_typed_records(
        parse_responses(responses_df, READING_RECORD_SCHEMA), READING_RECORD_SCHEMA
    )
    assert_rows_equal(
        records_df.select("settlementDate", "settlementPeriod", "bmUnit", "quantity"),
        [
            (None, 7, " Ø ", 12.5),
            ("2026-10-19", None, None, None),
            (None, None, None, 100.0),
        ],
    )


def test_lookback_includes_today():
    assert DateRange.chosen(lookback_days=3, today=THREE).dates() == [ONE, TWO, THREE]


@pytest.mark.parametrize(
    "choice",
    [
        {},
        {"from_date": ONE},
        {"to_date": ONE},
        {"from_date": TWO, "to_date": ONE},
        {"lookback_days": 0},
        {"from_date": ONE, "to_date": TWO, "lookback_days": 2},
    ],
)
def test_date_range_rejects_invalid_arguments(choice):
    with pytest.raises(ValueError):
        DateRange.chosen(**choice)


def test_replace_dates_leaves_other_partitions_untouched(spark, table):
    files_before = list_data_files(table.path)
    table.replace_dates(create_df(spark, DATED_SCHEMA, [(TWO, 20), (THREE, 30)]))
    assert_rows_equal(table.read(), [(ONE, 1), (TWO, 20), (THREE, 30), (None, 0)])
    assert_rows_equal(table.read([None, THREE, date.min]), [(THREE, 30), (None, 0)])
    assert list_data_files(table.path)[str(ONE)] == files_before[str(ONE)]


def test_replace_dates_clears_covered_partition_with_no_new_rows(spark, table):
    table.replace_dates(
        create_df(spark, DATED_SCHEMA, [(ONE, 10)]), covering=[ONE, TWO]
    )
    assert_rows_equal(table.read(), [(ONE, 10), (None, 0)])


@pytest.mark.parametrize("day_of_row", ["id % 8", "id DIV 200"])
def test_backfill_writes_small_partition_as_one_file_for_any_input_layout(
    spark, table, day_of_row
):
    history_df = spark.range(1600, numPartitions=16).selectExpr(
        f"date_add('{ONE}', int({day_of_row})) AS settlement_date", "7 AS value"
    )
    table.add_missing_dates(history_df)
    assert len(list_data_files(table.path)[str(THREE)]) == 1
    assert_rows_equal(
        table.read().where("value = 7"), history_df.where(col("settlement_date") > TWO)
    )


@pytest.mark.parametrize(("large", "small"), [(ONE, None), (None, ONE)])
def test_backfill_shuffles_only_fragmented_dates(spark, out_dir, large, small):
    table = DatePartitionedTable(spark, out_dir, StructType.fromDDL(DATED_SCHEMA))
    table.replace_dates(create_df(spark, DATED_SCHEMA, [(TWO, 2)]))
    offset = col("id") % 10_000
    date_col = (
        when(offset == 0, lit(small)).when(offset == 1, lit(TWO)).otherwise(lit(large))
    )
    history_df = spark.range(500_000, numPartitions=2).select(
        date_col.alias("settlement_date"), lit(7).alias("value")
    )
    for _ in range(2):
        with counting(spark) as metrics:
            table.add_missing_dates(history_df)
        assert metrics["shuffleWriteRecords"] < 100
        counts_df = table.read().groupBy("settlement_date", "value").count()
        assert_rows_equal(counts_df, [(large, 7, 499_900), (small, 7, 50), (TWO, 2, 1)])
        assert len(table.read([small]).inputFiles()) == 1


def test_empty_backfill_creates_readable_table(spark, out_dir):
    schema = StructType.fromDDL(DATED_SCHEMA)
    DatePartitionedTable(spark, out_dir, schema).add_missing_dates(
        create_df(spark, DATED_SCHEMA, [])
    )
    assert spark.read.schema(schema).parquet(out_dir).isEmpty()


def test_failed_write_leaves_all_partitions_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.replace_dates(
            with_task_failure(create_df(spark, DATED_SCHEMA, [(ONE, 10)])),
            covering=[ONE, TWO],
        )
    assert_rows_equal(table.read(), [(ONE, 1), (TWO, 2), (TWO, 2), (None, 0)])


def test_recover_completes_interrupted_partition_swap_exactly_once(spark, table):
    with stopping(DatePartitionedTable, "_swap_in"):
        table.rewrite_dates([TWO], lambda df: df.distinct())
    # Simulate the worst case: the partition's old files are deleted before the new ones are in place.
    for file in Path(date_partition_path(table.path, TWO)).iterdir():
        file.unlink()
    table.recover()
    assert_rows_equal(table.read([TWO]), [(TWO, 2)])
    table.replace_dates(create_df(spark, DATED_SCHEMA, [(TWO, 20)]))
    table.recover()
    assert_rows_equal(table.read([TWO]), [(TWO, 20)])


def test_failed_atomic_replace_preserves_existing_table(spark, out_dir):
    df = create_df(spark, DATED_SCHEMA, [(ONE, 1)])
    replace_table_atomically(df, out_dir)
    with pytest.raises(PySparkException):
        replace_table_atomically(with_task_failure(df), out_dir)
    assert_rows_equal(read_if_present(spark, out_dir, df.schema), df)


def test_append_once_is_idempotent_even_after_partition_overwrite(
    spark, table, tmp_path
):
    def append_batch(batch_id):
        batch_df = create_df(spark, DATED_SCHEMA, [(ONE, batch_id), (THREE, batch_id)])
        table.append_once(batch_df, str(tmp_path / "staging"), batch_id)

    with stopping(files, "hand_over"):
        append_batch(10)
    for batch_id in (10, 11, 11):
        append_batch(batch_id)
    table.replace_dates(create_df(spark, DATED_SCHEMA, [(THREE, 30)]))
    append_batch(11)
    assert_rows_equal(
        table.read([ONE, THREE]), [(ONE, 1), (ONE, 10), (ONE, 11), (THREE, 30)]
    )


def test_replayed_batch_is_logged_once(spark, out_dir):
    log = BatchLog(spark, out_dir, StructType.fromDDL(DATED_SCHEMA))
    for batch_id in (0, 1, 1):
        log.append(create_df(spark, DATED_SCHEMA, [(ONE, batch_id)]), batch_id)
    assert_rows_equal(log.read(), [(ONE, 0), (ONE, 1)])


def test_csv_round_trip_preserves_all_values(spark, out_dir):
    names = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a "b"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "a\\",
        "#Ø",
    ]
    rows = [(name, ONE, 0.1 + i * 1e-17 + 10.0**-i) for i, name in enumerate(names)]
    df = create_df(
        spark, "name string, day date, value double", [*rows, (None, None, None)]
    )
    write_csv(df, out_dir)
    assert set(read_csv(spark, out_dir, df.schema).collect()) == set(df.collect())


def test_schema_drift_read_resolves_columns_by_name_and_prunes_partitions(
    spark, tmp_path
):
    def write_parquet(day, filename, **columns):
        partition_dir = Path(date_partition_path(str(tmp_path), day))
        partition_dir.mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), partition_dir / filename)
        return partition_dir / filename

    # Corrupt this out-of-range file so the test fails if it is opened.
    write_parquet(ONE, "a.parquet", value=[0]).write_text("not Parquet")
    write_parquet(TWO, "a.parquet", name=["whole"], value=[1])
    write_parquet(TWO, "b.parquet", value=["2.5", "lots"], name=["text", "unreadable"])
    write_parquet(THREE, "a.parquet", value=[3.5], name=[None], extra=[True])
    write_parquet(THREE, "b.parquet", value=[4.5])
    schema = StructType.fromDDL("name string, value double")
    assert_rows_equal(
        read_with_schema_drift(spark, str(tmp_path), schema, [TWO, THREE]),
        [("whole", 1.0), ("text", 2.5), ("unreadable", None), (None, 3.5), (None, 4.5)],
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context), "step"
        )
