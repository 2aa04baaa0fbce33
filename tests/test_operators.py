"""Tests for the generic DataFrame operators, compared with plain Python on small datasets."""

import json
import statistics
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, parse_json, timestamp_seconds
from pyspark.sql.types import StructType

from gridtally.operators.align import conform_to_schema, union_with_label
from gridtally.operators.components import group_by_shared_attributes
from gridtally.operators.flatten import flatten_records
from gridtally.operators.latest import (
    get_latest_by_key,
    get_latest_by_key_repartitioned,
)
from gridtally.operators.median import exact_median
from gridtally.operators.merge import upsert
from gridtally.operators.ranking import with_rank
from gridtally.operators.regression import build_feature_array, fit_ridge
from gridtally.operators.sequences import summarize_runs, with_change_flags
from gridtally.operators.totals import with_share
from tests.compare import assert_rows_equal
from tests.tables import create_df


def test_latest_by_key_keeps_entire_row_and_breaks_ties_on_remaining_columns(spark):
    rows = [
        ("a", 1, 9.0, "old"),
        ("a", 2, None, None),
        ("b", 1, None, "z"),
        ("b", 1, 3.0, None),
        ("b", 1, 3.0, "x"),
        (None, 1, 1.0, "n"),
        (None, 1, 1.0, "n"),
    ]
    df = create_df(spark, "key string, version int, value double, note string", rows)
    latest_df = get_latest_by_key(df.repartition(3), ["key"], ["version"])
    assert_rows_equal(latest_df, [rows[1], rows[4], rows[5]])


@pytest.mark.parametrize("hot_rows", ["false", "owner = 'a'", "owner IS NULL"])
def test_latest_by_key_repartitioned_handles_skewed_rare_and_null_keys(spark, hot_rows):
    rng = Random(1)
    choices = [
        [None, "a", "A"],
        [None, *range(12)],
        [1, 2],
        [None, -1.0, 0.0],
        [None, "x", "é"],
    ]
    rows = [tuple(map(rng.choice, choices)) for _ in range(400)]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    df = create_df(
        spark, "owner string, slot int, version int, value double, note string", rows
    )
    copies = expr(f"explode(sequence(1, if({hot_rows}, 2000, 1)))")
    df = df.withColumn("copy", copies).drop("copy").repartition(3)
    latest_df = get_latest_by_key_repartitioned(
        df, ["slot", "owner"], ["version"], "owner"
    )
    assert_rows_equal(latest_df, {row[:2]: row for row in sorted_rows}.values())


@pytest.mark.parametrize(("size", "tasks"), [(2000, 20), (4000, 40)])
def test_latest_by_key_repartitioned_scales_partitions_with_row_count(
    spark, monkeypatch, size, tasks
):
    monkeypatch.setattr("gridtally.operators.latest.ROWS_PER_TASK", 100)
    df = spark.range(size).withColumn("version", lit(1))
    assert (
        get_latest_by_key_repartitioned(
            df, ["id"], ["version"], "id"
        ).rdd.getNumPartitions()
        == tasks
    )


def test_upsert_prefers_incoming_rows_including_null_values(spark):
    existing = [("a", 1, 1, "x"), ("b", 5, 2, "x"), ("b", 2, 3, "x"), (None, 3, 4, "x")]
    incoming = [("a", None, "new"), ("c", 8, "new"), (None, 9, "new")]
    merged_df = upsert(
        create_df(spark, "key string, value int, row_no int, remark string", existing),
        create_df(spark, "key string, value int, flag string", incoming),
        ["key"],
        ["row_no"],
    )
    assert merged_df.columns == ["key", "value", "flag", "stored_rows", "fresh_rows"]
    expected = [
        (*incoming[0], 1, 1),
        ("b", 2, None, 2, 0),
        (*incoming[1], 0, 1),
        (*incoming[2], 1, 1),
    ]
    assert_rows_equal(merged_df, expected)


def test_conform_matches_columns_by_name(spark):
    df = create_df(
        spark, "extra int, b string, a long", [(1, "2.5", 3), (1, "nan", 2**40)]
    )
    conformed_df = conform_to_schema(
        df, StructType.fromDDL("a int, b double, c string")
    )
    assert_rows_equal(conformed_df, [(3, 2.5, None), (None, None, None)])


def test_union_fills_missing_columns_with_null(spark):
    dfs_by_label = {
        "x": create_df(spark, "a int, b int", [(1, 2)]),
        "y": create_df(spark, "b int", [(3,)]),
    }
    assert_rows_equal(
        union_with_label(dfs_by_label, "part"), [("x", 1, 2), ("y", None, 3)]
    )


@pytest.mark.parametrize("sort_limit", [10, 10_000])
def test_median_is_exact_regardless_of_sort_limit(spark, sort_limit):
    rng = Random(3)
    groups = {
        "spread": [rng.lognormvariate(0, 2) for _ in range(300)],
        "ties": [0.25] * 200 + [rng.random() for _ in range(51)],
        "two values": [0.0] * 40 + [1.0] * 40,
        "neighbours": [1.0] * 30 + [1.0 + 2**-52] * 31,
        None: [7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_df(spark, "key string, value double", [*rows, ("only null", None)])
    medians_df = exact_median(df, ["key"], "value", sort_limit, buckets=16)
    assert dict(medians_df.collect()) == {
        key: statistics.median(values) for key, values in groups.items()
    }


@pytest.mark.parametrize("slices", [None, 7])
def test_rank_counts_higher_scores_when_ties_span_partitions(spark, slices):
    rng = Random(4)
    scores = [50] * 100 + [rng.randrange(100) for _ in range(100)]
    df = create_df(spark, "key int, score int", enumerate([*scores, None]))
    expected = [
        (key, score, 1 + sum(other > score for other in scores))
        for key, score in enumerate(scores)
    ]
    ranked_df = with_rank(df, col("score"), "key", "rank", slices)
    assert_rows_equal(ranked_df, [*expected, (len(scores), None, None)])


def test_connected_components_handle_long_chain_and_star_graphs(spark):
    chain = Random(5).sample(range(100, 300), 200)
    rows = [
        (member, f"link {n + offset}")
        for n, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(member, "hub") for member in range(500, 600)] + [(1, None), (2, None)]
    df = create_df(spark, "member int, mark string", rows)
    groups_df = group_by_shared_attributes(df, "member", ["mark"], "least").select(
        "member", "least"
    )
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(500, 600), 500) | {1: 1, 2: 2}
    )
    assert_rows_equal(groups_df.distinct(), expected.items())


def test_connected_components_match_set_merging_on_random_graph(spark):
    rng = Random(6)
    rows = [(rng.randrange(150), rng.randrange(150)) for _ in range(170)]
    components = {member: {member} for member, _ in rows}
    for attr in {attr for _, attr in rows}:
        merged = set().union(
            *[components[member] for member, member_attr in rows if member_attr == attr]
        )
        components |= dict.fromkeys(merged, merged)
    df = create_df(spark, "member int, mark int", rows)
    groups_df = group_by_shared_attributes(df, "member", ["mark"], "least")
    assert_rows_equal(
        groups_df, [(member, attr, min(components[member])) for member, attr in rows]
    )


def test_runs_end_at_gaps_and_do_not_cross_keys(spark):
    rows = [("a", n) for n in (-1, 0, 1, 3, 5, 6)] + [("b", 7), (None, 7), (None, 8)]
    df = create_df(spark, "key string, n int", rows)
    runs_df = summarize_runs(df, ["key"], "n", F.min("n"), F.max("n"))
    assert_rows_equal(
        runs_df, [("a", -1, 1), ("a", 3, 3), ("a", 5, 6), ("b", 7, 7), (None, 7, 8)]
    )


@pytest.mark.parametrize("seconds_apart", [1, 1500, 100_000])
def test_change_flags_use_null_safe_comparison(spark, seconds_apart):
    rows = [(0, n, value) for n, value in enumerate([5, None, None, 5])]
    df = create_df(spark, "key int, n int, value int", rows)
    df = df.withColumn("moment", timestamp_seconds(col("n") * seconds_apart))
    flags_df = with_change_flags(df, ["key"], "moment", ["value"]).select(
        "n", "is_first", "is_change"
    )
    assert_rows_equal(
        flags_df,
        [(0, True, False), (1, False, True), (2, False, False), (3, False, True)],
    )


def test_share_groups_null_keys_and_is_null_for_zero_total(spark):
    df = create_df(
        spark, "key string, value double", [(None, 1.0), (None, 3.0), ("a", 0.0)]
    )
    expected = [(None, 1.0, 0.25), (None, 3.0, 0.75), ("a", 0.0, None)]
    assert_rows_equal(with_share(df, ["key"], "value", "share"), expected)


def test_flatten_joins_nested_keys_with_dots_and_preserves_arrays(spark):
    records = [
        {
            "id": "a",
            "site": {"link": {"kv": 400}},
            "flags": ["x", "y"],
            "odd key": True,
        },
        {"ID": "b", "site": {}, "flags": None},
    ]
    df = create_df(spark, "text string", [(json.dumps(record),) for record in records])
    parsed_df = df.select(parse_json("text").alias("record"))
    flat_df = flatten_records(parsed_df, "record", declared=["id", "absent"])
    assert flat_df.columns == [
        "id",
        "absent",
        "ID_",
        "flags",
        "odd key",
        "site.link.kv",
    ]
    expected = [
        ("a", None, None, ["x", "y"], "true", "400"),
        (None, None, "b", None, None, None),
    ]
    assert_rows_equal(flat_df, expected)


def test_unpenalised_ridge_matches_least_squares_for_each_key(spark):
    rng = np.random.default_rng(7)
    features = rng.normal(size=(60, 2)) * [1000, 0.01]
    targets = {"a": features @ [0.5, -30] + 2, "b": rng.normal(size=60)}
    rows = [
        (k, *map(float, (*x, y)))
        for k, ys in targets.items()
        for x, y in zip(features, ys)
    ]
    training_df = create_df(
        spark, "key string, x double, z double, y double", rows
    ).select("key", "y", build_feature_array(col("x"), col("z")))
    coefficients = dict(
        fit_ridge(training_df.where("key = 'a'"), training_df, "key", "y", 0).collect()
    )
    for key, target in targets.items():
        expected = np.linalg.lstsq(np.column_stack([np.ones(60), features]), target)[0]
        assert coefficients[key] == pytest.approx(expected)
