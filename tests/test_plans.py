"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import explode, lit, sequence

from gridtally.analytics.operators import get_daily_top_operators
from gridtally.history import queries as history
from gridtally.ingestion.loaders import import_history
from gridtally.plans.models import Models
from gridtally.plans.queries import attribute_readings
from gridtally.plans.rollups import sum_output_by_operator_day
from gridtally.session import setting
from gridtally.sources.responses import READINGS
from gridtally.sources.schemas import MART_SCHEMAS
from tests.compare import assert_matches_sql
from tests.tables import FIRST, make_reading, make_unit


@pytest.fixture
def models(spark, sample_dir):
    return Models(spark, sample_dir("sf0.001"))


@pytest.fixture
def plan_of(spark, capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def get_final_plan(df) -> str:
        with setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def count_shuffled_rows(df) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("name", MART_SCHEMAS)
def test_mart_scans_readings_once_and_prunes_to_five_columns(models, plan_of, name):
    plan = plan_of(getattr(models, name))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*bmUnit:.*)>", plan)
    assert len(read_schema.split(",")) == 5
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan)


def test_marts_do_not_require_broadcast_joins(spark, awkward_dir, plan_of):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        daily_df = Models(spark, awkward_dir).operator_daily
        assert "Broadcast" not in plan_of(daily_df)
        assert_matches_sql(daily_df, awkward_dir, "FROM operator_daily")


def test_provider_and_ingestion_time_filters_are_pushed_down(
    spark, awkward_dir, plan_of
):
    as_of_models = Models(spark, awkward_dir, known_before=FIRST)
    assert "EqualTo(dataProvider,APXMIDP)" in plan_of(as_of_models.stage_prices)
    assert plan_of(as_of_models.operator_period).count("LessThan(ingested_at,") == 2


def test_date_filter_prunes_raw_table_partitions(spark, awkward_dir, out_dir, plan_of):
    import_history(spark, awkward_dir, out_dir, READINGS)
    plan = plan_of(Models(spark, out_dir, [date(2026, 3, 29)]).raw_readings)
    assert re.search(r"PartitionFilters: \[[^]]*2026-03-29", plan)


def test_building_restatement_reports_triggers_no_spark_jobs(spark, awkward_dir):
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    job_ids_before = set(get_job_ids())
    for build_report in (
        history.restatements,
        history.publication_lag,
        history.lookback_yield,
    ):
        build_report(spark, awkward_dir)
    assert set(get_job_ids()) <= job_ids_before


def test_daily_top_operators_applies_window_group_limit_before_shuffle(models, plan_of):
    plan = plan_of(
        get_daily_top_operators(sum_output_by_operator_day(models.generation))
    )
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize("name", ["stage_readings", "operator_period"])
def test_heavily_duplicated_reading_is_deduplicated_before_shuffle(
    spark, data_dir, name
):
    models = Models(
        spark,
        data_dir(readings=[make_reading("A", 5)], units=[make_unit("A", "Alder")]),
    )
    copies = explode(sequence(lit(1), lit(1_000_000)))
    models.raw_readings = models.raw_readings.withColumn("copy", copies).drop("copy")
    assert 0 < count_shuffled_rows(getattr(models, name)) < 10


def test_readings_are_not_sorted_before_shuffle(models, plan_of):
    _, pre_shuffle_plan = plan_of(models.stage_readings).split("Exchange")
    assert "FileScan" in pre_shuffle_plan
    assert not re.search("Sort|Aggregate", pre_shuffle_plan)


@pytest.mark.parametrize("partitions", ["3", "8", "20"])
def test_readings_are_shuffled_once_when_register_is_not_broadcast(
    spark, data_dir, partitions
):
    readings = [
        make_reading(unit_id, 5, period=period)
        for unit_id in "ABC"
        for period in range(1, 49)
    ]
    units = [make_unit("A", "Alder"), make_unit("B", "Birch")]
    input_dir = data_dir(readings=readings, units=units)
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.shuffle.partitions", partitions),
    ):
        attributed_df = attribute_readings(spark, input_dir)
        assert count_shuffled_rows(attributed_df) == len(readings) + 2 * len(units)
        assert_matches_sql(attributed_df, input_dir, "FROM attribute_readings")
