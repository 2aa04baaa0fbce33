"""Company grouping queries over a data directory's unit registry and filings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from gridtally.analytics.operators import build_league_table
from gridtally.identity import groups, ownership
from gridtally.plans.models import Models
from gridtally.sources.schemas import NAME
from gridtally.sources.tables import read_table
from gridtally.warehouse.reports import load_report_models


def operator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group operator names that refer to the same company, using renames and shared party IDs."""
    return groups.build_identity_groups(Models(spark, data_dir).raw_units)


def corporate_group_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each operator name to its parent company, including subsidiaries with their own IDs."""
    models = Models(spark, data_dir)
    return groups.build_corporate_groups(models.raw_units, models.stage_units)


def corporate_group_league_table(
    spark: SparkSession,
    data_dir: str,
    *,
    groups_table: str | None = None,
    warehouse_dir: str | None = None,
    from_date: date | None = None,
    to_date: date | None = None,
) -> DataFrame:
    """Build the league table by parent company, so no company is split across operator names.

    `groups_table` is the path to a saved `corporate_group_matching` result, which avoids rerunning
    name matching. Any name added since it was saved is treated as its own group.
    """
    models = load_report_models(spark, data_dir, warehouse_dir, from_date, to_date)
    if groups_table is None:
        parents_df = corporate_group_matching(spark, data_dir)
    else:
        parents_df = spark.read.parquet(groups_table)
    joined_df = models.operator_period.join(
        parents_df.select(NAME, "parent_company"), NAME, "left"
    )
    joined_df = joined_df.withColumn("parent_company", coalesce("parent_company", NAME))
    return build_league_table(joined_df, models.period_prices, by="parent_company")


def company_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the ultimate owner of each company in the filings, even if none is declared."""
    return ownership.resolve_ultimate_owners(
        read_table(spark, data_dir, "company_filings")
    )
