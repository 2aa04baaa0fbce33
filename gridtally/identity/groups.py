"""Group operator names by shared party ids, then merge those groups by shared brands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, struct, when

from gridtally.identity.brands import extract_brands
from gridtally.operators.components import group_by_shared_attributes
from gridtally.sources.schemas import NAME, PARTY
from gridtally.sources.scratch import materialize


def build_identity_groups(raw_units_df: DataFrame) -> DataFrame:
    """Map each name to the minimum name connected to it by party ids, with the group's size."""
    linked_df = _group_by_shared_party_id(raw_units_df)
    group_sizes_df = linked_df.groupBy("group_name").agg(
        count_distinct(NAME).alias("name_count"),
        count_distinct(PARTY).alias("id_count"),
    )
    names_df = linked_df.select(NAME, "group_name").distinct()
    return names_df.join(group_sizes_df, "group_name").select(
        NAME, *group_sizes_df.columns
    )


def build_corporate_groups(raw_units_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Return the `brand`, `parent_company` and match type for each operator name.

    Companies that share a brand are grouped even if they share no party id. The parent is the
    name that currently owns the most units in the group. `matched_by` is `self` for the parent,
    `party_id` if ids alone link to it, and `brand` if the match relies on names and should
    therefore be reviewed.
    """
    companies_df = (
        _group_by_shared_party_id(raw_units_df).select(NAME, "group_name").distinct()
    )
    unit_counts_df = units_df.groupBy(NAME).agg(count("*").alias("units"))
    names_df = materialize(
        companies_df.join(
            extract_brands(raw_units_df.select(NAME).distinct()), NAME, "left"
        )
        .join(unit_counts_df, NAME, "left")
        .fillna({"units": 0})
    )
    members_df = group_by_shared_attributes(names_df, "group_name", ["brand"], "family")
    groups_df = members_df.groupBy("family").agg(
        F.min(struct(-col("units"), NAME, "group_name")).alias("parent"),
        count("*").alias("group_names"),
        F.sum("units").alias("group_units"),
    )
    matched_by = (
        when(col(NAME) == col("parent")[NAME], "self")
        .when(col("group_name") == col("parent.group_name"), "party_id")
        .otherwise("brand")
    )
    return members_df.join(groups_df, "family").select(
        NAME,
        "brand",
        col("parent")[NAME].alias("parent_company"),
        matched_by.alias("matched_by"),
        "group_names",
        "group_units",
    )


def _group_by_shared_party_id(raw_units_df: DataFrame) -> DataFrame:
    pairs_df = materialize(
        raw_units_df.where(isnotnull(NAME)).select(NAME, PARTY).distinct()
    )
    return group_by_shared_attributes(pairs_df, NAME, [PARTY], "group_name")
