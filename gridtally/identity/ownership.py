"""Resolve ultimate ownership from company filings.

Declared owners link companies into trees. If a tree's root has no ownership declaration, each of
the tree's match keys (offices, directors and name words) adds support for the other tree in which
it is most frequent. An agent's office or a nominee director spans many trees, so it adds very
little. There is no pairwise comparison of companies, and no key is dropped for being common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    lit,
    lower,
    nullif,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from gridtally.functions.names import name_words
from gridtally.operators.components import connected_components
from gridtally.sources.scratch import Materializer, materialize, scratch_tables

# One match key scores at most 1/2 if a single company in the other tree has it, and 2/3 if two do.
MIN_SUPPORT = 0.52
# A company with no declaration may be in the same group, so it counts less against a candidate.
_UNDECLARED_WEIGHT = 0.25

COMPANY = "company_name"


def resolve_ultimate_owners(
    filings_df: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the `ultimate_owner` of each company that has a filing or is named as an owner.

    This is the root of the group's largest tree, preferring roots that declare themselves unowned.
    `matched_by` is `self`, `declared` if declarations alone link to it, or otherwise `inferred`.
    """
    company = col(COMPANY)
    owner = col("owner_name")
    with scratch_tables(filings_df.sparkSession) as materializer:
        trees_df = connected_components(
            filings_df.select(company, owner).dropna(), materializer
        )
        # Declaration status. 0: declares itself unowned; 1: no declaration; 2: declares an owner.
        declaration_status = when(owner == company, 0).when(owner.isNotNull(), 2)
        mentions_df = filings_df.select(company, declaration_status).union(
            filings_df.select(owner, lit(None))
        )
        companies_df = (
            mentions_df.toDF(COMPANY, "stance").dropna(subset=COMPANY).groupBy(COMPANY)
        )
        companies_df = companies_df.agg(
            coalesce(F.max("stance"), lit(1)).alias("stance")
        )
        companies_df = materializer(
            _with_component(companies_df, COMPANY, trees_df, "tree")
        )
        roots_df = companies_df.groupBy("tree").agg(
            F.min(struct("stance", company)), count("*")
        )
        roots_df = materializer(
            roots_df.toDF("tree", "top", "size").select("tree", "top.*", "size")
        )

        weight = F.sum(when(col("stance") == 1, _UNDECLARED_WEIGHT).otherwise(1)).alias(
            "count"
        )
        key_counts_df = (
            _extract_match_keys(filings_df)
            .join(companies_df, COMPANY)
            .groupBy("mark", "tree")
            .agg(weight)
        )
        support_df = _compute_tree_support(
            materializer(key_counts_df), materializer
        ).join(roots_df.where("stance = 1"), "tree", "left_semi")
        candidates_by_tree = support_df.where(col("support") >= min_support).groupBy(
            "tree"
        )
        edges_df = candidates_by_tree.agg(
            F.max(struct("support", "other"))["other"].alias("other")
        )
        roots_df = materializer(
            _with_component(
                roots_df, "tree", connected_components(edges_df, materializer), "group"
            )
        )
        return materialize(_assign_ultimate_owners(companies_df, roots_df))


def _with_component(
    df: DataFrame, node_col: str, components_df: DataFrame, component_col: str
) -> DataFrame:
    joined_df = df.join(components_df.toDF(node_col, component_col), node_col, "left")
    return joined_df.withColumn(component_col, coalesce(component_col, node_col))


def _extract_match_keys(filings_df: DataFrame) -> DataFrame:
    """Extract each company's offices, directors and name words as normalised match keys."""

    def normalise_director(name: Column) -> Column:
        reordered_name = regexp_replace(lower(trim(name)), r"^(.*?), *(.*)$", "$2 $1")
        return regexp_replace(reordered_name, r"^(.)\S* +", "director $1 ")

    street_digits = nullif(regexp_replace("office.street", r"\D+", ""), lit(""))
    office_key = concat(lit("office "), street_digits, lit(" "), lower("office.town"))
    director_keys = coalesce(transform("directors", normalise_director), array())
    match_keys = array_compact(
        concat(array(office_key), director_keys, name_words(col(COMPANY)))
    )
    return filings_df.select(COMPANY, explode(match_keys).alias("mark")).distinct()


def _compute_tree_support(
    key_counts_df: DataFrame, materializer: Materializer
) -> DataFrame:
    """Compute each tree's `support` score for each candidate tree, `other`.

    For each match key, the top-ranked other tree scores its share of the key's weighted count
    outside this tree. These shares are summed per candidate.
    """
    rank = row_number().over(Window.partitionBy("mark").orderBy(desc("count"), "tree"))
    top_trees_df = (
        key_counts_df.withColumn("rank", rank).where("rank <= 2").groupBy("mark")
    )
    top_trees_df = top_trees_df.agg(
        sort_array(collect_list(struct("rank", "tree", "count")))
    )
    key_stats_df = key_counts_df.groupBy("mark").sum("count").join(top_trees_df, "mark")
    candidate = get(F.filter("leaders", lambda x: x["tree"] != col("tree")), 0)
    share = candidate["count"] / (col("holders") - col("count") + 1)
    return (
        key_counts_df.join(
            materializer(key_stats_df.toDF("mark", "holders", "leaders")), "mark"
        )
        .select("tree", candidate["tree"].alias("other"), share.alias("share"))
        .groupBy("tree", "other")
        .agg(F.round(F.sum("share"), 9).alias("support"))
    )


def _assign_ultimate_owners(companies_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    group_root = F.min(struct("stance", -col("size"), COMPANY, "tree")).alias("head")
    groups_df = roots_df.groupBy("group").agg(
        group_root, F.sum("size").alias("group_companies")
    )
    matched_by = (
        when(col(COMPANY) == col("head")[COMPANY], "self")
        .when(col("tree") == col("head.tree"), "declared")
        .otherwise("inferred")
    )
    return companies_df.join(
        roots_df.select("tree", "group").join(groups_df, "group"), "tree"
    ).select(
        COMPANY,
        col("head")[COMPANY].alias("ultimate_owner"),
        matched_by.alias("matched_by"),
        "group_companies",
    )
