"""Tests for corporate group matching and ownership. All names and addresses are fictional."""

from itertools import combinations

import pytest
from pyspark.sql.functions import col, crc32, lit, when

from gridtally.identity.groups import build_corporate_groups
from gridtally.identity.ownership import resolve_ultimate_owners
from gridtally.identity.queries import (
    company_ownership,
    corporate_group_league_table,
    corporate_group_matching,
    operator_identity_groups,
)
from gridtally.plans.models import Models
from gridtally.sources.schemas import NAME, PARTY
from gridtally.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.tables import price, make_reading, make_unit

PARENT_COMPANY = "Alderwick Group Energy plc"


@pytest.fixture
def register(data_dir):
    """Return a factory for data directories with one active unit per (name, party ID) pair."""

    def make_register(*operators):
        units = [
            make_unit(f"U{n}", name, party=party)
            for n, (name, party) in enumerate(operators)
        ]
        readings = [make_reading(row["elexonBmUnit"], 10) for row in units]
        return data_dir(units=units, readings=readings, prices=[price(50)])

    return make_register


def test_identity_groups_ignore_nulls_and_never_match_names_to_ids(spark, register):
    input_dir = register(
        ("A", None), ("B", None), ("C", "A"), ("D", "X"), (None, "X"), (None, "A")
    )
    groups_df = operator_identity_groups(spark, input_dir)
    assert_rows_equal(
        groups_df,
        [(name, name, 1, id_count) for name, id_count in zip("ABCD", (0, 0, 1, 1))],
    )


def test_subsidiaries_match_parent_by_brand_then_party_id(spark, register):
    subsidiaries = {
        ("ALDERWICK SOLAR TRADING LTD", "T"): "brand",
        ("Alderwick Énergie Øst S.à r.l.", "E"): "brand",
        ("Alderwick Offshore Wind\n(in administration)", "W"): "brand",
        ("Bought Hydro Ltd", "P"): "party_id",
        ("Renamed Solar Ltd", "T"): "brand",
    }
    matched_df = corporate_group_matching(
        spark, register((PARENT_COMPANY, "P"), (PARENT_COMPANY, "P"), *subsidiaries)
    )
    expected = [
        (name, PARENT_COMPANY, method, 6, 7)
        for (name, _), method in subsidiaries.items()
    ]
    assert_rows_equal(
        matched_df.drop("brand"),
        [*expected, (PARENT_COMPANY, PARENT_COMPANY, "self", 6, 7)],
    )


def test_shared_industry_terms_places_and_clients_do_not_group_companies(
    spark, register
):
    names = [
        PARENT_COMPANY,
        "Aldermere Group Energy plc",
        "Scottish Birch Wind Ltd",
        "Scottish Cedar Wind Ltd",
        "Green Energy Ltd",
        "Green Power Ltd",
        f"Dune Trading Ltd, acting for {PARENT_COMPANY}",
        "Ltd",
        "",
    ]
    input_dir = register(*[(name, str(n)) for n, name in enumerate(names)])
    parents_df = corporate_group_matching(spark, input_dir).select(
        NAME, "parent_company"
    )
    assert_rows_equal(parents_df, [(name, name) for name in names])


def test_common_first_word_does_not_group_companies_regardless_of_register_size(
    spark, register
):
    names = [
        "Black Hill Wind",
        "Black Law Wind",
        "Black Rock Solar",
        "Black Gas",
        "Black Hydro",
    ]
    names += ["Kent Solar Ltd", "Kent County Council"]
    names += [
        f"{prefix} Hill Wind"
        for prefix in ("Ash", "Birch", "Cedar", "Dune", "Elm", "Fir")
    ]
    input_dir = register(*[(name, name) for name in names])
    parents_df = corporate_group_matching(spark, input_dir).select(
        NAME, "parent_company"
    )
    assert_rows_equal(parents_df, [(name, name) for name in names])


def test_name_only_matching_meets_precision_and_recall_thresholds(spark, sample_dir):
    def get_linked_pairs(rows) -> set[tuple[str, str]]:
        return {
            (a, b)
            for (a, group_a), (b, group_b) in combinations(sorted(rows), 2)
            if group_a == group_b
        }

    input_dir = sample_dir("sf0.1")
    models = Models(spark, input_dir)
    masked_df = models.raw_units.withColumn(PARTY, lit(None).cast("string"))
    matched_df = build_corporate_groups(masked_df, models.stage_units).select(
        NAME, "parent_company"
    )
    predicted_pairs = get_linked_pairs(matched_df.collect())
    true_pairs = get_linked_pairs(
        operator_identity_groups(spark, input_dir).select(NAME, "group_name").collect()
    )
    same_party_pairs = get_linked_pairs(
        models.raw_units.select(NAME, PARTY).dropna().distinct().collect()
    )
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    # Recall is low because most linked names have no words in common after successive renames.
    assert len(predicted_pairs & true_pairs) >= 0.1 * len(true_pairs)
    assert len(predicted_pairs & same_party_pairs) >= 0.45 * len(same_party_pairs)


def test_league_table_ranks_groups_by_combined_member_output(spark, register):
    members = [
        (f"Alderwick {sector} Ltd", sector) for sector in ("Hydro", "Solar", "Wind")
    ]
    input_dir = register(
        *members, ("Birch Ltd", "B"), ("Birch Ltd", "B"), *[(None, None)] * 5
    )
    league_df = corporate_group_league_table(spark, input_dir)
    assert_rows_equal(
        league_df.select(
            "parent_company", "output_rank", "market_share", "market_value_gbp"
        ),
        [("Alderwick Hydro Ltd", 1, 0.3, 1500.0), ("Birch Ltd", 2, 0.2, 1000.0)],
    )


def make_filing(name, owner=None, street=None, directors=None) -> dict:
    office = street and {"street": street, "town": "Elmford", "postcode": None}
    return {
        "company_name": name,
        "owner_name": owner,
        "office": office,
        "directors": directors,
    }


def test_owners_are_resolved_from_declarations_and_attributes_unique_to_one_group(
    spark, data_dir
):
    agent_address = "1 Agent Row"
    unrelated_names = ["Birch", "Cedar", "Dune", "Fir", "Gorse"]
    filings = [
        make_filing("Alder", "Alder", "7 Mill Lane", ["Ann Reed", "Bo Moss"]),
        make_filing("Hydro", "Alder", "7 Mill Lane", []),
        *[make_filing("Weir", "Hydro")] * 2,
        make_filing("Quiet", None, "7 Mill Ln", ["REED, Ann", None]),
        make_filing("Quieter", "Quiet"),
        make_filing("Outside", None, None, ["B. Moss"]),
        make_filing("Tenant", "Tenant", "7 Mill Lane"),
        make_filing("Orphan", "Abroad"),
        make_filing("Egg", "Hen"),
        make_filing("Hen", "Egg"),
        *[
            make_filing(name, None, agent_address, ["No Minee"])
            for name in unrelated_names
        ],
    ]
    assert_rows_equal(
        company_ownership(spark, data_dir(company_filings=filings)),
        [
            ("Alder", "Alder", "self", 5),
            *[(name, "Alder", "declared", 5) for name in ("Hydro", "Weir")],
            *[(name, "Alder", "inferred", 5) for name in ("Quiet", "Quieter")],
            ("Abroad", "Abroad", "self", 2),
            ("Orphan", "Abroad", "declared", 2),
            ("Egg", "Egg", "self", 2),
            ("Hen", "Egg", "declared", 2),
            *[
                (name, name, "self", 1)
                for name in ("Outside", "Tenant", *unrelated_names)
            ],
        ],
    )


def test_infers_owners_when_declarations_are_masked(spark, sample_dir):
    filings_df = read_table(spark, sample_dir("sf0.1"), "company_filings")
    is_holdout = crc32("company_name") % 5 == 0
    masked_df = filings_df.withColumn(
        "owner_name", when(~is_holdout, col("owner_name"))
    )
    owners = dict(
        resolve_ultimate_owners(masked_df)
        .select("company_name", "ultimate_owner")
        .collect()
    )
    holdout_rows = (
        filings_df.where(is_holdout)
        .select("company_name", "owner_name")
        .dropna()
        .distinct()
        .collect()
    )
    owner_matches = [
        owners[name] == owners.get(owner)
        for name, owner in holdout_rows
        if name != owner
    ]
    self_owned = (
        filings_df.where("company_name = owner_name")
        .select("company_name")
        .distinct()
        .collect()
    )
    assert sum(owner_matches) >= 0.6 * len(owner_matches)
    assert len({owners[name] for (name,) in self_owned}) >= 0.995 * len(self_owned)


def test_league_table_includes_names_missing_from_stored_groups(
    spark, register, out_dir
):
    existing_operators = [("Alder", "P1"), ("Birch", "P1")]
    corporate_group_matching(spark, register(*existing_operators)).write.parquet(
        out_dir
    )
    input_dir = register(*existing_operators, ("Cedar", "P1"))
    league_df = corporate_group_league_table(spark, input_dir, groups_table=out_dir)
    assert_rows_equal(
        league_df.select("parent_company", "output_rank"), [("Alder", 1), ("Cedar", 2)]
    )
