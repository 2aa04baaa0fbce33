"""Unit register history and reconciliation against the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    stack,
    when,
)

from gridtally.functions.calendar import utc_date
from gridtally.functions.metrics import positive_part, negative_part
from gridtally.operators.sequences import (
    with_change_flags,
    with_row_number_and_next_time,
)
from gridtally.sources.schemas import DAY, NAME, PARTY, UNIT

TRACKED_COLUMNS = (NAME, PARTY, "fuel_type", "generation_capacity")


def build_unit_versions(
    snapshots_df: DataFrame, tracked_cols: tuple[str, ...] = TRACKED_COLUMNS
) -> DataFrame:
    """Build an SCD Type 2 history of units, with a new version when a tracked column changes."""
    flagged_df = with_change_flags(
        snapshots_df, ["elexon_bm_unit"], "ingested_at", tracked_cols
    )
    versions_df = flagged_df.where(col("is_first") | col("is_change"))
    return with_row_number_and_next_time(
        versions_df, ["elexon_bm_unit"], "ingested_at"
    ).select(
        "elexon_bm_unit",
        col("number").cast("int").alias("version_no"),
        *tracked_cols,
        col("ingested_at").alias("valid_from"),
        col("next_moment").alias("valid_to"),
    )


def attribute_output_to_owners(
    readings_df: DataFrame, snapshots_df: DataFrame
) -> DataFrame:
    """Return daily generation per operator under both historical and current ownership.

    Readings are pre-aggregated by unit and date, then joined on the unit and filtered to the one
    matching ownership interval. Dates before a unit was registered go to its first owner.
    """
    generation_df = readings_df.where(col("quantity_mwh") > 0)
    daily_output_df = generation_df.groupBy(UNIT, DAY).agg(
        F.sum("quantity_mwh").alias("mwh")
    )
    day = col(DAY)
    mwh = col("mwh")
    zero = lit(0.0)
    attributions = stack(lit(2), "owner", mwh, zero, "holder", zero, mwh)
    return (
        daily_output_df.join(_build_ownership_intervals(snapshots_df), UNIT)
        .where(isnull("since") | (day >= col("since")))
        .where(isnull("until") | (day < col("until")))
        .select(DAY, attributions.alias(NAME, "owned", "held"))
        .groupBy(DAY, NAME)
        .agg(
            F.sum("owned").alias("as_owned_mwh"), F.sum("held").alias("as_current_mwh")
        )
    )


def reconcile_units(readings_df: DataFrame, units_df: DataFrame) -> DataFrame:
    """Classify units in either table as `matched`, `unregistered` or `silent`, with MWh totals."""
    quantity = col("quantity_mwh")
    reported_df = readings_df.groupBy(UNIT).agg(
        count("*").alias("reading_count"),
        F.sum(positive_part(quantity)).alias("export_mwh"),
        F.sum(negative_part(quantity)).alias("import_mwh"),
        F.min(DAY).alias("first_date"),
        F.max(DAY).alias("last_date"),
    )
    status = (
        when(col("reading_count") == 0, "silent")
        .when(col("elexon_bm_unit").isNull(), "unregistered")
        .otherwise("matched")
    )
    registered_df = units_df.select(
        col("elexon_bm_unit").alias(UNIT), "elexon_bm_unit", NAME
    )
    joined_df = reported_df.join(registered_df, UNIT, "full").fillna(0)
    return joined_df.select(
        UNIT, status.alias("status"), NAME, *reported_df.drop(UNIT).columns
    )


def _build_ownership_intervals(snapshots_df: DataFrame) -> DataFrame:
    """Return each unit's `owner` per [`since`, `until`) interval, and its current owner, `holder`.

    Pulls are first aggregated to one row per unit and date, which bounds the window partition size.
    """
    daily_owners_df = snapshots_df.groupBy(
        col("elexon_bm_unit").alias(UNIT), utc_date(col("ingested_at")).alias("since")
    ).agg(
        min_by(NAME, "ingested_at").alias("first"),
        max_by(NAME, "ingested_at").alias("last"),
    )
    unit_window = Window.partitionBy(UNIT).orderBy("since")
    unbounded_window = unit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = row_number().over(unit_window) == 1
    is_owner_change = ~col("last").eqNullSafe(lag("last").over(unit_window))
    changes_df = daily_owners_df.withColumns(
        {"is_first": is_first, "is_sale": is_owner_change}
    )
    changes_df = changes_df.where("is_first OR is_sale").withColumns(
        {
            "until": lead("since").over(unit_window),
            "holder": last("last").over(unbounded_window),
        }
    )
    initial_interval = ["is_first", "first", lit(None), "since"]
    intervals = stack(lit(2), *initial_interval, lit(True), "last", "since", "until")
    intervals = changes_df.select(
        UNIT, "holder", intervals.alias("applies", "owner", "since", "until")
    )
    return intervals.where("applies").drop("applies")
