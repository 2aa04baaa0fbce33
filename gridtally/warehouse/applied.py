"""Tracks which ingested data has been applied to the marts.

`applied_ingestion` is the manifest of the readings and prices that the marts were built from, and
`applied_register` is a snapshot of the unit register. Both are written after the marts, so
interrupted work is redone on the next run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally.session import run_concurrently
from gridtally.sources import files
from gridtally.sources.changes import ManifestEntry, Manifest
from gridtally.sources.schemas import DOUBLE, TEXT, UNIT, columns
from gridtally.sources.stores import (
    collect_distinct_dates,
    read_if_present,
    replace_table,
)
from gridtally.sources.tables import Dates
from gridtally.warehouse.store import Warehouse

_MANIFEST = "applied_ingestion"
_REGISTER = "applied_register"
# The register columns that the marts depend on.
_OWNERS_SCHEMA = columns(
    bm_unit=TEXT,
    lead_party_name=TEXT,
    lead_party_id=TEXT,
    fuel_type=TEXT,
    generation_capacity=DOUBLE,
)
# Sentinel entries with no raw rows: one marks a completed build, the other marks all dates dirty.
_COMPLETE = ManifestEntry("complete")
_ALL_SUSPENDED = ManifestEntry("all suspended")
_SUSPENDED = "suspended"


def read_applied_manifest(warehouse: Warehouse) -> Manifest | None:
    """Return the manifest the marts were built from, or None if a full build is required."""
    entries = Manifest.read(warehouse.spark, warehouse.path(_MANIFEST)).entries
    if _COMPLETE not in entries or _ALL_SUSPENDED in entries:
        return None
    return Manifest(entries - {_COMPLETE})


def build_current_manifest(
    spark: SparkSession,
    data_dir: str,
    previous: Manifest | None = None,
    readings_before: datetime | None = None,
) -> Manifest:
    """Build the current readings and prices manifest, reading only folders changed since `previous`."""
    previous = previous or Manifest()
    readings, prices = run_concurrently(
        spark,
        lambda: previous.renewed(spark, data_dir, "readings", readings_before),
        lambda: previous.renewed(spark, data_dir, "prices"),
    )
    return Manifest(readings.entries | prices.entries)


def mark_dirty(warehouse: Warehouse, dates: Dates | None = None) -> None:
    """Mark the given dates (all by default) as dirty before the marts are modified.

    They stay dirty until the next `record` call, even if the raw tables are reverted.
    """
    path = warehouse.path(_MANIFEST)
    if files.exists(warehouse.spark, path):
        markers = (
            [_ALL_SUSPENDED]
            if dates is None
            else [ManifestEntry(_SUSPENDED, day) for day in dates]
        )
        Manifest(frozenset(markers)).rows(warehouse.spark).write.parquet(path, "append")


def record(manifest: Manifest, units: DataFrame | None, warehouse: Warehouse) -> None:
    """Record the manifest and staged register that the stored marts were built from.

    If `units` is None, the previous register snapshot is retained.
    """
    if units is not None:
        replace_table(_select_owners(units), warehouse.path(_REGISTER))
    completed_manifest = Manifest(manifest.entries | {_COMPLETE})
    replace_table(completed_manifest.rows(warehouse.spark), warehouse.path(_MANIFEST))


def changed_dates(current: Manifest, previous: Manifest) -> set[date | None]:
    """Return the mart dates affected by changed readings or prices, plus any marked dirty."""
    reading_dates = current.dates("readings") | previous.dates("readings")
    return (current.changed_dates(previous) & reading_dates) | previous.dates(
        _SUSPENDED
    )


def find_dates_with_unit_changes(
    units: DataFrame, warehouse: Warehouse
) -> set[date | None] | None:
    """Return the active dates of units added, removed or updated since the last register snapshot.

    Returns None if no unit changed, and an empty set if the changed units were never active.
    """
    snapshot_df = read_if_present(
        warehouse.spark, warehouse.path(_REGISTER), _OWNERS_SCHEMA
    )
    changed_df = (
        _select_owners(units)
        .union(snapshot_df)
        .groupBy(_OWNERS_SCHEMA.names)
        .count()
        .where("count = 1")
    )
    if changed_df.isEmpty():
        return None
    return collect_distinct_dates(
        warehouse.unit_days.read().join(changed_df, UNIT, "left_semi")
    )


def _select_owners(units: DataFrame) -> DataFrame:
    return units.withColumnRenamed("elexon_bm_unit", UNIT).select(_OWNERS_SCHEMA.names)
