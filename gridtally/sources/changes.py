"""Detect which dates changed in a raw table without scanning unchanged partitions.

A manifest records each partition's file listing hash, with a row count and checksum per date.
A partition is rescanned only if its files change. Unlike a high-water mark, this detects
late-arriving batches, corrections within a batch, and overwritten or compacted partitions.

A manifest may have an ingestion time cutoff. When the cutoff advances, only previously excluded
rows are read from unchanged partitions, and their counts and checksums are added to the totals.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    isnull,
    lit,
    regexp_extract,
    shiftright,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.types import TimestampType

from gridtally.sources.schemas import DATE, DAY, LONG, TEXT, columns
from gridtally.sources.stores import create_literal_df, read_if_present
from gridtally.sources.tables import Dates, read_with_partition_date, table_path

# The columns of each table that downstream metrics depend on.
_CHECKSUM_COLUMNS = {
    "readings": ("settlementPeriod", "bmUnit", "quantity", "ingested_at"),
    "prices": ("settlementPeriod", "dataProvider", "price", "ingested_at"),
}
_MANIFEST_SCHEMA = columns(
    table=TEXT,
    settlement_date=DATE,
    folder=DATE,
    listing=LONG,
    row_count=LONG,
    checksum=LONG,
    stated_date=TEXT,
    cutoff=LONG,
)


class ManifestEntry(NamedTuple):
    """Statistics for one date in one partition. `folder` is None for an unpartitioned table.

    `stated_date` is the raw date string from the source rows. If `cutoff` (epoch microseconds) is
    set, only rows ingested before it are counted.
    """

    table: str
    settlement_date: date | None = None
    folder: date | None = None
    listing: int | None = None
    row_count: int | None = None
    checksum: int | None = None
    stated_date: str | None = None
    cutoff: int | None = None


@dataclass(frozen=True)
class Manifest:
    """A snapshot of raw table statistics. The date range bounds the number of entries."""

    entries: frozenset[ManifestEntry] = frozenset()

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Manifest:
        """Load a stored manifest, or return an empty one if none exists."""
        rows = read_if_present(spark, path, _MANIFEST_SCHEMA).collect()
        return cls(frozenset(ManifestEntry(*row) for row in rows))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the entries as a DataFrame, coalesced so it is written as a single file."""
        return create_literal_df(
            spark, _MANIFEST_SCHEMA, [entry._asdict() for entry in self.entries]
        ).coalesce(1)

    def renewed(
        self,
        spark: SparkSession,
        data_dir: str,
        table: str,
        ingested_before: datetime | None = None,
    ) -> Manifest:
        """Return a refreshed manifest for one table, with an optional ingestion time cutoff."""
        listing_hashes = hash_folder_listings(spark, table_path(data_dir, table))
        cutoff = TimestampType().toInternal(ingested_before)

        def scan_partitions(
            partitions: Dates, since: int | None = None
        ) -> list[ManifestEntry]:
            df = read_with_partition_date(spark, data_dir, table, partitions)
            if ingested_before is not None:
                df = df.where(col("ingested_at") < lit(ingested_before))
            if since is not None:
                is_new = col("ingested_at") >= timestamp_micros(lit(since))
                df = df.where(is_new | isnull("ingested_at"))
            return _compute_entries(df, table)

        unchanged = {
            entry
            for entry in self._of(table)
            if (entry.folder, entry.listing) in listing_hashes.items()
        }
        up_to_date = {entry for entry in unchanged if entry.cutoff == cutoff}
        stale = {entry for entry in unchanged if _is_earlier(entry.cutoff, cutoff)}
        partitions_to_scan = listing_hashes.keys() - {
            entry.folder for entry in up_to_date | stale
        }
        partial_entries = [
            *stale,
            *(scan_partitions(partitions_to_scan) if partitions_to_scan else ()),
        ]
        for since in {entry.cutoff for entry in stale}:
            partial_entries += scan_partitions(
                {entry.folder for entry in stale if entry.cutoff == since}, since
            )
        refreshed = _merge_entries(
            entry._replace(listing=listing_hashes.get(entry.folder), cutoff=cutoff)
            for entry in partial_entries
        )
        return Manifest(frozenset(up_to_date | refreshed))

    def dates(self, table: str) -> set[date | None]:
        """Return the settlement dates recorded for a table."""
        return {entry.settlement_date for entry in self._of(table)}

    def folders(self, dates: Dates) -> set[date | None]:
        """Return the partitions that contain rows for the given dates."""
        return {
            entry.folder for entry in self.entries if entry.settlement_date in dates
        }

    def changed_dates(self, previous: Manifest) -> set[date | None]:
        """Return the dates whose rows changed, ignoring files rewritten with the same data."""
        ignored_fields = dict.fromkeys(("folder", "listing", "stated_date", "cutoff"))
        current_entries, previous_entries = (
            Counter(entry._replace(**ignored_fields) for entry in manifest.entries)
            for manifest in (self, previous)
        )
        return {
            entry.settlement_date
            for entry in (current_entries - previous_entries)
            + (previous_entries - current_entries)
        }

    def _of(self, table: str) -> Iterable[ManifestEntry]:
        return (entry for entry in self.entries if entry.table == table)


def hash_folder_listings(spark: SparkSession, path: str) -> dict[date | None, int]:
    """Hash each partition's file paths, sizes and modification times without opening the files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    partition_date = regexp_extract("path", f"/{DAY}=([^/]+)/[^/]+$", 1).try_cast(
        "date"
    )
    # Keep the "None" literal for compatibility with hashes in existing manifests and tabs.
    file_hash = xxhash64("path", "length", "modificationTime", lit("None"))
    return dict(files_df.groupBy(partition_date).agg(bit_xor(file_hash)).collect())


def _is_earlier(cutoff: int | None, other: int | None) -> bool:
    return cutoff is not None and (other is None or cutoff < other)


def _compute_entries(df: DataFrame, table: str) -> list[ManifestEntry]:
    # Truncate row hashes to 24 bits so a trillion rows per date can be summed without overflow.
    checksum = F.sum(shiftright(xxhash64(*_CHECKSUM_COLUMNS[table]), 40))
    stats_df = df.groupBy(DAY, "settlementDate").agg(count("*"), checksum)
    stats_df = stats_df.withColumn("day", col("settlementDate").cast("date"))
    return [
        ManifestEntry(
            table,
            day,
            partition_date,
            row_count=row_count,
            checksum=hash_sum,
            stated_date=raw_date,
        )
        for partition_date, raw_date, row_count, hash_sum, day in stats_df.collect()
    ]


def _merge_entries(entries: Iterable[ManifestEntry]) -> set[ManifestEntry]:
    """Merge otherwise identical entries by summing their row counts and checksums."""
    counts, checksums = Counter(), Counter()
    for entry in entries:
        key = entry._replace(row_count=None, checksum=None)
        counts[key] += entry.row_count
        checksums[key] += entry.checksum
    return {
        key._replace(row_count=counts[key], checksum=checksums[key]) for key in counts
    }
