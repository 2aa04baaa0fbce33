"""Publish tabs as date-partitioned CSV files with atomic, versioned commits.

Each publish reads and writes only the partitions that have new rows. A tab is the only copy of its
historical rows, so partitions are double-buffered instead of overwritten in place. A version's
manifest records the active buffer of each partition, and takes effect only once its numbered commit
marker exists. An interrupted run leaves the previous version intact.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    overlay,
    regexp_extract,
    when,
)

from gridtally.publishing.tabs import (
    TABS,
    Tab,
    cast_to_tab_schema,
    merge,
    merge_metric_aggregates,
    combine_merge_metrics,
)
from gridtally.session import run_concurrently
from gridtally.sources import files
from gridtally.sources.changes import hash_folder_listings
from gridtally.sources.csv_files import read_csv, write_csv
from gridtally.sources.schemas import DAY
from gridtally.sources.scratch import scratch_tables
from gridtally.sources.stores import create_literal_df
from gridtally.warehouse.store import Warehouse

logger = logging.getLogger(__name__)

_VERSION_MARKER = "_EDITION_"
_DATE_PREFIX_PATTERN = r"\A(\d{4}-\d\d-\d{0,2}|\d{4}-\d{0,2}|\d{0,4})"
_MAX_DATE_SENTINEL = "9999-99-99"


@dataclass(frozen=True)
class TabVersion:
    """Manifest for one version of a tab. Version 0 means the tab has never been published.

    `sections` maps each partition to its active buffer (`side`), row count and date range.
    `mart_listings` maps each date to a hash of the mart file listing that was last merged.
    """

    number: int = 0
    columns: list[str] = field(default_factory=list)
    sections: dict[str, dict] = field(default_factory=dict)
    mart_listings: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class PublishedTab:
    """A versioned tab stored under `<tabs_dir>/<tab name>`."""

    spark: SparkSession
    tab: Tab
    tabs_dir: str

    def edition(self) -> TabVersion:
        """Return the latest committed version."""
        names = files.list_names(self.spark, self._path)
        version_numbers = [
            int(name.removeprefix(_VERSION_MARKER))
            for name in names
            if name.startswith(_VERSION_MARKER)
        ]
        if not version_numbers:
            return TabVersion()
        return TabVersion(
            **json.loads(files.read_text(self.spark, self._index(max(version_numbers))))
        )

    def current_folders(self) -> list[str]:
        """Return the active partition directories for a dashboard to read, in row order."""
        version = self.edition()
        return self._folders(version, version.sections)

    def read(self) -> DataFrame:
        """Read the latest committed version, cast to the tab's schema."""
        return cast_to_tab_schema(self._cells(self.current_folders()), self.tab.schema)

    def publish(
        self,
        mart: DataFrame,
        seed_df: DataFrame,
        mart_listings: dict[str, int] | None = None,
    ) -> dict:
        """Upsert mart rows into the tab, sorted by key, and return metrics for the whole tab.

        `seed_df` holds the historical rows used to initialize the first version.
        """
        current_version, existing_df, affected_partitions = (
            self.edition(),
            seed_df,
            set(),
        )
        with scratch_tables(self.spark) as materialize:
            if current_version.number:
                mart = materialize(mart)
                affected_partitions = self._sections_to_open(current_version, mart)
                # The sorted write put each key in one file, which one task reads in full and in
                # order, so the generated IDs preserve row order within a key.
                existing_df = self._cells(
                    self._folders(current_version, affected_partitions)
                )
                existing_df = existing_df.withColumn(
                    "row_no", monotonically_increasing_id()
                )
            merged_df = materialize(
                _with_inactive_buffers(
                    merge(self.tab, existing_df, mart), current_version
                )
            )
            partition_metrics, _ = run_concurrently(
                self.spark,
                merged_df.groupBy("section", "side")
                .agg(*merge_metric_aggregates())
                .collect,
                partial(self._write, merged_df),
            )
        unchanged_partitions = {
            name: metadata
            for name, metadata in current_version.sections.items()
            if name not in affected_partitions
        }
        partitions = unchanged_partitions | {
            row.section: {
                "side": row.side,
                "rows": row.combined_rows,
                "first_date": row.first_date,
                "last_date": row.last_date,
            }
            for row in partition_metrics
        }
        self._commit(
            TabVersion(
                current_version.number + 1,
                self.tab.schema.names,
                partitions,
                mart_listings or {},
            )
        )
        metrics = combine_merge_metrics(
            [row.asDict() for row in partition_metrics], unchanged_partitions.values()
        )
        logger.info("%s published to %s: %s", self.tab.name, self._path, metrics)
        return metrics

    @property
    def _path(self) -> str:
        return f"{self.tabs_dir}/{self.tab.name}"

    def _index(self, number: int) -> str:
        return f"{self._path}/index_{number % 2}.json"

    def _folders(self, version: TabVersion, partition_keys: Iterable[str]) -> list[str]:
        active_buffers = {
            name: version.sections[name]["side"] for name in sorted(partition_keys)
        }
        return [
            f"{self._path}/section={name}/side={buffer}"
            for name, buffer in active_buffers.items()
        ]

    def _cells(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, self.tab.schema)
        return read_csv(self.spark, paths)

    def _sections_to_open(
        self, current_version: TabVersion, mart: DataFrame
    ) -> set[str]:
        """Return the existing partitions to rewrite, or all of them if the columns have changed.

        Includes partitions with incoming rows and, transitively, any partition that one of their
        rows moves to because its date was edited.
        """
        if current_version.columns != self.tab.schema.names:
            return set(current_version.sections)
        affected_partitions, df = set(), mart
        while (
            pending_partitions := (
                _collect_partition_keys(df) & current_version.sections.keys()
            )
            - affected_partitions
        ):
            affected_partitions |= pending_partitions
            df = self._cells(self._folders(current_version, pending_partitions))
        return affected_partitions

    def _write(self, merged_df: DataFrame) -> None:
        sort_cols = [asc_nulls_last(key) for key in self.tab.keys]
        partition_cols = ["section", "side"]
        output_df = merged_df.select(
            *self.tab.schema.names, *partition_cols
        ).repartitionByRange(*sort_cols)
        write_csv(
            output_df.sortWithinPartitions(*partition_cols, *sort_cols),
            self._path,
            by=partition_cols,
        )

    def _commit(self, version: TabVersion) -> None:
        manifest_json = json.dumps(asdict(version), indent=1, sort_keys=True)
        files.write_text(self.spark, self._index(version.number), manifest_json)
        files.mark(self.spark, f"{self._path}/{_VERSION_MARKER}{version.number}")


def publish_tabs(
    warehouse: Warehouse,
    tabs_dir: str,
    sheets_dir: str | None = None,
    changed_only: bool = False,
) -> dict[str, dict]:
    """Publish both tabs concurrently from the stored marts and return metrics by tab name.

    An unpublished tab is seeded from its `sheet_<name>` table in `sheets_dir`, if any. With
    `changed_only`, mart date partitions whose files have already been merged are not read.
    """
    spark = warehouse.spark
    for tab in TABS:
        files.require_path(spark, warehouse.path(tab.name))

    def publish_tab(tab: Tab) -> tuple[str, dict]:
        target = PublishedTab(spark, tab, tabs_dir)
        mart = warehouse.mart(tab.name)
        listing_hashes = hash_folder_listings(spark, mart.path)
        merged_hashes = target.edition().mart_listings if changed_only else {}
        updates_df = mart.read(
            {
                day
                for day, listing_hash in listing_hashes.items()
                if merged_hashes.get(str(day)) != listing_hash
            }
        )
        seed_df = tab.sheet(spark, sheets_dir or tabs_dir)
        hashes_by_date_str = {
            str(day): listing_hash for day, listing_hash in listing_hashes.items()
        }
        return tab.name, target.publish(updates_df, seed_df, hashes_by_date_str)

    return dict(run_concurrently(spark, *[partial(publish_tab, tab) for tab in TABS]))


def _partition_key() -> Column:
    """Derive a partition key from the row's date, preserving sort order even for malformed values.

    A malformed value maps to its longest date-like prefix, plus a suffix that sorts before or after
    all dates with that prefix. This prevents free text from creating one partition per row.
    """
    date_str = nullif(col(DAY).cast("string"), lit(""))
    prefix = regexp_extract(date_str, _DATE_PREFIX_PATTERN, 1)
    suffix = (
        when(length(prefix) == len(_MAX_DATE_SENTINEL), "")
        .when(date_str > overlay(lit(_MAX_DATE_SENTINEL), prefix, 1), "_")
        .otherwise("!")
    )
    return coalesce(concat(prefix, suffix), lit("undated"))


def _collect_partition_keys(rows: DataFrame) -> set[str]:
    return {key for (key,) in rows.select(_partition_key()).distinct().collect()}


def _with_inactive_buffers(rows: DataFrame, current_version: TabVersion) -> DataFrame:
    """Add each row's partition key (`section`) and that partition's inactive buffer (`side`)."""
    even_partitions = [
        name
        for name, metadata in current_version.sections.items()
        if metadata["side"] == "even"
    ]
    inactive_buffer = when(col("section").isin(even_partitions), "odd").otherwise(
        "even"
    )
    return rows.withColumn("section", _partition_key()).withColumn(
        "side", inactive_buffer
    )
