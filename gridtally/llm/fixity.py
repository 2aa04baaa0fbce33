"""Merkle tree fixity checks that verify replicas of a web archive are byte-identical.

Hashes are computed bottom-up: records, ordered offset ranges of two sizes, files, hash buckets of
files (the `shelf` level) and the root. Matching roots end the audit early. Otherwise each level is
compared only under mismatched parent nodes, so shuffle volume scales with the amount of corruption
rather than the archive size. Trees are persisted and also serve as manifests for later audits.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    lower,
    pmod,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from gridtally.llm.corpus import stored_steps
from gridtally.llm.warc import read_warc
from gridtally.sources.scratch import Materializer, materialize

RANGE_BYTES = 64 << 10
RANGES_PER_SECTION = 256
SHELVES = 4096

# Tree levels from the root down. A node's address is its level's column plus all preceding ones.
LEVELS = ("root", "shelf", "file", "section", "range")

_RECORDS = "record"


@dataclass(frozen=True)
class MerkleTree:
    """A Merkle tree stored in a directory as one Parquet table per level plus a records table."""

    spark: SparkSession
    folder: str

    def nodes(self, level: str) -> DataFrame:
        """Read the address columns and `digest` of the nodes at a level."""
        return self.spark.read.parquet(f"{self.folder}/{level}")

    def root(self) -> str | None:
        """Return the hex digest of the whole archive, or None if it contains no bytes."""
        root_row = self.nodes(LEVELS[0]).first()
        return root_row["digest"].hex() if root_row else None


def build_tree(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str,
    range_bytes: int = RANGE_BYTES,
) -> MerkleTree:
    """Build a Merkle tree of the archives in `archive_dir` and write it to a new `output_dir`.

    A record belongs to the range in which it starts. Trees are comparable only if they were built
    with the same `range_bytes`.
    """
    tree = MerkleTree(spark, output_dir)
    address = {
        "root": lit(0),
        "shelf": pmod(xxhash64("file"), lit(SHELVES)),
        "section": expr(f"offset div {range_bytes * RANGES_PER_SECTION}"),
        "range": expr(f"offset div {range_bytes}"),
    }
    nodes = (
        read_warc(spark, archive_dir, payloads=False)
        .drop("payload")
        .withColumns(address)
    )
    nodes.write.parquet(f"{output_dir}/{_RECORDS}")
    child_level, sort_col = _RECORDS, "offset"
    for level in reversed(LEVELS):
        children = spark.read.schema(nodes.schema).parquet(
            f"{output_dir}/{child_level}"
        )
        nodes = children.groupBy(_address_columns(level)).agg(
            _digest(level, sort_col).alias("digest")
        )
        nodes.write.parquet(f"{output_dir}/{level}")
        child_level = sort_col = level
    return tree


def find_mismatched_nodes(
    expected: MerkleTree, found: MerkleTree, store: Materializer = materialize
) -> dict[str, DataFrame]:
    """Return, per level, the addresses of nodes that differ or exist in only one tree."""
    mismatches: dict[str, DataFrame] = {}
    parents = None
    for level in LEVELS:
        sides = [
            _filter_by_parents(tree.nodes(level), parents) for tree in (expected, found)
        ]
        is_mismatch = (count("*") < 2) | (F.min("digest") != F.max("digest"))
        nodes = reduce(DataFrame.union, sides).groupBy(_address_columns(level))
        parents = store(
            nodes.agg(is_mismatch.alias("differs")).where("differs").drop("differs")
        )
        mismatches[level] = parents
    return mismatches


def audit_replica(expected: MerkleTree, found: MerkleTree) -> DataFrame:
    """Return one row per discrepancy between the `found` replica and the `expected` one.

    The columns are file, finding, record_id, target_uri, and each side's offset, length and
    SHA-256. A record is `missing`, `unexpected`, `altered` (same id, different bytes) or `moved`.
    Bytes that do not parse as a record are `unreadable`, on the side with a non-null offset. A
    flipped bit is therefore reported as both an unreadable byte range and a missing record.

    Identical replicas, including empty ones, produce no rows. Records with duplicate ids within a
    file are matched in offset order. A zero-byte file is treated as absent.
    """
    with stored_steps(expected.spark) as store:
        if expected.root() == found.root():
            ranges = expected.nodes(LEVELS[-1]).drop("digest").limit(0)
        else:
            ranges = find_mismatched_nodes(expected, found, store)[LEVELS[-1]]
        records = [
            _filter_by_parents(tree.nodes(_RECORDS), ranges)
            for tree in (expected, found)
        ]
        return materialize(_classify_differences(*records))


def _address_columns(level: str) -> list[str]:
    return list(LEVELS[: LEVELS.index(level) + 1])


def _digest(level: str, sort_col: str) -> Column:
    """Hash a node's level with its children's positions and digests, ordered by `sort_col`."""
    child = struct(col(sort_col).alias("place"), F.hex("digest").alias("digest"))
    children = to_json(sort_array(collect_list(child)))
    return unhex(sha2(concat(lit(level), children), 256))


def _filter_by_parents(nodes: DataFrame, parents: DataFrame | None) -> DataFrame:
    return nodes if parents is None else nodes.join(parents, parents.columns, "semi")


def _classify_differences(expected: DataFrame, found: DataFrame) -> DataFrame:
    def add_join_keys(records: DataFrame, side: str) -> DataFrame:
        record_key = coalesce("record_id", F.hex("digest"))
        occurrence = row_number().over(
            Window.partitionBy("file", record_key).orderBy("offset")
        )
        record = struct("*").alias(side)
        return records.select(
            "file", record_key.alias("name"), occurrence.alias("turn"), record
        )

    join_keys = ["file", "name", "turn"]
    pairs = add_join_keys(expected, "expected").join(
        add_join_keys(found, "found"), join_keys, "full"
    )
    old, new = col("expected"), col("found")
    present_record = coalesce(old, new)
    finding = (
        when(
            old["digest"] == new["digest"],
            when(old["offset"] != new["offset"], "moved"),
        )
        .when(~present_record["intact"], "unreadable")
        .when(new.isNull(), "missing")
        .when(old.isNull(), "unexpected")
        .otherwise("altered")
    )
    side_cols = [
        column.alias(f"{prefix}_{field}")
        for prefix, side in (("expected", old), ("found", new))
        for field, column in (
            ("offset", side["offset"]),
            ("length", side["length"]),
            ("sha256", lower(F.hex(side["digest"]))),
        )
    ]
    id_cols = [present_record[name].alias(name) for name in ("record_id", "target_uri")]
    return pairs.select("file", finding.alias("finding"), *id_cols, *side_cols).dropna(
        subset="finding"
    )
