import gzip
import hashlib
import shutil
from datetime import UTC, datetime

import pytest

from gridtally.llm import fixity
from gridtally.llm.warc import read_warc, write_warc
from tests.compare import assert_rows_equal
from tests.llm.texts import table, text

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2026, 5, 1, tzinfo=UTC)


def build_archive_tree(spark, archive_dir):
    return fixity.build_tree(
        spark, str(archive_dir), f"{archive_dir}-tree", range_bytes=2000
    )


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archives") / "original"
    pages = [(n, f"http://site.example/{n}", text(n, 100)) for n in range(300)]
    write_warc(
        table(spark, pages, PAGES_SCHEMA),
        str(archive_dir),
        CAPTURED_AT,
        file_bytes=40_000,
    )
    records = read_warc(spark, str(archive_dir)).orderBy("file", "offset").collect()
    records_by_file = {
        record.file: [row for row in records if row.file == record.file]
        for record in records
    }
    return (
        archive_dir,
        build_archive_tree(spark, archive_dir),
        list(records_by_file.values()),
    )


def test_edge_case_pages_round_trip_through_gzip_compatible_warc(spark, tmp_path):
    archive_dir = tmp_path / "odd 100%"
    pages = [
        (1, "http://a.example/", "WARC/1.1\r\n\r\né\r\n\r\n"),
        (2, "http://b.example/", text("long", 400_000)),
        (3, None, ""),
        (None, "http://c.example/", None),
        (None, "http://c.example/", None),
    ]
    header_injection_page = (4, "http://d.example/\r\nContent-Length: 0", "x")
    assert (
        write_warc(
            table(spark, [*pages, header_injection_page], PAGES_SCHEMA),
            str(archive_dir),
            CAPTURED_AT,
        )
        == 6
    )
    records = read_warc(spark, str(archive_dir)).orderBy("offset").collect()
    expected = [(url, (html or "").encode()) for _, url, html in pages]
    expected.append(("http://d.example/%0D%0AContent-Length:%200", b"x"))
    assert_rows_equal([(row.target_uri, row.payload) for row in records], expected)
    file_content = (archive_dir / records[0].file).read_bytes()
    assert sum(row.length for row in records) == len(file_content)
    for record in records:
        member = file_content[record.offset :][: record.length]
        assert record.digest == hashlib.sha256(member).digest()
        assert gzip.decompress(member).startswith(
            b"WARC/1.1\r\nWARC-Type: resource\r\n"
        )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, pages, PAGES_SCHEMA), str(archive_dir), CAPTURED_AT)


def test_identical_replicas_have_equal_roots_and_no_findings(spark, original, tmp_path):
    archive_dir, tree, _ = original
    replica_tree = build_archive_tree(
        spark, shutil.copytree(archive_dir, tmp_path / "copy")
    )
    assert replica_tree.root() == tree.root() is not None
    assert fixity.audit_replica(tree, replica_tree).collect() == []


def test_single_bit_flip_causes_one_mismatch_per_tree_level(spark, original, tmp_path):
    archive_dir, tree, records_by_file = original
    target_record = records_by_file[2][7]
    # Inject synthetic corruption by flipping one bit.
    path = shutil.copytree(archive_dir, tmp_path / "copy") / target_record.file
    file_content = bytearray(path.read_bytes())
    file_content[target_record.offset + 100] ^= 1
    path.write_bytes(file_content)
    replica_tree = build_archive_tree(spark, path.parent)
    assert [
        nodes_df.count()
        for nodes_df in fixity.find_mismatched_nodes(tree, replica_tree).values()
    ] == [1] * 5
    findings_df = fixity.audit_replica(tree, replica_tree).select(
        "finding", "target_uri", "found_offset", "found_length"
    )
    unreadable = ("unreadable", None, target_record.offset, target_record.length)
    assert_rows_equal(
        findings_df, [("missing", target_record.target_uri, None, None), unreadable]
    )


def test_audit_classifies_each_corruption_type(spark, original, tmp_path):
    archive_dir, tree, (truncated, swapped, rewritten, extended, deleted, *_) = original
    replica_dir = shutil.copytree(
        archive_dir, tmp_path / "copy", ignore=lambda *_: [deleted[0].file]
    )

    def read_gzip_members(records):
        return [
            (archive_dir / record.file).read_bytes()[record.offset :][: record.length]
            for record in records
        ]

    # Inject a different type of synthetic corruption into each file.
    recompressed = gzip.compress(gzip.decompress(read_gzip_members(rewritten)[-1]), 0)
    for records, members in (
        (
            truncated,
            [*read_gzip_members(truncated[:-2]), read_gzip_members(truncated)[-2][:30]],
        ),
        (swapped, read_gzip_members([swapped[1], swapped[0], *swapped[2:]])),
        (rewritten, [*read_gzip_members(rewritten[:-1]), recompressed]),
        (extended, read_gzip_members([*extended, extended[-1]])),
    ):
        (replica_dir / records[0].file).write_bytes(b"".join(members))
    records_by_finding = {
        "missing": truncated[-2:] + deleted,
        "moved": swapped[:2],
        "altered": rewritten[-1:],
        "unexpected": extended[-1:],
    }
    expected = [
        (row.file, finding, row.record_id)
        for finding, rows in records_by_finding.items()
        for row in rows
    ]
    findings_df = fixity.audit_replica(
        tree, build_archive_tree(spark, replica_dir)
    ).select("file", "finding", "record_id")
    assert_rows_equal(findings_df, [*expected, (truncated[0].file, "unreadable", None)])


def test_empty_archive(spark, original, tmp_path):
    assert (
        write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path / "empty"), CAPTURED_AT)
        == 0
    )
    empty_tree = build_archive_tree(spark, tmp_path / "empty")
    assert empty_tree.root() is None
    assert fixity.audit_replica(empty_tree, empty_tree).collect() == []
    assert (
        fixity.audit_replica(original[1], empty_tree)
        .where("finding = 'missing'")
        .count()
        == 300
    )
