"""Read and write WARC 1.1 archives in Spark tasks, with one gzip member per record.

Files are streamed through Arrow filesystems record by record and never loaded fully into memory.
After corrupt data, reading resumes at the next valid gzip member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from math import ceil
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.llm.batches import map_texts
from gridtally.sources import files

FILE_BYTES = 256 << 20

_SUFFIX = ".warc.gz"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_HEADER_TERMINATOR = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 8 << 20
_PRINTABLE = bytes(range(0x21, 0x7F))
_RECORD_COLUMNS = (
    "file string, offset long, length long, digest binary, intact boolean, "
    "record_id string, target_uri string, payload binary"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    file_bytes: int = FILE_BYTES,
) -> int:
    """Archive `pages` (page_id, url, html) in a new or empty directory and return the record count.

    Each file holds about `file_bytes` of page data. Output is deterministic, and a file is renamed
    to its final path only once complete, so tasks are safe to retry.

    Every row becomes a record, including duplicates. Null HTML is written as an empty payload, a
    null URL is omitted from the header, and the record id is derived from page_id and URL. Other
    columns are ignored, and empty input produces an empty directory.
    """
    spark = pages.sparkSession
    if files.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    files.make_folder(spark, output_dir)
    output_uri = files.qualify_path(spark, output_dir)
    warc_date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    pages = pages.select(
        *(col(name).cast("string") for name in ("page_id", "url", "html"))
    )
    total_bytes = pages.agg(F.sum(octet_length(concat_ws("", "url", "html")))).first()[
        0
    ]
    file_number = pmod(
        xxhash64("page_id", "url"), lit(ceil((total_bytes or 1) / file_bytes))
    )

    def compress_batch(batch: pa.RecordBatch) -> dict:
        rows = zip(
            *(batch[name].to_pylist() for name in ("page_id", "url", "html")),
            strict=True,
        )
        members = [gzip.compress(_record(*row, warc_date), 3, mtime=0) for row in rows]
        return {"file": batch["file"], "member": members}

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for file_id, file_rows in groupby(rows, itemgetter(0)):
            with create_file(f"{output_uri}/pages-{file_id:07}{_SUFFIX}") as file:
                record_count = sum(file.write(member) > 0 for _, member in file_rows)
            yield pa.record_batch({"records": [record_count]})

    members = map_texts(
        pages.withColumn("file", file_number),
        compress_batch,
        "file long, member binary",
    )
    members = members.repartition("file").sortWithinPartitions(
        "file", xxhash64("member")
    )
    return (
        members.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """List archives recursively, with the full `path` and the relative path as `file`."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    archives = reader.option("pathGlobFilter", f"*{_SUFFIX}").load(input_dir)
    relative_path = substr("path", lit(len(files.qualify_path(spark, input_dir)) + 2))
    return archives.select("path", relative_path.alias("file"))


def read_warc(spark: SparkSession, input_dir: str, payloads: bool = True) -> DataFrame:
    """Read the archives under a directory into one row per record or corrupt segment.

    A file's rows cover all of its bytes, each with the offset, length and SHA-256 `digest` of its
    byte range. A record is `intact` if it passes the gzip checksum and matches its declared length.
    Only intact records have a record_id, a target_uri and, if `payloads` is set, a payload.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_COLUMNS))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            rows, buffered_bytes = [], 0
            with open_file(archive["path"]) as file:
                for segment in _GzipMemberScanner(file).stretches():
                    rows.append({"file": archive["file"], **segment.describe(payloads)})
                    buffered_bytes += len(segment.content) + 256
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return list_archives(spark, input_dir).mapInArrow(read_partition, _RECORD_COLUMNS)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for reading inside a task."""
    file_system, path = _resolve_filesystem(location)
    return file_system.open_input_file(path)


@contextmanager
def create_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file inside a task, and rename it to `location` on success."""
    file_system, path = _resolve_filesystem(location)
    temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, None, _READ_BYTES) as file:
        yield file
    file_system.move(temp_path, path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, ":/@"))


def _record(
    page_id: str | None, url: str | None, html: str | None, warc_date: str
) -> bytes:
    block = (html or "").encode()
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url}').urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": url and quote(url, _PRINTABLE),
        "WARC-Block-Digest": "sha1:"
        + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(block)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in headers.items() if value),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR + block + _HEADER_TERMINATOR


@dataclass(frozen=True)
class _FileSegment:
    """A byte range of a file, with its decompressed `content` if it is a valid gzip member."""

    offset: int
    length: int
    digest: bytes
    content: bytes

    def describe(self, with_payload: bool) -> dict:
        raw_header, _, body = self.content.partition(_HEADER_TERMINATOR)
        version, *lines = raw_header.decode(errors="replace").split("\r\n")
        parts = (line.partition(":") for line in lines)
        headers = {name.lower(): value.strip() for name, _, value in parts}
        payload_size = len(body) - len(_HEADER_TERMINATOR)
        intact = version.startswith("WARC/") and headers.get("content-length") == str(
            payload_size
        )
        row = {"offset": self.offset, "length": self.length, "digest": self.digest}
        if intact:
            row["record_id"] = headers.get("warc-record-id")
            row["target_uri"] = headers.get("warc-target-uri")
            row["payload"] = body[:payload_size] if with_payload else None
        return row | {"intact": intact}


class _GzipMemberScanner:
    """Splits a file into valid gzip members and the corrupt segments between them."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def stretches(self) -> Iterator[_FileSegment]:
        last_end = position = 0
        while position < self._size:
            member = self._inflate(position)
            if member is None:
                position = self._find_member(position + 1)
                continue
            if last_end < position:
                yield self._stretch(last_end, position, b"")
            end, content = member
            yield self._stretch(position, end, content)
            last_end = position = end
        if last_end < self._size:
            yield self._stretch(last_end, self._size, b"")

    def _read(self, position: int, num_bytes: int) -> bytes:
        start = position - self._buffer_start
        num_bytes = min(num_bytes, self._size - position)
        if start < 0 or start + num_bytes > len(self._buffer):
            self._buffer = self._file.read_at(
                min(_READ_BYTES, self._size - position), position
            )
            self._buffer_start, start = position, 0
        return self._buffer[start : start + num_bytes]

    def _inflate(self, position: int) -> tuple[int, bytes] | None:
        inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
        chunks = []
        while not inflater.eof and position < self._size:
            compressed = self._read(position, _INFLATE_BYTES)
            position += len(compressed)
            try:
                chunks.append(inflater.decompress(compressed))
            except zlib.error:
                return None
        return (
            (position - len(inflater.unused_data), b"".join(chunks))
            if inflater.eof
            else None
        )

    def _find_member(self, position: int) -> int:
        for start in range(position, self._size, _INFLATE_BYTES):
            magic_offset = self._read(start, _INFLATE_BYTES + len(_GZIP_MAGIC)).find(
                _GZIP_MAGIC
            )
            if magic_offset >= 0:
                return start + magic_offset
        return self._size

    def _stretch(self, start: int, end: int, content: bytes) -> _FileSegment:
        digest = hashlib.sha256()
        for position in range(start, end, _READ_BYTES):
            digest.update(self._read(position, min(_READ_BYTES, end - position)))
        return _FileSegment(start, end - start, digest.digest(), content)
