"""CSV I/O that round-trips losslessly and is compatible with spreadsheet and dashboard tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable, so cap the size of each file.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Unquoted empty fields map to this sentinel and then to null, so "" stays an empty string.
_NULL_SENTINEL = "\x00null\x00"


def write_csv(
    df: DataFrame, path: str, mode: str = "overwrite", by: Sequence[str] = ()
) -> None:
    """Write a directory of CSV files with headers, ISO dates and nulls as empty fields.

    File names sort in row order. If `by` is given, the output is partitioned by those columns
    using dynamic partition overwrite, so only partitions that receive rows are replaced.
    """
    writer = df.write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE)
    if by:
        writer = writer.partitionBy(*by).option("partitionOverwriteMode", "dynamic")
    writer.options(**_CSV_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None
) -> DataFrame:
    """Read CSV directories as string columns, or with a `schema` that must match the header."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    return reader.csv(path, schema=schema, nullValue=_NULL_SENTINEL)
