"""Helpers for building input rows and data directories. All names, IDs and values are synthetic."""

from __future__ import annotations

import json
import os
import uuid
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtally.plans.staging import LIVE_PROVIDER
from gridtally.sources.schemas import INPUT_SCHEMAS
from gridtally.sources.stores import create_literal_df
from gridtally.sources.tables import table_path

MONDAY = "2026-10-19"
TUESDAY = "2026-10-20"
WEDNESDAY = "2026-10-21"

_serial = count(1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


FIRST = parse_utc("2026-10-26T05:00")
SECOND = parse_utc("2026-10-27T05:00")
THIRD = parse_utc("2026-10-28T05:00")


def make_reading(
    unit_id, quantity, day=MONDAY, period=1, pulled=FIRST, **extra_fields
) -> dict:
    return record(unit_id, quantity, day, period, **extra_fields) | {
        "ingested_at": pulled
    }


def record(unit_id, quantity, day=MONDAY, period=1, **extra_fields) -> dict:
    """Build a reading record in the source feed's format."""
    key = {"settlementDate": day, "settlementPeriod": period, "bmUnit": unit_id}
    return key | {"quantity": quantity} | extra_fields


def make_unit(
    unit_id, name, capacity="100", fuel="CCGT", party=..., pulled=FIRST, **extra_fields
) -> dict:
    """Build a unit register row. By default, the party ID is derived from the name."""
    return {
        "elexonBmUnit": unit_id,
        "leadPartyName": name,
        "leadPartyId": f"{name}-ID" if party is ... else party,
        "fuelType": fuel,
        "generationCapacity": capacity,
        "ingested_at": pulled,
    } | extra_fields


def price(value, day=MONDAY, period=1, pulled=FIRST, provider=LIVE_PROVIDER) -> dict:
    key = {"settlementDate": day, "settlementPeriod": period, "dataProvider": provider}
    return key | {"price": value, "volume": 250.0, "ingested_at": pulled}


def make_response(body, day=MONDAY, period=1, pulled=FIRST, status=200) -> dict:
    """Build a landed response. A list body is serialised as JSON records; text or None is unchanged."""
    if isinstance(body, list):
        records = [{k: v for k, v in row.items() if k != "ingested_at"} for row in body]
        body = json.dumps({"data": records})
    request = {
        "response_id": next(_serial),
        "request_date": day,
        "request_period": period,
    }
    return request | {"pulled_at": pulled, "http_status": status, "body": body}


def make_sheet_row(table: str, **cells: str) -> dict:
    """Build a published tab row with the next row number. Cells default to empty strings."""
    return (
        dict.fromkeys(INPUT_SCHEMAS[table].names, "")
        | cells
        | {"row_no": next(_serial)}
    )


def write_tables(folder, **tables: list[dict]) -> str:
    for name in INPUT_SCHEMAS | tables:
        land_file(folder, name, tables.get(name, []))
    return str(folder)


def land_file(folder, table: str, rows: list[dict]) -> Path:
    """Atomically add a file to a table and return its path. Polling jobs never see a partial file."""
    temp_path = Path(table_path(folder, table), "_landing")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])), temp_path
    )
    return temp_path.rename(temp_path.with_name(f"{uuid.uuid4().hex}.parquet"))


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as "key int, value double"."""
    schema = StructType.fromDDL(schema_ddl)
    return create_literal_df(
        spark, schema, [dict(zip(schema.names, row, strict=True)) for row in rows]
    )


def list_data_files(folder) -> dict[str, set[str]]:
    """Return the data file names per date partition. The names change when a partition is rewritten."""
    return {
        partition_dir.name.split("=")[1]: {
            file.name for file in partition_dir.rglob("*.parquet")
        }
        for partition_dir in Path(folder).glob("settlement_date=*")
    }


def make_unreadable(folder) -> None:
    """Overwrite the data files under a folder with zeros, preserving names, sizes and timestamps."""
    for file in Path(folder).rglob("part-*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
