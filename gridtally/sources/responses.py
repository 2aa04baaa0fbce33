"""Validate landed feed responses and parse their JSON bodies into typed rows.

A response is valid if its status is 200 and its body is a single JSON array of objects, top-level
or under `data`. Anything else gets an error outcome, so it is never mistaken for an empty response.
"""

from __future__ import annotations

import json
import secrets
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    lit,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from gridtally.functions.calendar import utc_date
from gridtally.functions.parsing import to_iso_date, to_type
from gridtally.session import setting
from gridtally.sources.schemas import (
    DATE,
    DAY,
    INPUT_SCHEMAS,
    PRICE_RECORD_SCHEMA,
    READING_RECORD_SCHEMA,
    TEXT,
    UNIT_RECORD_SCHEMA,
    columns,
)
from gridtally.sources.tables import read_table

# HTTP statuses for transient failures: rate limits and server errors.
RETRYABLE_STATUSES = (429, 500, 502, 503, 504)

# Minimal schema for validating a response and counting its records; all other fields are skipped.
DATE_ONLY_SCHEMA = columns(settlementDate=TEXT)

# Bodies are parsed inside a wrapper with random keys and a trailing sentinel no sender can guess.
_PARSE_SENTINEL = secrets.token_hex(12)
_LIST, _ENVELOPE, _ANY = (
    f"{shape}_{_PARSE_SENTINEL}" for shape in ("list", "envelope", "any")
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


@dataclass(frozen=True)
class Feed:
    """A feed's raw table name, landing table name and record schema."""

    name: str
    landing_table: str
    record: StructType

    @property
    def stored(self) -> StructType:
        """The schema of the feed's raw store when it is partitioned by date."""
        return columns(INPUT_SCHEMAS[self.name], record=TEXT, settlement_date=DATE)

    def responses(self, spark: SparkSession, landing_dir: str) -> DataFrame:
        """Read the feed's responses from its landing table."""
        return read_table(spark, landing_dir, self.landing_table)


READINGS = Feed("readings", "reading_responses", READING_RECORD_SCHEMA)
PRICES = Feed("prices", "price_responses", PRICE_RECORD_SCHEMA)
UNITS = Feed("units", "unit_responses", UNIT_RECORD_SCHEMA)
FEEDS = (READINGS, PRICES, UNITS)


def get_last_pull_date(responses: DataFrame) -> date | None:
    """Return the UTC date of the latest pull, or None if there are no responses."""
    return responses.agg(utc_date(F.max("pulled_at"))).first()[0]


def parse_responses(
    responses: DataFrame, record_schema: StructType = DATE_ONLY_SCHEMA
) -> DataFrame:
    """Add `outcome` and, for valid responses, `records` with `record_schema` fields as strings."""
    string_schema = columns(**dict.fromkeys(record_schema.names, TEXT))
    # The generator blocks predicate pushdown, so downstream filters do not parse the body again.
    parsed_df = responses.withColumn(
        "_reply", explode(array(_parse_body(string_schema, record_schema.names[0])))
    )
    parsed_body = col("_reply")
    status = col("http_status")
    records = _extract_records(parsed_body)
    matches_schema = _is_fully_parsed(
        parsed_body, get(_extract_records(parsed_body, 1), 0)[record_schema.names[0]]
    )
    has_valid_records = matches_schema & forall(records, isnotnull)
    untyped_body = _parse_with_sentinel(
        lit(_ANY), lit(json.dumps(_PARSE_SENTINEL)), **{_ANY: TEXT}
    )
    outcome = (
        when(status.isNull(), "no_reply")
        .when(status.isin(*RETRYABLE_STATUSES), "retryable")
        .when(status != 200, "http_error")
        .when(
            has_valid_records,
            when(parsed_body[_LIST].isNull(), "envelope").otherwise("list"),
        )
        .when(
            matches_schema
            & get(parsed_body[_ENVELOPE], 0).isNotNull()
            & records.isNull(),
            "no_data",
        )
        .when(_is_fully_parsed(untyped_body, get(untyped_body[_ANY], 1)), "bad_type")
        .otherwise("bad_json")
    )
    new_cols = {
        "outcome": outcome,
        "records": when((status == 200) & has_valid_records, records),
    }
    return parsed_df.withColumns(new_cols).drop("_reply")


def is_valid_response() -> Column:
    """Return whether a parsed response is valid."""
    return col("records").isNotNull()


def record_count() -> Column:
    """Return the number of records in a parsed response, or null if it is invalid."""
    return array_size("records").cast("long")


def extract_typed_records(
    parsed_df: DataFrame, record_schema: StructType, *extra_cols: str | Column
) -> DataFrame:
    """Explode valid responses into one typed row per record, followed by `extra_cols`.

    Numbers may be quoted. Missing or unparseable fields become null.
    """
    fields = _cast_fields(col("_record"), record_schema)
    return parsed_df.withColumn("_record", explode("records")).select(
        *fields, *extra_cols
    )


def extract_raw_rows(responses: DataFrame, record_schema: StructType) -> DataFrame:
    """Convert valid responses to raw store rows, using the request date as the partition date.

    Each row has its typed fields plus the full `record` as JSON, so no field is lost.
    """
    zipped_records = arrays_zip(
        col("records").alias("_fields"),
        _extract_records(_parse_body(TEXT)).alias("record"),
    )
    return (
        parse_responses(responses, record_schema)
        .where(is_valid_response())
        .select("pulled_at", "request_date", inline(zipped_records))
        .select(
            *_cast_fields(col("_fields"), record_schema),
            col("pulled_at").alias("ingested_at"),
            "record",
            col("request_date").cast("date").alias(DAY),
        )
    )


def extract_variant_records(
    parsed_df: DataFrame, *extra_cols: str | Column
) -> DataFrame:
    """Explode valid responses into one `record` variant per record, preserving all keys.

    Run actions on the result inside `allow_duplicate_json_keys`.
    """
    records = explode(_extract_records(_parse_body(VariantType())))
    return parsed_df.where(is_valid_response()).select(
        records.alias("record"), *extra_cols
    )


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager[None]:
    """Let variants keep the last value of a duplicate key, as schema-based parsing does."""
    return setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def _cast_fields(fields: Column, record_schema: StructType) -> list[Column]:
    def cast_field(name: str, data_type: DataType) -> Column:
        if name in DATE_ONLY_SCHEMA.names:
            return when(to_iso_date(fields[name]).isNotNull(), fields[name])
        return to_type(fields[name], data_type)

    return [
        cast_field(field.name, field.dataType).alias(field.name)
        for field in record_schema
    ]


def _parse_body(record_type: DataType, sentinel_field: str = "seal") -> Column:
    is_list = col("body").rlike(r"\A\s*+\[")
    sentinel_records = [{sentinel_field: _PARSE_SENTINEL}]
    return _parse_with_sentinel(
        when(is_list, _LIST).otherwise(_ENVELOPE),
        when(is_list, json.dumps(sentinel_records)).otherwise(
            json.dumps({"data": sentinel_records})
        ),
        **{
            _LIST: ArrayType(record_type),
            _ENVELOPE: columns(data=ArrayType(record_type)),
        },
    )


def _parse_with_sentinel(
    wrapper_key: Column, sentinel_json: Column, **body_types: DataType
) -> Column:
    """Parse the body as the first element of an array whose second element holds the sentinel.

    The parser stops after the first JSON value and would otherwise ignore trailing content.
    A body that is not exactly one value displaces the sentinel, and cannot forge it.
    """
    wrapped_json = concat(
        lit('{"'), wrapper_key, lit('":['), "body", lit(","), sentinel_json, lit("]}")
    )
    array_types = {name: ArrayType(data_type) for name, data_type in body_types.items()}
    return from_json(
        wrapped_json, columns(**array_types, misfit=TEXT), _STRICT_JSON_OPTIONS
    )


def _is_fully_parsed(parsed_body: Column, parsed_sentinel: Column) -> Column:
    return parsed_body["misfit"].isNull() & (parsed_sentinel == _PARSE_SENTINEL)


def _extract_records(parsed_body: Column, index: int = 0) -> Column:
    def get_records(parsed: Column) -> Column:
        return coalesce(
            get(parsed[_LIST], index), get(parsed[_ENVELOPE], index)["data"]
        )

    # Bind the parsed body to a lambda variable so that using it twice does not parse it twice.
    return transform(array(parsed_body), get_records)[0]
