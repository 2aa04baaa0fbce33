"""Explicit schemas. The pipeline never relies on schema inference."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by the named nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Source record schemas for the three feeds.
READING_RECORD_SCHEMA = columns(
    settlementDate=TEXT,
    settlementPeriod=INT,
    bmUnit=TEXT,
    nationalGridBmUnitId=TEXT,
    quantity=DOUBLE,
    psrType=TEXT,
    halfHourEndTime=TEXT,
)
UNIT_RECORD_SCHEMA = columns(
    elexonBmUnit=TEXT,
    nationalGridBmUnit=TEXT,
    leadPartyName=TEXT,
    leadPartyId=TEXT,
    fuelType=TEXT,
    bmUnitType=TEXT,
    generationCapacity=TEXT,
    demandCapacity=TEXT,
    interconnectorId=TEXT,
)
PRICE_RECORD_SCHEMA = columns(
    settlementDate=TEXT,
    settlementPeriod=INT,
    dataProvider=TEXT,
    price=DOUBLE,
    volume=DOUBLE,
)

_RESPONSE_SCHEMA = columns(pulled_at=TIME, http_status=INT, body=TEXT)

# Input tables, each stored at <data_dir>/<name>.parquet.
INPUT_SCHEMAS = {
    "readings": columns(READING_RECORD_SCHEMA, ingested_at=TIME),
    "units": columns(UNIT_RECORD_SCHEMA, ingested_at=TIME),
    "prices": columns(PRICE_RECORD_SCHEMA, ingested_at=TIME),
    "reading_responses": columns(
        columns(response_id=LONG, request_date=TEXT, request_period=INT),
        _RESPONSE_SCHEMA,
    ),
    "price_responses": columns(
        columns(response_id=LONG, request_date=TEXT), _RESPONSE_SCHEMA
    ),
    "unit_responses": columns(columns(response_id=LONG), _RESPONSE_SCHEMA),
    "sheet_operator_daily": columns(
        row_no=LONG,
        settlement_date=TEXT,
        lead_party_name=TEXT,
        lead_party_id=TEXT,
        daily_output_mwh=TEXT,
        peak_active_units=TEXT,
        peak_capacity_mw=TEXT,
        avg_load_factor=TEXT,
        peak_load_factor=TEXT,
        active_periods=TEXT,
        daily_revenue_gbp=TEXT,
        avg_price_achieved=TEXT,
        remark=TEXT,
    ),
    "sheet_fuel_mix": columns(
        row_no=LONG,
        settlement_date=TEXT,
        settlement_period=TEXT,
        lead_party_name=TEXT,
        fuel_type=TEXT,
        fuel_output_mwh=TEXT,
        active_units=TEXT,
    ),
    "company_filings": columns(
        filing_id=LONG,
        company_name=TEXT,
        owner_name=TEXT,
        office=columns(street=TEXT, town=TEXT, postcode=TEXT),
        directors=ArrayType(TEXT),
    ),
}

HALF_HOUR_SCHEMA = columns(settlement_date=DATE, settlement_period=INT)

# A reading's value as reported by a single pull.
READING_VALUE_SCHEMA = columns(
    HALF_HOUR_SCHEMA, bm_unit=TEXT, quantity_mwh=DOUBLE, ingested_at=TIME
)

MART_SCHEMAS = {
    "operator_period": columns(
        HALF_HOUR_SCHEMA,
        lead_party_name=TEXT,
        lead_party_id=TEXT,
        total_output_mwh=DOUBLE,
        total_output_mw=DOUBLE,
        active_units=LONG,
        running_capacity_mw=DOUBLE,
        load_factor=DOUBLE,
    ),
    "fuel_mix": columns(
        HALF_HOUR_SCHEMA,
        lead_party_name=TEXT,
        fuel_type=TEXT,
        fuel_output_mwh=DOUBLE,
        active_units=LONG,
    ),
    "national_period": columns(
        HALF_HOUR_SCHEMA, national_output_mwh=DOUBLE, active_operators=LONG, hhi=DOUBLE
    ),
    "operator_revenue": columns(
        HALF_HOUR_SCHEMA,
        lead_party_name=TEXT,
        total_output_mwh=DOUBLE,
        price_gbp_per_mwh=DOUBLE,
        estimated_revenue_gbp=DOUBLE,
    ),
    "operator_daily": columns(
        settlement_date=DATE,
        lead_party_name=TEXT,
        lead_party_id=TEXT,
        daily_output_mwh=DOUBLE,
        peak_active_units=LONG,
        peak_capacity_mw=DOUBLE,
        avg_load_factor=DOUBLE,
        peak_load_factor=DOUBLE,
        active_periods=LONG,
        daily_revenue_gbp=DOUBLE,
        avg_price_achieved=DOUBLE,
        is_physical_generator=INT,
    ),
}

# Key columns that most tables share.
DAY = "settlement_date"
PERIOD = "settlement_period"
UNIT = "bm_unit"
NAME = "lead_party_name"
PARTY = "lead_party_id"
PERIOD_KEY = (DAY, PERIOD)
READING_KEY = (DAY, PERIOD, UNIT)
