"""Strict parsers for string columns. Malformed values become null.

Spark's built-in casts are too permissive: they accept 'nan', '12d' and '2026' as valid values.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import lit, rint, substring, when
from pyspark.sql.types import DataType, DoubleType, IntegralType

_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_ISO_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d\z"
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ?\z"


def to_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, allowing surrounding spaces."""
    value = when(text.rlike(_NUMBER_PATTERN), text).try_cast("double")
    # Spark parses the text only once if the condition itself uses the value twice.
    return when(value.between(-sys.float_info.max, sys.float_info.max), value)


def to_integer(text: Column, data_type: DataType) -> Column:
    """Parse a whole number that fits `data_type`; '7', ' 7 ' and '7.0' all parse to 7."""
    value = to_number(text)
    return when(rint(value) == value, value.try_cast(data_type))


def to_type(text: Column, data_type: DataType) -> Column:
    """Parse text as an integral or double type, or return it unchanged for any other type."""
    if isinstance(data_type, IntegralType):
        return to_integer(text, data_type)
    return to_number(text) if isinstance(data_type, DoubleType) else text


def to_iso_date(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def to_epoch_seconds(text: Column) -> Column:
    """Parse a UTC timestamp in strict yyyy-MM-ddTHH:mm:ss format (Z optional) to epoch seconds."""
    timestamp = substring(text, 1, 19).try_cast("timestamp_ntz")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), (timestamp - epoch).cast("long"))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return when(text != "", text)
