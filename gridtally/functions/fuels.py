"""Fuel categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, when

# Fallback buckets for units registered without a fuel, and the keywords in an operator's name
# that classify its volume as imports.
INTERCONNECTOR = "INTERCONNECTOR"
TRADING_FUEL = "TRADING/AGGREGATOR"
INTERCONNECTOR_NAME_WORDS = ("market coupling", "interconnector")

# Fuel codes that do not represent domestic plant: interconnectors and the non-physical fuels.
INTERCONNECTOR_PREFIX = "INT"
NON_PHYSICAL_FUELS = (TRADING_FUEL, "UNCLASSIFIED")


def fuel_bucket(
    fuel_type: Column,
    operator: Column,
    name_words: Sequence[str] = INTERCONNECTOR_NAME_WORDS,
) -> Column:
    """Return the registered fuel, or a fallback bucket based on the operator name. Never null."""
    operator_name = lower(operator)
    keyword_matches = [
        when(operator_name.contains(word), INTERCONNECTOR) for word in name_words
    ]
    return coalesce(fuel_type, *keyword_matches, lit(TRADING_FUEL))


def is_interconnector(fuel: Column) -> Column:
    """Check whether a fuel code or bucket represents an interconnector to another grid."""
    return fuel.startswith(INTERCONNECTOR_PREFIX)


def is_physical(fuel: Column) -> Column:
    """Check whether a fuel code or bucket represents domestic plant."""
    return ~fuel.isin(*NON_PHYSICAL_FUELS) & ~is_interconnector(fuel)
