"""Join group-level aggregates back onto individual rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide


def left_join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join with null-safe equality, so null keys match as they do in `groupBy`."""
    aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def with_share(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each row's share of its group's total.

    A window would shuffle each group into one task. Totals are summed map-side and joined back
    instead: Spark broadcasts them if they are small enough, and otherwise splits skewed groups.
    """
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias("_total"))
    share = try_divide(value_col, "_total")
    return (
        left_join_null_safe(df, totals, keys)
        .withColumn(output_col, share)
        .drop("_total")
    )
