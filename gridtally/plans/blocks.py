"""Resolve restatements on blocks: rows that pack six hours of one unit's readings into arrays.

Most readings have a unique key, so grouping by it would shuffle nearly the whole table. A block
stores its key once for 12 quantities. That shrinks the first shuffle when adjacent periods share a
file, and always shrinks later shuffles and joins, until `explode_blocks` restores one row per
reading. Packing is a hash aggregate with map-side partial aggregation, so each task emits even a
heavily duplicated reading only once per pull.

A block's array columns have one slot per period. A missing reading is null; a reading with a null
quantity is encoded as negative infinity, so that it can still supersede an older value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from gridtally.operators.sequences import time_bucket
from gridtally.sources.schemas import (
    DATE,
    DAY,
    DOUBLE,
    LONG,
    PERIOD,
    TEXT,
    UNIT,
    columns,
)

# Wider blocks would shuffle even less, but their generated code exceeds the JIT compiler's limit.
SLOTS_PER_BLOCK = 12
BLOCK_KEY = (DAY, "first_period", UNIT)
BLOCK_SCHEMA = columns(
    settlement_date=DATE,
    first_period=LONG,
    bm_unit=TEXT,
    quantity_mwh=ArrayType(DOUBLE),
)

_NULL_QUANTITY_SENTINEL = float("-inf")

_PULL_AGGREGATES = {
    "quantity_mwh": "max_by(quantity_mwh[{slot}], ingested_at)",
    "first_mwh": "min_by(quantity_mwh[{slot}], ingested_at)",
    "ingested_at": "max(ingested_at)",
}


def per_pull(readings: DataFrame) -> DataFrame:
    """Pack readings into one block per key and pull, keeping each period's max `quantity_mwh`."""
    period = col(PERIOD).cast("long")
    slot = coalesce(pmod(period - 1, lit(SLOTS_PER_BLOCK)), lit(0))
    slotted_df = readings.withColumns(
        {
            "first_period": period - slot,
            "slot": slot,
            "quantity_mwh": coalesce("quantity_mwh", lit(_NULL_QUANTITY_SENTINEL)),
        }
    )
    quantities = _build_slot_array("max(quantity_mwh) FILTER (WHERE slot = {slot})")
    return slotted_df.groupBy(*BLOCK_KEY, "ingested_at").agg(
        quantities.alias("quantity_mwh")
    )


def current(pull_blocks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one block per key, taking each period's quantity from the latest pull that has it.

    `extra_columns` may include `ingested_at` (of that pull) and `first_mwh` (of the earliest pull).
    """
    non_null_filter = " FILTER (WHERE quantity_mwh[{slot}] IS NOT NULL)"
    column_names = ("quantity_mwh", *extra_columns)
    arrays = [
        _build_slot_array(_PULL_AGGREGATES[name] + non_null_filter).alias(name)
        for name in column_names
    ]
    return pull_blocks.groupBy(*BLOCK_KEY).agg(*arrays)


def find_conflicting_blocks(pull_blocks: DataFrame) -> DataFrame:
    """Return all blocks that differ between pulls, as only these can contain restatements.

    Only the first pull of each time bucket is compared across buckets. Later pulls are always
    kept, so the result may include a few false positives.
    """
    bucket_window, key_window = (
        Window.partitionBy(*BLOCK_KEY, column) for column in ("_span", "_apart")
    )
    is_later_pull = col("ingested_at") > F.min("ingested_at").over(bucket_window)
    bucket_columns = {
        "_least": F.min("quantity_mwh").over(bucket_window),
        "_greatest": F.max("quantity_mwh").over(bucket_window),
        "_apart": when(is_later_pull, col("_span")),
    }
    may_conflict = isnotnull("_apart") | (
        F.min("_least").over(key_window) != F.max("_greatest").over(key_window)
    )
    bucketed_df = pull_blocks.withColumn(
        "_span", time_bucket("ingested_at")
    ).withColumns(bucket_columns)
    return (
        bucketed_df.withColumn("_differ", may_conflict)
        .where("_differ")
        .select(pull_blocks.columns)
    )


def with_previous_pull(pull_blocks: DataFrame) -> DataFrame:
    """Add `previous_mwh` and `previous_at` from the most recent earlier pull with each period.

    Pulls are first sorted within time buckets. The last pull of each bucket then propagates its
    values to the first pull with each period in later buckets. At most 13 rows per bucket take
    part, which avoids skew: no task receives every pull of a frequently restated reading.
    """

    def build_lag_sql(expression: str, partition_column: str) -> str:
        window_spec = f"PARTITION BY {', '.join(BLOCK_KEY)}, {partition_column} ORDER BY ingested_at"
        frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"last({expression}) IGNORE NULLS OVER ({window_spec} {frame})"

    slot_sql = "if(quantity_mwh[{slot}] IS NULL, NULL, (ingested_at, quantity_mwh[{slot}] AS mwh))"
    cross_bucket_sql = build_lag_sql(
        "coalesce(" + slot_sql + ", _previous[{slot}])", "_apart"
    )
    bucket_window = Window.partitionBy(*BLOCK_KEY, "_span").orderBy("ingested_at")
    has_new_period = array_max(
        _build_slot_array(
            "isnotnull(quantity_mwh[{slot}]) AND isnull(_previous[{slot}])"
        )
    )
    bucket_columns = {
        "_previous": _build_slot_array(build_lag_sql(slot_sql, "_span")),
        "_closes": lead("ingested_at").over(bucket_window).isNull(),
    }
    return (
        pull_blocks.withColumn("_span", time_bucket("ingested_at"))
        .withColumns(bucket_columns)
        .withColumn("_apart", when(~has_new_period & ~col("_closes"), col("_span")))
        .withColumn(
            "_previous",
            _build_slot_array("coalesce(_previous[{slot}], " + cross_bucket_sql + ")"),
        )
        .select(
            *pull_blocks.columns,
            col("_previous.mwh").alias("previous_mwh"),
            col("_previous.ingested_at").alias("previous_at"),
        )
    )


def with_previous_period(blocks: DataFrame) -> DataFrame:
    """Add `previous_mwh`: the unit's quantity one period earlier on the same date, if any."""
    window = Window.partitionBy(UNIT, DAY).orderBy("first_period")
    is_adjacent = (
        lag("first_period").over(window) == col("first_period") - SLOTS_PER_BLOCK
    )
    carryover = when(
        is_adjacent, lag(col("quantity_mwh")[SLOTS_PER_BLOCK - 1]).over(window)
    )
    shifted = concat(array(carryover), F.slice("quantity_mwh", 1, SLOTS_PER_BLOCK - 1))
    return blocks.withColumn("previous_mwh", shifted)


def aggregate_generation(
    blocks: DataFrame, *keys: str, **extra_aggregates: str
) -> DataFrame:
    """Sum positive readings as `quantity_mwh` per half hour and `keys`, omitting groups with none.

    `extra_aggregates` are additional SQL aggregates over those readings. Most operators have few
    units, so aggregation barely reduces the row count and the sums are also shuffled as blocks.
    """
    positive_filter = " FILTER (WHERE quantity_mwh[{slot}] > 0)"
    aggregates = {"quantity_mwh": "sum(quantity_mwh[{slot}])"} | extra_aggregates
    arrays = [
        _build_slot_array(sql + positive_filter).alias(name)
        for name, sql in aggregates.items()
    ]
    return explode_blocks(blocks.groupBy(DAY, "first_period", *keys).agg(*arrays))


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Return one row per reading, with its `settlement_period` and its element of each array."""
    slot = col("_slot")

    def project_field(field: StructField) -> Column | str:
        if field.name == "first_period":
            return (col(field.name) + slot).try_cast("int").alias(PERIOD)
        if not isinstance(field.dataType, ArrayType):
            return field.name
        value = (
            col("_quantity") if field.name == "quantity_mwh" else col(field.name)[slot]
        )
        if field.dataType.elementType == DOUBLE:
            value = when(value != _NULL_QUANTITY_SENTINEL, value)
        return value.alias(field.name)

    exploded_df = blocks.select(
        "*", posexplode("quantity_mwh").alias("_slot", "_quantity")
    )
    return exploded_df.where(isnotnull("_quantity")).select(
        *map(project_field, blocks.schema)
    )


def _build_slot_array(expression: str) -> Column:
    """Build an array column by evaluating a SQL template for each value of `{slot}`."""
    return expr(
        f"array({', '.join(expression.format(slot=slot) for slot in range(SLOTS_PER_BLOCK))})"
    )
