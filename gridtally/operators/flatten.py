"""Flatten JSON records stored as variants, whose schema is not known in advance.

Nested object keys are joined with dots at any depth. Arrays are not exploded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    first,
    flatten,
    lit,
    lower,
    map_entries,
    map_values,
    posexplode,
    schema_of_variant,
    size,
    substring_index,
    transform,
    try_variant_get,
    when,
)

from gridtally.operators.align import union_all
from gridtally.sources.scratch import materialize


def infer_leaf_fields(
    df: DataFrame,
    record_col: str,
    keys: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return the `path` (an array of keys) and `json_type` per group, record `shape` and leaf.

    Records with the same schema (`shape`) have the same leaves, so the data is scanned once to
    aggregate `measures` by schema, and only one sample record per schema is traversed.
    """
    by_schema = df.groupBy(*keys, schema_of_variant(record_col).alias("shape"))
    objects = materialize(by_schema.agg(first(record_col).alias("_value"), *measures))
    objects = objects.withColumn("path", array().cast("array<string>"))
    leaves_by_depth = []
    while not leaves_by_depth or not objects.isEmpty():
        fields = objects.select(
            "*", explode(_variant_to_map(col("_value")))
        ).withColumns(
            {
                "_value": col("value"),
                "path": array_append("path", col("key")),
                "json_type": json_type(col("value")),
            }
        )
        fields = fields.drop("key", "value")
        leaves_by_depth.append(
            fields.where(col("json_type") != "object").drop("_value")
        )
        objects = fields.where(col("json_type") == "object")
    return union_all(leaves_by_depth)


def flatten_records(
    df: DataFrame, record_col: str, declared: Sequence[str] = ()
) -> DataFrame:
    """Replace `record_col` with the `declared` keys as strings and a dotted column per other leaf.

    A leaf whose non-null values are all lists becomes a string array; any other becomes a string.
    """
    leaves = (
        infer_leaf_fields(df, record_col)
        .groupBy("path")
        .agg(collect_set("json_type"))
        .collect()
    )
    types_by_path = {(key,): "string" for key in declared}
    for path, json_types in sorted(leaves):
        only_lists = set(json_types) - {"null"} == {"list"}
        types_by_path.setdefault(
            tuple(path), "array<string>" if only_lists else "string"
        )
    other_cols = [name for name in df.columns if name != record_col]
    names = _deduplicate_column_names(
        [".".join(path) for path in types_by_path], other_cols
    )
    fields = [
        _get_at_path(col(record_col), path).try_cast(data_type).alias(name)
        for (path, data_type), name in zip(types_by_path.items(), names, strict=True)
    ]
    return df.select(*fields, *other_cols)


def explode_leaf_values(df: DataFrame, record_col: str) -> DataFrame:
    """Explode `record_col` into one row per non-null leaf, with a dotted `path` and a `value`.

    A dotted key and a nested key can produce the same path; `is_first` flags the first occurrence.
    """

    def expand_entry(entry: Column) -> Column:
        def prefix_key(child: Column) -> Column:
            return child.withField("key", concat(entry["key"], lit("."), child["key"]))

        children = transform(map_entries(_variant_to_map(entry["value"])), prefix_key)
        return coalesce(children, array(entry))

    entries = map_entries(_variant_to_map(col(record_col)))
    for _ in range(_get_nesting_depth(df, record_col)):
        entries = flatten(transform(entries, expand_entry))
    leaves = F.filter(
        entries, lambda entry: ~json_type(entry["value"]).isin("null", "object")
    )
    leaves_df = df.withColumn(record_col, explode(array(leaves)))
    leaves_df = leaves_df.select("*", col(record_col)["key"].alias("_paths"))
    return leaves_df.select(
        "*", posexplode(record_col).alias("_place", "_leaf")
    ).select(
        *df.drop(record_col).columns,
        col("_leaf.key").alias("path"),
        "_leaf.value",
        (array_position("_paths", col("_leaf.key")) == col("_place") + 1).alias(
            "is_first"
        ),
    )


def _get_nesting_depth(df: DataFrame, record_col: str) -> int:
    """Return the maximum number of nested object levels between a record and its leaves.

    `infer_leaf_fields` sorts its input, so it is passed only the nested objects, not whole records.
    """
    values = df.select(
        explode(map_values(_variant_to_map(col(record_col)))).alias(record_col)
    )
    nested = values.where(_variant_to_map(col(record_col)).isNotNull())
    return (
        infer_leaf_fields(nested, record_col).agg(F.max(size("path"))).first()[0] or 0
    )


def _variant_to_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _get_at_path(value: Column, path: Sequence[str]) -> Column:
    for key in path:
        is_identifier = key.isascii() and key.isidentifier()
        value = (
            try_variant_get(value, f"$.{key}", "variant")
            if is_identifier
            else _variant_to_map(value)[key]
        )
    return value


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: null, object, list, string, boolean or number."""
    type_name = substring_index(schema_of_variant(value), "<", 1)
    return (
        when(type_name.isNull() | (type_name == "VOID"), "null")
        .when(type_name.isin("OBJECT", "STRING", "BOOLEAN"), lower(type_name))
        .when(type_name == "ARRAY", "list")
        .otherwise("number")
    )


def _deduplicate_column_names(
    new_names: Sequence[str], existing_names: Sequence[str]
) -> list[str]:
    """Append underscores to names that would collide under Spark's case-insensitive resolution."""
    seen = {name.lower() for name in existing_names}
    unique_names = []
    for name in new_names:
        while not name or name.lower() in seen:
            name += "_"
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names
