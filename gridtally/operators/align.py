"""Union and align DataFrames with different schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType, StructField, StructType

from gridtally.functions.parsing import to_type


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union named DataFrames, prepending a `label_col` column with each row's source name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast to `schema`, dropping extra columns. Missing columns and invalid values become null."""
    source_types = {field.name: field.dataType for field in df.schema}

    def convert_field(field: StructField) -> Column:
        if field.name not in source_types:
            return lit(None)
        if isinstance(source_types[field.name], StringType):
            return to_type(col(field.name), field.dataType)
        return col(field.name)

    return df.select(
        [convert_field(f).try_cast(f.dataType).alias(f.name) for f in schema]
    )
