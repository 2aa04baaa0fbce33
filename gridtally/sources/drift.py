"""Read date-partitioned Parquet stores with schema drift between files.

Stores written by other tools have a schema inferred per file. Spark can neither read such files
with one declared schema nor merge their types, so files are grouped by schema, read and then cast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtally.operators.align import conform_to_schema, union_all
from gridtally.session import run_concurrently
from gridtally.sources.stores import (
    date_partition_path,
    list_partition_dates,
    create_literal_df,
)
from gridtally.sources.tables import Dates


def read_with_schema_drift(
    spark: SparkSession, store_dir: str, schema: StructType, dates: Dates
) -> DataFrame:
    """Read the partitions for `dates` and cast them to `schema`. Other partitions are skipped."""
    available_dates = list_partition_dates(spark, store_dir).intersection(dates)
    partition_paths = sorted(
        date_partition_path(store_dir, day) for day in available_dates
    )
    paths_by_schema = defaultdict(list)
    for schema_groups in run_concurrently(
        spark,
        *[partial(_group_paths_by_schema, spark, [path]) for path in partition_paths],
    ):
        for file_schema, paths in schema_groups:
            paths_by_schema[file_schema] += paths
    conformed_dfs = [
        conform_to_schema(spark.read.schema(file_schema).parquet(*paths), schema)
        for file_schema, paths in paths_by_schema.items()
    ]
    return union_all([create_literal_df(spark, schema), *conformed_dfs])


def _group_paths_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> list[tuple[StructType, Sequence[str]]]:
    """Split paths into groups with compatible schemas. Parquet footers are read on executors."""
    try:
        return [(spark.read.option("mergeSchema", True).parquet(*paths).schema, paths)]
    except (Py4JJavaError, PySparkException) as error:
        file_paths = sorted(
            spark.read.format("binaryFile").load(list(paths)).inputFiles()
        )
        if not file_paths:
            return []
        if "CANNOT_MERGE" not in str(error):
            raise
    midpoint = len(file_paths) // 2
    return _group_paths_by_schema(
        spark, file_paths[:midpoint]
    ) + _group_paths_by_schema(spark, file_paths[midpoint:])
