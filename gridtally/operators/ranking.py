"""Compute global ranks without moving all rows to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from gridtally.sources.scratch import materialize


def with_rank(
    df: DataFrame,
    score: Column,
    key: str,
    output_col: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a higher score. Null scores get a null rank.

    Rows are range-partitioned by score and ranked within each partition, then offset by the row
    counts of the preceding partitions. The unique `key` lets a skewed score span several
    partitions. Spark chooses the partition count unless `num_partitions` is given.
    """
    sort_cols = [desc("_score"), col(key)]
    repartition_args = (
        sort_cols if num_partitions is None else [num_partitions, *sort_cols]
    )
    partitioned = materialize(
        df.withColumn("_score", score)
        .repartitionByRange(*repartition_args)
        .withColumn("_slice", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    window = Window.partitionBy("_slice").orderBy(desc("_score"))
    preceding_count = (
        lit(list(offsets))[col("_slice")] + F.sum("count").over(window) - col("count")
    )
    ranks = (
        partitioned.groupBy("_slice", "_score")
        .count()
        .withColumn("_ahead", preceding_count)
        .groupBy("_score")
        .agg((F.min("_ahead") + 1).alias(output_col))
    )
    return partitioned.join(ranks, "_score", "left").drop("_score", "_slice")
