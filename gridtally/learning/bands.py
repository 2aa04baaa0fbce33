"""Cluster operators into business models by load factor."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, col, count, lit, struct, transform

from gridtally.sources.schemas import NAME
from gridtally.sources.scratch import cached, materialize

# Typical load factor for each business model.
TYPICAL_LOAD_FACTORS = {
    "peaking": 0.17,
    "wind": 0.38,
    "flexible": 0.625,
    "baseload": 0.88,
}


def assign_load_factor_bands(
    operator_period_df: DataFrame,
    initial_centroids: Mapping[str, float] = TYPICAL_LOAD_FACTORS,
) -> DataFrame:
    """Cluster operators into bands by mean load factor, using k-means from `initial_centroids`.

    Each iteration collects one mean and size per band. Bands are intervals in a fixed order, so
    the assignments have converged once the band sizes stop changing.
    """
    valid_df = operator_period_df.dropna(subset=[NAME, "load_factor"])
    operators_df = materialize(
        valid_df.groupBy(NAME).agg(avg("load_factor").alias("avg_load_factor"))
    )
    centroids = list(initial_centroids.values())
    sizes = [0] * len(initial_centroids)
    previous_sizes = None
    with cached(operators_df.select("avg_load_factor")) as load_factors_df:
        while sizes != previous_sizes:
            previous_sizes, sizes = sizes, [0] * len(initial_centroids)
            band_stats_df = load_factors_df.groupBy(
                _nearest_centroid_index(centroids)
            ).agg(avg("avg_load_factor"), count("*"))
            for band_index, mean, size in band_stats_df.collect():
                centroids[band_index], sizes[band_index] = mean, size
    band_index = _nearest_centroid_index(centroids)
    return operators_df.select(
        "*",
        lit(list(initial_centroids))[band_index].alias("band"),
        lit(centroids)[band_index].alias("band_centre"),
        lit(sizes)[band_index].cast("long").alias("band_size"),
    )


def _nearest_centroid_index(centroids: Sequence[float]) -> Column:
    """Return the index of the nearest centroid, breaking ties by the lower centroid value."""

    def build_sort_key(centroid: Column, index: Column) -> Column:
        return struct(
            F.abs(col("avg_load_factor") - centroid), centroid, index.alias("place")
        )

    return array_min(transform(lit(list(centroids)), build_sort_key))["place"]
