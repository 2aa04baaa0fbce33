"""Multi-target ridge regression on shared features, in a single pass over the data.

Spark aggregates the normal equations. Only the Gram matrix is collected and inverted; each
target's weights are then computed by a column expression, regardless of the number of targets.
"""

from __future__ import annotations

import json
from math import isqrt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    flatten,
    from_json,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)


def build_feature_array(*features: Column) -> Column:
    """Build the `features` column: a constant intercept term, then the given non-null values."""
    return array(lit(1.0), *[feature.cast("double") for feature in features]).alias(
        "features"
    )


def dot(left: Column, right: Column) -> Column:
    """Return the dot product of two array columns."""
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def fit_ridge(
    samples: DataFrame,
    outcomes: DataFrame,
    key: str,
    target_col: str,
    penalty: float = 0.01,
) -> DataFrame:
    """Fit one row of `weights` per `key` in `outcomes`; `dot` them with features to predict.

    `samples` has the `features` of every training sample. `outcomes` has the same features with a
    key and its target, and may omit rows whose target is 0. The L2 penalty applies to standardised
    features and excludes the intercept.
    """
    features = col("features")
    inverse = _matrix_literal(_compute_regularized_inverse(samples, penalty))
    moments = (
        outcomes.select(key, target_col, posexplode(features).alias("place", "value"))
        .groupBy(key, "place")
        .agg(F.sum(col("value") * col(target_col)).alias("moment"))
        .groupBy(key)
        .agg(
            sort_array(collect_list(struct("place", "moment")))["moment"].alias(
                "moments"
            )
        )
    )
    weights = transform(inverse, lambda row: dot(row, col("moments")))
    return moments.select(key, weights.alias("weights"))


def _matrix_literal(matrix: list[list[float]]) -> Column:
    # One literal for the whole matrix is far cheaper to plan than one per cell.
    return from_json(lit(json.dumps(matrix)), "array<array<double>>")


def _compute_regularized_inverse(
    samples: DataFrame, penalty: float
) -> list[list[float]]:
    outer_product = transform(
        "features", lambda a: transform("features", lambda b: a * b)
    )
    cells = (
        samples.select(posexplode(flatten(outer_product)))
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    if not cells:
        return []
    gram = np.array([total for _, total in sorted(cells)]).reshape(
        isqrt(len(cells)), -1
    )
    centered_sum_sq = np.diag(gram) - gram[0] ** 2 / gram[0, 0]
    # Rescale for numerical stability: features in MWh and fractions differ by orders of magnitude.
    norms = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1.0))
    scale = np.outer(norms, norms)
    return (
        np.linalg.pinv((gram + penalty * np.diag(centered_sum_sq)) / scale, 1e-10)
        / scale
    ).tolist()
