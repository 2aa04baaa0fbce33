"""Predict a unit's fuel type from its operating behaviour."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    crc32,
    encode,
    exp,
    isnotnull,
    lit,
    log,
    log1p,
    signum,
    sqrt,
    stddev_pop,
    transform,
    try_divide,
    when,
)

from gridtally.analytics.value import NORMAL_PRICE_RANGE
from gridtally.functions.fuels import INTERCONNECTOR_PREFIX, is_interconnector
from gridtally.functions.metrics import (
    average_mw,
    capacity_ratio,
    correlation,
    sum_where,
)
from gridtally.learning.features import (
    FEATURE_DECIMALS,
    TRAINING_PARTITIONS,
    repartition_deterministically,
)
from gridtally.sources.schemas import PERIOD, PERIOD_KEY, UNIT
from gridtally.sources.scratch import cached, materialize

# Settlement period ranges for the times of day when fuel types differ most.
DAY_PARTS = {"night": (1, 12), "midday": (21, 30), "evening": (33, 42)}

# Hold out about one in five labelled units, selected by ID checksum, to measure accuracy.
_TEST_SPLIT_MODULUS = 5

# Sentinel for missing features. It is below all real values, so a tree split can isolate it.
_MISSING_FEATURE_VALUE = -100.0


def build_unit_features(
    readings_df: DataFrame,
    units_df: DataFrame,
    period_prices_df: DataFrame,
    min_readings: int = 48,
) -> DataFrame:
    """Return `label`, `split` and features (`traits`) per registered unit with enough readings."""
    quantity = col("quantity_mwh")
    period = col(PERIOD)
    # The signed square root keeps rare meter spikes from dominating the statistics below.
    signed_sqrt = signum(quantity) * sqrt(F.abs(quantity))
    log_output = when(quantity > 0, log(quantity))
    output_features = [
        avg((quantity > 0).cast("int")),
        avg((quantity < 0).cast("int")),
        stddev_pop(log_output),
        try_divide(stddev_pop(signed_sqrt), avg(F.abs(signed_sqrt))),
        correlation(when(isnotnull("price"), signed_sqrt), col("price")),
        *[
            try_divide(
                sum_where(period.between(*bounds), signed_sqrt),
                F.sum(F.abs(signed_sqrt)),
            )
            for bounds in DAY_PARTS.values()
        ],
    ]
    normal_prices_df = period_prices_df.where(col("price").between(*NORMAL_PRICE_RANGE))
    unit_stats_df = (
        readings_df.where(quantity.isNotNull())
        .join(normal_prices_df, list(PERIOD_KEY), "left")
        .groupBy(UNIT)
        .agg(
            count("*").alias("readings"),
            average_mw(exp(avg(log_output))).alias("typical_mw"),
            array(*output_features).alias("habits"),
        )
        .where(col("readings") >= min_readings)
    )
    capacity = col("generation_capacity")
    fuel = col("fuel_type")
    capacity_features = array(
        log1p("typical_mw"),
        when(capacity > 0, log1p(capacity)),
        capacity_ratio(col("typical_mw"), capacity),
        capacity_ratio(F.abs("demand_capacity"), capacity),
    )
    split = (
        when(fuel.isNull(), "unlabelled")
        .when(crc32(encode(UNIT, "UTF-8")) % _TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return unit_stats_df.join(units_df, col(UNIT) == col("elexon_bm_unit")).select(
        UNIT,
        when(is_interconnector(fuel), INTERCONNECTOR_PREFIX)
        .otherwise(fuel)
        .alias("label"),
        split.alias("split"),
        transform(concat("habits", capacity_features), _clean_feature).alias("traits"),
    )


def infer_fuels(
    features_df: DataFrame,
    num_trees: int = 40,
    max_depth: int = 8,
    num_partitions: int = TRAINING_PARTITIONS,
) -> DataFrame:
    """Add `predicted_fuel` to every unit using a random forest trained on the `train` split."""
    units_df = materialize(features_df).withColumn(
        "features", array_to_vector(col("traits"))
    )
    train_df = units_df.where(col("split") == "train")
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        predictions_df = units_df.withColumn(
            "predicted_fuel", lit(min_label).cast("string")
        )
    else:
        indexer = StringIndexer(
            inputCol="label", outputCol="class", stringOrderType="alphabetAsc"
        )
        classifier = RandomForestClassifier(
            labelCol="class", numTrees=num_trees, maxDepth=max_depth, seed=0
        )
        with cached(
            repartition_deterministically(train_df, UNIT, num_partitions)
        ) as cached_train_df:
            indexer_model, model = (
                Pipeline(stages=[indexer, classifier]).fit(cached_train_df).stages
            )
        label_converter = IndexToString(
            inputCol="prediction", outputCol="predicted_fuel"
        )
        predictions_df = label_converter.setLabels(indexer_model.labels).transform(
            model.transform(units_df)
        )
    return predictions_df.select(UNIT, "label", "split", "predicted_fuel")


def _clean_feature(trait: Column) -> Column:
    is_finite = F.abs(trait) < float("inf")
    return when(is_finite, F.round(trait, FEATURE_DECIMALS)).otherwise(
        _MISSING_FEATURE_VALUE
    )
