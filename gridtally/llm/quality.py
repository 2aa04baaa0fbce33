"""Quality classifier using kernel ridge regression on text statistics, with calibrated outputs.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel. Each partition of
the labelled rows contributes partial sums to the normal equations, whose size is independent of
the data, so every label is used. The sums are aggregated per fold, which gives each labelled row
an out-of-fold score. Isotonic regression then calibrates those scores to probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, pmod, stddev_pop, xxhash64

from gridtally.llm import corpus
from gridtally.llm.batches import map_texts, make_text_udf
from gridtally.llm.statistics import STATISTICS, compute_text_statistics

NUM_FEATURES = 256
RIDGE_PENALTY = 0.03
NUM_FOLDS = 4
ROWS_PER_PARTITION = 20_000

# Bin width used to group ridge scores before calibration.
_SCORE_STEP = 1 / 64
# Lower bound on the standard deviation, so near-constant statistics are not over-amplified.
_MIN_SCALE = 0.1


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample `n_features` random features for a kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on `features`, with a calibration curve from `scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality. Nulls are scored as empty."""
        ridge_scores = self.features(compute_text_statistics(texts)) @ self.weights
        return pa.array(
            np.interp(ridge_scores, self.scores, self.probabilities).round(9)
        )

    def score(self, text: Column) -> Column:
        """Apply `predict` to a column. Each score depends only on the full, untruncated text."""
        return make_text_udf(self.predict, "double")(text.cast("string"))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = NUM_FEATURES,
    ridge_penalty: float = RIDGE_PENALTY,
    rows_per_partition: int = ROWS_PER_PARTITION,
    seed: int = 0,
) -> QualityModel:
    """Fit the classifier on all documents labelled 0 or 1 in `labels` (doc_id, quality).

    Rows with a null id or label are skipped, and null texts are treated as empty. Multiple labels
    for an id are averaged, and each duplicate document counts as an example. Other columns are
    ignored. If all labels belong to one class, every text is assigned that class. If there are no
    labelled documents, every text scores 0.5.
    """
    doc_labels = labels.where(col("quality").isin(0, 1)).groupBy("doc_id")
    doc_labels = doc_labels.agg(avg("quality").alias("label"))
    with corpus.stored_steps(docs.sparkSession) as store:
        examples = _compute_document_statistics(docs).join(store(doc_labels), "doc_id")
        examples = store(corpus.add_row_id(examples))
        # Assign duplicates to the same fold to avoid leakage into the out-of-fold scores.
        examples = examples.withColumn(
            "fold", pmod(xxhash64(*STATISTICS), lit(NUM_FOLDS))
        )
        summary = examples.agg(count("*"), avg("label"), *map(stddev_pop, STATISTICS))
        n_examples, prior, *stddevs = summary.first()
        stddevs = np.maximum([stddev or 0 for stddev in stddevs], _MIN_SCALE)
        feature_map = FourierFeatures.draw(
            stddevs * np.sqrt(len(STATISTICS)), n_features, seed
        )
        if not n_examples:
            return QualityModel(
                feature_map, np.zeros(n_features), np.zeros(1), np.full(1, 0.5)
            )

        n_partitions = ceil(n_examples / NUM_FOLDS / rows_per_partition)
        fold_sums = _build_normal_equations(examples, feature_map, prior, n_partitions)
        total = fold_sums.sum(axis=0)
        oof_weights = np.array(
            [_solve_ridge(total - fold, ridge_penalty) for fold in fold_sums]
        )
        curve = fit_isotonic_regression(
            *_aggregate_out_of_fold_scores(examples, feature_map, oof_weights)
        )
    return QualityModel(feature_map, _solve_ridge(total, ridge_penalty), *curve)


def fit_isotonic_regression(
    scores: np.ndarray, label_sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending scores; return each pool's mean score and label."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, label_sums, counts]):
        while pools and pools[-1][1] / pools[-1][2] >= pool[1] / pool[2]:
            pool = pool + pools.pop()
        pools.append(pool)
    score_sums, label_sums, counts = np.array(pools).T
    return score_sums / counts, label_sums / counts


def _compute_document_statistics(docs: DataFrame) -> DataFrame:
    def compute_batch_statistics(batch: pa.RecordBatch) -> dict:
        columns = zip(STATISTICS, compute_text_statistics(batch["text"]).T, strict=True)
        return {"doc_id": batch["doc_id"], **dict(columns)}

    schema = ", ".join(["doc_id long", *(f"{name} double" for name in STATISTICS)])
    return map_texts(corpus.select_id_and_text(docs), compute_batch_statistics, schema)


def _to_statistics_matrix(examples: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([examples[name].to_numpy() for name in STATISTICS])


def _build_normal_equations(
    examples: DataFrame, feature_map: FourierFeatures, prior: float, n_partitions: int
) -> np.ndarray:
    """Return each fold's augmented matrix [X^T X | X^T y], with labels y centred on `prior`."""

    def compute_partial_sums(partition: pa.Table) -> pa.Table:
        features = feature_map(_to_statistics_matrix(partition))
        sums = features.T @ np.column_stack(
            [features, partition["label"].to_numpy() - prior]
        )
        cell_indices = partition["fold"][0].as_py() * sums.size + np.arange(sums.size)
        return pa.table({"cell": cell_indices, "value": sums.ravel()})

    salted = examples.withColumn("part", pmod(xxhash64("row"), lit(n_partitions)))
    partials = salted.groupBy("fold", "part").applyInArrow(
        compute_partial_sums, "cell long, value double"
    )
    totals = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    equations = np.zeros(
        (NUM_FOLDS, len(feature_map.phases), len(feature_map.phases) + 1)
    )
    equations.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return equations


def _solve_ridge(equations: np.ndarray, penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + penalty * np.eye(len(equations)), equations[:, -1]
    )


def _aggregate_out_of_fold_scores(
    examples: DataFrame, feature_map: FourierFeatures, weights_by_fold: np.ndarray
) -> np.ndarray:
    """Return binned out-of-fold scores in ascending order, with each bin's label sum and count."""

    def score_batches(batches):
        for batch in batches:
            weights = weights_by_fold[batch["fold"].to_numpy()]
            scores = (
                (feature_map(_to_statistics_matrix(batch)) * weights)
                .sum(axis=1)
                .clip(-2, 2)
            )
            bins = (scores / _SCORE_STEP).round()
            yield pa.record_batch(
                {"score": bins * _SCORE_STEP, "label": batch["label"]}
            )

    scored = examples.mapInArrow(score_batches, "score double, label double")
    return np.array(
        sorted(scored.groupBy("score").agg(F.sum("label"), count("*")).collect())
    ).T
