import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gridtally.llm.quality import FourierFeatures, fit_quality, fit_isotonic_regression
from gridtally.llm.statistics import STATISTICS, compute_text_statistics
from tests.llm.texts import generate_words, table, text

LABELS_SCHEMA = "doc_id long, quality int"


def example(number):
    """Return synthetic text and its quality label; every fourth text is deliberately corrupted."""
    doc_words = generate_words(number, 8 + number * 7 % 300)
    if number % 4:
        return " ".join(doc_words) + ".", 1
    corrupted_texts = [
        "### ".join(doc_words),
        "!! ".join(doc_words).upper(),
        " ".join(doc_words[:2] * len(doc_words)),
    ]
    return corrupted_texts[number % 3], 0


@pytest.fixture(scope="module")
def training(spark):
    docs = [(n, example(n)[0]) for n in range(240)] + [
        (None, "x"),
        (240, None),
        (1, example(1)[0]),
    ]
    labels = [(n, example(n)[1]) for n in range(200)] + [
        (None, 0),
        (201, None),
        (1, 1),
        (999, 0),
    ]
    return table(spark, docs), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_quality(*training)


def test_classifies_quality_of_unseen_texts(model):
    texts, labels = zip(*map(example, range(1000, 1200)), strict=True)
    scores = model.predict(pa.array(texts)).to_numpy()
    assert ((scores >= 0.3) == labels).mean() >= 0.98


def test_weights_are_independent_of_partitioning(model, training):
    repartitioned_model = fit_quality(*training, rows_per_partition=20)
    assert repartitioned_model.weights == pytest.approx(model.weights, abs=1e-8)


def test_scores_edge_case_texts_without_truncation(spark, model):
    clean_text = text("start", 200)
    texts = [None, "", " ", clean_text, clean_text, clean_text + " spam###" * 50_000]
    scored_df = table(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1]
    assert scores[3] == scores[4] > scores[5]


@pytest.mark.parametrize(
    ("docs", "labels", "score"),
    [
        ([], [(1, 1)], 0.5),
        ([(1, "a")], [], 0.5),
        ([(1, "a"), (2, "b c")], [(1, 1), (2, 1)], 1.0),
    ],
)
def test_insufficient_training_data_gives_constant_score(spark, docs, labels, score):
    fitted_model = fit_quality(table(spark, docs), table(spark, labels, LABELS_SCHEMA))
    assert fitted_model.predict(pa.array(["### ###", None])).to_pylist() == [
        score,
        score,
    ]


def test_text_statistics_match_expected_values():
    null_stats, stats = compute_text_statistics(
        pa.array([None, "Go go go go go\n#1 again!"])
    )
    ratios = dict(zip(STATISTICS[2:], stats[2:] ** 2, strict=True))
    assert not null_stats.any()
    assert np.expm1(stats[:2]) == pytest.approx([7, 18 / 7])
    assert ratios == pytest.approx(
        dict.fromkeys(
            ["upper_case", "digits", "exclamations", "symbols", "line_breaks"], 1 / 24
        )
        | {
            "sentence_marks": 0,
            "separators": 0,
            "short_words": 6 / 7,
            "repeated_words": 3 / 7,
        }
        | {"stuttered_words": 3 / 7, "repeated_triples": 1 / 7}
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(5).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=0)(points)
    squared_distances = (((points[:, None] - points) / bandwidths) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.03
    )


def test_isotonic_regression_pools_violators_and_ties_by_weight():
    scores, means = fit_isotonic_regression(
        np.arange(5.0), np.array([0, 1, 1, 2, 2]), np.array([2, 1, 3, 2, 2])
    )
    assert scores.tolist() == [0, 1.75, 3.5]
    assert means.tolist() == [0, 0.5, 1]
