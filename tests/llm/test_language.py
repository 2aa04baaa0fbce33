import numpy as np
import pytest
from pyspark.sql.functions import col

from gridtally.llm.language import fit_language_identifier
from gridtally.llm.recurrent import PADDING, ByteTagger
from tests.llm.texts import table, text

DOCS_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "wide": ["語", "é"]}


def sample(lang, seed, count):
    return text(seed, count, SYLLABLES[lang])


def identify(spark, model, texts):
    result_df = table(spark, enumerate(texts)).select(
        "doc_id", model.identify(col("text"))
    )
    return [tuple(prediction) for _, prediction in sorted(result_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    langs = ["up"] * 40 + ["down"] * 10 + ["wide"] * 3
    rows = [(n, sample(lang, n, 30), lang) for n, lang in enumerate(langs)]
    rows += [
        rows[0],
        (None, "abc", "up"),
        (90, None, "none"),
        (91, "", "none"),
        (92, "x", None),
    ]
    return fit_language_identifier(table(spark, rows, DOCS_SCHEMA), steps=120)


def test_identifies_language_of_unseen_and_edge_case_texts(spark, model):
    long_text = sample("up", "start", 500) + " " + sample("down", "rest", 20_000)
    texts = [
        *(sample(lang, "new", 3) for lang in SYLLABLES),
        long_text,
        long_text,
        None,
        "",
        "12 + 3!",
    ]
    predictions = identify(spark, model, texts)
    assert model.languages == ("down", "up", "wide")
    assert [lang for lang, _ in predictions] == [
        *SYLLABLES,
        "down",
        "down",
        "und",
        "und",
        "und",
    ]
    assert all(0.8 < score <= 1 for _, score in predictions[:5])
    assert [score for _, score in predictions[5:]] == [0, 0, 0]


def test_language_segments_cover_entire_text(spark, model):
    first = sample("up", 1, 40) + " "
    second = sample("down", 2, 40)
    docs_df = table(spark, [(1, None), (2, first + second), (3, "")]).coalesce(1)
    null_segments, segments, empty_segments = (
        row[0] for row in docs_df.select(model.segments(col("text"))).collect()
    )
    assert null_segments == empty_segments == []
    assert [segment.lang for segment in segments] == ["up", "down"]
    assert (segments[0].start, segments[1].start, segments[1].end) == (
        0,
        segments[0].end,
        len(first + second),
    )
    assert segments[0].end == pytest.approx(len(first), abs=40)


def test_handles_empty_and_single_language_training_data(spark):
    empty_model = fit_language_identifier(table(spark, [], DOCS_SCHEMA))
    monolingual_model = fit_language_identifier(
        table(spark, [(1, "abc", "up")], DOCS_SCHEMA)
    )
    assert identify(spark, empty_model, ["abc"]) == [("und", 0.0)]
    assert identify(spark, monolingual_model, ["xyz", "1"]) == [
        ("up", 1.0),
        ("und", 0.0),
    ]
    assert identify(spark, monolingual_model, []) == []


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(6)
    network = ByteTagger.draw(3, 2, rng, np.float64)
    inputs = rng.integers(0, 3, (6, 4))
    labels = rng.integers(0, 2, (6, 4))
    inputs[4:, 1] = PADDING
    _, gradients = network.gradients(inputs, labels)
    for name, weights in vars(network).items():
        delta = 1e-6 * rng.normal(size=weights.shape)
        weights += delta
        loss_plus, _ = network.gradients(inputs, labels)
        weights -= 2 * delta
        loss_minus, _ = network.gradients(inputs, labels)
        weights += delta
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-4
        )


def test_padding_does_not_affect_probabilities():
    network = ByteTagger.draw(4, 3, np.random.default_rng(7))
    padded_probs = network.probabilities(np.array([[97], [98], [PADDING], [PADDING]]))
    assert padded_probs[:, :2] == pytest.approx(
        network.probabilities(np.array([[97], [98]]))
    )
    assert not padded_probs[:, 2:].any()
