import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from gridtally.llm.toxicity import fit_toxicity, non_negative_risk
from tests.llm.texts import generate_words, table, text


def example(number):
    """Return synthetic text; every fifth text contains fake insults with random suffixes."""
    rng = random.Random(number)
    doc_words = generate_words(number, 20 + number * 7 % 200)
    if number % 5 == 0:
        for suffix in generate_words(-number, 3):
            doc_words.insert(
                rng.randrange(len(doc_words)),
                rng.choice(["Grubb", "zwick"]) + suffix + ",",
            )
    return " ".join(doc_words)


def ids(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with only a third of the toxic documents labelled and both samples capped."""
    docs = [(n, example(n)) for n in range(900)] + [
        (None, "x"),
        (900, None),
        (0, example(0)),
    ]
    confirmed_df = ids(spark, [*range(0, 900, 15), 0, None, 5000])
    return fit_toxicity(
        table(spark, docs), confirmed_df, 0.2, toxic_rows=50, unlabelled_rows=700
    )


def test_detects_unlabelled_and_unseen_toxic_documents(model):
    doc_ids = np.arange(1500)
    scores = model.predict(pa.array(map(example, doc_ids.tolist()))).to_numpy()
    assert ((scores >= 0.3) == (doc_ids % 5 == 0)).mean() >= 0.995


def test_scores_edge_case_texts_without_truncation(spark, model):
    long_text = text("long", 30_000)
    texts = [None, "", long_text, long_text + " ZWICKEN!" * 40, example(5), example(5)]
    scored_df = table(spark, enumerate(texts)).select(
        "doc_id", model.score(col("text"))
    )
    scores = [score for _, score in sorted(scored_df.collect())]
    assert 0 <= scores[0] == scores[1] <= scores[2] < 0.3 < scores[3] <= 1
    assert scores[4] == scores[5] > 0.3


@pytest.mark.parametrize(("docs", "confirmed"), [([], [1]), ([(1, "a")], [])])
def test_scores_are_zero_without_positive_examples(spark, docs, confirmed):
    fitted_model = fit_toxicity(table(spark, docs), ids(spark, confirmed), 0.1)
    assert fitted_model.predict(pa.array(["a", None])).to_pylist() == [0, 0]


def test_negative_class_risk_is_prior_corrected_and_clamped_at_zero():
    toxic_logits = np.array([50.0, 50.0, 50.0, -50.0])
    unclamped_risk, _, _ = non_negative_risk(toxic_logits, np.array([50.0, -50.0]), 0.4)
    clamped_risk, _, gradients = non_negative_risk(
        toxic_logits, np.array([-3.0, -3.0]), 0.4
    )
    assert unclamped_risk == pytest.approx(0.4 * 0.25 + 0.5 - 0.4 * 0.75)
    assert clamped_risk == pytest.approx(0.4 * 0.25)
    assert not gradients.any()
