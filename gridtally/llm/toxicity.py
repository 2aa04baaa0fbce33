"""Toxicity classifier trained with positive-unlabelled (PU) learning on confirmed toxic documents.

Unlabelled text is a mixture with a known fraction of toxic documents, the class prior. The loss on
clean text can therefore be estimated as the loss on unlabelled text minus the prior-weighted loss
on toxic text. A flexible model can overfit and drive this estimate below zero, so the non-negative
risk estimator of Kiryo et al. (2017) clamps it at zero.

The model is linear in the counts of words and word prefixes, which cover a stem's inflections. Its
weights are non-negative, with an L1 penalty to keep them sparse.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, sqrt

from gridtally.llm.arrays import HashSet, RaggedArray
from gridtally.llm.batches import map_texts, make_text_udf
from gridtally.llm.corpus import (
    sample_ids,
    select_id_and_text,
    stored_steps,
    to_valid_utf8,
)
from gridtally.llm.optimiser import Adam, sigmoid
from gridtally.llm.words import NORMALIZATION_TABLE, TokenizedBatch

TOXIC_ROWS = 5000
UNLABELLED_ROWS = 15_000
MAX_TERMS = 20_000

_STEM_BYTES = range(3, 9)
# Above roughly this many words, term counts are scaled down by the square root of the text length.
_TYPICAL_WORDS = 400
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.4
# L1 penalty per unit of weight, measured in toxic examples.
_PENALTY = 0.025


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model with one weight per term. `bias` is the log-odds when no term matches."""

    terms: HashSet
    weights: np.ndarray
    bias: float

    def predict(self, texts: pa.Array) -> pa.Array:
        """Score each text from 0 to 1. Null and empty texts get the model's minimum score."""
        return pa.array(
            sigmoid(_TermMatrix.of(texts, self.terms).times(self.weights) + self.bias)
        )

    def score(self, text: Column) -> Column:
        """Apply `predict` to a column. Each score depends only on the full, untruncated text."""
        return make_text_udf(self.predict, "double")(to_valid_utf8(text))


def fit_toxicity(
    docs: DataFrame,
    toxic_ids: DataFrame,
    prior: float,
    toxic_rows: int = TOXIC_ROWS,
    unlabelled_rows: int = UNLABELLED_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train with the documents in `toxic_ids` as positives and all `docs` as unlabelled examples.

    `prior` is the fraction of `docs` that are toxic, confirmed or not. Training is limited to
    samples of `toxic_rows` and `unlabelled_rows` documents and the `max_terms` most discriminative
    terms.

    Rows with a null id are skipped, duplicate ids keep only their lexicographically greatest text,
    and null texts are treated as empty. Other columns are ignored. If there are no toxic
    documents, every text scores 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior {prior} is no share")
    with stored_steps(docs.sparkSession) as store:
        sample = store(
            _sample_training_rows(docs, toxic_ids, toxic_rows, unlabelled_rows)
        )
        n_toxic, n_unlabelled = sample.agg(
            count_if("toxic"), count_if("unlabelled")
        ).first()
        if not n_toxic:
            return ToxicityModel(HashSet(np.zeros(0, np.uint64)), np.zeros(0), -np.inf)
        vocabulary = _select_discriminative_terms(
            sample, n_toxic / n_unlabelled, prior, max_terms
        )
        counts = _count_terms(sample, vocabulary).toArrow().sort_by("doc_id")
    toxic, unlabelled = (
        _TermMatrix.of_table(counts, subset) for subset in ("toxic", "unlabelled")
    )
    return ToxicityModel(
        vocabulary, *_train(toxic, unlabelled, len(vocabulary.hashes), prior)
    )


def non_negative_risk(
    toxic_logits: np.ndarray, unlabelled_logits: np.ndarray, prior: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the non-negative PU risk under sigmoid loss and its gradient for each logit array."""
    toxic_probs = sigmoid(toxic_logits)
    unlabelled_probs = sigmoid(unlabelled_logits)
    toxic_grads = prior * toxic_probs * (1 - toxic_probs) / len(toxic_logits)
    unlabelled_grads = (
        unlabelled_probs * (1 - unlabelled_probs) / len(unlabelled_logits)
    )
    positive_risk = prior * (1 - toxic_probs.mean())
    negative_risk = unlabelled_probs.mean() - prior * toxic_probs.mean()
    if negative_risk < 0:
        return positive_risk, -toxic_grads, np.zeros(len(unlabelled_logits))
    return positive_risk + negative_risk, -2 * toxic_grads, unlabelled_grads


@dataclass(frozen=True)
class _TermMatrix:
    """Sparse (COO) document-term matrix with `size` rows of length-normalized term counts."""

    size: int
    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: HashSet) -> _TermMatrix:
        terms, n_words = _extract_terms(texts)
        matched = vocabulary.members_among(terms)
        stride = len(vocabulary.hashes) + 1
        flat_indices = matched.owners * stride + np.searchsorted(
            vocabulary.hashes, matched.values
        )
        flat_indices, counts = np.unique(flat_indices, return_counts=True)
        text_indices, term_indices = np.divmod(flat_indices, stride)
        length_norm = np.sqrt(_TYPICAL_WORDS / (_TYPICAL_WORDS + n_words))
        return cls(
            len(texts), text_indices, term_indices, counts * length_norm[text_indices]
        )

    @classmethod
    def of_table(cls, table: pa.Table, subset: str) -> _TermMatrix:
        rows = table.filter(table[subset])
        terms, values = (
            RaggedArray.of_arrow(rows[name].combine_chunks())
            for name in ("terms", "values")
        )
        return cls(len(rows), terms.owners, terms.values, values.values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.texts, self.values * weights[self.terms], self.size)

    def transposed_times(self, grads: np.ndarray, n_terms: int) -> np.ndarray:
        return np.bincount(self.terms, self.values * grads[self.texts], n_terms)


def _extract_terms(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    words = TokenizedBatch(pc.utf8_lower(texts), NORMALIZATION_TABLE)
    return words.with_stems(_STEM_BYTES), words.counts


def _sample_training_rows(
    docs: DataFrame, toxic_ids: DataFrame, n_toxic: int, n_unlabelled: int
) -> DataFrame:
    docs = select_id_and_text(docs)
    toxic = sample_ids(toxic_ids.select("doc_id").join(docs, "doc_id", "semi"), n_toxic)
    unlabelled = sample_ids(docs, n_unlabelled).withColumn("unlabelled", lit(True))
    sampled_ids = (
        toxic.withColumn("toxic", lit(True))
        .join(unlabelled, "doc_id", "full")
        .fillna(False)
    )
    sampled_docs = docs.join(broadcast(sampled_ids), "doc_id")
    return sampled_docs.groupBy("doc_id", "toxic", "unlabelled").agg(
        F.max("text").alias("text")
    )


def _select_discriminative_terms(
    sample: DataFrame, sample_ratio: float, prior: float, max_terms: int
) -> HashSet:
    """Select terms that occur mostly in toxic documents, ranked by log-likelihood ratio (LLR)."""

    def count_frequencies(batch: pa.RecordBatch) -> dict:
        occurrences, _ = _extract_terms(batch["text"])
        encoded = pa.array(occurrences.values.view(np.int64)).dictionary_encode()
        occurrences = RaggedArray(encoded.indices.to_numpy(), occurrences.bounds)
        counts = {"term": encoded.dictionary}
        for name, term_lists in (
            ("uses", occurrences),
            ("docs", occurrences.distinct()),
        ):
            for subset in ("toxic", "unlabelled"):
                term_ids = term_lists.take(np.flatnonzero(batch[subset])).values
                counts[f"{subset}_{name}"] = np.bincount(
                    term_ids, minlength=len(encoded.dictionary)
                )
        return counts

    count_columns = ["toxic_uses", "unlabelled_uses", "toxic_docs", "unlabelled_docs"]
    schema = ", ".join(f"{name} long" for name in ["term", *count_columns])
    terms = map_texts(sample, count_frequencies, schema, size=2 << 20).groupBy("term")
    terms = terms.agg(*(F.sum(name).alias(name) for name in count_columns))
    observed = col("toxic_docs")
    expected = (col("unlabelled_docs") + 0.5) * sample_ratio
    llr = observed * log(observed / expected) - observed + expected
    # Counts from a small toxic sample are noisy, so add one standard deviation to each.
    doc_freq_upper, term_freq_upper = (
        col(name) + sqrt(name) for name in ("toxic_docs", "toxic_uses")
    )
    mostly_toxic = (doc_freq_upper * prior >= 0.4 * expected) & (
        term_freq_upper * prior >= 0.5 * col("unlabelled_uses") * sample_ratio
    )
    selected = terms.where(
        (observed > 1) & (observed > expected) & (llr > 1) & mostly_toxic
    )
    selected = selected.orderBy(llr.desc(), "term").limit(max_terms).toArrow()
    return HashSet(selected["term"].to_numpy().view(np.uint64))


def _count_terms(sample: DataFrame, vocabulary: HashSet) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        counts = _TermMatrix.of(batch["text"], vocabulary)
        bounds = np.searchsorted(counts.texts, np.arange(counts.size + 1))
        return {name: batch[name] for name in ("doc_id", "toxic", "unlabelled")} | {
            "terms": RaggedArray(counts.terms, bounds).to_arrow(),
            "values": RaggedArray(counts.values, bounds).to_arrow(),
        }

    base_schema = "doc_id long, toxic boolean, unlabelled boolean"
    return map_texts(
        sample, count_batch, f"{base_schema}, terms array<long>, values array<double>"
    )


def _train(
    toxic: _TermMatrix, unlabelled: _TermMatrix, n_terms: int, prior: float
) -> tuple[np.ndarray, float]:
    weights = np.zeros(n_terms)
    bias = np.log([(prior + 1e-6) / (1 - prior + 1e-6)])
    weight_optimiser = Adam({"weights": weights})
    bias_optimiser = Adam({"bias": bias})
    for step in range(_TRAINING_STEPS):
        logits = toxic.times(weights) + bias, unlabelled.times(weights) + bias
        _, toxic_grads, unlabelled_grads = non_negative_risk(*logits, prior)
        weight_grads = (
            toxic.transposed_times(toxic_grads, n_terms)
            + unlabelled.transposed_times(unlabelled_grads, n_terms)
            + _PENALTY * prior / toxic.size
        )
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _TRAINING_STEPS)
        weight_optimiser.step({"weights": weight_grads}, learning_rate)
        # A higher bias learning rate would saturate the loss before rare terms gain any weight.
        bias_optimiser.step(
            {"bias": toxic_grads.sum() + unlabelled_grads.sum()}, learning_rate / 4
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])
