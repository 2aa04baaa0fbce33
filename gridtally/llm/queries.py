"""Queries that run the corpus operators over the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    sha2,
    struct,
    trim,
)

from gridtally.llm import corpus, packing, tables
from gridtally.llm.decontamination import find_contamination
from gridtally.llm.language import fit_language_identifier
from gridtally.llm.minhash import find_near_duplicate_groups
from gridtally.llm.quality import QualityModel, fit_quality
from gridtally.llm.substrings import remove_repeated_passages
from gridtally.llm.toxicity import fit_toxicity
from gridtally.llm.urls import ALLOW, BLOCK, apply_url_rules

DECISION_THRESHOLD = 0.3
TOKENIZER_NAME = "byte_bpe_50k.json"

# Each URL rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# (number of folds, index of the fold held out from training)
_QUALITY_HOLDOUT = (5, 0)
_LANGUAGE_HOLDOUT = _TOXICITY_HOLDOUT = (4, 2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at 85% shingle similarity and mark which to keep."""
    return find_near_duplicate_groups(tables.read(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using an 80% training split."""
    docs = tables.read(spark, data_dir, "documents")
    model = train_quality_model(docs, tables.read(spark, data_dir, "labels"))
    return _predict_holdout(
        docs, corpus.is_held_out(*_QUALITY_HOLDOUT), model.score(col("text"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack tokenised document chunks into 2048-token sequences and return their positions."""
    chunks = packing.tokenise_and_chunk(
        tables.read(spark, data_dir, "documents"),
        tokenizer_file or default_tokenizer_file(),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the declared languages of a 75% split."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = corpus.is_held_out(*_LANGUAGE_HOLDOUT)
    prediction = fit_language_identifier(docs.where(~held_out)).identify(col("text"))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels supply the positive examples and the class prior."""
    docs = tables.read(spark, data_dir, "documents")
    held_out = corpus.is_held_out(*_TOXICITY_HOLDOUT)
    labels = tables.read(spark, data_dir, "labels").where(
        ~held_out & col("toxic").isin(0, 1)
    )
    prior = labels.agg(avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(docs.where(~held_out), labels.where("toxic = 1"), prior)
    return _predict_holdout(docs, held_out, model.score(col("text")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the longest matching rule in `URL_RULES` to each page. Unmatched pages are allowed."""
    rules = array(*(struct(*map(lit, rule)) for rule in URL_RULES))
    rules = spark.tvf.inline(rules).toDF("verdict", "host", "path")
    return apply_url_rules(tables.read(spark, data_dir, "pages"), rules)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each benchmark item with the documents that contain at least 80% of its shingles."""
    docs, items = (
        tables.read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).drop("text_hash")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 50-word windows repeated from earlier documents; hash the remaining text."""
    docs = tables.read(spark, data_dir, "documents")
    deduplicated = remove_repeated_passages(docs.select("doc_id", "text"))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality classifier, excluding the labels held out for evaluation."""
    return fit_quality(docs, labels.where(~corpus.is_held_out(*_QUALITY_HOLDOUT)))


def default_tokenizer_file() -> str:
    """Return the path of the byte-level tokenizer file under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def _predict_holdout(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
