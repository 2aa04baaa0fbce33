import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from gridtally.llm.fingerprints import Fingerprinter
from tests.llm.texts import jaccard, generate_words, shingles, table, text

PAIRS_SCHEMA = "doc_id long, first string, second string"


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = table(spark, [(n, *pair) for n, pair in enumerate(pairs)], PAIRS_SCHEMA)
    similarity_col = fingerprinter.likeness(
        fingerprinter.fingerprint(col("first")),
        fingerprinter.fingerprint(col("second")),
    )
    return np.array(
        [
            value
            for _, value in sorted(pairs_df.select("doc_id", similarity_col).collect())
        ]
    )


@pytest.mark.parametrize(
    ("count", "bits"), [(9, 4), (40, 4), (1500, 4), (40, 1), (300, 8)]
)
def test_jaccard_estimate_is_unbiased_for_sparse_and_dense_texts(spark, count, bits):
    word_lists = [generate_words((count, n), count + count // 4) for n in range(150)]
    pairs = [
        (" ".join(words[:count]), " ".join(words[-count:])) for words in word_lists
    ]
    exact_jaccard = jaccard(*map(shingles, pairs[0]))
    errors = (
        compute_similarities(spark, pairs, Fingerprinter(bits=bits)) - exact_jaccard
    )
    assert abs(errors.mean()) < 0.015
    assert errors.std() < (0.07 if bits == 1 else 0.05)


def test_similarity_of_equivalent_unrelated_and_edge_case_texts(spark):
    prefix = text("start", 2000)
    equivalent_pairs = [
        (None, ""),
        ("", " \n"),
        ("One  two", "one\ttwo"),
        (prefix, prefix.upper()),
    ]
    dissimilar_pairs = [
        ("", "a"),
        ("É", "é"),
        ("ab c", "a bc"),
        (prefix, f"{prefix} {text('long', 80_000)}"),
    ]
    similarities = compute_similarities(spark, equivalent_pairs + dissimilar_pairs)
    assert (similarities[:4] == 1).all()
    assert ((similarities[4:] >= 0) & (similarities[4:] < 0.1)).all()
    assert not len(compute_similarities(spark, []))


def test_bins_store_low_bits_of_min_hash_and_empty_bins_are_densified(spark):
    content = text("bins", 24)
    hashes = (
        spark.createDataFrame(list(shingles(content))).select(xxhash64("*")).collect()
    )
    min_hashes = {
        (hash_value >> 59) + 16: hash_value
        for (hash_value,) in sorted(hashes, reverse=True)
    }
    fill_candidates = spark.createDataFrame(
        product(min_hashes.values(), range(32)), "lender long, own int"
    )
    fill_candidates = {
        (target_bin, hash_value % 2**32)
        for target_bin, hash_value in fill_candidates.select(
            "own", xxhash64("*")
        ).collect()
    }
    fingerprint_col = Fingerprinter(bins=32, bits=32).fingerprint(col("text"))
    packed = table(spark, [(1, content)]).select(fingerprint_col).first()[0]
    bins = [int(digits, 16) for digits in re.findall(".{8}", packed)]
    assert len(min_hashes) < len(bins) == 32
    for bin_index, value in enumerate(bins):
        assert (
            value == min_hashes[bin_index] % 2**32
            if bin_index in min_hashes
            else (bin_index, value) in fill_candidates
        )


def test_distinct_single_words_have_low_similarity(spark):
    assert (
        compute_similarities(spark, [(f"a{n}", f"b{n}") for n in range(200)]).max()
        < 0.1
    )


def test_similarity_corrects_for_random_collisions(spark):
    fingerprinter = Fingerprinter(bins=32, bits=2)
    fingerprints = ["0" * 16, "0" * 10 + "F96F5A", "F" * 16, None]
    df = spark.createDataFrame(enumerate(fingerprints), "n int, other string")
    result_df = df.select("n", fingerprinter.likeness(lit("0" * 16), col("other")))
    assert [value for _, value in sorted(result_df.collect())] == [1, 0.5, 0, None]


def test_rejects_sizes_that_cannot_be_packed():
    with pytest.raises(ValueError, match="cannot pack"):
        Fingerprinter(bins=100)
