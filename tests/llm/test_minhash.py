import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm.likeness import SimilarityConfig
from gridtally.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from gridtally.llm.words import build_shingle_sets
from tests.compare import assert_rows_equal
from tests.llm.texts import jaccard, generate_words, shingles, table, text


def brute_force_groups(rows):
    shingle_sets = {doc_id: shingles(content) for doc_id, content in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 85 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingle_sets
    ]


def find_duplicate_groups(spark, rows, **options):
    return find_near_duplicate_groups(table(spark, rows), **options).drop("text_hash")


def apply_random_edits(base_words, rng, num_edits):
    edited_words = list(base_words)
    for _ in range(num_edits):
        edited_words[rng.randrange(0, len(base_words), 6)] = rng.choice("xy")
    return " ".join(edited_words)


@pytest.mark.parametrize("options", [{}, {"heads": 1, "block_shingles": 4000}])
def test_large_groups_match_brute_force_regardless_of_partitioning(spark, options):
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_words(n % 2, 90), rng, rng.randint(1, 5))
        for n in range(400)
    ]
    chain_words = generate_words("chain", 400)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 7)]
    texts += [text(n, 30) + " all rights are reserved by us" for n in range(10, 60)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_groups(rows)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 400
    assert_rows_equal(find_duplicate_groups(spark, rows, **options), expected)


def test_similarity_threshold_is_inclusive_and_uses_full_text(spark):
    base_words = generate_words("base", 104)
    long_doc_words = generate_words("long", 60_000)
    other_words = generate_words("other", 104)
    rows = [
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:89])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:88])),
        (5, " ".join(long_doc_words)),
        (6, " ".join(generate_words("start", 3000) + long_doc_words[3000:])),
        (7, " ".join(long_doc_words[:40_000] + generate_words("end", 20_000))),
    ]
    result_df = find_duplicate_groups(spark, rows).select("doc_id", "component_id")
    assert_rows_equal(
        result_df, [(1, 1), (2, 1), (3, 3), (4, 4), (5, 5), (6, 5), (7, 7)]
    )


EDGE_CASE_ROWS = [
    (-5, "One two"),
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "one\tTWO "),
    (4, "one\tTWO "),
    (6, "É"),
    (6, "É"),
    (7, "é"),
    (7, "one two"),
    (None, "one two"),
]


def test_handles_edge_case_rows(spark):
    expected = [
        (-5, 1, -5, True),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        *[(4, 1, -5, False)] * 2,
        *[(6, 1, 6, True)] * 2,
        (7, 1, 7, True),
        (7, 1, -5, False),
        (None, 1, None, True),
    ]
    assert_rows_equal(find_duplicate_groups(spark, EDGE_CASE_ROWS), expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = table(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df,
        table(spark, [EDGE_CASE_ROWS[i] for i in (0, 1, 2, 3, 6, 8, 10)]),
    )


def test_handles_empty_input(spark):
    assert find_duplicate_groups(spark, []).collect() == []


def test_minhash_collisions_are_independent_and_match_jaccard_similarity():
    texts = [
        " ".join(generate_words(n, 104)[:count])
        for n in range(4000)
        for count in (104, 89)
    ]
    assert jaccard(shingles(texts[0]), shingles(texts[1])) == 0.85
    config = SimilarityConfig()
    signatures = config.signatures(build_shingle_sets(pa.array(texts)))
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.85, abs=0.2)
    assert np.var(collisions) == pytest.approx(64 * 0.85 * 0.15, rel=0.1)
    assert collisions.min() >= config.collisions


def test_rejects_signature_too_short_for_threshold():
    with pytest.raises(ValueError, match="coordinates"):
        SimilarityConfig(percent=50, coordinates=8)
