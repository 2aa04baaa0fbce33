import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm.arrays import HashSet, RaggedArray
from gridtally.llm.batches import BATCH_BYTES, map_texts, slices
from gridtally.llm.words import TokenizedBatch, count_intersection, build_shingle_sets
from tests.llm.texts import shingles, words

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "É",
    "é",
    "abcdefgh",
    "\0",
    " ",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\x1c",
    "\xa0",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    batch = TokenizedBatch(pa.array(["ignored", *texts], pa.string())[1:])
    expected = [word for content in texts for word in words(content)]
    assert batch.counts.tolist() == [len(words(content)) for content in texts]
    word_hash_pairs = set(zip(expected, batch.hashes.tolist(), strict=True))
    assert len(word_hash_pairs) == len(set(expected)) == len(set(batch.hashes.tolist()))


@settings(database=None, deadline=None, max_examples=300)
@given(TEXTS)
def test_shingle_intersection_counts_match_reference_implementation(texts):
    shingle_sets = build_shingle_sets(pa.array(texts, pa.string()))
    for i, first in enumerate(texts):
        for j, second in enumerate(texts):
            assert count_intersection(shingle_sets[i], shingle_sets[j]) == len(
                shingles(first) & shingles(second)
            )


def test_slices_cover_every_row_once_without_splitting_long_text():
    texts = pa.array(["ab", None, "x" * 100, "", "cd", "ef"])
    batches = [texts[row_slice].to_pylist() for row_slice in slices(texts, size=8)]
    assert batches == [["ab", None], ["x" * 100], ["", "cd", "ef"]]


def test_map_texts_limits_batch_size_sent_to_python(spark):
    docs_df = (
        spark.newSession()
        .range(3000, numPartitions=1)
        .selectExpr("repeat('x', 9000) AS text")
    )
    sizes_df = map_texts(
        docs_df, lambda batch: {"size": [batch.nbytes]}, "size long", size=1 << 30
    )
    assert max(size for (size,) in sizes_df.collect()) < 1.1 * BATCH_BYTES


def test_hash_set_filters_out_non_members():
    hashes = np.array([7, 7 + (1 << 40), 9, 7, 2**64 - 1], np.uint64)
    hash_lists = RaggedArray.of_sizes(hashes, np.array([2, 0, 3]))
    members = HashSet(hashes[[0, 4]]).members_among(hash_lists)
    assert [members[i].tolist() for i in range(3)] == [[7], [], [7, 2**64 - 1]]
    assert not len(HashSet(hashes[:0]).members_among(hash_lists).values)
