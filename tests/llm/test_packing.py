import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm import packing
from gridtally.llm.queries import default_tokenizer_file
from gridtally.llm.tokens import Encoder
from tests.compare import assert_rows_equal
from tests.llm.texts import table, text

TEXT_FRAGMENTS = [
    *[
        "the",
        "A",
        "é",
        "語",
        "🙂",
        "'s",
        "'",
        "ll",
        "1",
        "23",
        ".",
        "!?",
        "<|endoftext|>",
        "\0",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u3000",
    ],
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return lambda content: tokenizer.encode(content or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(default_tokenizer_file()).read_text(encoding="utf-8"))


@settings(database=None, deadline=None, max_examples=1000)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
    )
)
def test_chunked_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [token_ids.tolist() for token_ids in actual] == list(map(ids_of, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr("gridtally.llm.tokens.REMEMBERED_CHUNKS", 10)
    for content in (text(1, 50), text(2, 50), text(1, 60)):
        assert encoder.encode(pa.array([content]))[0].tolist() == ids_of(content)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    content = "It's  TWO words, or three."
    [actual] = Encoder(path.read_text(encoding="utf-8")).encode(pa.array([content]))
    expected = Tokenizer.from_file(str(path)).encode(content, add_special_tokens=False)
    assert actual.tolist() == expected.ids


def test_every_placement_minimises_sum_of_squares():
    def sum_squared_bin_counts(fill_levels):
        return sum(
            count**2 for level, count in Counter(fill_levels).items() if 0 < level < 24
        )

    rng = random.Random(4)
    lengths = [rng.randint(1, 24) for _ in range(400)]
    fill_levels = defaultdict(int)
    for length, bin_id, offset in zip(
        lengths, *packing.pack_by_sum_of_squares(lengths, 24), strict=True
    ):
        assert offset == fill_levels[bin_id]
        candidate_costs = [
            sum_squared_bin_counts(
                (
                    fill_levels | {candidate: fill_levels.get(candidate, 0) + length}
                ).values()
            )
            for candidate in [*fill_levels, "new"]
            if fill_levels.get(candidate, 0) + length <= 24
        ]
        fill_levels[bin_id] += length
        assert fill_levels[bin_id] <= 24
        assert sum_squared_bin_counts(fill_levels.values()) == min(candidate_costs)


def test_sequences_contain_each_token_of_edge_case_rows_once(spark, ids_of):
    rows = [(n, text(n, n % 47)) for n in range(300)]
    rows += [
        (300, None),
        (301, text("long", 30_000)),
        (302, " the" * 63),
        (303, " the" * 64),
    ]
    rows += [(None, "no id"), (304, "twice"), (304, "twice")]
    chunks_df = packing.tokenise_and_chunk(
        table(spark, rows), default_tokenizer_file(), window=64
    )
    packed_df = packing.pack_chunks(chunks_df, window=64, pieces_per_shard=700)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed_df, 64, 9).collect()
    }

    sequence_lengths, actual = defaultdict(int), []
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
        token_ids = np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")[
            chunk.offset :
        ]
        actual.append(
            (
                chunk.doc_id,
                chunk.start,
                chunk.doc_tokens,
                token_ids[: chunk.length].tolist(),
            )
        )
    expected = [
        (doc_id, start, len(token_ids), token_ids[start : start + 64])
        for doc_id, token_ids in (
            (doc_id, [*ids_of(content), 1]) for doc_id, content in rows
        )
        for start in range(0, len(token_ids), 64)
    ]
    assert_rows_equal(actual, expected)
    for sequence_id, num_tokens in sequence_lengths.items():
        padding = np.frombuffer(sequences[sequence_id].ids, "<u4")[num_tokens:].tolist()
        assert num_tokens <= 64
        assert padding == (
            [] if num_tokens.bit_count() == 1 else [9] * (64 - num_tokens)
        )
    assert sum(sequence_lengths.values()) > 0.97 * 64 * len(sequence_lengths)


def test_invalid_utf8_becomes_replacement_character(spark, ids_of):
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    chunk = packing.tokenise_and_chunk(docs_df, default_tokenizer_file()).first()
    assert np.frombuffer(chunk.ids, "<u4").tolist() == [*ids_of("a\ufffdb"), 1]


def test_handles_empty_input(spark):
    chunks_df = packing.tokenise_and_chunk(table(spark, []), default_tokenizer_file())
    assert packing.assemble_sequences(packing.pack_chunks(chunks_df)).collect() == []
