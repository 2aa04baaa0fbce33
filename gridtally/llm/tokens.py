"""Encode batches of texts as token ids using a `tokenizers` file."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from gridtally.llm.arrays import RaggedArray

REMEMBERED_CHUNKS = 600_000

_CHUNKS_PER_CALL = 512
# UTF-8 lead bytes that can start a non-ASCII whitespace character.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of adjacent byte pairs that the byte-level regex always splits."""
    byte = np.arange(256)
    is_letter = np.isin(byte, list(string.ascii_letters.encode()))
    is_visible = (byte > 0x20) & (byte < 0x7F)
    is_space = np.isin(byte, list(string.whitespace.encode()))
    return np.outer(is_letter, ~is_letter & (byte < 0x80)) | np.outer(
        is_visible, is_space
    )


_SAFE_SPLIT_TABLE = _build_safe_split_table().ravel()
_IS_WORD_START = bytes(
    byte > 0x20 and byte not in _MULTIBYTE_SPACE_LEAD_BYTES for byte in range(256)
)


class Encoder:
    """Caching encoder that matches the tokenizer's full-text ids, without adding special tokens.

    A byte-level tokenizer never merges across the boundaries of its split pattern. Texts are
    therefore split at guaranteed boundaries and only uncached chunks are sent to the tokenizer,
    which is several times faster. Other tokenizers, and texts that contain a special token, fall
    back to full-text encoding.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_chunks = (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._special = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.fromiter(
            (len(token or "") for token in tokens), np.int64
        )
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. Null texts produce an empty array."""
        texts = texts.fill_null("")
        if not self._by_chunks:
            return [self._encode_whole(text) for text in texts.to_pylist()]
        cache_indices = self._number_chunks(RaggedArray.of_bytes(texts))
        ids = [self._ids.take(cache_indices[i]).values for i in range(len(texts))]
        for special_token in self._special:
            for i in pc.indices_nonzero(
                pc.match_substring(texts, special_token)
            ).to_pylist():
                ids[i] = self._encode_whole(texts[i].as_py())
        return ids

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids = RaggedArray(np.zeros(0, np.uint32), np.zeros(1, np.int64))

    def _encode_whole(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.uint32)

    def _number_chunks(self, text: RaggedArray) -> RaggedArray:
        """Return the cache indices of each text's chunks, adding new chunks to the cache."""
        if len(self._known) > REMEMBERED_CHUNKS:
            self._forget()
        splits = _find_split_points(text)
        chunks = RaggedArray(text.values, splits).to_binary().dictionary_encode()
        # Build the hash table on this batch's chunks and probe it with the much larger cache.
        matches = pc.index_in(self._known, chunks.dictionary)
        cache_indices = np.full(len(chunks.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        self._learn(chunks.dictionary.take(misses))
        return RaggedArray(
            cache_indices[chunks.indices.to_numpy()],
            np.searchsorted(splits, text.bounds),
        )

    def _learn(self, chunks: pa.Array) -> None:
        """Batch-encode and cache chunks, using token byte lengths to recover chunk boundaries."""
        id_arrays = [self._ids.values]
        for start in range(0, len(chunks), _CHUNKS_PER_CALL):
            batch = chunks[start : start + _CHUNKS_PER_CALL].view(pa.string())
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch.to_numpy(zero_copy_only=False).tolist()],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            id_arrays.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(id_arrays)
        n_cached_ids = len(self._ids.values)
        token_ends = np.cumsum(self._token_bytes[ids[n_cached_ids:]])
        chunk_ends = np.cumsum(pc.binary_length(chunks).to_numpy())
        bounds = n_cached_ids + np.searchsorted(token_ends, chunk_ends, "right")
        self._ids = RaggedArray(ids, np.concatenate([self._ids.bounds, bounds]))
        self._known = pa.concat_arrays([self._known, chunks])


def _find_split_points(text: RaggedArray) -> np.ndarray:
    content = text.values
    is_split = np.zeros(len(content) + 1, bool)
    is_split[1:-1] = _SAFE_SPLIT_TABLE[
        content[:-1].astype(np.uint16) << 8 | content[1:]
    ]
    is_word_start = np.frombuffer(
        content[1:].tobytes().translate(_IS_WORD_START), bool
    ).copy()
    is_word_start[text.bounds[(text.bounds > 0) & (text.bounds < len(content))] - 1] = (
        False
    )
    is_split[:-2] |= (content[:-1] == 0x20) & is_word_start
    is_split[text.bounds] = True
    return np.flatnonzero(is_split)
