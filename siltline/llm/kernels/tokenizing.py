"""Encode text with a ``tokenizers`` vocabulary, caching the token IDs of each distinct word."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from siltline.llm.kernels.arrays import binary_array, flatten_bytes, sizes_to_offsets

CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 512
# UTF-8 lead bytes of all non-ASCII whitespace characters.
SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where a word's token IDs are independent of context."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(tokenizer.model, models.BPE)
        and not (
            tokenizer.model.end_of_word_suffix
            or tokenizer.model.continuing_subword_prefix
        )
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens
        )
    )


class Encoder:
    """Encodes texts as serialized token ID arrays: little-endian uint16 if the vocabulary fits, otherwise uint32."""

    def __init__(self, definition: str, end_id: int):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = {
            token_id: token.content.encode()
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        self._end = np.array(end_id, self.id_type).tobytes()
        self._by_word = _encodes_word_by_word(self._tokenizer)
        self._words = self._ids = pa.array([], pa.binary())
        # Byte-level tokens use one character per input byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = list(map(len, added_tokens.values()))
        self._opens_word = ~_byte_mask(
            bytes(
                [
                    *range(0x21),
                    *SPACE_LEAD_BYTES,
                    *(token[0] for token in added_tokens.values()),
                ]
            )
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's untruncated token IDs followed by ``end_id``. Null is treated as an empty string."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            return [
                np.array(encoding.ids, self.id_type).tobytes() + self._end
                for encoding in encodings
            ]
        data, offsets = flatten_bytes(texts)
        split_offsets = self._cuts(data, offsets)
        words = binary_array(data, split_offsets).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return [
            encoded + self._end
            for encoded in binary_array(
                ids, id_offsets[np.searchsorted(split_offsets, offsets)]
            ).to_pylist()
        ]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return offsets where byte-level BPE always splits.

        Splits fall at text boundaries, before a word's leading space or newline, and between a
        lowercase ASCII letter and a following period or comma.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        prev_bytes, next_bytes = data[:-1], data[1:]
        space_offsets = np.flatnonzero(
            (prev_bytes == ord(" ")) | (prev_bytes == ord("\n"))
        )
        is_boundary[
            space_offsets[
                self._opens_word[next_bytes[space_offsets]]
                & ~is_boundary[space_offsets + 1]
            ]
        ] = True
        is_boundary[1:-1] |= (
            (prev_bytes >= ord("a"))
            & (prev_bytes <= ord("z"))
            & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
        )
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the serialized token IDs of distinct words, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        chunks = (
            cache_misses[start : start + WORDS_PER_CALL]
            for start in range(0, len(cache_misses), WORDS_PER_CALL)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, chunks)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        batch = [words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()]
        (encoding,) = self._tokenizer.encode_batch_fast(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), flatten_bytes(words)[1]
        )
        return binary_array(ids, token_offsets * ids.itemsize)
