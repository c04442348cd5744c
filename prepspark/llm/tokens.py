"""Tokenization from a `tokenizers` file, with a cache to encode each distinct word once rather than per occurrence."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from prepspark.llm.arrays import binary_array, lengths_to_offsets, list_array
from prepspark.llm.texts import TextBlock, make_byte_mask

_WORD_CACHE_SIZE = 2**20
_WORDS_PER_CALL = 1024
# UTF-8 lead bytes of all characters that may count as whitespace.
_WHITESPACE_LEAD_BYTE_MASK = np.frombuffer(
    make_byte_mask([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]), bool
)


class TokenEncoder:
    """An encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, with special tokens read as plain text.

    A plain byte-level tokenizer never merges across word boundaries, so its output is assembled from per-word token
    ids held in a bounded cache. Other tokenizers fall back to encoding each text in full.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.post_processor = None
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._by_word = _is_plain_byte_level(
            self._tokenizer
        ) and vocabulary.keys() >= set(ByteLevel.alphabet())
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            ids = [
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ]
            return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
                list(map(len, ids))
            )
        boundaries = _find_word_boundaries(texts)
        words = binary_array(texts.octets(), boundaries).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(boundaries, texts.bounds)
        ].astype(np.int64)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if len(self._words) > _WORD_CACHE_SIZE:
            # Frequent words tend to be cached early, so keep the older half and evict the rest.
            self._words, self._ids = (
                self._words[: _WORD_CACHE_SIZE // 2],
                self._ids[: _WORD_CACHE_SIZE // 2],
            )
        input_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        uncached = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached))
        batches = (
            uncached[start : start + _WORDS_PER_CALL]
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._encode_words, batches)])
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_idx)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, concatenating space-prefixed ones and splitting the ids back per word by token byte length."""
        block = TextBlock.of(words)
        starts = block.bounds[:-1]
        octets = np.append(block.octets(), np.uint8(0))
        can_concat = (
            (np.diff(block.bounds) > 1)
            & (octets[starts] == ord(" "))
            & ~_WHITESPACE_LEAD_BYTE_MASK[octets[starts + 1]]
        )
        segments = list(
            TextBlock(
                block.data,
                np.append(starts[~can_concat | (starts == 0)], len(block.data)),
            )
        )
        (encoding,) = self._tokenizer.encode_batch_fast(
            [segments], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        return list_array(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), block.bounds),
        )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _find_word_boundaries(texts: TextBlock) -> np.ndarray:
    """Return byte offsets that no token can span.

    These are text boundaries, spaces before a non-whitespace character, and newlines after a visible ASCII character.
    """
    octets = texts.octets()
    is_boundary = np.zeros(len(octets) + 1, bool)
    is_boundary[texts.bounds] = True
    spaces = np.flatnonzero((octets == ord(" ")) & ~is_boundary[1:])
    is_boundary[spaces[~_WHITESPACE_LEAD_BYTE_MASK[octets[spaces + 1]]]] = True
    newlines = np.flatnonzero(octets == ord("\n"))
    is_boundary[
        newlines[(octets[newlines - 1] > 0x20) & (octets[newlines - 1] < 0x7F)]
    ] = True
    return np.flatnonzero(is_boundary)
