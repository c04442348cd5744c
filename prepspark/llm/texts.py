"""Texts batched into byte blocks, so that a task can process a megabyte with a few vectorized operations.

A text is never split across blocks, so task memory scales with the block size or the longest text, whichever is
larger.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from prepspark.functions.sql import column
from prepspark.llm.arrays import binary_array, lengths_to_offsets

BLOCK_BYTES = 2**20


def make_byte_mask(byte_values: Iterable[int]) -> bytes:
    """Build a lookup table for `TextBlock.translated` that maps the given bytes to 1 and all others to 0."""
    byte_set = set(byte_values)
    return bytes(value in byte_set for value in range(256))


NON_WHITESPACE = make_byte_mask(set(range(256)) - set(string.whitespace.encode()))
# All non-ASCII bytes count as letters, regardless of the character they belong to.
LETTERS = make_byte_mask([*string.ascii_letters.encode(), *range(128, 256)])


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a block.

    Word i is `distinct[codes[i]]`, and text t contains words `bounds[t]` to `bounds[t + 1]` (exclusive).
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def distinct_hashes(self) -> np.ndarray:
        words = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        ).view(np.int64)

    def hashes(self) -> np.ndarray:
        return self.distinct_hashes()[self.codes]


@dataclass(frozen=True)
class TextBlock:
    """UTF-8 texts stored in a contiguous buffer. Text t is `data[bounds[t]:bounds[t + 1]]`."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBlock:
        """Build a block from an Arrow array, treating nulls as empty strings."""
        values = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            values.offset : values.offset + len(values) + 1
        ]
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self) -> Iterator[str]:
        return map(self.text, range(len(self)))

    def text(self, index: int) -> str:
        return self.data[self.bounds[index] : self.bounds[index + 1]].decode()

    def octets(self) -> np.ndarray:
        return np.frombuffer(self.data, np.uint8)

    def strings(self) -> pa.Array:
        return binary_array(self.octets(), self.bounds).view(pa.large_string())

    def lower(self) -> TextBlock:
        """Lowercase ASCII letters only, so that byte offsets are preserved."""
        return TextBlock(self.data.lower(), self.bounds)

    def translated(self, table: bytes) -> np.ndarray:
        return np.frombuffer(self.data.translate(table), np.uint8)

    def code_points_before(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets within the block to code point offsets."""
        return byte_offsets - np.searchsorted(
            np.flatnonzero(self.octets() >> 6 == 0b10), byte_offsets
        )

    def words(self, byte_mask: bytes = NON_WHITESPACE) -> Words:
        """Split each text into words, defined as maximal runs of the bytes selected by `byte_mask`."""
        in_word = self.translated(byte_mask).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        encoded = binary_array(
            self.octets()[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        return Words(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, self.bounds),
            starts,
            ends,
        )


def blocks(
    texts: pa.Array, size: int = BLOCK_BYTES, row_bytes: int = 64
) -> Iterator[tuple[slice, TextBlock]]:
    """Split an array of texts into blocks of about `size` bytes, including `row_bytes` of overhead per text."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + row_bytes
    )
    split_points = np.flatnonzero(np.diff(np.cumsum(row_sizes) // size)) + 1
    for start, end in pairwise([0, *split_points, len(texts)]):
        yield slice(start, end), TextBlock.of(texts[start:end])
    release_memory()


def release_memory() -> None:
    """Return unused memory to the OS. Spark keeps idle Python workers, which would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sanitize_utf8(text: Column | str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 byte sequences with U+FFFD."""
    return make_valid_utf8(
        (column(text) if isinstance(text, str) else text).cast("string")
    )


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only `id` and `text`, so that other input columns can't collide with an operator's internal columns."""
    return docs.select(
        column(id_col).cast("long").alias("id"), sanitize_utf8(text_col).alias("text")
    )


def map_text_blocks(
    func: Callable[[TextBlock], pa.Array],
    text: Column | str,
    schema: str,
    size: int = BLOCK_BYTES,
    row_bytes: int = 64,
) -> Column:
    """Apply `func` to a text column block by block. It must return one value per text in the block."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(block) for _, block in blocks(texts, size, row_bytes)]
        )

    return nondeterministic_arrow_udf(process_batch, schema)(sanitize_utf8(text))


def nondeterministic_arrow_udf(func: Callable, schema: str) -> Callable[..., Column]:
    """Create an Arrow UDF that the optimizer won't duplicate into every filter and expression that uses its result."""
    return arrow_udf(func, schema).asNondeterministic()
