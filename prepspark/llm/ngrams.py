"""N-grams stored as compressed pages of integers, sharded by the last word of their context.

An n-gram and all its suffixes down to the bigram end in the same two words, so they are co-located in one shard and
backoff needs no extra shuffle. Pages use about four bytes per n-gram, compared with over twenty for a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard

from prepspark.llm.arrays import hash_rows, offsets_to_run_ids
from prepspark.llm.texts import TextBlock, Words

BEGIN, END = 0, 1
# Counts above this are considered reliable and aren't discounted.
MAX_DISCOUNTED_COUNT = 5


def hash_words(words: Words) -> np.ndarray:
    """Return a negative 63-bit hash for each distinct word."""
    return words.distinct_hashes() | np.iinfo(np.int64).min


@dataclass(frozen=True)
class ShardLayout:
    """Token encoding and n-gram sharding scheme.

    Frequent words, identified by their hashes in `keys`, get small `codes` that index into `counts`. All other words
    are encoded as their hash. N-grams whose last context word occurs over `salt_tokens` times are salted across
    several shards.
    """

    order: int
    shards: int
    salt_tokens: int
    keys: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.keys)

    def ngrams(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return one column of `order` codes per word and end-of-text marker, and the text index of each column."""
        words = texts.lower().words()
        codes = hash_words(words)
        vocab_indices = self._places.get_indexer(codes)
        codes[vocab_indices >= 0] = self.codes[vocab_indices[vocab_indices >= 0]]
        offsets = words.bounds + np.arange(len(words.bounds))
        grams = np.empty((self.order, offsets[-1]), np.int64)
        grams[-1] = np.insert(codes[words.codes], words.bounds[1:], END)
        for row in reversed(range(self.order - 1)):
            grams[row, 1:] = grams[row + 1, :-1]
            grams[row, offsets[:-1]] = BEGIN
        return grams, offsets_to_run_ids(offsets)

    def count_of(self, codes: np.ndarray) -> np.ndarray:
        """Return the training count for frequent words, and 0 for all others."""
        return np.where(codes >= 0, self.counts[np.maximum(codes, 0)], 0)

    def shard_range(self, context_codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the base shard and shard count for the n-grams whose context ends in each word."""
        return hash_rows(context_codes) % self.shards, np.minimum(
            self.count_of(context_codes) // self.salt_tokens + 1, self.shards
        )

    def deal(self, records: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Partition records by shard, preserving order. Each record is a column that starts with an n-gram."""
        base_shards, num_salts = self.shard_range(records[self.order - 2])
        shards = (
            (base_shards + hash_rows(records[self.order - 1]) % num_salts) % self.shards
        ).astype(np.min_scalar_type(self.shards))
        shard_order = np.argsort(shards, kind="stable")
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(shards[shard_order])) + 1), len(shards)]
        ):
            yield int(shards[shard_order[start]]), records.take(
                shard_order[start:end], axis=1
            )


def tally(columns: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Return the distinct columns in input order, with their counts or summed weights appended as the last row."""
    keys = hash_rows(*columns)
    order = np.argsort(keys)
    keys = keys[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = keys[1:] != keys[:-1]
    group_starts = np.flatnonzero(is_group_start)
    counts = np.zeros(len(order), np.int64)
    totals = (
        np.diff(group_starts, append=len(order))
        if weights is None
        else np.add.reduceat(weights[order], group_starts)
    )
    counts[order[group_starts]] = totals
    unique_indices = np.flatnonzero(counts)
    return np.vstack([columns.take(unique_indices, axis=1), counts[unique_indices]])


def to_page(matrix: np.ndarray) -> bytes:
    """Compress a matrix of mostly small integers, storing them as byte planes and appending out-of-range values."""
    matrix = np.ascontiguousarray(matrix)
    is_out_of_range = matrix >> 31 != 0
    byte_planes = (
        np.where(is_out_of_range, 0, matrix + 1)
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    shape = np.array(matrix.shape, "<u4")
    return zstandard.compress(
        shape.tobytes()
        + byte_planes.copy().tobytes()
        + matrix[is_out_of_range].astype("<i8").tobytes(),
        1,
    )


def from_page(page: bytes) -> np.ndarray:
    payload = zstandard.decompress(page)
    num_rows, num_cols = np.frombuffer(payload, "<u4", 2).tolist()
    byte_planes = np.frombuffer(
        payload, np.uint8, 4 * num_rows * num_cols, offset=8
    ).reshape(4, -1)
    values = (
        sum(
            plane.astype(np.int64) << 8 * byte_index
            for byte_index, plane in enumerate(byte_planes)
        )
        - 1
    )
    values[values < 0] = np.frombuffer(payload, "<i8", offset=8 + byte_planes.size)
    return values.reshape(num_rows, num_cols)


def good_turing_losses(count_of_counts: dict[int, int]) -> np.ndarray:
    """Return the amount that Katz discounting subtracts from each count up to `MAX_DISCOUNTED_COUNT` + 1.

    `count_of_counts` maps each count to the number of n-grams with that count. A discount that isn't strictly
    between 0 and the count, which can happen in tiny corpora, is set to 0.
    """
    discounts = np.zeros(MAX_DISCOUNTED_COUNT + 2)
    singletons = count_of_counts.get(1, 0)
    cutoff_mass = (MAX_DISCOUNTED_COUNT + 1) * count_of_counts.get(
        MAX_DISCOUNTED_COUNT + 1, 0
    )
    for count in range(1, MAX_DISCOUNTED_COUNT + 1):
        if singletons > cutoff_mass and count_of_counts.get(count):
            adjusted_count = (
                (count + 1) * count_of_counts.get(count + 1, 0) / count_of_counts[count]
            )
            discount = (count - adjusted_count) / (1 - cutoff_mass / singletons)
            discounts[count] = discount if 0 < discount < count else 0
    return discounts


def discount_counts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts - discounts.take(counts, mode="clip")
