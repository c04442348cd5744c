"""Similarity digests from statistically improbable features (Roussev, 2010).

Each 64-byte sliding window is ranked by how rare its entropy is in the corpus. A window that has the best rank in
many of the window sequences containing it is selected as a *feature*. Selection depends only on nearby bytes, so a
passage produces the same features at any offset. A text's features are stored in a chain of Bloom filters, about
3% of its size. Similarity measures how far the bit overlap of two texts' filters exceeds that expected by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepspark.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    first_occurrences,
    hash_rows,
    ranges,
    struct_array,
)
from prepspark.llm.texts import (
    TextBlock,
    blocks,
    nondeterministic_arrow_udf,
    map_text_blocks,
    sanitize_utf8,
)

WINDOW_BYTES = 64
ENTROPY_CLASSES = 1001
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
_BITS_PER_FEATURE = 5
# A feature must have the best rank in at least this many of the 64 sequences of 64 windows that contain it.
_MIN_POPULARITY = 16
# Windows up to this entropy class are mostly padding or separator lines, so they are uninformative even when rare.
_LOW_ENTROPY_THRESHOLD = 100
# Overlap is significant only if it exceeds the expected random overlap by this many standard deviations.
_SIGNIFICANCE = 4
_BLOCK_BYTES = 2**17
_FIXED_POINT_BITS = 16


@dataclass(frozen=True)
class EntropyRanks:
    """The rank of each entropy class, rarest first. Only fingerprints built with the same ranks are comparable."""

    ranks: np.ndarray

    def digests(self, texts: TextBlock) -> pa.Array:
        rows, hashes = self._features(texts)
        counts = np.bincount(rows, minlength=len(texts))
        filter_offsets = lengths_to_offsets(-(-counts // FEATURES_PER_FILTER))
        filter_ids = (
            filter_offsets[rows]
            + (np.arange(len(rows)) - lengths_to_offsets(counts)[rows])
            // FEATURES_PER_FILTER
        )
        bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
        for _ in range(_BITS_PER_FEATURE):
            hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
            bits[filter_ids, bit_indices] = True
        return binary_array(
            np.packbits(bits), filter_offsets * (FILTER_BITS // 8)
        ).cast(pa.binary())

    def _features(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and hash of each feature, deduplicated per text, in order of occurrence."""
        lengths = np.diff(texts.bounds)
        short_text_starts = texts.bounds[:-1][(lengths > 0) & (lengths < WINDOW_BYTES)]
        starts = np.sort(
            np.concatenate([self._popular_windows(texts), short_text_starts])
        )
        rows = np.searchsorted(texts.bounds, starts, side="right") - 1
        spans = zip(
            starts.tolist(),
            np.minimum(starts + WINDOW_BYTES, texts.bounds[rows + 1]).tolist(),
        )
        hashes = np.array(
            [xxhash.xxh3_64_intdigest(texts.data[start:end]) for start, end in spans],
            np.uint64,
        )
        first_indices, _ = first_occurrences(hash_rows(rows, hashes))
        return rows[first_indices], hashes[first_indices]

    def _popular_windows(self, texts: TextBlock) -> np.ndarray:
        sentinel = ENTROPY_CLASSES
        ranks = np.append(self.ranks, sentinel)[
            np.concatenate(
                [np.full(WINDOW_BYTES - 1, sentinel), compute_entropy_classes(texts)]
            )
        ]
        rolling_min = ranks << 32 | np.arange(len(ranks))
        width = 1
        while width < WINDOW_BYTES:
            rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
            width = 2 * width
        run_starts = np.flatnonzero(np.diff(rolling_min, prepend=-1))
        selected = rolling_min[
            run_starts[np.diff(run_starts, append=len(rolling_min)) >= _MIN_POPULARITY]
        ]
        return (selected[selected >> 32 != sentinel] & 0xFFFFFFFF) - (WINDOW_BYTES - 1)


def fit_entropy_ranks(docs: DataFrame, text_col: str = "text") -> EntropyRanks:
    """Rank the entropy classes by their window counts across the corpus. Ties go to the higher entropy."""

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in batches:
            for _, texts in blocks(batch["text"], _BLOCK_BYTES):
                counts += np.bincount(
                    compute_entropy_classes(texts), minlength=len(counts)
                )
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts[:-1]}
        )

    partial_counts = docs.select(sanitize_utf8(text_col).alias("text")).mapInArrow(
        count_classes, "entropy LONG, windows LONG"
    )
    window_counts = dict(
        partial_counts.groupBy("entropy").agg(F.sum("windows")).collect()
    )
    order = sorted(
        range(ENTROPY_CLASSES),
        key=lambda c: (c <= _LOW_ENTROPY_THRESHOLD, window_counts.get(c, 0), -c),
    )
    return EntropyRanks(np.argsort(order))


def fingerprint(text: Column | str, entropy_ranks: EntropyRanks) -> Column:
    """Compute each full text's fingerprint as a chain of 256-byte Bloom filters. Equal texts have equal fingerprints.

    A text shorter than 64 bytes is treated as a single feature. A null or empty text has an empty fingerprint.
    """
    return map_text_blocks(entropy_ranks.digests, text, "BINARY", _BLOCK_BYTES)


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score how much of the smaller fingerprint is contained in the larger, from 0 to 1.

    Equal fingerprints score 1, even if empty. The score is 0 if only one is empty, and null if either is null.
    """
    return nondeterministic_arrow_udf(_compare_fingerprint_batch, "DOUBLE")(left, right)


def match_fingerprint(
    text: Column | str, reference: Column | str, entropy_ranks: EntropyRanks
) -> Column:
    """Compute a struct of the text's `fingerprint` and its similarity (`likeness`) to `reference` in one Python worker."""

    def match_batch(texts: pa.Array, references: pa.Array) -> pa.Array:
        digests = pa.concat_arrays(
            [entropy_ranks.digests(block) for _, block in blocks(texts, _BLOCK_BYTES)]
        )
        return struct_array(
            fingerprint=digests,
            likeness=_compare_fingerprint_batch(digests, references),
        )

    return nondeterministic_arrow_udf(
        match_batch, "fingerprint BINARY, likeness DOUBLE"
    )(sanitize_utf8(text), reference)


def compute_entropy_classes(texts: TextBlock) -> np.ndarray:
    """Return the entropy class (0 to 1000) of the window at each byte, or `ENTROPY_CLASSES` if it overruns its text.

    Entropy is updated incrementally from the bytes entering and leaving the window, based on their frequencies
    within it. Integer arithmetic keeps a window's class independent of its position.
    """
    octets = texts.octets()
    classes = np.full(len(octets), ENTROPY_CLASSES, np.int32)
    if len(octets) < WINDOW_BYTES:
        return classes
    matches_before = np.zeros(len(octets), np.uint8)
    matches_after = np.zeros(len(octets), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        matches = (octets[distance:] == octets[:-distance]).view(np.uint8)
        matches_before[distance:] += matches
        matches_after[:-distance] += matches
    probabilities = np.arange(1, WINDOW_BYTES + 1) / WINDOW_BYTES
    scale = ((ENTROPY_CLASSES - 1) << _FIXED_POINT_BITS) / np.log2(WINDOW_BYTES)
    increments = np.diff(
        np.ceil(-probabilities * np.log2(probabilities) * scale), prepend=0
    ).astype(np.int32)
    deltas = increments.take(matches_before)
    deltas[WINDOW_BYTES:] -= increments.take(matches_after[:-WINDOW_BYTES])
    classes[: 1 - WINDOW_BYTES] = (
        np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 :] >> _FIXED_POINT_BITS
    )
    tail_lengths = np.minimum(np.diff(texts.bounds), WINDOW_BYTES - 1)
    classes[ranges(texts.bounds[1:] - tail_lengths, tail_lengths)] = ENTROPY_CLASSES
    return classes


def _compare_fingerprint_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    pairs = zip(left.to_pylist(), right.to_pylist())
    return pa.array(
        [None if None in pair else _compare_fingerprints(*pair) for pair in pairs],
        pa.float64(),
    )


def _compare_fingerprints(left: bytes, right: bytes) -> float:
    """Average the best match score of each filter in the smaller fingerprint, weighted by its number of set bits."""
    if left == right or not left or not right:
        return float(left == right)
    by_size = sorted(
        (left, right), key=lambda digest: (int.from_bytes(digest).bit_count(), digest)
    )
    smaller, larger = (
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in by_size
    )
    density = np.bitwise_count(larger).sum(axis=1) / FILTER_BITS
    weighted_score = total_bits = 0.0
    for bloom_filter in smaller:
        set_bits = int(np.bitwise_count(bloom_filter).sum())
        expected = set_bits * density
        excess = np.bitwise_count(larger & bloom_filter).sum(axis=1) - expected
        is_significant = excess > _SIGNIFICANCE * np.sqrt(
            expected * (1 - density) * (1 - set_bits / FILTER_BITS)
        )
        weighted_score += set_bits * (excess / (set_bits - expected)).max(
            where=is_significant, initial=0
        )
        total_bits += set_bits
    return min(weighted_score / total_bits, 1.0)
