"""Shingling, MinHash signatures, and an inverted-index similarity join over a bounded block of documents."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from prepspark.llm.arrays import (
    lengths_to_offsets,
    find,
    first_occurrences,
    hash_rows,
    offsets_to_run_ids,
    ranges,
    matrix_to_list_array,
    struct_array,
)
from prepspark.llm.texts import TextBlock

_LISTS_PER_SKIP = 16


@dataclass(frozen=True)
class Similarity:
    """Match texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`%.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words` words is a
    single shingle. Shingles are compared by 64-bit hash, and each MinHash signature has `coordinates` values.
    `miss_chance` bounds the false negative probability for a pair exactly at the similarity threshold. More similar
    pairs are far less likely to be missed.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.least_matches() < 1
        ):
            raise ValueError(
                "Similarity needs a word, a percentage, and enough coordinates for its miss_chance"
            )

    def least_matches(self) -> int:
        """Return the number of matching coordinates a candidate pair needs: the binomial `miss_chance` quantile."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_chance for probability in cdf)

    def shingle_sets(self, texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct shingle hashes, and the per-text offsets into it."""
        words = texts.lower().words()
        hashes = np.append(words.hashes(), np.zeros(self.shingle_words, np.int64))
        word_counts = np.diff(words.bounds)
        shingle_counts = np.maximum(
            word_counts - self.shingle_words + 1, word_counts > 0
        )
        starts = ranges(words.bounds[:-1], shingle_counts)
        text_indices = offsets_to_run_ids(lengths_to_offsets(shingle_counts))
        text_lengths = word_counts[text_indices]
        shingles = hash_rows(
            *(
                hashes[starts + i] * (i < text_lengths)
                for i in range(self.shingle_words)
            )
        )
        unique_indices, _ = first_occurrences(shingles + text_indices)
        return shingles[unique_indices], np.searchsorted(
            unique_indices, lengths_to_offsets(shingle_counts)
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature. Each key combines a coordinate with the set's minimum hash for it."""
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(shingles)
        min_hashes = np.zeros((self.coordinates, len(offsets) - 1), np.int64)
        for values, multiplier in zip(
            min_hashes, hash_rows(np.arange(self.coordinates)) | 1
        ):
            values[non_empty] = (
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, out=permuted), starts
                )
                ^ multiplier
            )
        return min_hashes.T

    def describe(self, texts: TextBlock) -> pa.Array:
        """Return each shingle set's size, two checksums that together fingerprint it, and its MinHash signature."""
        shingles, offsets = self.shingle_sets(texts)
        first_sum, second_sum = (
            np.diff(lengths_to_offsets(values)[offsets])
            for values in (shingles, hash_rows(shingles))
        )
        signature = matrix_to_list_array(self.signatures(shingles, offsets))
        return struct_array(
            size=np.diff(offsets),
            first_sum=first_sum,
            second_sum=second_sum,
            signature=signature,
        )

    def merge_classes(
        self,
        texts: TextBlock,
        labels: np.ndarray,
        is_probe: np.ndarray,
        is_indexed: np.ndarray,
    ) -> np.ndarray:
        """Merge each probe's cluster with the clusters of all similar indexed texts, keeping the smallest label.

        Pairs already in the same cluster are skipped, so a group of near-duplicates costs about one probe instead of
        an all-pairs comparison.
        """
        hashes, offsets = self.shingle_sets(texts)
        index = InvertedIndex(self.signatures(hashes, offsets))
        min_matches = self.least_matches()
        unique_indices, shingle_ids = first_occurrences(hashes)
        in_probe = np.zeros(len(unique_indices), bool)
        sizes = np.diff(offsets)
        labels = labels.copy()
        is_pending = is_indexed & (sizes > 0)
        for probe in np.flatnonzero(is_probe & (sizes > 0)):
            is_pending[probe] = False
            candidates = index.colliding(
                probe, min_matches, among=is_pending & (labels != labels[probe])
            )
            if len(candidates):
                probe_shingles = shingle_ids[offsets[probe] : offsets[probe + 1]]
                in_probe[probe_shingles] = True
                is_shared = in_probe[
                    shingle_ids[ranges(offsets[candidates], sizes[candidates])]
                ]
                in_probe[probe_shingles] = False
                overlap = np.add.reduceat(
                    is_shared,
                    lengths_to_offsets(sizes[candidates])[:-1],
                    dtype=np.int64,
                )
                matches = candidates[
                    100 * overlap
                    >= self.percent * (sizes[probe] + sizes[candidates] - overlap)
                ]
                labels_to_merge = labels[np.append(matches, probe)]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels


class InvertedIndex:
    """Map each coordinate-value pair to a sorted posting list of the documents whose signature contains it."""

    def __init__(self, signatures: np.ndarray) -> None:
        self._documents = len(signatures)
        self._lists_of = (
            first_occurrences(signatures.ravel())[1]
            .astype(np.int64)
            .reshape(signatures.shape)
        )
        self._lengths = np.bincount(self._lists_of.ravel())
        self._starts = lengths_to_offsets(self._lengths)
        self._postings = np.sort(
            self._lists_of * self._documents + np.arange(self._documents)[:, None],
            axis=None,
        )

    def colliding(self, probe: int, min_matches: int, among: np.ndarray) -> np.ndarray:
        """Return the documents in the `among` mask that share at least `min_matches` posting lists with the probe.

        Uses prefix filtering: a match must appear in one of the shortest lists, so only those are merged. Candidates
        are then looked up in the longer lists by binary search, and pruned once they can't reach the threshold.
        """
        list_ids = self._lists_of[probe][
            np.argsort(self._lengths[self._lists_of[probe]])
        ]
        prefix, remaining = np.split(list_ids, [len(list_ids) - min_matches + 1])
        prefix_docs = (
            self._postings[ranges(self._starts[prefix], self._lengths[prefix])]
            % self._documents
        )
        collisions = np.bincount(prefix_docs, minlength=self._documents)
        candidates = np.flatnonzero(among & (collisions > 0))
        while len(remaining) and len(candidates):
            list_batch = remaining[:_LISTS_PER_SKIP]
            remaining = remaining[_LISTS_PER_SKIP:]
            positions = find(
                self._postings, list_batch[:, None] * self._documents + candidates
            )
            collisions[candidates] += (positions >= 0).sum(axis=0)
            candidates = candidates[
                collisions[candidates] + len(remaining) >= min_matches
            ]
        return candidates
