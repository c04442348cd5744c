"""Hierarchical packing of documents into training sequences of several lengths.

Each document is split into full windows of the longest tier, and the remainder is routed to the shortest tier that
fits it. Tiers are packed from longest to shortest, filling unused space with pieces from shorter tiers. Sequences of
the same tier and similar attention cost are then grouped into training steps to balance the load across devices.

Documents are hash-partitioned into pools of bounded size that are packed independently. This shuffles the token ids
once, mixes the sources, and produces the same sequences regardless of input partitioning or task retries.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64

from prepspark.llm.arrays import binary_array, lengths_to_offsets, offsets_to_run_ids
from prepspark.llm.texts import blocks, select_id_and_text, release_memory
from prepspark.llm.tokens import TokenEncoder

# Documents are shuffled in segments of at most this many windows, so pool size doesn't depend on the longest text.
_SEGMENT_WINDOWS = 64
_TOKENIZER_BLOCK_BYTES = 2**22
_SEGMENTS_SCHEMA = "id LONG, start LONG, doc_tokens LONG, ids BINARY"
_PIECES_SCHEMA = (
    "doc_id LONG, start LONG, length LONG, doc_tokens LONG, ids BINARY, "
    "sequence_id LONG, offset LONG, tier LONG, step_id LONG, slot LONG"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    tiers: Sequence[int] = (256, 512, 1024),
    end_id: int = 0,
    sequences_per_step: int = 8,
    pool_bytes: int = 2**23,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into training sequences, returning one row per document piece.

    Every token, including the `end_id` appended to each text, belongs to exactly one piece. `ids` holds `length`
    little-endian uint32 token ids, beginning at position `start` of the `doc_tokens` tokens in `doc_id`. The piece is
    placed at `offset` in `sequence_id`, which has window size `tier` and position `slot` in step `step_id`. Each pool
    of about `pool_bytes` of text has at most one partial sequence, and at most one partial step per tier.

    A null or empty text is encoded as just `end_id`. Every row is packed, including duplicates and rows with a null
    id. Pieces of equal length are packed in id order. Empty input returns no rows.
    """
    if not tiers or min(*tiers, sequences_per_step, pool_bytes) < 1:
        raise ValueError("Packing needs at least one tier, and sizes of at least 1")
    windows = sorted(set(tiers))
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    token_dtype = np.min_scalar_type(
        max(TokenEncoder(tokenizer_json).largest_id, end_id)
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TokenEncoder(tokenizer_json)
        for batch in batches:
            for rows, texts in blocks(batch["text"], _TOKENIZER_BLOCK_BYTES):
                token_ids, offsets = encoder.encode(texts)
                ids_with_eos = np.insert(
                    token_ids.astype(token_dtype), offsets[1:], end_id
                )
                yield _split_into_segments(
                    batch["id"][rows],
                    ids_with_eos,
                    np.diff(offsets) + 1,
                    _SEGMENT_WINDOWS * windows[-1],
                )
        del encoder
        release_memory()

    def pack(key: tuple[pa.Scalar, ...], segments: pa.Table) -> pa.Table:
        return _pack_pool(
            key[0].as_py(), segments, token_dtype, windows, sequences_per_step
        )

    texts = select_id_and_text(docs, id_col, text_col)
    total_bytes = texts.agg(
        F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + 64)
    ).first()[0]
    pool_id = pmod(
        xxhash64("id", "start", "ids"), lit((total_bytes or 0) // pool_bytes + 1)
    )
    return (
        texts.mapInArrow(tokenize, _SEGMENTS_SCHEMA)
        .withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack, _PIECES_SCHEMA)
    )


class _PendingPieces:
    """Unassigned (segment, start, length) pieces, bucketed by length, with a bitmask of the available lengths."""

    def __init__(self) -> None:
        self._by_length: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
        self._lengths = 0

    def add(self, segment: int, start: int, length: int) -> None:
        self._by_length[length].append((segment, start, length))
        self._lengths |= 1 << length

    def longest(self, limit: int) -> int:
        """Return the longest available length up to `limit`, or 0 if there is none."""
        return (self._lengths & ((2 << limit) - 1) | 1).bit_length() - 1

    def shortest(self) -> int:
        return max((self._lengths & -self._lengths).bit_length() - 1, 0)

    def take(self, length: int) -> tuple[int, int, int]:
        if len(self._by_length[length]) == 1:
            self._lengths ^= 1 << length
        return self._by_length[length].pop()


def pack_segments(lengths: Sequence[int], windows: Sequence[int]) -> np.ndarray:
    """Bin-pack segments of the given lengths, returning rows of (segment, start, length, sequence, offset).

    `windows` must be ascending. A tier holds the pieces that are too long for the next shorter window. Each sequence
    is filled greedily with the longest pieces that fit, first from its own tier and then from shorter tiers. A piece
    is split only when none fits.
    """
    pending = _PendingPieces()
    for segment, length in reversed(list(enumerate(lengths))):
        for start in reversed(range(0, length, windows[-1])):
            pending.add(segment, start, min(windows[-1], length - start))
    placements, sequence = [], 0
    for window, shorter_window in reversed(list(zip(windows, [0, *windows]))):
        while pending.longest(window) > shorter_window:
            free_space = window
            while free_space and (
                next_length := pending.longest(free_space) or pending.shortest()
            ):
                segment, start, length = pending.take(next_length)
                if length > free_space:
                    pending.add(segment, start + free_space, length - free_space)
                placements.append(
                    (
                        segment,
                        start,
                        min(length, free_space),
                        sequence,
                        window - free_space,
                    )
                )
                free_space -= min(length, free_space)
            sequence += 1
    return np.array(placements, np.int64).reshape(-1, 5)


def balance_steps(
    tiers: np.ndarray, costs: np.ndarray, sequences_per_step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's step and slot, grouping sequences of the same tier and similar cost into a step."""
    order = np.lexsort((-costs, tiers))
    slots = (
        np.arange(len(order)) - np.searchsorted(tiers[order], tiers[order])
    ) % sequences_per_step
    inverse_order = np.argsort(order)
    return (np.cumsum(slots == 0) - 1)[inverse_order], slots[inverse_order]


def _split_into_segments(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, segment_size: int
) -> pa.RecordBatch:
    segment_offsets = lengths_to_offsets(-(-doc_lengths // segment_size))
    doc_indices = offsets_to_run_ids(segment_offsets)
    starts = (np.arange(len(doc_indices)) - segment_offsets[doc_indices]) * segment_size
    values = binary_array(
        token_ids,
        np.append(
            lengths_to_offsets(doc_lengths)[doc_indices] + starts, len(token_ids)
        ),
    ).cast(pa.binary())
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "start": starts,
            "doc_tokens": doc_lengths[doc_indices],
            "ids": values,
        }
    )


def _pack_pool(
    pool_id: int,
    segments: pa.Table,
    token_dtype: np.dtype,
    windows: Sequence[int],
    sequences_per_step: int,
) -> pa.Table:
    segments = segments.sort_by(
        [(name, "ascending") for name in ("id", "start", "doc_tokens", "ids")]
    )
    token_ids = [
        np.frombuffer(value, token_dtype) for value in segments["ids"].to_pylist()
    ]
    segment, start, length, sequence, offset = pack_segments(
        list(map(len, token_ids)), windows
    ).T
    tiers = np.array(windows)[np.searchsorted(windows, np.bincount(sequence, length))]
    # Attention doesn't cross piece boundaries, so a sequence's cost is the sum of its squared piece lengths.
    steps, slots = balance_steps(
        tiers, np.bincount(sequence, length**2), sequences_per_step
    )
    pieces = [
        token_ids[i][piece_start : piece_start + size]
        for i, piece_start, size in zip(segment, start, length)
    ]
    return pa.table(
        {
            "doc_id": segments["id"].take(segment),
            "start": segments["start"].to_numpy()[segment] + start,
            "length": length,
            "doc_tokens": segments["doc_tokens"].take(segment),
            "ids": binary_array(
                np.concatenate(pieces, dtype="<u4"), lengths_to_offsets(length)
            ).cast(pa.binary()),
            "sequence_id": pool_id << 32 | sequence,
            "offset": offset,
            "tier": tiers[sequence],
            "step_id": pool_id << 32 | steps[sequence],
            "slot": slots[sequence],
        }
    )
