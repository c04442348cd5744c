"""Tests for byte-level BPE tokenization and sequence packing."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc
from tokenizers import Tokenizer

from prepspark.llm import bpe, queries
from prepspark.llm.packing import balance_steps, pack_segments, pack_documents
from prepspark.llm.queries import resolve_tokenizer_path
from prepspark.llm.texts import TextBlock
from prepspark.llm.tokens import TokenEncoder
from prepspark.sources.tables import create_small_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_rows

EDGE_CASE_FRAGMENTS = [
    *"ab1 \n\t'.é \u0085 　\x1c",
    "  ",
    "'s",
    "'ll",
    "\r\n",
    "🙂",
    "<|endoftext|>",
]


@cache
def whole_text_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        resolve_tokenizer_path("byte_bpe_50k.tiktoken").read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def encoders(name: str) -> tuple[Tokenizer, TokenEncoder]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return tokenizer, TokenEncoder(
        resolve_tokenizer_path(name).read_text(encoding="utf-8")
    )


def encode_with_eos(text: str | None) -> list[int]:
    return [
        *encoders("byte_bpe_50k.json")[0]
        .encode(text or "", add_special_tokens=False)
        .ids,
        0,
    ]


def ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
def test_round_trip_query_matches_tiktoken(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for doc in read_rows(data_dir, "documents"):
        text = doc["text"] or ""
        token_ids = whole_text_encoding().encode_ordinary(text)
        checksums = (
            hashlib.sha256(value).hexdigest()
            for value in (ids_to_bytes(token_ids), text.encode())
        )
        expected.append((doc["doc_id"], len(token_ids), *checksums))
    assert sorted(
        map(tuple, queries.token_round_trip(spark, data_dir).collect())
    ) == sorted(expected)


def test_chunking_at_safe_boundaries_preserves_token_ids(spark):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(EDGE_CASE_FRAGMENTS, 60)) for _ in range(500)]
    ranks = bpe.Ranks.load(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken"), chunk_chars=3
    )
    for text, encoded in (
        documents(spark, enumerate(texts * 2))
        .select("text", bpe.encode("text", ranks))
        .collect()
    ):
        assert encoded == ids_to_bytes(whole_text_encoding().encode_ordinary(text))


def test_long_whitespace_run_round_trips(spark):
    ranks = bpe.Ranks.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = documents(spark, [(1, "a" + " " * 1_100_000 + "b")]).withColumn(
        "ids", bpe.encode("text", ranks)
    )
    assert docs.select(bpe.decode("ids", ranks) == col("text").cast("binary")).first()[
        0
    ]


def test_decode_returns_raw_bytes_or_null_for_invalid_ids(spark):
    ranks = bpe.Ranks.load(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    first_id = whole_text_encoding().encode_ordinary("🙂")[:1]
    df = create_small_table(
        spark,
        [(ids_to_bytes(first_id),), (ids_to_bytes([60_000]),), (b"\1",), (None,)],
        "ids BINARY",
    )
    prefix, *invalid_results = (
        value for (value,) in df.coalesce(1).select(bpe.decode("ids", ranks)).collect()
    )
    assert 0 < len(prefix) < 4 and "🙂".encode().startswith(prefix)
    assert invalid_results == [None] * 3


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join), max_size=4)
)
def test_per_word_encoding_matches_whole_text_encoding(name, texts):
    tokenizer, encoder = encoders(name)
    token_ids, offsets = encoder.encode(TextBlock.of(pa.array(texts, pa.string())))
    actual = [token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
def test_packing_query_packs_each_token_once_without_gaps(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tokens_by_doc = {
        doc["doc_id"]: encode_with_eos(doc["text"])
        for doc in read_rows(data_dir, "documents")
    }
    segments = queries.packed_pieces(spark, data_dir).collect()
    doc_lengths = Counter()
    sequence_lengths = Counter()
    for segment in sorted(segments, key=lambda segment: segment.start):
        token_ids = tokens_by_doc[segment.doc_id]
        assert (segment.start, segment.doc_tokens) == (
            doc_lengths[segment.doc_id],
            len(token_ids),
        )
        assert segment.ids_crc32 == zlib.crc32(
            ids_to_bytes(token_ids[segment.start : segment.start + segment.length])
        )
        doc_lengths[segment.doc_id] += segment.length
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id, segment.tier]
        sequence_lengths[segment.sequence_id, segment.tier] += segment.length
    assert doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sum(length != tier for (_, tier), length in sequence_lengths.items()) <= 1


def test_pooled_packing_of_edge_cases_is_independent_of_partitioning(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:-1]),
        (4, "one"),
        (None, "no id"),
        *((n, "la " * n) for n in range(20, 90)),
    ]
    docs = documents(spark, rows)
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    first, second = (
        sorted(
            pack_documents(
                df, tokenizer_path, tiers=(8, 32), pool_bytes=20_000
            ).collect(),
            key=str,
        )
        for df in (docs, docs.coalesce(1).sortWithinPartitions(desc("doc_id")))
    )
    assert first == second
    packed_ids = np.frombuffer(
        b"".join(segment.ids for segment in first), "<u4"
    ).tolist()
    assert Counter(packed_ids) == Counter(
        token for _, text in rows for token in encode_with_eos(text)
    )
    sequences_by_step = defaultdict(set)
    for segment in first:
        sequences_by_step[segment.step_id].add(
            (segment.tier, segment.slot, segment.sequence_id)
        )
    for sequences in sequences_by_step.values():
        tiers, slots, _ = zip(*sorted(sequences))
        assert len(set(tiers)) == 1 and slots == tuple(range(8))[: len(slots)]


def test_long_sequences_are_filled_from_shorter_tiers():
    assert pack_segments([21, 9, 4, 3, 4, 4], [4, 8, 16]).tolist() == [
        [0, 0, 16, 0, 0],
        [1, 0, 9, 1, 0],
        [0, 16, 5, 1, 9],
        [3, 0, 2, 1, 14],
        [2, 0, 4, 2, 0],
        [4, 0, 4, 3, 0],
        [5, 0, 4, 4, 0],
        [3, 2, 1, 5, 0],
    ]


def test_steps_group_sequences_by_tier_and_similar_cost():
    steps, slots = balance_steps(
        np.array([8, 8, 4, 8, 8]), np.array([64, 10, 16, 60, 12]), 2
    )
    assert (steps.tolist(), slots.tolist()) == ([1, 2, 0, 1, 2], [0, 1, 0, 1, 0])
