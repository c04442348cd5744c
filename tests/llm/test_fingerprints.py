from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
import xxhash

from prepspark.llm.fingerprints import (
    ENTROPY_CLASSES,
    compute_entropy_classes,
    fingerprint,
    fit_entropy_ranks,
    fingerprint_similarity,
    match_fingerprint,
)
from prepspark.llm.texts import TextBlock
from prepspark.sources.tables import create_small_table
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_prose


def window_classes(data: bytes) -> list[int]:
    return compute_entropy_classes(TextBlock.of(pa.array([data])))[
        : max(len(data) - 63, 0)
    ].tolist()


def reference_fingerprint(text: str | None, ranks) -> bytes:
    data = (text or "").encode()
    keys = [
        (ranks[entropy], offset) for offset, entropy in enumerate(window_classes(data))
    ]
    popularity = Counter(
        min(keys[max(start, 0) : start + 64])[1]
        for start in range(-63, len(keys))
        if keys
    )
    offsets = [offset for offset in sorted(popularity) if popularity[offset] >= 16] or [
        0
    ] * bool(data)
    features = list(
        dict.fromkeys(
            xxhash.xxh3_64_intdigest(data[offset : offset + 64]) for offset in offsets
        )
    )
    chunks = [features[start : start + 160] for start in range(0, len(features), 160)]
    bloom_filters = [
        {
            feature >> 11 * hash_index & 2047
            for feature in chunk
            for hash_index in range(5)
        }
        for chunk in chunks
    ]
    return b"".join(
        sum(1 << 2047 - bit for bit in bits).to_bytes(256) for bits in bloom_filters
    )


def test_rolling_entropy_matches_brute_force():
    data = (generate_prose(random.Random(1), 80, "fr") + "a" * 70).encode() + bytes(
        range(100)
    )
    for start, entropy_class in enumerate(window_classes(data)):
        entropy_bits = -sum(
            count / 64 * math.log2(count / 64)
            for count in Counter(data[start : start + 64]).values()
        )
        assert (
            entropy_class
            <= entropy_bits / 6 * (ENTROPY_CLASSES - 1) + 0.001
            < entropy_class + 1.001
        )


def test_fingerprints_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        "x" * 63,
        "xy" * 32,
        *(generate_prose(rng, num_words, "de") for num_words in (9, 12, 40, 300, 3000)),
    ]
    docs = documents(spark, [(None, text) for text in texts * 2])
    entropy_model = fit_entropy_ranks(docs)
    actual = docs.select("text", fingerprint("text", entropy_model)).collect()
    assert Counter(map(tuple, actual)) == {
        (text, reference_fingerprint(text, entropy_model.ranks)): 2 for text in texts
    }
    assert max(len(digest) for _, digest in actual) > 256
    counts = Counter(
        entropy for text in texts for entropy in window_classes((text or "").encode())
    )
    ranked_classes = sorted(
        range(101, ENTROPY_CLASSES), key=lambda entropy: entropy_model.ranks[entropy]
    )
    assert [counts[entropy] for entropy in ranked_classes] == sorted(
        counts[entropy] for entropy in ranked_classes
    )


def test_similarity_reflects_content_overlap(spark):
    rng = random.Random(3)
    first, second, third, fourth = (generate_prose(rng, 500) for _ in range(4))
    expected = {
        (first + second, first + second): 1,
        (first + second, second + first): pytest.approx(1, abs=0.07),
        (first + second, third + first): pytest.approx(0.5, abs=0.12),
        (first + second, third + fourth): 0,
        (LONG_TEXT, LONG_TEXT[:-999]): pytest.approx(1, abs=0.01),
        ("short", LONG_TEXT): 0,
        (None, ""): 1,
        ("", "short"): 0,
    }
    pairs = create_small_table(spark, expected, "a STRING, b STRING")
    entropy_model = fit_entropy_ranks(pairs, "a")
    digests = pairs.withColumns(
        {"x": fingerprint("a", entropy_model), "y": fingerprint("b", entropy_model)}
    )
    for a, b, y, similarity, match_result in digests.select(
        "a",
        "b",
        "y",
        fingerprint_similarity("x", "y"),
        match_fingerprint("b", "x", entropy_model),
    ).collect():
        assert similarity == expected[a, b] and tuple(match_result) == (y, similarity)


def test_empty_tables_and_null_fingerprints(spark):
    docs = documents(spark, [])
    assert docs.select(fingerprint("text", fit_entropy_ranks(docs))).collect() == []
    assert (
        create_small_table(spark, [(None, b"")], "x BINARY, y BINARY")
        .select(fingerprint_similarity("x", "y"))
        .first()[0]
        is None
    )
