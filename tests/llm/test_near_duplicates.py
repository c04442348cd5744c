from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from prepspark.llm import queries
from prepspark.llm.components import connected_components
from prepspark.llm.minhash import InvertedIndex, Similarity
from prepspark.llm.near_duplicates import drop_near_duplicates, near_duplicates
from prepspark.sources.tables import create_small_table
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_rows,
    words_of,
)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for doc_id, words in zip(texts, map(words_of, texts.values()))
    }

    def meets_jaccard_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= 80 * (len(left) + len(right) - overlap)

    component_ids = find_connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair))
        ],
    )
    return sorted(
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets.items()
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(1000)}"
    return " ".join(words)


def test_query_matches_all_pairs_comparison(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    actual = sorted(map(tuple, queries.duplicate_groups(spark, sample_dir).collect()))
    assert actual == brute_force_near_duplicates(texts, 4)
    assert not all(is_canonical for *_, is_canonical in actual)


def test_splitting_hot_groups_into_blocks_preserves_components(spark, tight_limits):
    rng = random.Random(1)
    base_text = generate_prose(rng, 120)
    shared_prefix = generate_prose(rng, 90)
    edit_chain = [generate_prose(rng, 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    distant_variants = [apply_random_edits(rng, base_text, 4) for _ in range(15)]
    texts = [
        *(apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(120)),
        *distant_variants,
        *(apply_random_edits(rng, text, 1) for text in distant_variants),
        *edit_chain,
        *(
            f"{shared_prefix} {generate_prose(rng, rng.randint(8, 30))}"
            for _ in range(40)
        ),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        LONG_TEXT.upper() + " and a tail",
        "ONE",
    ]
    rng.shuffle(texts)
    actual = near_duplicates(documents(spark, enumerate(texts)), block_weight=8_000)
    assert sorted(map(tuple, actual.collect())) == brute_force_near_duplicates(
        dict(enumerate(texts)), 5
    )


def test_deduplication_keeps_one_row_per_group_and_respects_exact_threshold(spark):
    ten_shingle_text = " ".join("abcdefghijklmn")
    other_text = " ".join("opqrstuvwxyz12")
    rows = [
        (5, ten_shingle_text),
        (5, ten_shingle_text),
        (6, ten_shingle_text[:-4]),
        (7, other_text),
        (8, other_text[:-6]),
        (None, ten_shingle_text),
        (9, None),
        (10, None),
    ]
    docs = documents(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted((row.doc_id for row in deduplicated.collect()), key=str) == [
        10,
        5,
        7,
        8,
        9,
        None,
    ]


def test_id_with_multiple_texts_merges_their_components(spark):
    first, second = (generate_prose(random.Random(seed), 80) for seed in (1, 2))
    rows = [
        (1, first),
        (5, first),
        (5, second),
        (5, None),
        (7, f"{second} more"),
        (7, ""),
    ]
    assert [
        row.component_id for row in near_duplicates(documents(spark, rows)).collect()
    ] == [1] * 6


def test_empty_table_returns_no_groups(spark, empty_corpus_dir):
    assert queries.duplicate_groups(spark, empty_corpus_dir).collect() == []


@settings(deadline=None, max_examples=40)
@given(st.integers(0, 2**32), st.integers(1, 40))
def test_prefix_and_skip_merge_matches_brute_force_collision_count(
    seed, min_collisions
):
    signatures = np.random.default_rng(seed).integers(0, 2, (30, 40)) + 2 * np.arange(
        40
    )
    expected = np.flatnonzero(
        (signatures == signatures[3]).sum(axis=1) >= min_collisions
    )
    assert (
        InvertedIndex(signatures)
        .colliding(3, min_collisions, np.ones(30, bool))
        .tolist()
        == expected.tolist()
    )


def test_rejects_signature_too_short_for_false_negative_rate():
    with pytest.raises(ValueError):
        Similarity(coordinates=4)


def test_connected_components_of_long_path_and_star_graph(spark):
    nodes = random.Random(2).sample(range(-50, 500), 120)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((nodes[50], node) for node in nodes[50:100]),
        (nodes[110], nodes[111]),
    ]
    actual = dict(
        connected_components(
            create_small_table(spark, edges, "a LONG, b LONG")
        ).collect()
    )
    assert actual == {
        node: component_id
        for node, component_id in find_connected_components(nodes, edges).items()
        if node != component_id
    }
