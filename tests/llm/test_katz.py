from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from prepspark.llm import queries
from prepspark.llm.katz import fit_katz, score_texts
from prepspark.llm.ngrams import from_page, to_page
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_fold,
    read_rows,
    words_of,
)

BEGIN, END, UNKNOWN = " begin", " end", " unknown"


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order: int) -> None:
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *history, word in self.ngrams(text):
                for start in range(order):
                    self.followers[tuple(history[start:])][word] += 1
        self.times_seen = [Counter() for _ in range(order)]
        for history, next_word_counts in self.followers.items():
            self.times_seen[len(history)].update(next_word_counts.values())
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def ngrams(self, text) -> list[list[str]]:
        tokens = [BEGIN] * (self.order - 1) + words_of(text) + [END]
        return [tokens[i : i + self.order] for i in range(len(tokens) - self.order + 1)]

    def discount(self, history_length: int, r: int) -> float:
        n = self.times_seen[history_length]
        if r > 5 or n[1] <= 6 * n[6]:
            return 1
        ratio = ((r + 1) * n[r + 1] / (r * n[r]) - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return ratio if 0 < ratio < 1 else 1

    def seen(self, history: tuple) -> dict[str, float]:
        counts = self.followers.get(history, Counter())
        discounted_counts = {
            word: count * self.discount(len(history), count)
            for word, count in counts.items()
        }
        total = counts.total() + (discounted_counts == counts)
        return {word: count / total for word, count in discounted_counts.items()}

    def backoff(self, history: tuple) -> float:
        lower_order_mass = (
            sum(self.probability(history[1:], word) for word in self.seen(history))
            if history
            else 0
        )
        return (1 - sum(self.seen(history).values())) / (1 - lower_order_mass)

    def probability(self, history: tuple, word: str) -> float:
        if word in self.seen(history):
            return self.seen(history)[word]
        return self.backoff(history) * (
            self.probability(history[1:], word) if history else 1
        )

    def figures(self, text) -> tuple:
        counts = self.followers[()]
        tokens = [*words_of(text), END]
        total = counts.total() + 0.5 * (len(counts) + 1)
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.5) / total) for token in tokens),
            sum(
                math.log10(self.probability(tuple(history), word))
                for *history, word in self.ngrams(text)
            ),
        )


def generate_zipf_texts(seed: int, num_texts: int) -> list[str]:
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randint(1, 80)))
        for _ in range(num_texts)
    ]


def test_query_matches_reference_model(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    model = ReferenceKatz(
        [text for doc_id, text in texts.items() if assign_fold(doc_id, 5) != 1], 2
    )
    rows = queries.document_likelihoods(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            assign_fold(row.doc_id, 5) == 1,
            model.followers[()].total(),
        )
        expected = model.figures(texts[row.doc_id])
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize("order", [2, 3])
def test_probabilities_match_reference_with_rare_words_salting_and_hot_ngram(
    spark, order
):
    train_texts = [*generate_zipf_texts(1, 150), *["la " * 400] * 10, None, ""]
    eval_texts = [
        *train_texts[:20],
        *generate_zipf_texts(2, 40),
        "la la la W1",
        *EDGE_CASE_TEXTS,
    ]
    model = fit_katz(
        documents(spark, enumerate(train_texts)),
        order=order,
        frequent_words=20,
        shard_tokens=1_200,
    )
    reference = ReferenceKatz(train_texts, order)
    rows = score_texts(documents(spark, enumerate(eval_texts, -30)), model).collect()
    assert len(rows) == len(eval_texts)
    for doc_id, *metrics in rows:
        assert metrics == pytest.approx(
            reference.figures(eval_texts[doc_id + 30]), rel=1e-9
        )
    for history in [
        *list(reference.followers)[:60],
        ("la", "la")[: order - 1],
        (UNKNOWN,),
    ]:
        total_probability = sum(
            reference.probability(history, word)
            for word in [*reference.followers[()], UNKNOWN]
        )
        assert total_probability == pytest.approx(1, abs=1e-12)


def test_untrained_model_handles_duplicate_and_null_ids(spark):
    model = fit_katz(documents(spark, []))
    rows = score_texts(
        documents(spark, [(1, "a b"), (1, "a b"), (None, "c")]), model
    ).collect()
    assert [tuple(row) for row in rows] == [pytest.approx((1, 6, 0, 0, 0))]
    assert score_texts(documents(spark, []), model).collect() == []


@given(
    st.lists(
        st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(-1, 2**32)), min_size=1
    )
)
def test_pages_round_trip(records):
    matrix = np.array(records, np.int64).T
    assert from_page(to_page(matrix)).tolist() == matrix.tolist()
