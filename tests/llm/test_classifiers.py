"""Tests for the language, quality and toxicity classifiers: held-out accuracy, edge cases and brute-force checks."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from prepspark.llm import queries
from prepspark.llm.language import fit_languages, identify_language
from prepspark.llm.quality import (
    QualityRanker,
    fit_ranker,
    quality_score,
    quantile_cutoff,
    strength,
    extract_text_features,
)
from prepspark.llm.samples import stratified_sample
from prepspark.llm.texts import TextBlock
from prepspark.llm.toxicity import fit_toxicity, find_maximal_segments, score_toxicity
from prepspark.sources.tables import read_raw_table, create_small_table
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    assign_fold,
    generate_prose,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture
def repeated_docs(spark, odd_corpus_dir):
    docs = read_raw_table(spark, odd_corpus_dir, "documents")
    return with_conflicting_columns(
        docs.union(docs).union(docs.withColumn("doc_id", lit(None)))
    )


@pytest.fixture
def labels(spark, odd_corpus_dir):
    return with_conflicting_columns(read_raw_table(spark, odd_corpus_dir, "labels"))


@pytest.mark.parametrize("folder", ["sample_dir", "odd_corpus_dir"])
def test_language_accuracy_on_held_out_documents(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    docs = {doc["doc_id"]: doc for doc in read_rows(data_dir, "documents")}
    rows = queries.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, 4) == 2) and 0 <= row.score <= 1
        assert (row.lang_pred == "und") == (
            not any(map(str.isalpha, docs[row.doc_id]["text"] or ""))
        )
    held_out_pairs = [
        (row.lang_pred, docs[row.doc_id]["lang"]) for row in rows if row.held_out
    ]
    assert (
        np.mean(
            [
                predicted == language
                for predicted, language in held_out_pairs
                if language
            ]
        )
        >= 0.95
    )


def test_fits_pairwise_classifiers_per_family_and_predicts_duplicates_consistently(
    spark, repeated_docs
):
    model = fit_languages(repeated_docs, families={"western": ("en", "de", "fr", "nl")})
    assert {family.languages: len(family.duels) for family in model.families} == {
        ("de", "en", "fr"): 3,
        ("es",): 0,
    }
    predictions = repeated_docs.select(
        "text", "lang", identify_language("text", model).alias("found")
    ).collect()
    assert len({(row.text, row.found) for row in predictions}) == len(
        {row.text for row in predictions}
    )
    assert (
        np.mean([row.found.language == row.lang for row in predictions if row.lang])
        >= 0.98
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.document_quality, "quality", 0, 5),
        (queries.document_toxicity, "toxic", 2, 4),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, odd_corpus_dir, query, label, fold, folds
):
    true_labels = {
        row["doc_id"]: row[label] for row in read_rows(odd_corpus_dir, "labels")
    }
    rows = query(spark, odd_corpus_dir).collect()
    assert len(rows) == len(read_rows(odd_corpus_dir, "documents"))
    for row in rows:
        assert row.held_out == (assign_fold(row.doc_id, folds) == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [row for row in rows if row.held_out]
    for value in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == value
                    for row in held_out
                    if true_labels.get(row.doc_id) == value
                ]
            )
            > 0.9
        )


@pytest.mark.parametrize(
    "query",
    [queries.document_languages, queries.document_quality, queries.document_toxicity],
)
def test_empty_table_returns_no_rows(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []


def test_models_with_fewer_than_two_classes_return_defaults(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS[:-1])).withColumn(
        "lang", lit(None).cast("string")
    )
    labels = docs.selectExpr("doc_id", "1 AS quality", "1 AS toxic")
    predictions = docs.select(
        identify_language("text", fit_languages(docs))["language"],
        strength("text", fit_ranker(docs, labels)),
        score_toxicity("text", fit_toxicity(docs, labels))["score"],
    )
    assert set(map(tuple, predictions.collect())) == {("und", 0, 0)}


def test_sample_is_bounded_and_stratified_by_label(spark, repeated_docs, labels):
    sample = stratified_sample(repeated_docs, labels, 80, "doc_id", "text", "quality")
    label_counts = dict(sample.groupBy("label").count().collect())
    assert (
        sum(label_counts.values()) == 80 and min(label_counts[0], label_counts[1]) >= 30
    )


@pytest.mark.parametrize(
    ("share", "rejected"), [(0, 0), (0.2, 2), (0.5, 3), (0.7, 7), (1, 10)]
)
def test_quantile_cutoff_rejects_requested_fraction_but_keeps_ties(
    spark, share, rejected
):
    strengths = create_small_table(
        spark,
        zip([-9e3, -2.0, 0.5, 1.0, 1.0, 1.0, 1.0, 2.0, 3.0, 9e3]),
        "strength DOUBLE",
    )
    cutoff = quantile_cutoff(strengths, QualityRanker(None, 1.0, 0.0), share)
    assert (
        strengths.filter(quality_score(col("strength"), cutoff, 0.3) < 0.3).count()
        == rejected
    )


def test_text_features_are_independent_of_other_texts_in_block():
    texts = [*EDGE_CASE_TEXTS[:-1], "a b a b a", "b a b"]
    unbatched_features = [
        extract_text_features(TextBlock.of(pa.array([text], pa.string())))[0]
        for text in texts
    ]
    assert (
        extract_text_features(TextBlock.of(pa.array(texts))).tolist()
        == np.array(unbatched_features).tolist()
    )


def test_locates_every_toxic_passage_in_long_text(spark, repeated_docs, labels):
    rng = random.Random(3)
    toxic_passage = f"{INSULTS[0].upper()}, {INSULTS[1]} on {INSULTS[2]} {INSULTS[3]}"
    clean_passages = [generate_prose(rng, 20_000, "fr") for _ in range(3)]
    texts = [f" {toxic_passage} ".join(clean_passages), " ".join(clean_passages)]
    scored = documents(spark, enumerate(texts)).select(
        "doc_id", score_toxicity("text", fit_toxicity(repeated_docs, labels))
    )
    (_, toxic_result), (_, clean_result) = sorted(scored.collect())
    assert [
        texts[0][passage.start : passage.end] for passage in toxic_result.passages
    ] == [toxic_passage, toxic_passage]
    assert toxic_result.score > 0.99 and tuple(clean_result) == (0, 1, [])


@given(st.lists(st.integers(-4, 4), max_size=14))
def test_maximal_segments_match_brute_force(scores):
    def brute_force_segments(low: int, high: int) -> list[tuple[int, int, int]]:
        spans = [
            (start, end, sum(scores[start:end]))
            for end in range(low, high + 1)
            for start in range(low, end)
        ]
        start, end, total = max(
            spans, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0)
        )
        return (
            [
                *brute_force_segments(low, start),
                (start, end, total),
                *brute_force_segments(end, high),
            ]
            if total > 0
            else []
        )

    assert find_maximal_segments(np.array(scores, np.int64)) == brute_force_segments(
        0, len(scores)
    )
