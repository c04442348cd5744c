"""Document quality scoring with a Bradley-Terry ranking model.

A document's *strength* is a linear function of features of its full text. The probability that one document is
preferred over another is the logistic function of their difference in strength. The weights are fitted on pairs of
one good and one bad document. Pairs only determine a ranking, so the rejection threshold is a quantile of the
strengths across the corpus.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, least, lit, tanh, xxhash64

from prepspark.llm.arrays import (
    first_occurrences,
    hash_rows,
    offsets_to_run_ids,
    matrix_to_list_array,
    sigmoid,
)
from prepspark.llm.samples import stratified_sample
from prepspark.llm.texts import TextBlock, map_text_blocks
from prepspark.operators.kernels import to_matrix
from prepspark.operators.quantiles import exact_quantile

# Byte classes: lowercase letters and non-ASCII bytes, uppercase letters, digits, spaces and tabs, line breaks,
# prose punctuation, and exclamation and question marks. An implicit final class covers all other bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n\r",
    b".,;:'\"()-",
    b"!?",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    next(
        (i for i, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_WORD_LENGTH_EDGES = (2, 4, 7, 12, 20)
_REPETITION_NGRAM_SIZES = (1, 2, 4)


@dataclass(frozen=True)
class QualityRanker:
    """A fitted ranking model. The log-odds of a positive label are approximately `slope * strength + intercept`."""

    weights: np.ndarray | None
    slope: float
    intercept: float

    def strengths(self, texts: TextBlock) -> pa.Array:
        if self.weights is None:
            return pa.array(np.zeros(len(texts)))
        return pa.array((extract_text_features(texts) * self.weights).sum(axis=1))


def fit_ranker(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 20_000,
    pairs: int = 40_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> QualityRanker:
    """Fit a ranker on `pairs` preference pairs (label 1 over label 0) drawn from at most `sample_rows` documents.

    Rows with a null label, id or text are ignored. If either class is missing, no pairs exist and all strengths are 0.
    """
    sample = stratified_sample(docs, labels, sample_rows, id_col, text_col, label_col)
    features_expr = map_text_blocks(
        lambda texts: matrix_to_list_array(extract_text_features(texts)),
        "text",
        "ARRAY<DOUBLE>",
    )
    label_expr = (col("label").cast("int") == 1).alias("good")
    table = sample.select(
        label_expr, xxhash64("text").alias("draw"), features_expr.alias("statistics")
    ).toArrow()
    table = table.sort_by([("draw", "ascending"), ("good", "ascending")])
    is_positive = table["good"].to_numpy()
    if is_positive.all() or not is_positive.any():
        return QualityRanker(None, 0.0, math.inf)

    features = to_matrix(table["statistics"])
    scale = features.std(axis=0) + 0.01
    rng = np.random.default_rng(0)
    pos_idx, neg_idx = (
        rng.permutation(np.resize(np.flatnonzero(mask), pairs))
        for mask in (is_positive, ~is_positive)
    )
    # Pairs reuse documents, so scale the L2 penalty relative to the document count rather than the pair count.
    weights = (
        _fit_logistic(
            (features[pos_idx] - features[neg_idx]) / scale,
            penalty=pairs / len(is_positive),
        )
        / scale
    )

    signed_features = np.where(is_positive, 1.0, -1.0)[:, None] * np.column_stack(
        [features @ weights, np.ones(len(is_positive))]
    )
    slope, intercept = _fit_logistic(signed_features, penalty=1e-3)
    return QualityRanker(weights, float(slope), float(intercept))


def strength(text: Column | str, ranker: QualityRanker) -> Column:
    """Compute the Bradley-Terry strength of each text, without truncating it or using any other column.

    Null is treated as an empty string, whose ratio features are all 0. Identical texts have identical strengths.
    """
    return map_text_blocks(ranker.strengths, text, "DOUBLE")


def quantile_cutoff(
    strengths: DataFrame, ranker: QualityRanker, reject_fraction: float | None = None
) -> float:
    """Return the exact quantile of the `strength` column below which `reject_fraction` of the rows fall.

    The default is the fraction of bad documents that the ranker expects in these rows, so nothing is rejected from a
    clean corpus. Rows tied at the cutoff are all kept. The input is scanned several times, so materialize it first.
    Returns 0 for empty input.
    """
    if reject_fraction is not None and not 0 <= reject_fraction <= 1:
        raise ValueError("reject_share must lie between 0 and 1")
    negative_prob = _sigmoid_column(
        -(col("strength") * ranker.slope + ranker.intercept)
    )
    num_rows, expected_fraction, min_strength, max_strength = strengths.agg(
        count("strength"), avg(negative_prob), F.min("strength"), F.max("strength")
    ).first()
    if not num_rows:
        return 0.0
    num_rejected = round(
        num_rows * (expected_fraction if reject_fraction is None else reject_fraction)
    )
    if num_rejected in (0, num_rows):
        return max_strength + 1 if num_rejected else min_strength - 1
    return exact_quantile(strengths, "strength", (num_rejected - 0.5) / (num_rows - 1))


def quality_score(
    strength: Column, cutoff: float, score_at_cutoff: float = 0.5
) -> Column:
    """Map the odds of outranking a document at `cutoff` to a score in [0, 1], with `score_at_cutoff` at even odds."""
    odds_against = exp(least(cutoff - strength, lit(700.0)))
    return score_at_cutoff / (score_at_cutoff + (1 - score_at_cutoff) * odds_against)


def extract_text_features(texts: TextBlock) -> np.ndarray:
    """Return language-agnostic features for each text: byte and word ratios, their square roots, and a length term.

    The ratios cover bytes by class, words by the class of their last byte, words by length, repeats of the most
    frequent word, and duplicate word n-grams within the text.
    """
    byte_classes = texts.translated(_BYTE_TO_CLASS)
    words = texts.lower().words()
    text_idx = offsets_to_run_ids(words.bounds)
    word_counts = np.diff(words.bounds)

    def count_by_class(
        rows: np.ndarray, classes: np.ndarray, num_classes: int
    ) -> np.ndarray:
        return np.bincount(
            rows * num_classes + classes, minlength=len(texts) * num_classes
        ).reshape(-1, num_classes)

    length_bins = np.searchsorted(
        _WORD_LENGTH_EDGES, words.ends - words.starts, side="right"
    )
    word_features = [
        count_by_class(text_idx, byte_classes[words.ends - 1], _NUM_BYTE_CLASSES),
        count_by_class(text_idx, length_bins, len(_WORD_LENGTH_EDGES) + 1),
    ]
    for n in _REPETITION_NGRAM_SIZES:
        ngram_starts = np.flatnonzero(
            np.arange(len(text_idx)) + n <= words.bounds[text_idx + 1]
        )
        first_idx, codes = first_occurrences(
            hash_rows(
                text_idx[ngram_starts],
                *(words.codes[ngram_starts + i] for i in range(n)),
            )
        )
        rows, repeat_counts = text_idx[ngram_starts[first_idx]], np.bincount(codes) - 1
        word_features.append(np.bincount(rows, repeat_counts, len(texts)))
        if n == 1:
            word_features.append(np.zeros(len(texts), np.int64))
            np.maximum.at(word_features[-1], rows, repeat_counts)

    byte_ratios = (
        count_by_class(
            offsets_to_run_ids(texts.bounds), byte_classes, _NUM_BYTE_CLASSES
        )
        / np.maximum(np.diff(texts.bounds), 1)[:, None]
    )
    ratios = np.hstack(
        [
            byte_ratios,
            np.column_stack(word_features) / np.maximum(word_counts, 1)[:, None],
        ]
    )
    return np.column_stack([ratios, np.sqrt(ratios), 1 / np.sqrt(word_counts + 1)])


def _fit_logistic(features: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularized logistic regression with damped Newton steps, treating every row as a positive example."""

    def compute_loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(features @ weights)).sum()
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        residuals = sigmoid(-(features @ weights))
        gradient = penalty * weights - residuals @ features
        hessian = (
            features.T * (residuals * (1 - residuals))
        ) @ features + penalty * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < 1e-8:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights


def _sigmoid_column(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2
