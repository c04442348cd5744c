"""Hierarchical language identification: predict the language family, then the language within it.

Both levels use linear support vector machines (SVMs) over hashed byte n-grams of the full text. Families are
classified one-vs-rest. Languages within a family are classified one-vs-one, so each pairwise SVM can concentrate
its weights on the few n-grams that distinguish two closely related languages.
"""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from prepspark.llm.arrays import list_array, sigmoid, struct_array
from prepspark.llm.samples import stratified_sample
from prepspark.llm.texts import TextBlock, map_text_blocks

UNDETERMINED = "und"
# Groups of closely related languages, by ISO 639-1 code. Any unlisted language forms its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

_BUCKET_BITS = 14
_BUCKETS = 1 << _BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_BLOCK_OPTIONS = {"size": 2**17, "row_bytes": 2**11}
_NON_LETTER_BYTES = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)
# A text that lies exactly on the SVM margin gets a confidence of 98%.
_MARGIN_LOG_ODDS = 4.0

SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class FamilyClassifier:
    """A family's one-vs-rest SVM `weights`, and its one-vs-one SVM weights in `duels`, one row per language pair."""

    languages: tuple[str, ...]
    weights: np.ndarray
    duels: np.ndarray

    def choose(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes and its lowest pairwise confidence, which breaks ties."""
        shape = (len(features), len(self.languages))
        votes = np.zeros(shape)
        min_confidence = np.ones(shape)
        for (first, second), margin in zip(
            combinations(range(shape[1]), 2), _compute_margins(features, self.duels).T
        ):
            for language, signed_margin in ((first, margin), (second, -margin)):
                votes[:, language] += signed_margin >= 0
                min_confidence[:, language] = np.minimum(
                    min_confidence[:, language],
                    sigmoid(_MARGIN_LOG_ODDS * signed_margin),
                )
        predicted = np.argmax(2 * votes + min_confidence, axis=1)
        return (
            np.array(self.languages, object)[predicted],
            min_confidence[np.arange(len(predicted)), predicted],
        )


@dataclass(frozen=True)
class LanguageModel:
    families: tuple[FamilyClassifier, ...]

    def predict(self, texts: TextBlock) -> pa.Array:
        language = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        if self.families:
            features = _features(texts)
            has_letter = pc.match_substring_regex(texts.strings(), r"\pL").to_numpy(
                zero_copy_only=False
            )
            margins = _compute_margins(
                features, np.array([family.weights for family in self.families])
            )
            odds = np.exp(
                _MARGIN_LOG_ODDS / 2 * (margins - margins.max(axis=1, keepdims=True))
            )
            for family_idx, family in enumerate(self.families):
                rows = np.flatnonzero(
                    has_letter & (margins.argmax(axis=1) == family_idx)
                )
                language[rows], confidence = family.choose(features[rows])
                score[rows] = confidence / odds[rows].sum(axis=1)
        return struct_array(language=pa.array(language, pa.string()), score=score)


def fit_languages(
    docs: DataFrame,
    *,
    sample_rows: int = 3_000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit the classifiers on at most `sample_rows` documents, skipping those without an id, text or language label."""
    sample = stratified_sample(docs, docs, sample_rows, id_col, text_col, label_col)
    features = map_text_blocks(
        _extract_sparse_features,
        "text",
        "buckets ARRAY<SMALLINT>, values ARRAY<FLOAT>",
        **_BLOCK_OPTIONS,
    )
    featurized = sample.select(
        col("label").cast("string"),
        xxhash64("text").alias("draw"),
        features.alias("row"),
    )
    table = featurized.select("label", "draw", "row.*").toArrow()
    examples: dict[str, list[SparseRow]] = {}
    for i in pc.sort_indices(
        table, [("label", "ascending"), ("draw", "ascending")]
    ).to_pylist():
        row = (
            table["buckets"][i].values.to_numpy(),
            table["values"][i].values.to_numpy(),
        )
        if len(row[0]):
            examples.setdefault(table["label"][i].as_py(), []).append(row)

    family_by_language = {
        language: members for members in families.values() for language in members
    }
    groups = {
        tuple(sorted(examples.keys() & family_by_language.get(language, [language])))
        for language in examples
    }
    return LanguageModel(
        tuple(_fit_family(group, examples) for group in sorted(groups))
    )


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Return a struct of the text's predicted `language` and a confidence `score` from 0 to 1.

    The result is `und` with score 0 if the text is null or has no letters, or if the model had no training examples.
    Equal texts get equal results, and an exact tie goes to the language that sorts first. Texts are never
    truncated, and other columns are unaffected.
    """
    return map_text_blocks(
        model.predict, text, "language STRING, score DOUBLE", **_BLOCK_OPTIONS
    )


def _fit_family(
    languages: tuple[str, ...], examples: Mapping[str, list[SparseRow]]
) -> FamilyClassifier:
    positive = [row for language in languages for row in examples[language]]
    negative = [
        row
        for language, rows in examples.items()
        if language not in languages
        for row in rows
    ]
    pair_weights = [
        _fit_linear_svm(examples[first], examples[second])
        for first, second in combinations(languages, 2)
    ]
    return FamilyClassifier(
        languages,
        _fit_linear_svm(positive, negative),
        np.array(pair_weights, np.float32).reshape(-1, _BUCKETS),
    )


def _fit_linear_svm(
    positive: Sequence[SparseRow],
    negative: Sequence[SparseRow],
    cost: float = 1.0,
    epochs: int = 30,
) -> np.ndarray:
    """Minimise the hinge loss by dual coordinate descent (Hsieh et al., 2008). Assumes all rows have unit L2 norm."""
    rows = [*positive, *negative]
    weights = np.zeros(_BUCKETS, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(rows)).tolist():
            buckets = rows[i][0].astype(np.intp)
            values = rows[i][1]
            sign = 1 if i < len(positive) else -1
            step = (
                min(
                    max(duals[i] + 1 - sign * float(weights[buckets] @ values), 0), cost
                )
                - duals[i]
            )
            if step:
                duals[i] += step
                weights[buckets] += step * sign * values
                max_step = max(max_step, abs(step))
        if max_step < 0.01:
            break
    return weights


def _features(texts: TextBlock) -> np.ndarray:
    """Return a unit-norm vector per text: the square roots of the relative frequencies of its hashed 1- to 4-grams."""
    padding = b" " * (_MAX_NGRAM_LENGTH - 1)
    letters = texts.data.lower().translate(_NON_LETTERS_TO_SPACES)
    padded = padding.join(
        [
            b"",
            *(letters[start:end] for start, end in zip(texts.bounds, texts.bounds[1:])),
            b"",
        ]
    )
    octets = np.frombuffer(padded, np.uint8).astype(np.uint32) - ord(" ")
    row_starts = np.repeat(
        np.arange(len(texts)) * _BUCKETS, np.diff(texts.bounds) + len(padding)
    )
    flat_indices = np.empty((_MAX_NGRAM_LENGTH, len(row_starts)), np.int64)
    hashes = np.zeros(len(row_starts), np.uint32)
    for lag in range(_MAX_NGRAM_LENGTH):
        hashes += octets[len(padding) - lag : len(octets) - lag]
        hashes *= 0x9E3779B1
        np.add(row_starts, hashes >> (32 - _BUCKET_BITS), out=flat_indices[lag])
    counts = (
        np.bincount(flat_indices.ravel(), minlength=len(texts) * _BUCKETS)
        .reshape(-1, _BUCKETS)
        .astype(np.float32)
    )
    counts[:, 0] = 0  # Whitespace-only n-grams hash to bucket 0.
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _extract_sparse_features(texts: TextBlock) -> pa.Array:
    features = _features(texts)
    rows, buckets = np.nonzero(features)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return struct_array(
        buckets=list_array(buckets.astype(np.int16), offsets),
        values=list_array(features[rows, buckets], offsets),
    )


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute SVM margins. Unlike matmul, einsum rounds each row's sums independently of the other rows in its block."""
    return np.einsum("tb,mb->tm", features, weights).astype(np.float64)
