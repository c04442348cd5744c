"""Detect toxic passages as maximal-scoring segments.

Each token is scored by its log-odds in toxic versus clean text, estimated under a Dirichlet prior. Neutral tokens
score slightly below zero, so only segments dense in toxic tokens reach a high score. A single linear scan finds all
such segments (Ruzzo and Tompa, 1999). In clean text their scores follow an extreme-value distribution (Karlin and
Altschul, 1990), which gives their significance for a text of that length: long texts aren't flagged merely for being
long, and a short toxic passage isn't diluted by the surrounding text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    left,
    lit,
    log,
    posexplode_outer,
    when,
    xxhash64,
)

from prepspark.llm.arrays import (
    hash_rows,
    offsets_to_run_ids,
    matrix_to_list_array,
    sigmoid,
    sorted_unique,
)
from prepspark.llm.samples import stratified_sample
from prepspark.llm.texts import LETTERS, TextBlock, Words, blocks, map_text_blocks
from prepspark.sources.scratch import materialize

# Words too rare to score individually share a score with other such words that have the same prefix.
_STEM_CHARS = 5
_STEM_MARKER = "-"
# Dirichlet prior pseudocount per token.
_PRIOR_COUNT = 0.5
# Minimum log-likelihood ratio (in nats) and absolute log-odds for a token to get its own score.
_MIN_EVIDENCE = 9.0
_MIN_LOG_ODDS = 2.5
# Scores are quantized to multiples of this unit so that their sums are exact.
_FIXED_POINT_UNIT = 2.0**-20
_NUM_DEDUP_HASHES = 3
_RESULT_SCHEMA = "score DOUBLE, p_value DOUBLE, passages ARRAY<STRUCT<start LONG, end LONG, log_odds DOUBLE, e_value DOUBLE>>"
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "e_value": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "p_value": pa.float64(),
        "passages": pa.list_(_PASSAGE_TYPE),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    """A `lexicon` of words and stems with their `log_odds`. The last log-odds entry is for out-of-vocabulary words.

    A clean text of n tokens is expected to contain `rate * n * exp(-s)` segments that score at least s.
    """

    lexicon: pa.Array
    log_odds: np.ndarray
    rate: float
    toxic_share: float

    def segments(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """Yield each text's maximal segments as (start word index, exclusive end word index, score)."""
        tokens = _normalize_words(words)
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(tokens, 0, _STEM_CHARS), _STEM_MARKER, ""
        )
        lexicon_idx = pc.coalesce(
            pc.index_in(tokens, self.lexicon), pc.index_in(stems, self.lexicon)
        ).fill_null(-1)
        scores = np.rint(self.log_odds / _FIXED_POINT_UNIT).astype(np.int64)[
            lexicon_idx.to_numpy()
        ][words.codes]
        for doc_start, doc_end in zip(words.bounds.tolist(), words.bounds[1:].tolist()):
            doc_segments = find_maximal_segments(scores[doc_start:doc_end])
            yield [
                (doc_start + start, doc_start + end, score * _FIXED_POINT_UNIT)
                for start, end, score in doc_segments
            ]

    def judge(self, texts: TextBlock, max_e_value: float) -> pa.Array:
        words = texts.words(LETTERS)
        offsets, starts, ends = map(
            texts.code_points_before, (texts.bounds, words.starts, words.ends)
        )
        results = []
        for offset, num_words, segments in zip(
            offsets, np.diff(words.bounds), self.segments(words)
        ):
            log_expected = math.log(self.rate * max(num_words, 1))
            significant = [
                segment
                for segment in segments
                if log_expected - segment[2] <= math.log(max_e_value)
            ]
            log_p = _log_p_value([score - log_expected for _, _, score in significant])
            passages = [
                (
                    int(starts[start] - offset),
                    int(ends[end - 1] - offset),
                    score,
                    math.exp(log_expected - score),
                )
                for start, end, score in significant
            ]
            results.append((self._posterior(log_p), math.exp(log_p), passages))
        return pa.array(results, _RESULT_TYPE)

    def _posterior(self, log_p: float) -> float:
        """Return the posterior probability of toxicity, using the Bayes factor (1 / p - 1) / (e * (1 - ln p)).

        For small p this matches the calibration of Sellke, Bayarri and Berger (2001). It tends to 0 as p approaches 1.
        """
        if not log_p or not self.toxic_share:
            return 0.0
        log_bayes_factor = (
            math.log(-math.expm1(log_p)) - log_p - 1 - math.log(1 - log_p)
        )
        return float(
            sigmoid(
                log_bayes_factor + math.log(self.toxic_share / (1 - self.toxic_share))
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 30_000,
    lexicon_size: int = 100_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit on at most `sample_rows` documents labelled 1 (toxic) or 0, keeping the top `lexicon_size` tokens by evidence.

    Each word is counted once per document and near-duplicates are removed, so repetition can't make a word look
    toxic. Null labels, ids and texts are ignored. If either class has no words, the model scores every text as 0.
    """
    raw_sample = stratified_sample(
        docs, labels, sample_rows, id_col, text_col, label_col
    )
    sample = _deduplicate_sample(
        raw_sample.select("text", (col("label").cast("int") == 1).alias("toxic"))
    )
    partial_counts = sample.mapInArrow(
        _count_words, "token STRING, toxic LONG, clean LONG"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(*_label_count_aggregates()),
        "toxicity-counts",
    )
    toxic_total, clean_total = counts.agg(*_label_count_aggregates()).first()
    if not toxic_total or not clean_total:
        return ToxicityModel(pa.array([], pa.string()), np.array([-1.0]), 1.0, 0.0)

    words = _with_token_scores(counts, toxic_total, clean_total)
    stem = concat(left("token", lit(_STEM_CHARS)), lit(_STEM_MARKER)).alias("token")
    stems = _with_token_scores(
        words.filter("NOT telling").groupBy(stem).agg(*_label_count_aggregates()),
        toxic_total,
        clean_total,
    )
    informative_tokens = (
        words.unionByName(stems).filter("telling").orderBy(desc("evidence"), "token")
    )
    lexicon = informative_tokens.limit(lexicon_size).toArrow()
    toxic_oov_rate, clean_oov_rate = (
        (total - lexicon[name].to_numpy().sum() + 1) / (total + 1)
        for name, total in (("toxic", toxic_total), ("clean", clean_total))
    )
    oov_log_odds = math.log(toxic_oov_rate / clean_oov_rate)
    toxic_share = labels.agg(
        avg((labels[label_col].cast("int") == 1).cast("double"))
    ).first()[0]
    # With mostly small negative scores and rare large positive ones, the rate is roughly the negative drift per token.
    model = ToxicityModel(
        lexicon["token"].combine_chunks(),
        np.append(lexicon["log_odds"].to_numpy(), oov_log_odds),
        max(abs(oov_log_odds), 1 / clean_total),
        toxic_share,
    )
    return replace(
        model,
        rate=max(model.rate, _estimate_segment_rate(sample.filter("NOT toxic"), model)),
    )


def score_toxicity(
    text: Column | str, model: ToxicityModel, max_e_value: float = 0.05
) -> Column:
    """Return a struct of the text's overall `score` from 0 to 1, its significant `passages` and their joint `p_value`.

    A passage spans code points [`start`, `end`). It is significant if a clean text of the same length is expected
    to contain at most `max_e_value` passages scoring at least as high. Ties go to the shortest segment. Texts with
    no significant passage, including null and empty texts, get score 0 and p-value 1. Texts are never truncated,
    identical texts get identical results, and other columns are unaffected.
    """
    return map_text_blocks(
        lambda texts: model.judge(texts, max_e_value), text, _RESULT_SCHEMA
    )


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, int]]:
    """Return (start, end, sum) for every maximal-scoring segment, in linear time."""
    positive_idx = np.flatnonzero(scores > 0)
    highs = np.cumsum(scores)[positive_idx]
    # Entries: start, end, cumulative sum before (low) and after (high), and the nearest earlier entry with a smaller low.
    stack: list[tuple[int, int, int, int, int]] = []
    for pos, low, high in zip(
        positive_idx.tolist(), (highs - scores[positive_idx]).tolist(), highs.tolist()
    ):
        start, prev_idx = pos, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            start, _, low, _, back_pointer = stack[prev_idx]
            del stack[prev_idx:]
            prev_idx = back_pointer
        stack.append((start, pos + 1, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


def _log_p_value(normalized_scores: Sequence[float]) -> float:
    """Return the segments' log p-value under clean text, using the sum statistic of Karlin and Altschul (1993)."""
    min_log_p, total = 0.0, 0.0
    for count, score in enumerate(sorted(normalized_scores, reverse=True), 1):
        total += score
        log_tail = (
            -total
            + (count - 1) * math.log(max(total, count))
            - math.lgamma(count + 1)
            - math.lgamma(count)
        )
        min_log_p = min(min_log_p, log_tail + (count - 1) * math.log(2))
    return min_log_p


def _normalize_words(words: Words) -> pa.Array:
    """Lowercase the distinct words and strip non-ASCII punctuation and symbols."""
    return pc.replace_substring_regex(
        pc.utf8_lower(words.distinct.cast(pa.string())), r"[^\pL\pM]+", ""
    )


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Drop near-duplicates per label, keeping texts with the lowest key in all their word-trigram MinHash buckets."""

    def compute_minhashes(texts: TextBlock) -> pa.Array:
        words = texts.lower().words()
        hashes = words.hashes()
        doc_idx = offsets_to_run_ids(words.bounds)
        word_idx = np.arange(len(hashes))
        trigrams = hash_rows(
            *(
                hashes[np.minimum(word_idx + offset, words.bounds[doc_idx + 1] - 1)]
                for offset in range(3)
            )
        )
        signatures = np.full((_NUM_DEDUP_HASHES, len(texts)), np.iinfo(np.int64).max)
        for row in signatures:
            trigrams = hash_rows(trigrams)
            np.minimum.at(row, doc_idx, trigrams)
        return matrix_to_list_array(signatures.T)

    hash_cols = {
        "key": xxhash64("text", "toxic"),
        "marks": map_text_blocks(compute_minhashes, "text", "ARRAY<LONG>"),
    }
    hashed = materialize(sample.withColumns(hash_cols), "toxicity-sample")
    postings = hashed.select("key", "toxic", explode("marks").alias("mark")).distinct()
    min_key_counts = (
        postings.groupBy("toxic", "mark")
        .agg(F.min("key").alias("key"))
        .groupBy("key")
        .count()
    )
    deduplicated = hashed.join(
        broadcast(min_key_counts.filter(col("count") == _NUM_DEDUP_HASHES)),
        "key",
        "semi",
    )
    return materialize(
        deduplicated.select("text", "toxic").distinct(), "toxicity-sample"
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in blocks(batch["text"], 2**22):
            words = texts.words(LETTERS)
            tokens = _normalize_words(words).dictionary_encode()
            vocab_size = len(tokens.dictionary)
            if vocab_size:
                doc_token_keys = sorted_unique(
                    offsets_to_run_ids(words.bounds) * vocab_size
                    + tokens.indices.to_numpy()[words.codes]
                )
                is_toxic = batch["toxic"][rows].to_numpy(zero_copy_only=False)[
                    doc_token_keys // vocab_size
                ]
                counts = [
                    np.bincount(doc_token_keys[mask] % vocab_size, minlength=vocab_size)
                    for mask in (is_toxic, ~is_toxic)
                ]
                yield pa.record_batch(
                    [tokens.dictionary, *counts], ["token", "toxic", "clean"]
                )


def _label_count_aggregates() -> list[Column]:
    return [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]


def _with_token_scores(
    counts: DataFrame, toxic_total: int, clean_total: int
) -> DataFrame:
    """Add `log_odds`, `evidence` (log-likelihood ratio against equal rates) and `telling` (meets both thresholds).

    The prior is split between the labels in proportion to their token counts, so it shrinks the log-odds towards 0.
    """
    toxic = col("toxic")
    clean = col("clean")
    toxic_share = toxic_total / (toxic_total + clean_total)
    log_odds = log(
        (toxic / toxic_share + _PRIOR_COUNT)
        / (clean / (1 - toxic_share) + _PRIOR_COUNT)
    )
    evidence = sum(
        when(count > 0, count * log(count / (toxic + clean) / expected)).otherwise(0)
        for count, expected in ((toxic, toxic_share), (clean, 1 - toxic_share))
    )
    is_informative = (evidence >= _MIN_EVIDENCE) & (F.abs(log_odds) >= _MIN_LOG_ODDS)
    return counts.withColumns(
        {"log_odds": log_odds, "evidence": evidence, "telling": is_informative}
    )


def _estimate_segment_rate(clean_docs: DataFrame, model: ToxicityModel) -> float:
    """Estimate the rate at which expected and observed counts of segments above the median score match in clean text."""

    def score_segments(texts: TextBlock) -> pa.Array:
        words = texts.words(LETTERS)
        segment_scores = (
            [score for _, _, score in segments] for segments in model.segments(words)
        )
        results = list(zip(np.diff(words.bounds).tolist(), segment_scores))
        return pa.array(
            results, pa.struct({"tokens": pa.int64(), "totals": pa.list_(pa.float64())})
        )

    scored = clean_docs.select(
        map_text_blocks(
            score_segments, "text", "tokens LONG, totals ARRAY<DOUBLE>"
        ).alias("scan")
    )
    exploded = scored.select(
        "scan.tokens", posexplode_outer("scan.totals").alias("place", "total")
    )
    first_row_tokens = when(coalesce("place", lit(0)) == 0, col("tokens"))
    num_tokens, num_segments, median = exploded.agg(
        F.sum(first_row_tokens), F.count("total"), F.median(F.round("total", 2))
    ).first()
    return (
        min(num_segments / 2 / num_tokens * math.exp(min(median, 100)), 1.0)
        if num_segments
        else 0.0
    )
