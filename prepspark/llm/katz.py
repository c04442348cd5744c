"""A Katz backoff language model over all words and n-grams of a corpus.

An observed n-gram's probability comes from its Good-Turing discounted count. The mass discounted from a context is
redistributed to the words not seen in it, in proportion to their probability under the next lower-order context:

    P(w | h) = discounted(h w) / total(h)        if h w was seen
    P(w | h) = backoff(h) * P(w | h without its first word)

Each backoff weight is computed from all continuations of its context, so each distribution sums to exactly 1. If
no mass is discounted, the total is incremented by one. The mass discounted from unigrams goes to unknown words.
Texts are split on ASCII whitespace, with A to Z lowercased and one end token appended per text.

The model is stored as three tables in the shared directory. Only the counts of a bounded number of frequent words
are shipped with each task; all other word counts are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    log10,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from prepspark.llm.arrays import first_occurrences, hash_rows
from prepspark.llm.ngrams import (
    END,
    MAX_DISCOUNTED_COUNT,
    ShardLayout,
    discount_counts,
    from_page,
    good_turing_losses,
    tally,
    to_page,
    hash_words,
)
from prepspark.llm.tables import materialize_table
from prepspark.llm.texts import blocks, select_id_and_text, sanitize_utf8
from prepspark.operators.kernels import group_batches_by_key
from prepspark.sources.tables import create_small_table

_BLOCK_BYTES = 2**22
_BATCH_RECORDS = 2**21
_NGRAMS_SCHEMA = (
    "shard INT, tokens LONG, pages ARRAY<BINARY>, times_seen ARRAY<ARRAY<LONG>>"
)
_CONTEXT_SUMS_SCHEMA = "context LONG, parent LONG, home LONG, salts LONG, total DOUBLE, freed DOUBLE, covered DOUBLE"
_PARTIAL_SCORES_SCHEMA = (
    "id LONG, word LONG, tokens LONG, backed_off LONG, log_counts DOUBLE, score DOUBLE"
)


@dataclass(frozen=True)
class KatzParameters:
    """Parameters shipped with every task. Row n - 1 of `losses` discounts n-grams; `total` is the unigram denominator."""

    layout: ShardLayout
    losses: np.ndarray
    total: int
    unknown_probability: float


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: word counts, pages of n-gram counts per shard, and totals and backoff weights per context."""

    vocabulary: DataFrame
    ngrams: DataFrame
    contexts: DataFrame
    estimates: KatzParameters
    train_tokens: int
    distinct_tokens: int


def fit_katz(
    docs: DataFrame,
    *,
    order: int = 2,
    frequent_words: int = 2**19,
    shard_tokens: int = 2**21,
    text_col: str = "text",
) -> KatzModel:
    """Fit the model on every n-gram of every row, including duplicates. A null text contributes only an end token.

    `frequent_words` and `shard_tokens` control task memory and don't affect probabilities. Contexts that end in a
    very frequent word are replicated to all of its shards for scoring, so orders above 2 are much more expensive.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2")
    texts = docs.select(sanitize_utf8(text_col).alias("text"))
    word_counts = texts.mapInArrow(_count_words, "word LONG, count LONG")
    vocabulary = materialize_table(
        word_counts.groupBy("word").agg(F.sum("count").alias("count")), "vocabulary"
    )
    # Safe to collect: N tokens produce at most sqrt(2 N) distinct counts.
    counts_of_counts = dict(vocabulary.groupBy("count").agg(F.count("*")).collect())
    num_tokens = sum(freq * num_words for freq, num_words in counts_of_counts.items())
    frequent_vocab = _select_frequent_words(
        vocabulary, counts_of_counts, frequent_words
    )
    layout = ShardLayout(
        order, num_tokens // shard_tokens + 1, shard_tokens // 8 + 1, *frequent_vocab
    )

    pages = texts.mapInArrow(partial(_count_ngrams, layout), "shard INT, page BINARY")
    by_shard = pages.repartitionById(layout.shards, col("shard"))
    ngrams = materialize_table(
        by_shard.mapInArrow(_merge_counts, _NGRAMS_SCHEMA), "ngrams"
    )

    discounts = np.array(
        [
            good_turing_losses(hist)
            for hist in (counts_of_counts, *_counts_of_counts_by_order(ngrams, order))
        ]
    )
    reserved_mass = sum(
        discount * counts_of_counts.get(freq, 0)
        for freq, discount in enumerate(discounts[0].tolist())
    )
    total = num_tokens + (not reserved_mass)
    params = KatzParameters(layout, discounts, total, (reserved_mass or 1) / total)
    contexts = _compute_backoff_weights(ngrams, vocabulary, params)
    return KatzModel(
        vocabulary, ngrams, contexts, params, num_tokens, sum(counts_of_counts.values())
    )


def score_texts(
    docs: DataFrame, model: KatzModel, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return `n_tokens`, `n_known` (tokens seen in training) and the log10 probability `score` for each `doc_id`.

    `unigram_score` uses unigrams with add-0.5 smoothing, as a baseline for the gain from context. Null texts are
    treated as empty. Rows with the same id are summed, and rows with a null id are dropped. A model fitted on no
    rows treats every token as unknown, with probability 1. Texts are never truncated, other columns are ignored,
    and an empty input returns no rows.
    """
    layout = model.estimates.layout
    spark = docs.sparkSession
    hot_shard_tasks = _lanes(model)
    texts = select_id_and_text(docs, id_col, text_col).where("id IS NOT NULL")
    requests = texts.mapInArrow(
        partial(_build_ngram_requests, layout, hot_shard_tasks),
        "task INT, request BINARY",
    )

    replicated = model.contexts.withColumn(
        "shard", explode(sequence("home", col("home") + col("salts") - 1))
    )
    contexts = replicated.select(
        (col("shard") % layout.shards).cast("int").alias("shard"),
        "context",
        "total",
        "backoff",
    )
    model_rows = model.ngrams.select("shard", "pages").unionByName(
        contexts, allowMissingColumns=True
    )
    hot_shards = broadcast(
        create_small_table(
            spark, hot_shard_tasks.items(), "shard INT, tasks ARRAY<INT>"
        )
    )
    assigned_tasks = coalesce("tasks", array("shard"))
    model_rows = model_rows.join(hot_shards, "shard", "left").withColumn(
        "task", explode(assigned_tasks)
    )

    num_tasks = layout.shards + sum(
        len(task_ids) - 1 for task_ids in hot_shard_tasks.values()
    )
    task_inputs = model_rows.drop("shard", "tasks").unionByName(
        requests, allowMissingColumns=True
    )
    ordered = task_inputs.repartitionById(num_tasks, col("task")).sortWithinPartitions(
        "task", col("request").isNotNull()
    )
    return _sum_scores(
        ordered.mapInArrow(
            partial(_score_ngram_requests, model.estimates), _PARTIAL_SCORES_SCHEMA
        ),
        model,
    )


class _Shard:
    """An in-memory lookup index over one shard of the model tables."""

    def __init__(self, params: KatzParameters, rows: pa.Table) -> None:
        self._estimates = params
        contexts = rows.select(["context", "total", "backoff"]).drop_null()
        self._contexts = pd.Index(contexts["context"].to_numpy())
        # The last entries are sentinels for unseen contexts, which back off with weight 1.
        self._log_totals = np.log10(np.append(contexts["total"].to_numpy(), 1))
        self._log_backoffs = np.log10(np.append(contexts["backoff"].to_numpy(), 1))
        self._ngrams = {}
        for page in rows["pages"].combine_chunks().flatten():
            *grams, counts = from_page(page.as_py())
            self._ngrams[len(grams)] = pd.Index(hash_rows(*grams)), discount_counts(
                counts, params.losses[len(grams) - 1]
            )

    def log_probability(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return log10 P(last word | context) per column, and a mask of those still missing a rare word's unigram term."""
        if len(grams) == 1:
            needs_unigram = grams[0] < 0
            params = self._estimates
            counts = discount_counts(params.layout.count_of(grams[0]), params.losses[0])
            return (
                np.log10(np.where(counts > 0, counts / params.total, 1)),
                needs_unigram,
            )
        keys, counts = self._ngrams.get(
            len(grams), (pd.Index([], np.int64), np.empty(0))
        )
        ngram_idx = keys.get_indexer(hash_rows(*grams))
        context_idx = self._contexts.get_indexer(hash_rows(*grams[:-1]))
        seen = ngram_idx >= 0
        log_probs = np.empty(len(seen))
        needs_unigram = np.zeros(len(seen), bool)
        log_probs[seen] = (
            np.log10(counts[ngram_idx[seen]]) - self._log_totals[context_idx[seen]]
        )
        lower_log_probs, needs_unigram[~seen] = self.log_probability(grams[1:, ~seen])
        log_probs[~seen] = self._log_backoffs[context_idx[~seen]] + lower_log_probs
        return log_probs, needs_unigram

    def partial_scores(self, request: bytes) -> pa.RecordBatch:
        """Return partial sums per document: one row for all frequent words (word 0) and one for each rare word."""
        records = from_page(request)
        grams = records[:-2]
        ids = np.cumsum(records[-2])
        counts = records[-1]
        log_probability, backed_off = self.log_probability(grams)
        words = np.minimum(grams[-1], 0)
        log_counts = np.where(
            words < 0, 0, np.log10(self._estimates.layout.count_of(grams[-1]) + 0.5)
        )
        first_indices, group_ids = first_occurrences(hash_rows(ids, words))
        sums = [
            np.bincount(group_ids, counts * values)
            for values in (1, backed_off, log_counts, log_probability)
        ]
        columns = [
            ids[first_indices],
            words[first_indices],
            sums[0].astype(np.int64),
            sums[1].astype(np.int64),
            *sums[2:],
        ]
        return pa.record_batch(
            columns, ["id", "word", "tokens", "backed_off", "log_counts", "score"]
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        partial_counts = [np.array([[END], [len(batch)]])]
        for _, texts in blocks(batch["text"], _BLOCK_BYTES):
            words = texts.lower().words()
            partial_counts.append(
                np.vstack([hash_words(words), np.bincount(words.codes)])
            )
        yield pa.record_batch(list(_merge_tallies(partial_counts)), ["word", "count"])


def _select_frequent_words(
    vocabulary: DataFrame, counts_of_counts: dict[int, int], limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted keys and codes for at most `limit` top words, and counts by code, start and end markers first."""
    cutoff = 0
    for freq in sorted(counts_of_counts, reverse=True):
        limit -= counts_of_counts[freq]
        if limit < 0:
            cutoff = freq
            break
    table = (
        vocabulary.where((col("count") > cutoff) | (col("word") == END))
        .toArrow()
        .sort_by("word")
    )
    keys = table["word"].to_numpy()
    counts = table["count"].to_numpy()
    num_texts, keys, counts = (
        counts[keys == END].sum(),
        keys[keys != END],
        counts[keys != END],
    )
    by_count = np.argsort(-counts, kind="stable")
    return (
        keys,
        np.argsort(by_count).astype(np.int32) + END + 1,
        np.concatenate([[num_texts, num_texts], counts[by_count]]),
    )


def _count_ngrams(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        for _, texts in blocks(batch["text"], _BLOCK_BYTES):
            shards, partial_counts = zip(*layout.deal(tally(layout.ngrams(texts)[0])))
            yield pa.record_batch(
                {
                    "shard": pa.array(shards, pa.int32()),
                    "page": list(map(to_page, partial_counts)),
                }
            )


def _merge_tallies(partial_counts: list[np.ndarray]) -> np.ndarray:
    records = np.hstack(partial_counts)
    partial_counts.clear()
    return tally(records[:-1], records[-1])


def _merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts in each shard's pages and derive the lower-order n-gram counts from them."""
    for shard_batches in group_batches_by_key(batches, "shard"):
        partial_counts, num_pending = [], 0
        for batch in shard_batches:
            for page in batch["page"]:
                partial_counts.append(from_page(page.as_py()))
                num_pending += partial_counts[-1].shape[1]
                if num_pending > _BATCH_RECORDS:
                    partial_counts = [_merge_tallies(partial_counts)]
                    num_pending = 0
        tables = [_merge_tallies(partial_counts)]
        while len(tables[0]) > 3:
            tables.insert(0, tally(tables[0][1:-1], tables[0][-1]))
        overflow_bin = MAX_DISCOUNTED_COUNT + 2
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "tokens": [tables[0][-1].sum()],
                "pages": [
                    [to_page(_argsort_by_first_two_words(table)) for table in tables]
                ],
                "times_seen": [
                    [
                        np.bincount(np.minimum(table[-1], overflow_bin))[:overflow_bin]
                        for table in tables
                    ]
                ],
            }
        )


def _argsort_by_first_two_words(table: np.ndarray) -> np.ndarray:
    """Sort n-grams by their first two words so the page compresses well. All rare words share one sort key."""
    return table.take(
        np.argsort(table[0].clip(min=0) << 32 | table[1].clip(min=0)), axis=1
    )


def _counts_of_counts_by_order(ngrams: DataFrame, order: int) -> list[dict[int, int]]:
    """Return the number of n-grams with each low count, for every order from bigrams up."""
    levels = ngrams.select(posexplode("times_seen").alias("level", "tally"))
    bins = levels.select("level", posexplode("tally").alias("seen", "ngrams"))
    rows = bins.groupBy("level", "seen").agg(F.sum("ngrams")).collect()
    return [
        {freq: num_ngrams for row_level, freq, num_ngrams in rows if row_level == level}
        for level in range(order - 1)
    ]


def _compute_backoff_weights(
    ngrams: DataFrame, vocabulary: DataFrame, params: KatzParameters
) -> DataFrame:
    """Compute each context's `total` and `backoff`: its reserved mass over the lower-order mass of its unseen words."""
    levels: list[DataFrame] = []
    for order in range(2, params.layout.order + 1):
        pages = ngrams.select(F.slice("pages", 1, order - 1).alias("pages"))
        sums = pages.mapInArrow(
            partial(_compute_context_sums, params), _CONTEXT_SUMS_SCHEMA
        )
        if not levels:
            rare_continuations = pages.mapInArrow(
                _extract_rare_continuations, "context LONG, word LONG"
            ).join(vocabulary, "word")
            covered = rare_continuations.select(
                "context", _discounted_unigram(params).alias("covered")
            )
            sums = sums.unionByName(covered, allowMissingColumns=True)
        contexts = sums.groupBy("context").agg(
            *(F.max(name).alias(name) for name in ("parent", "home", "salts")),
            *(F.sum(name).alias(name) for name in ("total", "freed", "covered")),
        )
        if levels:
            contexts = contexts.join(
                levels[-1].selectExpr("context AS parent", "total AS shorter_total"),
                "parent",
            )
        else:
            contexts = contexts.withColumn("shorter_total", lit(params.total))
        pseudocount = (col("freed") == 0).cast("double")
        total = col("total") + pseudocount
        backoff = (
            (col("freed") + pseudocount)
            / total
            / (1 - col("covered") / col("shorter_total"))
        )
        weights = contexts.select(
            "context", "home", "salts", total.alias("total"), backoff.alias("backoff")
        )
        levels.append(materialize_table(weights, "contexts"))
    return reduce(DataFrame.union, levels)


def _compute_context_sums(
    params: KatzParameters, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the counts, discounts and discounted lower-order counts per context in each shard's last page."""
    for pages in (row for batch in batches for row in batch["pages"]):
        *grams, counts = from_page(pages[-1].as_py())
        if len(grams) == 2:
            suffix_counts = params.layout.count_of(grams[-1])
        else:
            *lower_order_grams, lower_order_counts = from_page(pages[-2].as_py())
            suffix_counts = lower_order_counts[
                pd.Index(hash_rows(*lower_order_grams)).get_indexer(
                    hash_rows(*grams[1:])
                )
            ]
        contexts = hash_rows(*grams[:-1])
        first_indices, group_ids = first_occurrences(contexts)
        base_shard, num_salts = params.layout.shard_range(grams[-2][first_indices])
        yield pa.record_batch(
            {
                "context": contexts[first_indices],
                "parent": (
                    hash_rows(*grams[1:-1])[first_indices]
                    if len(grams) > 2
                    else np.zeros_like(base_shard)
                ),
                "home": base_shard,
                "salts": num_salts,
                "total": np.bincount(group_ids, counts),
                "freed": np.bincount(
                    group_ids, params.losses[len(grams) - 1].take(counts, mode="clip")
                ),
                "covered": np.bincount(
                    group_ids,
                    discount_counts(suffix_counts, params.losses[len(grams) - 2]),
                ),
            }
        )


def _extract_rare_continuations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pages in (row for batch in batches for row in batch["pages"]):
        prev_words, words, _ = from_page(pages[0].as_py())
        yield pa.record_batch(
            {"context": hash_rows(prev_words[words < 0]), "word": words[words < 0]}
        )


def _discounted_unigram(params: KatzParameters) -> Column:
    discounts = lit(params.losses[0].tolist())
    return col("count") - discounts[least("count", lit(MAX_DISCOUNTED_COUNT + 1))]


def _lanes(model: KatzModel) -> dict[int, list[int]]:
    """Assign multiple tasks to each hot shard, where a very frequent n-gram skews the load to over twice the average."""
    num_shards = model.estimates.layout.shards
    avg_tokens = model.train_tokens // num_shards + 1
    extra_task_ids = count(num_shards)
    hot_shards = (
        model.ngrams.where(col("tokens") > 2 * avg_tokens)
        .select("shard", "tokens")
        .collect()
    )
    return {
        shard: [shard, *(next(extra_task_ids) for _ in range(1, tokens // avg_tokens))]
        for shard, tokens in sorted(hot_shards)
    }


def _build_ngram_requests(
    layout: ShardLayout,
    hot_shard_tasks: dict[int, list[int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield request pages of each document's distinct n-grams, with delta-encoded ids and occurrence counts."""
    for batch in filter(len, batches):
        for rows, texts in blocks(batch["text"], _BLOCK_BYTES):
            ids = batch["id"][rows].to_numpy()
            grams, doc_indices = layout.ngrams(texts)
            tasks, requests = [], []
            for shard, records in layout.deal(
                tally(np.vstack([grams, ids[doc_indices]]))
            ):
                records[-2] = np.diff(records[-2], prepend=0)
                shard_tasks = hot_shard_tasks.get(shard, [shard])
                tasks.append(shard_tasks[hash_rows(ids[:1])[0] % len(shard_tasks)])
                requests.append(to_page(records))
            yield pa.record_batch(
                {"task": pa.array(tasks, pa.int32()), "request": requests}
            )


def _score_ngram_requests(
    params: KatzParameters, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each shard's model rows, which are sorted first, then score its requests as they stream in."""
    for task_batches in group_batches_by_key(batches, "task"):
        model_batches, shard = [], None
        for batch in task_batches:
            num_model_rows = batch["request"].null_count
            if shard is None:
                model_batches.append(batch.slice(0, num_model_rows))
            for request in batch["request"][num_model_rows:]:
                shard = shard or _Shard(params, pa.Table.from_batches(model_batches))
                yield shard.partial_scores(request.as_py())


def _sum_scores(partial_scores: DataFrame, model: KatzModel) -> DataFrame:
    """Join the rare-word counts and aggregate the partial scores by document."""
    sums = partial_scores.groupBy("id", "word").agg(
        *(
            F.sum(name).alias(name)
            for name in ("tokens", "backed_off", "log_counts", "score")
        )
    )
    # Frequent-word rows have no match. Salt their join key with values above the end marker to avoid skew.
    is_rare = col("word") < 0
    salted_key = pmod(xxhash64("id"), lit(2**62)) + END + 1
    rows = sums.withColumn("word", when(is_rare, col("word")).otherwise(salted_key))
    rows = rows.join(model.vocabulary, "word", "left")

    is_known = when(is_rare, col("count").isNotNull()).otherwise(model.train_tokens > 0)
    params = model.estimates
    unigram_prob = coalesce(
        _discounted_unigram(params) / params.total, lit(params.unknown_probability)
    )
    rare_log_count = when(is_rare, log10(coalesce("count", lit(0)) + 0.5)).otherwise(0)
    log_total = math.log10(model.train_tokens + 0.5 * (model.distinct_tokens + 1))
    return rows.groupBy(col("id").alias("doc_id")).agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(col("tokens") * is_known.cast("long")).alias("n_known"),
        F.sum(col("log_counts") + col("tokens") * (rare_log_count - log_total)).alias(
            "unigram_score"
        ),
        F.sum(col("score") + col("backed_off") * log10(unigram_prob)).alias("score"),
    )
