"""PII detection by bootstrapping from seeds, based on Snowball (Agichtein and Gravano, 2000).

The seeds are validated email addresses, IP addresses, card numbers and phone numbers, plus secrets assigned to a
name such as `password`. The context words around a seed or candidate are its lexical patterns, which gives a
bipartite graph of patterns and instances. Spark scores the two sides alternately. A pattern's confidence is the
fraction of *all* its occurrences in the corpus that are next to a known instance of one kind, so a common word never
qualifies. An instance's confidence is the probability that at least one of its trusted patterns is correct
(noisy-OR). New instances lead to new patterns. Seeds and discovered instances are tagged wherever they occur, even
without a contextual cue.

Intermediate tables store hashes of the identifiers, never the raw values.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    collect_set,
    concat,
    count,
    exp,
    expr,
    inline,
    least,
    lit,
    log1p,
    nullifzero,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from prepspark.functions.sql import column
from prepspark.llm.identifiers import (
    MENTIONS_SCHEMA,
    RULES,
    find_mentions,
    compute_pattern_keys,
)
from prepspark.llm.tables import broadcast_if_small, temp_column_name, materialize_table
from prepspark.llm.texts import (
    LETTERS,
    blocks,
    nondeterministic_arrow_udf,
    select_id_and_text,
    map_text_blocks,
    sanitize_utf8,
)

KINDS = tuple(RULES)
_FILTER_BITS = 2**24


@dataclass(frozen=True)
class Findings:
    """The results of PII detection.

    `documents` has a `doc_id`, `row_key` and `spans` for each input row. `patterns` lists each trusted `cue` and its
    kind. A span is a struct of `kind`, the code point offsets `start` and `end` (exclusive), and a `by_rule` flag.
    Spans are sorted by kind (in `KINDS` order, then any other kinds alphabetically) and then by start offset.
    """

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    *,
    iterations: int = 3,
    min_confidence: float = 0.5,
    min_support: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Findings:
    """Detect identifiers using the built-in rules and up to `iterations` rounds of bootstrapping.

    `seeds` optionally provides the `kind` and `value` of additional known identifiers. A pattern is trusted once it
    reaches `min_confidence` and matches at least `min_support` distinct known instances. Ties between kinds are
    broken alphabetically. Every input row gets a result, including duplicates and rows with a null id. Null or empty
    texts have no spans, and texts are never truncated. Other columns are ignored, and empty input returns no rows.
    """
    if iterations < 1:
        raise ValueError("Bootstrapping needs at least one iteration")
    texts = select_id_and_text(docs, id_col, text_col)
    row_key = _row_key("id", "text").alias("row_key")
    scanned = texts.select(
        "id",
        row_key,
        map_text_blocks(find_mentions, "text", MENTIONS_SCHEMA).alias("mentions"),
    )
    hashed_mentions = transform(
        "mentions",
        lambda mention: mention.withField("value", xxhash64(mention["value"])),
    )
    doc_mentions = materialize_table(
        scanned.withColumn("mentions", hashed_mentions), "mentions"
    )
    mentions = doc_mentions.select("row_key", inline("mentions"))

    instances = mentions.filter("kind IS NOT NULL").select("value", "kind")
    if seeds is not None:
        instances = instances.union(
            seeds.dropna(subset=["kind", "value"]).select(xxhash64("value"), "kind")
        )
    instances = materialize_table(_with_full_confidence(instances), "seeds")

    edges = _build_pattern_graph(mentions, texts, min_support)
    for _ in range(iterations):
        patterns = materialize_table(
            _select_trusted_patterns(edges, instances, min_confidence, min_support),
            "patterns",
        )
        if patterns.isEmpty():
            break
        new_instances = materialize_table(
            _discover_instances(edges, patterns, instances), "instances"
        )
        if new_instances.isEmpty():
            break
        instances = instances.union(new_instances)

    inferred_mentions = (
        mentions.filter("kind IS NULL").drop("kind").join(instances, "value")
    )
    return Findings(
        _merge_spans_by_row(doc_mentions, inferred_mentions),
        patterns.select("cue", "kind", "confidence", "support"),
    )


def redact(
    docs: DataFrame,
    findings: Findings,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Replace each detected span with a tag such as `[EMAIL]`, preserving all rows and columns.

    Overlapping spans are merged and take the first span's tag. Texts without spans, including nulls, are unchanged.
    """

    def replace_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts, spans.to_pylist())
        return pa.array(
            [
                _tagged(text.as_py(), row_spans) if row_spans else None
                for text, row_spans in pairs
            ],
            pa.string(),
        )

    key_col = temp_column_name("key")
    spans_col = temp_column_name("spans")
    spans_by_row = (
        findings.documents.filter(size("spans") > 0)
        .select("row_key", "spans")
        .distinct()
    )
    span_lookup = broadcast_if_small(
        materialize_table(spans_by_row.toDF(key_col, spans_col), "spans"),
        f"64 * (size({spans_col}) + 1)",
    )
    joined = docs.join(
        span_lookup, _row_key(id_col, text_col) == F.col(key_col), "left"
    )
    redacted = nondeterministic_arrow_udf(replace_spans, "STRING")(
        when(F.col(spans_col).isNotNull(), sanitize_utf8(text_col)), spans_col
    )
    return joined.withColumn(text_col, coalesce(redacted, column(text_col))).drop(
        key_col, spans_col
    )


def _row_key(id_col: str, text_col: str) -> Column:
    return xxhash64(column(id_col).cast("long"), sanitize_utf8(text_col))


def _with_full_confidence(instances: DataFrame) -> DataFrame:
    return (
        instances.groupBy("value")
        .agg(F.min("kind").alias("kind"))
        .withColumn("confidence", lit(1.0))
    )


def _build_pattern_graph(
    mentions: DataFrame, texts: DataFrame, min_support: int
) -> DataFrame:
    """Return pattern-instance edges with co-occurrence counts (`times`) and corpus frequencies (`occurrences`)."""
    pairs = mentions.select("value", inline("patterns"))
    edges = materialize_table(
        pairs.groupBy("key", "cue", "value").agg(count("*").alias("times")),
        "pattern-graph",
    )
    candidate_filter = _build_bit_filter(
        edges.groupBy("key").count().filter(F.col("count") >= min_support)
    )

    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_candidate = np.unpackbits(
            candidate_filter.view(np.uint8), bitorder="little"
        ).view(bool)
        for batch in batches:
            for _, block in blocks(batch["text"], 2**22):
                keys = compute_pattern_keys(block.lower().words(LETTERS)).ravel()
                key_counts = np.unique(
                    keys[is_candidate[keys & (_FILTER_BITS - 1)]], return_counts=True
                )
                yield pa.record_batch(list(key_counts), ["key", "occurrences"])

    partial_counts = texts.select("text").mapInArrow(
        count_patterns, "key LONG, occurrences LONG"
    )
    totals = materialize_table(
        partial_counts.groupBy("key").agg(F.sum("occurrences").alias("occurrences")),
        "occurrences",
    )
    return edges.join(broadcast_if_small(totals), "key")


def _build_bit_filter(patterns: DataFrame) -> np.ndarray:
    """Build a fixed-size bitmap of pattern keys, used only to skip counting patterns that can't qualify."""
    bit_index = F.col("key").bitwiseAND(_FILTER_BITS - 1).cast("int").alias("bit")
    bitmap_words = (
        patterns.select(bit_index)
        .groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
    )
    indices, values = (col.to_numpy() for col in bitmap_words.toArrow().columns)
    bitmap = np.zeros(_FILTER_BITS // 64, "<i8")
    bitmap[indices] = values
    return bitmap


def _select_trusted_patterns(
    edges: DataFrame, instances: DataFrame, min_confidence: float, min_support: int
) -> DataFrame:
    # Smooth the denominator by one so that patterns with little evidence can't reach full confidence.
    confidence = F.sum(F.col("times") * F.col("confidence")) / (
        F.max("occurrences") + 1
    )
    grouped = edges.join(instances, "value").groupBy("key", "cue", "kind")
    patterns = grouped.agg(
        least(confidence, lit(0.999)).alias("confidence"), count("*").alias("support")
    )
    return patterns.filter(
        (F.col("confidence") >= min_confidence) & (F.col("support") >= min_support)
    )


def _discover_instances(
    edges: DataFrame, patterns: DataFrame, known_instances: DataFrame
) -> DataFrame:
    matches = edges.join(
        broadcast_if_small(patterns.select("key", "kind", "confidence")), "key"
    )
    noisy_or = F.round(1 - exp(F.sum(log1p(-F.col("confidence")))), 9)
    kind_scores = (
        matches.join(known_instances.select("value"), "value", "anti")
        .groupBy("value", "kind")
        .agg(noisy_or.alias("chance"))
    )
    best_kinds = kind_scores.groupBy("value").agg(
        F.min(struct(-F.col("chance"), "kind", "chance")).alias("best")
    )
    return best_kinds.select(
        "value", "best.kind", F.col("best.chance").alias("confidence")
    )


def _merge_spans_by_row(
    doc_mentions: DataFrame, inferred_mentions: DataFrame
) -> DataFrame:
    def make_sortable_span(
        kind: Column, start: Column, end: Column, by_rule: bool
    ) -> Column:
        kind_rank = coalesce(
            nullifzero(array_position(lit(list(KINDS)), kind)), lit(len(KINDS) + 1)
        )
        fields = {
            "place": kind_rank,
            "kind": kind,
            "start": start,
            "end": end,
            "by_rule": lit(by_rule),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    inferred_spans = collect_set(
        make_sortable_span(F.col("kind"), F.col("start"), F.col("end"), False)
    ).alias("added")
    inferred_by_row = materialize_table(
        inferred_mentions.groupBy("row_key").agg(inferred_spans), "discovered-spans"
    )
    rule_spans = transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        lambda mention: make_sortable_span(
            mention["kind"], mention["start"], mention["end"], True
        ),
    )
    sorted_spans = sort_array(coalesce(concat(rule_spans, "added"), rule_spans))
    spans = transform(sorted_spans, lambda span: span.dropFields("place"))
    return doc_mentions.join(inferred_by_row, "row_key", "left").select(
        F.col("id").alias("doc_id"), "row_key", spans.alias("spans")
    )


def _tagged(text: str, spans: Iterable[Mapping]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=itemgetter("start")):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
