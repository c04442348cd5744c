"""Predefined corpus jobs over a directory containing the Parquet tables `documents`, `labels` and `embeddings`.

Jobs that train a model hold out one fold of the documents, assigned by a checksum of the id, and flag it as
`held_out` so that accuracy can be evaluated directly from the output. Tokenizer files are loaded from
`tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from prepspark.llm import bpe
from prepspark.llm.katz import fit_katz, score_texts
from prepspark.llm.language import fit_languages, identify_language
from prepspark.llm.minhash import Similarity
from prepspark.llm.near_duplicates import near_duplicates
from prepspark.llm.nearest import build_index, nearest_neighbours
from prepspark.llm.packing import pack_documents
from prepspark.llm.personal_data import KINDS, find_personal_data
from prepspark.llm.quality import fit_ranker, quality_score, quantile_cutoff, strength
from prepspark.llm.toxicity import fit_toxicity, score_toxicity
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import read_raw_table

# Documents scoring at or above this threshold are predicted as label 1.
DECISION_THRESHOLD = 0.3


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a confidence score, training on 75% of the documents."""
    docs = read_raw_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    prediction = identify_language("text", fit_languages(docs.filter(~held_out)))
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", col("found.language").alias("lang_pred"), "found.score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_raw_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.filter("vec_id % 100 = 0"), build_index(vectors)
    )
    return neighbours.withColumnRenamed("distance", "score")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles, and flag the one to keep per group."""
    return near_duplicates(
        read_raw_table(spark, data_dir, "documents"), Similarity(shingle_words=4)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label, training on 80% of the labels."""
    docs = read_raw_table(spark, data_dir, "documents")
    held_out = _is_in_fold(0, of=5)
    ranker = fit_ranker(
        docs, read_raw_table(spark, data_dir, "labels").filter(~held_out)
    )
    strengths = materialize(
        docs.select("doc_id", strength("text", ranker).alias("strength")), "strengths"
    )
    score = quality_score(
        col("strength"), quantile_cutoff(strengths, ranker), DECISION_THRESHOLD
    )
    return strengths.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        _predict_label(score),
        "strength",
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic passages, training on 75% of the labels."""
    docs = read_raw_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, of=4)
    model = fit_toxicity(
        docs, read_raw_table(spark, data_dir, "labels").filter(~held_out)
    )
    passages = transform(
        "found.passages",
        lambda passage: concat_ws(":", passage["start"], passage["end"]),
    )
    return docs.select("doc_id", score_toxicity("text", model).alias("found")).select(
        "doc_id",
        held_out.alias("held_out"),
        "found.score",
        _predict_label(col("found.score")),
        "found.p_value",
        array_join(passages, ",").alias("passages"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under Katz backoff and unigram models trained on 80% of the corpus."""
    docs = read_raw_table(spark, data_dir, "documents")
    held_out = _is_in_fold(1, of=5)
    model = fit_katz(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the spans validated by the four rules."""
    doc_spans = find_personal_data(
        read_raw_table(spark, data_dir, "documents")
    ).documents
    rule_spans = F.filter(
        "spans", lambda span: span["by_rule"] & span["kind"].isin(*KINDS)
    )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    checksum = sha2(serialize_spans(rule_spans), 256).alias("base_sha256")
    return doc_spans.select(
        "doc_id",
        *map(count_spans, KINDS),
        checksum,
        serialize_spans("spans").alias("spans"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of up to 1,024 tokens and return each chunk's position and token id checksum."""
    docs = read_raw_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    placement_cols = ["sequence_id", "offset", "tier", "step_id", "slot"]
    return chunks.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *placement_cols,
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with checksums of the token ids and the decoded bytes."""
    ranks = bpe.Ranks.load(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    docs = read_raw_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", bpe.encode_and_decode("text", ranks).alias("coded")
    ).select(
        "doc_id",
        expr("octet_length(coded.ids) DIV 4").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _predict_label(score: Column) -> Column:
    return (score >= DECISION_THRESHOLD).cast("int").alias("predicted")
