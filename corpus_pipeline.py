"""Pipeline that turns raw documents into packed training sequences.

Cheap filters run first to reduce the input to deduplication. Redaction runs after deduplication, so that its
placeholder tags can't create false duplicates. Each stage writes its output to shared scratch storage, and the
next stage reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from prepspark.llm.language import fit_languages, identify_language
from prepspark.llm.near_duplicates import drop_near_duplicates
from prepspark.llm.packing import pack_documents
from prepspark.llm.personal_data import find_personal_data, redact
from prepspark.llm.quality import fit_ranker, quantile_cutoff, strength
from prepspark.llm.queries import resolve_tokenizer_path
from prepspark.llm.tables import materialize_table
from prepspark.sources.scratch import new_scratch_path, scratch_space
from prepspark.sources.tables import read_raw_table

MIN_LANGUAGE_SCORE = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality cutoff, using a ranker fitted on the `labels` table in `sf_dir`.

    Null text is scored as empty. All documents are kept unless they include both a positive and a negative example.
    """
    ranker = fit_ranker(docs, read_raw_table(spark, sf_dir, "labels"))
    scores_df = materialize_table(
        docs.select(strength("text", ranker).alias("strength")), "strengths"
    )
    return docs.filter(strength("text", ranker) >= quantile_cutoff(scores_df, ranker))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are unlikely to be in any of the languages labelled in the `lang` column.

    Texts that are null or contain no letters are dropped. If no document has a language label, all others are kept.
    """
    model = fit_languages(docs)
    if not model.families:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(identify_language("text", model)["score"] >= MIN_LANGUAGE_SCORE)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row per group: the smallest id. Texts without words are all kept."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholder tags and recompute `n_chars`. Preserves all rows and nulls."""
    return redact(docs, find_personal_data(docs)).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack all rows into sequences of at most 1,024 tokens. Null text yields only the end token."""
    return pack_documents(docs, resolve_tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the materialized sequence segments."""
    docs = read_raw_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        with scratch_space(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs
