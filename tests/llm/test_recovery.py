"""Tests that operators that shuffle return the same results after task failures and input repartitioning."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from prepspark.llm.katz import fit_katz, score_texts
from prepspark.llm.near_duplicates import near_duplicates
from prepspark.llm.nearest import build_index, nearest_neighbours
from prepspark.llm.packing import pack_documents
from prepspark.llm.personal_data import find_personal_data, redact
from prepspark.llm.queries import resolve_tokenizer_path
from prepspark.sources.tables import read_raw_table

JOBS = {
    "near_duplicates": near_duplicates,
    "likelihoods": lambda docs: score_texts(docs, fit_katz(docs)).selectExpr(
        "doc_id", "n_known", "round(score, 5)"
    ),
    "redaction": lambda docs: redact(docs, find_personal_data(docs)),
    "packing": lambda docs: pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), pool_bytes=2**18
    ),
    "neighbours": lambda vectors: nearest_neighbours(
        vectors, vectors.filter("vec_id < 50"), build_index(vectors)
    ),
}


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Repartition `df` and, on every evaluation, fail partition 0's first attempt after it emits half a batch."""

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch in batches:
            yield batch.slice(0, len(batch) // 2)
            if task_context.partitionId() == task_context.attemptNumber() == 0:
                raise OSError("made-up crash")
            yield batch.slice(len(batch) // 2)

    return df.repartition(3).mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize("name", JOBS)
def test_task_retry_does_not_change_results(spark, odd_corpus_dir, name):
    input_df = read_raw_table(
        spark, odd_corpus_dir, "embeddings" if name == "neighbours" else "documents"
    )
    expected, actual = (
        sorted(map(str, JOBS[name](df).collect()))
        for df in (input_df, inject_task_failure(input_df))
    )
    assert expected and actual == expected
