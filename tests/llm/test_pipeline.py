from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from prepspark.llm.queries import resolve_tokenizer_path
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import read_raw_table
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def test_each_stage_handles_edge_case_rows(spark, odd_corpus_dir):
    docs = read_raw_table(spark, odd_corpus_dir, "documents")
    docs = with_conflicting_columns(docs.union(docs.filter("doc_id = 1")))
    columns, stage_rows = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, odd_corpus_dir), name)
        stage_rows[name] = docs.collect()

    def get_doc_ids(name: str) -> list[int]:
        return sorted(row.doc_id for row in stage_rows[name] if row.doc_id >= 0)

    clean_ids = [doc_id for doc_id in range(400) if doc_id % 5]
    assert (
        get_doc_ids("quality")
        == get_doc_ids("language")
        == [1, *clean_ids, 502, 503, 603, 604]
    )
    assert get_doc_ids("near_duplicates") == get_doc_ids("personal_data") == clean_ids
    texts = {row.doc_id: row.text for row in stage_rows["personal_data"]}
    assert texts[3].endswith(" [EMAIL]") and not any(
        "@" in text for text in texts.values()
    )
    assert all(row.n_chars == len(row.text) for row in stage_rows["personal_data"])

    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path("byte_bpe_50k.json")))
    tokens_by_doc = defaultdict(list)
    for segment in sorted(stage_rows["packing"], key=lambda segment: segment.start):
        tokens_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in tokens_by_doc.items()
    } == texts


def test_drops_texts_with_unknown_language(spark, odd_corpus_dir):
    unlabelled_df = documents(spark, enumerate(EDGE_CASE_TEXTS[:5])).withColumn(
        "lang", lit(None).cast("string")
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(
            spark, unlabelled_df, ""
        ).collect()
    ] == ["one"]
    labelled_df = read_raw_table(spark, odd_corpus_dir, "documents")
    retained_texts = {
        row.text
        for row in corpus_pipeline.keep_known_languages(
            spark, labelled_df, ""
        ).collect()
    }
    assert len(retained_texts) > 390 and retained_texts.isdisjoint(EDGE_CASE_TEXTS[:4])


def test_empty_corpus_produces_no_segments(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []
