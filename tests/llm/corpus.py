"""A small test corpus with edge-case rows. All of its languages, insults and personal data are synthetic."""

from __future__ import annotations

import random
import re
import string
import zlib
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from prepspark.sources.tables import create_small_table

SYLLABLES = {
    "en": "th ing er on an ed ly sh wh ou ea nt".split(),
    "de": "sch ung keit ein ber lich ä ü tz pf er ge".split(),
    "fr": "eau é è ment que oi ou ai ç eux elle on".split(),
    "es": "ción ñ ado os as ue í rr ll que ez ja".split(),
}
INSULTS = ["grubnock", "snarfle", "blorthead", "vexmunk"]
LONG_TEXT = " ".join(f"w{i % 9973}x{i % 13}" for i in range(150_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "?! 12 …",
    "one",
    "One two 　three\x1cfour\x0bFIVE\r\n\r\n  six  ",
    "it's <|endoftext|> 漢字かな 🙂🙂 é \x00 İẞ",
    "a" * 70_000,
    LONG_TEXT,
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "label",
    "key",
    "score",
    "size",
    "count",
    "start",
    "ids",
    "spans",
    "vector",
    "a.b `c`",
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def generate_prose(rng: random.Random, num_words: int, language: str = "en") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choice([*[""] * 9, ",", "."]) for word in words
    ).capitalize()


def make_junk_text(rng: random.Random, text: str) -> str:
    words = text.split()
    return rng.choice(
        [
            "### ".join(words),
            "!! ".join(words[:8] * 9).upper(),
            " ".join(words[:1] * 60),
        ]
    )


def add_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_table(spark, rows, "doc_id LONG, text STRING")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("other").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(3)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_corpus(output_dir: Path, empty: bool = False) -> str:
    rng = random.Random(7)
    docs, labels = [], []
    for doc_id in range(400):
        language = rng.choice(list(SYLLABLES))
        quality = int(doc_id % 5 > 0)
        toxic = int(doc_id % 7 == 1)
        text = generate_prose(rng, rng.randint(40, 160), language)
        text = text if quality else make_junk_text(rng, text)
        text = add_insults(rng, text) if toxic else text
        docs.append(
            (doc_id, text + " ann.lee@example.com" * (doc_id % 50 == 3), language)
        )
        labels.append(
            (doc_id, None if doc_id == 11 else quality, None if doc_id == 12 else toxic)
        )
    docs += [(500 + i, docs[i][1], None) for i in (2, 3)]
    docs += [(600 + i, docs[i][1] + " more", docs[i][2]) for i in (3, 4)]
    docs += [(-1 - i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    vectors = [(vec_id, [rng.gauss(0, 1) for _ in range(8)]) for vec_id in range(900)]
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [None] * 8,
        [float("nan")] * 8,
        [1.0] * 7 + [float("-inf")],
        [1.0] * 3,
    ]
    vectors += [(1000 + 100 * i, vector) for i, vector in enumerate(invalid_vectors)]

    text_columns = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()}
    tables = {
        "documents": (
            [(*doc, None, None if doc[1] is None else len(doc[1])) for doc in docs],
            text_columns | {"source": pa.string(), "n_chars": pa.int64()},
        ),
        "labels": (
            labels,
            {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
        ),
        "embeddings": (
            vectors,
            {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        ),
    }
    for name, (rows, columns) in tables.items():
        records = [] if empty else [dict(zip(columns, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
