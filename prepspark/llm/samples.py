"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from prepspark.functions.sql import column
from prepspark.llm.texts import select_id_and_text


def stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Return the full `text` and the `label` of at most `max_rows` documents, roughly balanced across labels.

    Sampling uses a hash of the id, so it is independent of partitioning, and only ids are shuffled to select the
    sample. Rows with a null id, label or text are dropped. Rows are deduplicated by id and label, keeping the
    lexicographically largest text.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    labelled_ids = labels.select(
        column(id_col).cast("long").alias("id"), column(label_col).alias("label")
    ).dropna()
    labelled_ids = labelled_ids.join(texts.select("id"), "id", "semi").distinct()
    label_counts = labelled_ids.groupBy("label").agg(count("*").alias("size"))
    approx_rank = pmod(xxhash64("id"), lit(2**32)) / 2**32 * col("size")
    sampled_ids = (
        labelled_ids.join(label_counts, "label")
        .orderBy(approx_rank, "id", "label")
        .limit(max_rows)
        .select("id", "label")
    )
    examples = texts.filter(col("text").isNotNull()).join(broadcast(sampled_ids), "id")
    return examples.groupBy("id", "label").agg(F.max("text").alias("text")).drop("id")
