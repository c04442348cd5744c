"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Emit a posting for every coordinate-value pair in each representative's signature, and count the postings per key.
3. Apply prefix filtering: keep only as many of a document's rarest postings as are needed to find every pair that
   reaches the match threshold. Unique postings count towards the prefix, so most documents are pruned, and
   boilerplate rarely appears in a prefix.
4. Group posting lists with the same most central member, the *leader*, into a *neighbourhood*. A task counts the
   collisions within it, verifies candidate pairs on their full shingle sets, and emits one link per document.
5. Split neighbourhoods that are too large for one task into blocks, replicating the leader to each. Only members
   left unconnected to the leader are then compared with the other blocks. Pairs are never materialized.
6. Compute the connected components of the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from prepspark.functions.sql import column
from prepspark.llm.components import connected_components
from prepspark.llm.minhash import Similarity
from prepspark.llm.tables import broadcast_if_small, temp_column_name, materialize_table
from prepspark.llm.texts import TextBlock, select_id_and_text, map_text_blocks
from prepspark.operators.kernels import group_batches_by_key

# Target block weight. A document's weight is its shingle count plus a fixed overhead, which caps the pairs per block.
BLOCK_WEIGHT = 2**19
_DOCUMENT_WEIGHT = 768
_SET_SUMMARY_SCHEMA = (
    "size LONG, first_sum LONG, second_sum LONG, signature ARRAY<LONG>"
)
_MEMBER_COLUMNS = ("leader", "blocks", "id", "weight")
_LINK_SCHEMA = (
    "leader LONG, blocks LONG, id LONG, weight LONG, label LONG, with_leader BOOLEAN"
)


def near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_weight: int = BLOCK_WEIGHT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and a `kept` flag for each row.

    Texts that are null or have no words never match. Neither do rows with a null id, which are kept and get a null
    component. Rows with the same id are treated as one document and share its component. Texts are compared without
    truncation, other columns are ignored, and empty input returns no rows.
    """
    texts = select_id_and_text(docs, id_col, text_col)
    summaries = texts.select(
        "id",
        map_text_blocks(
            similarity.describe, "text", _SET_SUMMARY_SCHEMA, 2**18
        ).alias("set"),
    )
    signatures = materialize_table(summaries.select("id", "set.*"), "signatures")
    valid_signatures = signatures.filter("size > 0 AND id IS NOT NULL")
    duplicates = _find_duplicate_sets(valid_signatures)
    representatives = valid_signatures.join(
        broadcast_if_small(duplicates), ["id", "first_sum"], "anti"
    )
    members = _assign_neighbourhoods(
        _build_prefix_postings(representatives, similarity.least_matches()),
        block_weight,
    )
    links = _find_similarity_links(members, texts, similarity, block_weight)

    components = connected_components(links.union(duplicates.select("id", "label")))
    component = coalesce("component", "id")
    return signatures.join(components, "id", "left").select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `near_duplicates` flags as `kept`, with all their original columns.

    Rows with the same id are deduplicated, keeping one whose text sorts last.
    """
    key_col = temp_column_name("id")
    row_col = temp_column_name("row")
    flagged = near_duplicates(
        docs, similarity, id_col=id_col, text_col=text_col
    ).filter("doc_id IS NOT NULL")
    id_counts = flagged.groupBy(col("doc_id").alias(key_col), "kept").count()
    duplicate_ids = materialize_table(
        id_counts.filter("NOT kept OR count > 1"), "duplicates"
    )
    join_condition = column(id_col).cast("long") == col(key_col)
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select(key_col)), join_condition, "anti"
    )
    if duplicate_ids.filter("kept").isEmpty():
        return unique_docs
    repeated_id_docs = docs.join(
        broadcast_if_small(duplicate_ids.filter("kept").select(key_col)),
        join_condition,
        "semi",
    )
    max_text_row = max_by(
        struct(*map(column, docs.columns)), coalesce(column(text_col), lit(""))
    )
    return unique_docs.union(
        repeated_id_docs.groupBy(column(id_col))
        .agg(max_text_row.alias(row_col))
        .select(f"{row_col}.*")
    )


def _find_duplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return each `id` with the same shingle set as a smaller id, with the smallest such id as its `label`."""
    fingerprint_cols = ["size", "first_sum", "second_sum"]
    groups = signatures.groupBy(*fingerprint_cols).agg(
        F.min("id").alias("label"), count("*").alias("copies")
    )
    duplicate_sets = materialize_table(
        groups.filter("copies > 1").drop("copies"), "repeated-sets"
    )
    labelled = signatures.select("id", *fingerprint_cols).join(
        broadcast_if_small(duplicate_sets), fingerprint_cols
    )
    return materialize_table(
        labelled.filter("id != label").select("id", "first_sum", "label"), "copies"
    )


def _build_prefix_postings(signatures: DataFrame, min_matches: int) -> DataFrame:
    """Return the shared postings (`key`) in each document's prefix, with its `weight` and centrality (`central`)."""
    postings = signatures.select("id", explode("signature").alias("key"))
    key_counts = materialize_table(
        postings.groupBy("key").agg(count("*").alias("length")).filter("length > 1"),
        "lists",
    )
    keys_by_frequency = sort_array(collect_set(struct("length", "key"))).alias("lists")
    doc_keys = (
        postings.join(key_counts, "key")
        .groupBy("id")
        .agg(keys_by_frequency, F.sum("length").alias("central"))
    )
    weights = signatures.select("id", (col("size") + _DOCUMENT_WEIGHT).alias("weight"))
    candidates = doc_keys.filter(size("lists") >= min_matches).join(weights, "id")
    prefix = F.slice("lists.key", 1, greatest(size("lists") - min_matches + 1, lit(0)))
    return materialize_table(
        candidates.select("id", "weight", "central", explode(prefix).alias("key")),
        "prefixes",
    )


def _assign_neighbourhoods(prefixes: DataFrame, block_weight: int) -> DataFrame:
    """Return one row per document and `leader` of its posting lists, with the neighbourhood's number of `blocks`."""
    most_central_id = F.min(struct(-col("central"), "id"))["id"]
    posting_lists = prefixes.groupBy("key").agg(
        most_central_id.alias("leader"), count("*").alias("length")
    )
    leaders = materialize_table(
        posting_lists.filter("length > 1").select("key", "leader"), "leaders"
    )
    members = materialize_table(
        prefixes.join(leaders, "key").select("leader", "id", "weight").distinct(),
        "members",
    )
    block_counts = materialize_table(
        _count_blocks_by_leader(members, block_weight, "blocks").filter("blocks > 1"),
        "sizes",
    )
    return members.join(broadcast_if_small(block_counts), "leader", "left").fillna(
        {"blocks": 1}
    )


def _find_similarity_links(
    members: DataFrame, texts: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Return (`id`, `label`) links that connect all similar documents within each neighbourhood."""

    def assign_tiles(
        df: DataFrame,
        block_ids: Column,
        turn_ids: Column,
        is_probe: bool,
        is_indexed: bool,
    ) -> DataFrame:
        exploded = df.withColumn("block", explode(block_ids)).withColumn(
            "turn", explode(turn_ids)
        )
        role_flags = [lit(is_probe).alias("probe"), lit(is_indexed).alias("indexed")]
        return exploded.select(
            xxhash64("leader", "block", "turn").alias("tile"),
            *_MEMBER_COLUMNS,
            "label",
            *role_flags,
        )

    member_blocks = when(
        col("id") == col("leader"), _all_block_ids("blocks")
    ).otherwise(_hashed_block_ids("blocks"))
    intra_block = assign_tiles(
        members.withColumn("label", col("id")), member_blocks, array(lit(0)), True, True
    )
    first_pass = materialize_table(
        _join_tiles(intra_block, texts, similarity, block_weight), "links"
    )
    unmatched = first_pass.filter("blocks > 1 AND NOT with_leader")
    if unmatched.isEmpty():
        return first_pass.select("id", "label")

    turn_counts = broadcast_if_small(
        materialize_table(
            _count_blocks_by_leader(unmatched, block_weight, "turns"), "turns"
        )
    )
    label = when(col("with_leader"), col("leader")).otherwise(col("label"))
    candidates = (
        first_pass.filter("id != leader")
        .join(turn_counts, "leader")
        .withColumn("label", label)
    )
    indexed = assign_tiles(
        candidates, _hashed_block_ids("blocks"), _all_block_ids("turns"), False, True
    )
    probes = assign_tiles(
        candidates.filter("NOT with_leader"),
        _all_block_ids("blocks"),
        _hashed_block_ids("turns"),
        True,
        False,
    )
    return first_pass.union(
        _join_tiles(indexed.union(probes), texts, similarity, block_weight)
    ).select("id", "label")


def _join_tiles(
    tile_members: DataFrame, texts: DataFrame, similarity: Similarity, block_weight: int
) -> DataFrame:
    """Run the similarity join on each tile and update every row's `label`. Small tiles share one inverted index."""

    def join_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = pa.concat_batches(batches)
        merge_args = (
            block[name].to_numpy(zero_copy_only=False)
            for name in ("label", "probe", "indexed")
        )
        labels = similarity.merge_classes(TextBlock.of(block["text"]), *merge_args)
        with_leader = pc.equal(
            labels, pc.take(labels, pc.index_in(block["leader"], block["id"]))
        ).fill_null(False)
        return (
            block.select(_MEMBER_COLUMNS)
            .append_column("label", pa.array(labels))
            .append_column("with_leader", with_leader)
        )

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_weight = [], 0
        for tile in group_batches_by_key(batches, "tile"):
            for batch in tile:
                buffer.append(batch)
                buffered_weight += batch["weight"].to_numpy().sum()
            if buffered_weight >= block_weight // 4:
                yield join_block(buffer)
                buffer, buffered_weight = [], 0
        if buffer:
            yield join_block(buffer)

    tiles = (
        texts.join(broadcast_if_small(tile_members, "128"), "id")
        .repartition("tile")
        .sortWithinPartitions("tile", "id")
    )
    return tiles.mapInArrow(join_partition, _LINK_SCHEMA)


def _count_blocks_by_leader(
    members: DataFrame, block_weight: int, output_col: str
) -> DataFrame:
    return members.groupBy("leader").agg(
        least(ceil(F.sum("weight") / block_weight), count("*")).alias(output_col)
    )


def _hashed_block_ids(count_col: str) -> Column:
    return array(pmod(xxhash64("id"), col(count_col)))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)
