"""Find near-duplicate document groups with an LSH forest and verify them on full shingle sets.

1. Deduplicate identical sets: link each document to the one with the lowest id, and process only that one.
2. Range-partition and sort the forest, so a region of any size is spread across tasks, and scan for neighbours.
3. Verify each document's best candidates. This already connects most of every group.
4. Verify the remaining candidates only if they would merge two groups. Pairs skipped in dense regions
   are recovered by an exact prefix filter, which also considers only cross-group pairs.

A group of n duplicates therefore costs O(n) comparisons, and no candidate is dropped unchecked.
Join inputs are materialized, which lets Spark broadcast a small table and split a skewed key.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_compact,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from lakeward.llm.components import (
    merge_components,
    connected_components,
    with_component_id,
)
from lakeward.llm.minhash import NEIGHBOUR_SCHEMA, REGION_DEPTH, LshForest
from lakeward.llm.prefix_filter import find_prefix_candidates
from lakeward.llm.texts import TextBatch, select_docs_with_id, map_texts
from lakeward.workspace import Store, materialize, scratch_tables

_SKETCH_SCHEMA = (
    "doc_id long, n_shingles long, set_hash long, set_check long, signature binary"
)
_DIGEST_COLUMNS = ["set_hash", "set_check"]
_BITMAP_WORDS = 2**19


def _compute_sketches(texts: DataFrame, forest: LshForest) -> DataFrame:
    return map_texts(
        texts,
        lambda rows, batch: {"doc_id": rows["doc_id"], **forest.sketches(batch)},
        _SKETCH_SCHEMA,
    )


def _find_lsh_neighbours(distinct_sets: DataFrame, forest: LshForest) -> DataFrame:
    labelled = distinct_sets.select(
        forest.labels(col("signature")).alias("label"), "doc_id", "n_shingles"
    )
    ordered = labelled.repartitionByRange("label", "doc_id").sortWithinPartitions(
        "label", "doc_id"
    )
    return ordered.mapInArrow(forest.neighbours, NEIGHBOUR_SCHEMA)


def _join_texts(selected_docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join the selected documents to their texts, prefiltering ``texts`` to reduce the shuffle.

    The prefilter is a bitmap of the hashed ids. Its size is fixed, so it can be broadcast; a very
    large number of ids only lets more false positives through to the exact join.
    """
    id_hash = xxhash64("doc_id")
    word_index = pmod(id_hash, lit(_BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(id_hash, 58).cast("int")
    )
    bitmap = selected_docs.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return texts.join(broadcast(bitmap), is_set, "left_semi").join(
        selected_docs, "doc_id"
    )


def _select_best_candidates(
    pairs: DataFrame, dense_members: DataFrame, store: Store
) -> DataFrame:
    """Pair each document with the candidate that most trees propose and with the centre of its dense regions.

    The centre is the member with the greatest total depth in dense regions across all trees. Among variants of one
    text, that is the original or the closest to it, which variants may match even if they don't match each other.
    """
    top_voted = pairs.groupBy("source").agg(
        max_by("target", struct("votes", -col("target"))).alias("target")
    )
    centrality = struct(
        F.sum("depth").over(Window.partitionBy("source")).alias("depth"), col("source")
    )
    members = dense_members.select("source", "region", centrality.alias("standing"))
    centres = store(members.groupBy("region").agg(F.max("standing").alias("centre")))
    hub_pairs = (
        dense_members.join(centres, "region")
        .groupBy("source")
        .agg(F.max("centre")["source"].alias("target"))
    )
    ordered_ids = [
        greatest("source", "target").alias("source"),
        least("source", "target").alias("target"),
    ]
    return (
        top_voted.union(hub_pairs)
        .filter(col("source") != col("target"))
        .select(*ordered_ids)
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return the pairs whose ``source`` and ``target`` meet the similarity threshold. All columns must be ids."""
    columns = pairs.columns

    def filter_matches(
        rows: pa.RecordBatch, source_texts: TextBatch
    ) -> dict[str, pa.Array]:
        matches = rows.select(columns).filter(
            forest.are_linked(source_texts, TextBatch.of(rows["other"]))
        )
        return dict(zip(columns, matches.columns))

    text_pairs = pairs.join(texts.toDF("source", "text"), "source").join(
        texts.toDF("target", "other"), "target"
    )
    return map_texts(
        text_pairs, filter_matches, ", ".join(f"{name} long" for name in columns)
    )


def find_near_duplicate_groups(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    A document's shingle set holds its distinct word 5-grams, with ASCII letters lowercased; a shorter text is
    one shingle. Sets with a Jaccard similarity of at least ``forest.min_percent`` are linked.
    ``component_id`` is the lowest id in the connected component, and the document with that id is ``kept``.

    Null, empty and blank texts have no shingles and no links. Rows that share an id are treated as one
    document with the links of all its texts. Rows with a null id are dropped.
    """
    all_texts = select_docs_with_id(docs)
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(_compute_sketches(all_texts, forest))
        non_empty = sketches.filter(col("n_shingles") > 0)
        distinct_sets = store(
            non_empty.groupBy(*_DIGEST_COLUMNS).agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("copies"),
                *(any_value(name).alias(name) for name in ("n_shingles", "signature")),
            )
        )
        canonical = distinct_sets.filter(col("copies") > 1).select(
            *_DIGEST_COLUMNS, col("doc_id").alias("target")
        )
        exact_edges = non_empty.select(
            *_DIGEST_COLUMNS, col("doc_id").alias("source")
        ).join(canonical, _DIGEST_COLUMNS)
        exact_edges = exact_edges.select("source", "target").filter(
            col("source") != col("target")
        )

        neighbours = _find_lsh_neighbours(distinct_sets, forest).groupBy(
            "source", "target", "region"
        )
        neighbours = store(
            neighbours.agg(count("*").alias("votes"), F.max("depth").alias("depth"))
        )
        pairs = neighbours.filter(col("target").isNotNull()).select(
            "source", "target", "votes", "depth"
        )
        dense_members = neighbours.filter(col("target").isNull()).select(
            "source", "region", "depth"
        )
        doc_ids = neighbours.select(
            explode(array_compact(array("source", "target"))).alias("doc_id"), "region"
        )
        doc_ids = doc_ids.groupBy("doc_id").agg((count("region") > 0).alias("crowded"))
        candidates = store(_join_texts(doc_ids, all_texts))
        texts = candidates.select("doc_id", "text")

        best_pairs = store(_select_best_candidates(pairs, dense_members, store))
        groups = connected_components(
            store(
                _verify_pairs(best_pairs, texts, forest)
                .select("source", "target")
                .union(exact_edges)
            ),
            store,
        )

        candidates = with_component_id(candidates, groups, "doc_id", "group")
        prefix_pairs = find_prefix_candidates(
            candidates.filter("crowded"), forest, store
        )
        doc_groups = store(candidates.select("doc_id", "group", "crowded"))
        # The prefix filter covers pairs with both documents in dense regions, including all deeper than REGION_DEPTH.
        remaining_pairs = (
            pairs.filter(col("depth") == REGION_DEPTH)
            .join(doc_groups.toDF("source", "one", "one_crowded"), "source")
            .join(doc_groups.toDF("target", "another", "another_crowded"), "target")
            .filter(
                (col("one") != col("another"))
                & ~(col("one_crowded") & col("another_crowded"))
            )
        )
        cross_group_edges = _verify_pairs(
            store(
                remaining_pairs.select(*prefix_pairs.columns)
                .union(prefix_pairs)
                .distinct()
            ),
            texts,
            forest,
        )
        result = with_component_id(
            sketches.select("doc_id", "n_shingles"), groups, "doc_id", "component_id"
        )
        result = materialize(
            merge_components(result, "component_id", cross_group_edges, store)
        )
        return result.withColumn("kept", col("doc_id") == col("component_id"))


def remove_near_duplicates(
    docs: DataFrame, forest: LshForest = LshForest()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, deduplicated by id (first in text order)."""
    kept = docs.join(
        find_near_duplicate_groups(docs, forest).filter("kept").select("doc_id"),
        "doc_id",
        "left_semi",
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        kept.select(row_num.alias("place"), struct("*").alias("row"))
        .filter(col("place") == 1)
        .select("row.*")
    )
