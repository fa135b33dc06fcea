"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned by id into shards of bounded size, so dense clusters and heavily duplicated
vectors do not cause skew. The index is a regular DataFrame with one row per shard. A search sends
size-limited blocks of queries to every shard and merges the results, so the shards are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    exists,
    forall,
    least,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from lakeward.frames import union_all
from lakeward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    mix64,
)
from lakeward.llm.blocks import iter_query_blocks
from lakeward.llm.hnsw import NO_NODE, HnswGraph
from lakeward.operators.skew import lookup_join
from lakeward.workspace import materialize, materialize_counting, materialized

VECTORS_PER_SHARD = 16_384
MAX_SHARD_ELEMENTS = 2**23
BLOCK_BYTES = 32 * 2**20
# Number of queries sampled from each block to estimate a shard's recall.
TRIAL_QUERIES = 32

_SHARD_SCHEMA = "dimensions int, vec_ids array<long>, copies array<long>, vectors binary, neighbours binary"
_RESCORE_BATCH_ELEMENTS = 2**22


@dataclass(frozen=True)
class VectorIndex:
    """A sharded HNSW index. Each row of ``shards`` holds distinct ``vectors`` of equal dimension, one per graph node.

    ``vec_ids`` lists the ids sharing each node's vector in ascending order, and ``copies`` is the number of ids
    per node. ``neighbours`` holds the flattened adjacency lists of all layers, bottom layer first.
    """

    shards: DataFrame
    n_shards: int
    links: int


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(
        vector, lambda value: coalesce(F.abs(value) < float("inf"), lit(False))
    )
    is_valid = (
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    return vectors_df.filter(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _build_shard_row(table: pa.Table, links: int, beam: int) -> pa.Table:
    vectors, inverse = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    permutation = np.argsort(mix64(np.arange(len(vectors))))
    node_id_pairs = np.unique(
        np.stack(
            [np.argsort(permutation)[inverse], table["vec_id"].to_numpy()], axis=1
        ),
        axis=0,
    )
    graph = HnswGraph.build(vectors[permutation], links, beam)
    return pa.table(
        {
            "dimensions": pa.array([vectors.shape[1]], pa.int32()),
            "vec_ids": [node_id_pairs[:, 1].copy()],
            "copies": [np.bincount(node_id_pairs[:, 0])],
            "vectors": [vectors[permutation].astype("<f8").tobytes()],
            "neighbours": [
                b"".join(layer.astype("<i4").tobytes() for layer in graph.layers)
            ],
        }
    )


def build_index(
    vectors_df: DataFrame,
    links: int = 16,
    beam: int = 64,
    shard_vectors: int = VECTORS_PER_SHARD,
) -> VectorIndex:
    """Index the valid rows of ``vectors_df`` (``vec_id``, ``embedding``), with separate shards per dimensionality.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros, or contains a null or
    non-finite value. Duplicate rows are indexed once. ``links`` is the number of neighbours per node, and ``beam``
    is the beam width used to find them. Shards of very high-dimensional vectors hold fewer than ``shard_vectors``.
    """
    valid_df = _filter_valid_vectors(vectors_df).withColumn(
        "dimensions", size("vector")
    )
    shard_capacity = least(
        lit(shard_vectors), ceil(MAX_SHARD_ELEMENTS / col("dimensions"))
    )
    with materialized(
        valid_df.groupBy("dimensions").agg(
            ceil(F.count("*") / shard_capacity).alias("shards")
        )
    ) as counts_df:
        sharded_df = lookup_join(valid_df, counts_df, ["dimensions"]).withColumn(
            "shard", pmod(xxhash64("vec_id"), "shards")
        )
        grouped = sharded_df.groupBy("dimensions", "shard")
        index_df = grouped.applyInArrow(
            lambda table: _build_shard_row(table, links, max(beam, links)),
            _SHARD_SCHEMA,
        )
        return VectorIndex(*materialize_counting(index_df, F.count("*")), links)


class _Shard:
    def __init__(self, row: pa.StructScalar, links: int):
        self.vectors = np.frombuffer(row["vectors"].as_py(), "<f8").reshape(
            -1, row["dimensions"].as_py()
        )
        self.vec_ids = row["vec_ids"].values.to_numpy()
        self.offsets = lengths_to_offsets(row["copies"].values.to_numpy())
        self.graph = HnswGraph.unlinked(self.vectors, links)
        neighbours = np.frombuffer(row["neighbours"].as_py(), "<i4")
        for layer, start in zip(
            self.graph.layers,
            lengths_to_offsets([layer.size for layer in self.graph.layers]),
        ):
            layer[:] = neighbours[start : start + layer.size].reshape(layer.shape)

    def scanned(self, queries: np.ndarray, count: int) -> np.ndarray:
        """Return each query's exact top ``count`` nodes by brute-force scan, breaking ties by smaller id."""
        id_order = np.argsort(self.vec_ids[self.offsets[:-1]])
        return id_order[
            np.argsort(-(queries @ self.vectors.T)[:, id_order], axis=1, kind="stable")[
                :, :count
            ]
        ]

    def sufficient_beam(
        self, sample_queries: np.ndarray, count: int, beam: int, min_recall: float
    ) -> int | None:
        """Double ``beam`` until recall on the sample reaches ``min_recall``. Return None if an exact scan is needed."""
        ground_truth = self.scanned(sample_queries, count)
        while (
            np.mean(
                list(
                    map(np.isin, ground_truth, self.graph.search(sample_queries, beam))
                )
            )
            < min_recall
        ):
            if beam >= len(self.vectors):
                return None
            beam *= 2
        return beam

    def best(
        self, queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Rescore the candidate nodes against the original vectors and return each query's top ``k`` rows."""
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        nodes = candidates[query_idx, candidate_idx]
        scores = (queries[query_idx] * self.vectors[nodes]).sum(axis=1)
        # Ties go to smaller ids, so only a node's first k + 1 ids are needed (one may be the query's own id).
        id_counts = np.minimum(np.diff(self.offsets)[nodes], k + 1)
        query_idx = np.repeat(query_idx, id_counts)
        scores = np.repeat(scores, id_counts)
        ids = self.vec_ids[concat_ranges(self.offsets[nodes], id_counts)]
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != query_ids[query_idx[order]]]
        starts = run_offsets(query_idx[order])
        order = order[
            np.arange(len(order)) - starts[offsets_to_row_indices(starts)] < k
        ]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[order]],
                "vec_id": ids[order],
                "score": scores[order],
            }
        )


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    block: pa.Table,
    links: int,
    k: int,
    beam: int,
    min_recall: float,
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_struct_array()):
        query_table = block.filter(
            pc.equal(pc.list_value_length(block["vector"]), row["dimensions"])
        )
        if not query_table.num_rows:
            continue
        shard = _Shard(row, links)
        queries = _to_matrix(query_table)
        query_ids = query_table["vec_id"].to_numpy()
        sample_queries = queries[np.argsort(mix64(query_ids))[:TRIAL_QUERIES]]
        tuned_beam = (
            shard.sufficient_beam(sample_queries, k + 1, beam, min_recall)
            if min_recall < 1
            else None
        )
        batch_size = max(
            1,
            _RESCORE_BATCH_ELEMENTS
            // max((tuned_beam or k + 1) * queries.shape[1], len(shard.vectors)),
        )
        for start in range(0, len(queries), batch_size):
            query_batch = queries[start : start + batch_size]
            candidates = (
                shard.graph.search(query_batch, tuned_beam)
                if tuned_beam
                else shard.scanned(query_batch, k + 1)
            )
            yield shard.best(
                query_batch, query_ids[start : start + batch_size], candidates, k
            )


def nearest_neighbours(
    index: VectorIndex,
    queries_df: DataFrame,
    k: int = 20,
    beam: int = 160,
    min_recall: float = 0.95,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    ``queries_df`` has ``vec_id`` and ``embedding``. Invalid queries are skipped as in :func:`build_index`, and
    duplicate ids are resolved by keeping the greatest vector. A query is compared only with vectors of the same
    dimension and never matches its own id. The score is the double-precision inner product, and ties go to the
    smaller id.

    Each shard estimates its recall against an exact scan on ``TRIAL_QUERIES`` queries per block, and doubles
    ``beam`` until recall reaches ``min_recall``. A ``min_recall`` of 1 forces an exact scan for every query.
    """
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "vec_id"))
        .alias("rank")
    )
    search_params = {
        "links": index.links,
        "k": k,
        "beam": max(beam, k + 1),
        "min_recall": min_recall,
    }
    ranked_dfs = []
    deduplicated_df = (
        _filter_valid_vectors(queries_df)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    for block in iter_query_blocks(
        deduplicated_df, "vec_id", 8 * size("vector") + 16, block_bytes
    ):
        search = partial(_search_shards, block=block, **search_params)
        candidates_df = index.shards.mapInArrow(
            search, "query_id long, vec_id long, score double"
        )
        ranked_dfs.append(
            materialize(
                candidates_df.select("query_id", rank, "vec_id", "score").filter(
                    col("rank") <= k
                )
            )
        )
    return union_all(ranked_dfs)
