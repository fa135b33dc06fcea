"""Tests for nearest neighbour search against brute-force pairwise inner products."""

import numpy as np
import pyarrow as pa
import pytest

from lakeward.frames import create_local_df
from lakeward.llm.hnsw import NO_NODE, HnswGraph
from lakeward.llm.queries import nearest_embeddings
from lakeward.llm.vector_search import build_index, nearest_neighbours
from lakeward.sources.tables import read_table
from tests.llm.corpora import add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(vectors: dict, query_id: int, k: int) -> list[tuple[int, float]]:
    candidate_ids = np.array(
        [vec_id for vec_id in vectors if vec_id != query_id], np.int64
    )
    scores = np.array(
        [np.dot(vectors[vec_id], vectors[query_id]) for vec_id in candidate_ids]
    )
    return [
        (candidate_ids[n], scores[n]) for n in np.lexsort((candidate_ids, -scores))[:k]
    ]


def compute_recall(result_df, vectors: dict, query_ids, k: int) -> float:
    """Return recall@k, also asserting that the result's ranks, ordering and scores are correct."""
    rows_by_query = {query_id: [] for query_id in query_ids}
    for row in sorted(result_df.collect()):
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), rel=1e-12
        )
        rows_by_query[row.query_id].append(row)
    hits = total = 0
    for query_id, rows in rows_by_query.items():
        expected_ids = {vec_id for vec_id, _ in brute_force_top_k(vectors, query_id, k)}
        assert [row.rank for row in rows] == list(range(1, len(expected_ids) + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits = hits + len(expected_ids & {row.vec_id for row in rows})
        total = total + len(expected_ids)
    return hits / total


def test_hnsw_graph_has_expected_layers_and_high_recall():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.5, 2, (3000, 1))
    graph = HnswGraph.build(vectors, links=12, beam=48)
    assert [layer.shape for layer in graph.layers] == [(3000, 24), (250, 12), (20, 12)]
    assert all(
        layer.max() < len(layer) and (layer[:, 0] != NO_NODE).all()
        for layer in graph.layers
    )
    queries = rng.normal(size=(100, 32))
    top_k = np.argsort(-queries @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(top_k, graph.search(queries, 64))
            ]
        )
        > 0.95
    )


def test_merges_shards_and_blocks_and_breaks_duplicate_vector_ties_by_id(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    vectors = {
        n: np.full(16, 0.5) if n % 3 == 0 else rng.normal(size=16) for n in range(1500)
    }
    df = create_local_df(
        spark, [(n, vector.tolist()) for n, vector in vectors.items()], VECTORS_SCHEMA
    )
    index = build_index(df, shard_vectors=400)
    assert (
        index.n_shards,
        index.shards.selectExpr("sum(size(vec_ids))").first()[0],
    ) == (4, 1500)
    result_df = nearest_neighbours(
        index, df.filter("vec_id % 50 = 0"), k=20, block_bytes=1500
    )
    assert compute_recall(result_df, vectors, range(0, 1500, 50), 20) > 0.99


def test_invalid_vectors_are_ignored(spark):
    valid = {1: [1.0, 0.0], 2: [1.0, 0.0], 3: [-1e150, 2.0], 4: [0.0, 1e-150]}
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*valid.items(), (1, valid[1]), (None, [1.0, 1.0]), *enumerate(invalid, 10)]
    df = add_conflicting_columns(
        create_local_df(spark, rows, VECTORS_SCHEMA), "vector", "shard", "rank"
    )
    assert (
        compute_recall(nearest_neighbours(build_index(df), df), valid, valid, 20) == 1
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    df = create_local_df(spark, rows, VECTORS_SCHEMA)
    assert nearest_neighbours(build_index(df), df).collect() == []


def test_recall_on_sample_data(spark, large_sample_dir):
    rows = read_table(spark, large_sample_dir, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(
            nearest_embeddings(spark, large_sample_dir), vectors, query_ids, 20
        )
        > 0.98
    )


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rng = np.random.default_rng(2)
    vectors = {n: rng.normal(size=(2, 5, 5, 5)[n % 4]) for n in range(120)}
    df = create_local_df(
        spark,
        [*((n, vector.tolist()) for n, vector in vectors.items()), (999, [1.0])],
        VECTORS_SCHEMA,
    )
    result_df = nearest_neighbours(build_index(df, shard_vectors=40), df)
    assert result_df.count() == 120 * 20
    for dimensions in (2, 5):
        subset = {
            n: vector for n, vector in vectors.items() if len(vector) == dimensions
        }
        assert (
            compute_recall(
                result_df.filter(result_df.query_id.isin(*subset)), subset, subset, 20
            )
            == 1
        )


@pytest.mark.parametrize("dimensions", [64, 256])
def test_beam_width_grows_to_meet_target_recall_on_full_random_shard(spark, dimensions):
    matrix = np.random.default_rng(3).normal(size=(16_000, dimensions))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    df = spark.createDataFrame(
        pa.table({"vec_id": np.arange(len(matrix)), "embedding": list(matrix)})
    )
    index = build_index(df)
    query_df = df.filter("vec_id % 160 = 0")
    query_ids = range(0, len(matrix), 160)
    assert index.n_shards == 1
    assert (
        compute_recall(
            nearest_neighbours(index, query_df), dict(enumerate(matrix)), query_ids, 20
        )
        >= 0.9
    )
    assert (
        compute_recall(
            nearest_neighbours(index, query_df, min_recall=1),
            dict(enumerate(matrix)),
            query_ids,
            20,
        )
        == 1
    )
