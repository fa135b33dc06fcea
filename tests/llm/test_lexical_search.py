"""Test BM25 search against brute-force scoring, and the k2-treap against a dense matrix. All texts are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from lakeward.frames import create_local_df
from lakeward.llm import k2_treap
from lakeward.llm.k2_treap import QueryBatch, K2Treap, top_k_columns
from lakeward.llm.lexical_search import (
    Bm25Params,
    build_lexical_index,
    open_lexical_index,
    search_index,
)
from lakeward.llm.queries import benchmark_matches
from lakeward.llm.queries_sql import BEST_DOCUMENTS_PER_ITEM
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_reference_ranking(
    docs, items, k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text)))
        for doc_id, text in docs
        if doc_id is not None and terms(text)
    ]
    total_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(term_freqs) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    ranking = []
    for item_id in {item_id for item_id, _ in items} - {None}:
        query_terms, scored = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in terms(text)
        }, []
        for doc_id, tf in term_freqs:
            length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
            term_scores = (
                idf[term] * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
                for term in query_terms & tf.keys()
            )
            scored.append((-sum(term_scores), doc_id))
        top_k = [entry for entry in sorted(scored)[:k] if entry[0]]
        ranking += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, start=1)
        ]
    return sorted(ranking)


def build_treap(matrix: np.ndarray) -> K2Treap:
    rows, columns = np.nonzero(matrix)
    return K2Treap.from_bytes(
        K2Treap.build(rows, columns, matrix[rows, columns]).to_bytes()
    )


def build_queries(weights: np.ndarray) -> QueryBatch:
    query_ids, rows = np.nonzero(weights)
    return QueryBatch(query_ids, rows, weights[query_ids, rows])


@pytest.mark.parametrize("seed", range(60))
def test_top_k_columns_match_dense_matrix_product(seed):
    rng = np.random.default_rng(seed)
    height, width = rng.choice([1, 2, 3, 17, 64, 300], 2)
    matrix = rng.integers(1, rng.choice([2, 4, 10**6]), (height, width))
    matrix *= rng.random(matrix.shape) < rng.random()
    matrix[-1, -1] = 1
    weights = rng.integers(0, 4, (7, height)) * (rng.random((7, height)) < 0.3)
    k = rng.choice([1, 5, 500])
    min_scores = np.maximum(
        1, rng.choice([0, 1], 7) * np.median(weights @ matrix, axis=1).astype(int)
    )
    expected = [
        [query_id, scores[column], column]
        for query_id, scores in enumerate(weights @ matrix)
        for column in np.argsort(-scores, kind="stable")[:k]
        if scores[column] >= min_scores[query_id]
    ]
    assert (
        top_k_columns(
            build_treap(matrix), build_queries(weights), k, min_scores
        ).T.tolist()
        == expected
    )


def test_treap_prunes_most_ranges_and_serializes_compactly(monkeypatch):
    matrix = np.random.default_rng(1).integers(0, 5, (64, 4096))
    expanded_counts = []
    original_halves = k2_treap._TopKTraversal.halves
    matrix[:, 1234] = 1000
    monkeypatch.setattr(
        k2_treap._TopKTraversal,
        "halves",
        lambda *args: expanded_counts.append(args[1].shape[1])
        or original_halves(*args),
    )
    actual = top_k_columns(
        build_treap(matrix), build_queries(np.ones((1, 64), int)), 1, np.ones(1, int)
    )
    assert actual.T.tolist() == [[0, 64_000, 1234]] and sum(expanded_counts) == 12
    assert len(build_treap(matrix).to_bytes()) < 2 * np.count_nonzero(matrix)


def corpus() -> list[tuple]:
    rng = random.Random(1)
    common_words = "the The THE of é É x1 under_score it's".split()
    texts = [
        " ".join(
            [
                *rng.choices(common_words, k=rng.randrange(9)),
                generate_text(n % 40, n % 13),
            ]
        )
        for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "?!",
        *["a tie, of copies"] * 70,
        generate_text(7, 30_000),
    ]
    ids = rng.sample(range(-100, 10**12), len(texts))
    return [*zip(ids, texts), (ids[5], texts[5]), (None, "of no id")]


QUERY_ITEMS = [
    *enumerate(
        [
            *EDGE_CASE_TEXTS,
            "copies",
            "OF of, the-é",
            "unknown",
            "score s",
            generate_text(7, 20),
            generate_text(7, 5000),
        ]
    ),
    *[(-1, "x1"), (-1, "x1"), (-1, "É"), (None, "the")],
]


@pytest.mark.parametrize(
    ("k", "scoring", "shard_bytes", "block_bytes"),
    [(50, Bm25Params(), 2**23, 2**22), (3, Bm25Params(12, 75), 700, 3000)],
)
def test_ranking_matches_brute_force_scoring(
    spark, k, scoring, shard_bytes, block_bytes
):
    index = build_lexical_index(
        add_conflicting_columns(documents(spark, corpus()), "terms"),
        scoring,
        shard_bytes,
    )
    items = add_conflicting_columns(
        create_local_df(spark, QUERY_ITEMS, ITEMS_SCHEMA), "doc_id", "rank", "block"
    )
    expected = compute_reference_ranking(
        corpus(), QUERY_ITEMS, k, scoring.k1_tenths, scoring.b_percent
    )
    assert (
        sorted(map(tuple, search_index(index, items, k, block_bytes).collect()))
        == expected
    )


def test_saved_index_loads_in_new_session_and_cannot_be_overwritten(spark, tmp_path):
    path = str(tmp_path / "index")
    new_session = spark.newSession()
    with pytest.raises(FileNotFoundError):
        open_lexical_index(spark, path)
    build_lexical_index(documents(spark, corpus()), path=path)
    with pytest.raises(AnalysisException):
        build_lexical_index(documents(spark, []), path=path)
    ranking = search_index(
        open_lexical_index(new_session, path),
        create_local_df(new_session, QUERY_ITEMS, ITEMS_SCHEMA),
        k=5,
    )
    assert sorted(map(tuple, ranking.collect())) == compute_reference_ranking(
        corpus(), QUERY_ITEMS, 5
    )


def test_term_in_nearly_all_documents_scores_zero(spark):
    index = build_lexical_index(
        documents(spark, [(n, "all" if n else "all one") for n in range(1200)])
    )
    assert [
        row.doc_id
        for row in search_index(
            index, create_local_df(spark, [(1, "all one")], ITEMS_SCHEMA)
        ).collect()
    ] == [0]


@pytest.mark.parametrize(
    ("docs", "items"),
    [([], QUERY_ITEMS), ([(1, None), (2, "!")], QUERY_ITEMS), ([(1, "one")], [])],
)
def test_ranking_is_empty_without_terms_or_items(spark, docs, items):
    ranking = search_index(
        build_lexical_index(documents(spark, docs)),
        create_local_df(spark, items, ITEMS_SCHEMA),
    )
    assert (ranking.columns, ranking.count()) == (
        ["item_id", "rank", "doc_id", "score"],
        0,
    )


def test_report_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        benchmark_matches(spark, sample_dir), BEST_DOCUMENTS_PER_ITEM, sample_dir
    )
