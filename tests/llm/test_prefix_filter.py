"""Tests that the prefix filter has no false negatives and scales roughly linearly on synthetic templated pages."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lakeward.llm import prefix_filter
from lakeward.llm.minhash import LshForest
from lakeward.llm.prefix_filter import (
    can_be_smaller_set,
    build_prefix_postings,
    find_prefix_candidates,
    shingle_sets,
)
from lakeward.workspace import scratch_tables
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.llm.test_near_duplicates import shingles


def generate_templated_pages(num_pages: int, slots: int, values: int) -> list[str]:
    """Generate pages from a template of ``slots`` sentences, each ending in a random choice of ``values`` words."""
    rng = random.Random(slots)
    sentences = [generate_text(slot, 9) for slot in range(slots)]
    return [
        " ".join(f"{sentence} value{rng.randrange(values)}" for sentence in sentences)
        for _ in range(num_pages)
    ]


def count_candidate_pairs(spark, pages: list[str]) -> int:
    """Count the row pairs that match on the join key, before any other join predicates are applied."""
    docs_df = documents(spark, list(enumerate(pages))).withColumn(
        "group", col("doc_id")
    )
    with scratch_tables(spark) as store:
        postings_df = build_prefix_postings(
            shingle_sets(docs_df, LshForest(), store), 75, store
        )
        counts_df = postings_df.groupBy("key").agg(
            (count("*") * count_if(can_be_smaller_set(75))).alias("pairs")
        )
        return counts_df.agg(F.sum("pairs")).first()[0]


def test_candidate_pair_count_scales_roughly_linearly(spark):
    pages = generate_templated_pages(2000, slots=20, values=10)
    assert count_candidate_pairs(spark, pages) <= 6 * count_candidate_pairs(
        spark, pages[:500]
    )


@pytest.mark.parametrize(
    "pairs_per_row",
    [prefix_filter.PAIRS_PER_ROW, 0],
    ids=["where it pays", "wherever it helps"],
)
def test_extended_keys_find_all_similar_pairs_across_groups(
    spark, monkeypatch, pairs_per_row
):
    """Pages are truncated to varying lengths so that some contain others and many pairs are near the threshold."""
    monkeypatch.setattr(prefix_filter, "PAIRS_PER_ROW", pairs_per_row)
    monkeypatch.setattr(prefix_filter, "MIN_PAIRS", 0)
    rng = random.Random(1)
    full_pages = generate_templated_pages(700, slots=8, values=5)
    pages = [
        " ".join(page.split()[: rng.choice([80, 80, rng.randint(55, 80)])])
        for page in full_pages
    ]
    rows = list(enumerate([*pages, *pages[:5], *EDGE_CASE_TEXTS]))
    doc_shingles = [shingles(text) for _, text in rows]
    expected_pairs = {
        (i, j)
        for i, j in combinations(range(len(rows)), 2)
        if i % 500 != j % 500
        and 100 * len(doc_shingles[i] & doc_shingles[j])
        >= 75 * len(doc_shingles[i] | doc_shingles[j])
        > 0
    }
    docs_df = documents(spark, rows).withColumn("group", col("doc_id") % 500)
    with scratch_tables(spark) as store:
        candidates = {
            tuple(sorted(pair[:2]))
            for pair in find_prefix_candidates(docs_df, LshForest(), store).collect()
        }
    assert (
        len(expected_pairs) > 100
        and expected_pairs <= candidates
        and len(candidates) < 20 * len(expected_pairs)
    )
