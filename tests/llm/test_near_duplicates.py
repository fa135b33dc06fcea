"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from lakeward.frames import create_local_df
from lakeward.llm import components
from lakeward.llm.minhash import LshForest
from lakeward.llm.near_duplicates import (
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from lakeward.llm.queries import near_duplicate_components
from lakeward.llm.texts import TextBatch
from lakeward.sources.tables import read_table
from lakeward.workspace import materialize
from tests.conftest import LARGE_DATA_CONFIG, session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def shingles(text):
    tokens = words(ascii_lower(text))
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for i, doc_shingles in enumerate(shingle_sets):
        for j, overlap in Counter(
            j for shingle in doc_shingles for j in inverted_index[shingle]
        ).items():
            if 100 * overlap >= 75 * (
                len(doc_shingles) + len(shingle_sets[j]) - overlap
            ):
                merged_group = groups[rows[i][0]] | groups[rows[j][0]]
                groups.update(dict.fromkeys(merged_group, merged_group))
        for shingle in doc_shingles:
            inverted_index[shingle].append(i)
    group_ids = {doc_id: min(members) for doc_id, members in groups.items()}
    return sorted(
        (doc_id, len(doc_shingles), group_ids[doc_id], group_ids[doc_id] == doc_id)
        for (doc_id, _), doc_shingles in zip(rows, shingle_sets)
    )


def mutate_text(text, n_edits, seed):
    rng, tokens = random.Random(seed), text.split()
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"edit{seed}"
    return " ".join(tokens)


def test_minhash_signatures_estimate_jaccard_similarity():
    pairs = [
        (generate_text(n, 204), mutate_text(generate_text(n, 204), 1 + n % 12, n))
        for n in range(60)
    ]
    for original, mutated in pairs:
        signatures = LshForest(trees=128).sketches(
            TextBatch.of([original.encode(), mutated.encode()])
        )["signature"]
        estimate = np.equal(
            *(np.frombuffer(signature, np.uint16) for signature in signatures)
        ).mean()
        assert (
            abs(
                estimate
                - len(shingles(original) & shingles(mutated))
                / len(shingles(original) | shingles(mutated))
            )
            < 0.09
        )


def test_synthetic_groups_and_edge_case_rows_match_brute_force(spark):
    chain_words = generate_text(1, 400).split()
    boundary_words = generate_text(2, 104).split()
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords",
        *(" ".join(chain_words[start : start + 150]) for start in range(0, 240, 15)),
        *(" ".join(boundary_words[:count]) for count in (104, 79)),
        *(" ".join(generate_text(6, 104).split()[:count]) for count in (104, 78)),
        *(mutate_text(generate_text(4, 150), n % 5, n) for n in range(60)),
        long_text,
        mutate_text(long_text, 50, 1),
        long_text[: len(long_text) // 2],
    ]
    ids = random.Random(0).sample(range(-500, 500), len(texts))
    rows = [
        *zip(ids, texts),
        (600, generate_text(5, 40)),
        (600, generate_text(5, 40)),
        (601, generate_text(7, 40)),
        (601, generate_text(5, 40)),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*rows, (None, long_text)]), "n_shingles", "source", "target"
    )
    assert sorted(
        map(tuple, find_near_duplicate_groups(docs).collect())
    ) == brute_force_near_duplicates(rows)


def test_exact_matching_finds_pairs_missed_by_lsh_in_dense_cluster(spark, as_if_large):
    """All documents share a passage, so one or two unique words decide whether a pair meets the similarity threshold."""
    passage = generate_text(1, 124)
    rng = random.Random(1)
    suffix_lengths = [9, *(rng.randint(26, 36) for _ in range(150))]
    rows = [
        (n, f"{passage} {generate_text(100 + n, length)}")
        for n, length in enumerate(reversed(suffix_lengths))
    ]
    expected = brute_force_near_duplicates(rows)
    assert 20 < len({row[2] for row in expected}) < 130
    assert (
        sorted(map(tuple, find_near_duplicate_groups(documents(spark, rows)).collect()))
        == expected
    )


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_CONFIG], ids=["one task", "many tasks"]
)
def test_long_chains_and_star_each_form_one_component_regardless_of_partitioning(
    spark, monkeypatch, settings
):
    if settings:
        monkeypatch.setattr(components, "TASK_BYTES", 2**11)
    shuffled = random.Random(2).sample(range(3000), 3000)
    ascending = range(5000, 6000)
    edges = [
        *pairwise(shuffled),
        *pairwise(ascending),
        *((9999, leaf) for leaf in range(7000, 9000)),
        (-1, -2),
    ]
    expected = {-1: -2, -2: -2} | dict.fromkeys(shuffled, 0)
    expected |= dict.fromkeys(ascending, 5000) | dict.fromkeys(
        [*range(7000, 9000), 9999], 7000
    )
    with session_settings(spark, settings):
        components_df = components.connected_components(
            create_local_df(spark, edges, "source long, target long"), materialize
        )
    assert dict(components_df.collect()) == expected


def test_keeps_one_row_per_group(spark):
    rows = [
        (3, generate_text(1, 90)),
        (2, mutate_text(generate_text(1, 90), 1, 0)),
        (4, None),
        (5, None),
        (6, "x"),
        (6, "x"),
    ]
    docs = add_conflicting_columns(documents(spark, rows), "place")
    deduped_df = remove_near_duplicates(docs)
    assert (deduped_df.columns, sorted(row.doc_id for row in deduped_df.collect())) == (
        docs.columns,
        [2, 4, 5, 6],
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row)
        for row in read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    assert sorted(
        map(tuple, near_duplicate_components(spark, sample_dir).collect())
    ) == brute_force_near_duplicates(rows)
