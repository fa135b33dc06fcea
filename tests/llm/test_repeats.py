"""Tests for repeated substring removal against a brute-force sliding-window search."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeward.llm.fragments import fragment_texts, salt_fragments
from lakeward.llm.queries import repeated_passage_removal
from lakeward.llm.repeats import remove_repeated_substrings
from lakeward.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from lakeward.llm.texts import TextBatch
from lakeward.sources.tables import read_table
from tests.conftest import session_settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)


def brute_force_remove_repeats(rows, length, keep_first):
    """Return the removed spans and remaining bytes for each document ID."""
    texts = {
        doc_id: (text or "").encode()
        for doc_id, text in sorted(set(rows), key=lambda row: row[0])
    }
    window_counts = Counter(
        text[n : n + length]
        for text in texts.values()
        for n in range(len(text) - length + 1)
    )
    seen, results = set(), {}
    for doc_id, text in texts.items():
        removed_mask = np.zeros(len(text) + 2, bool)
        for n in range(len(text) - length + 1):
            window = text[n : n + length]
            if window_counts[window] > 1:
                removed_mask[n + 1 : n + 1 + length] |= window in seen or not keep_first
                seen.add(window)
        spans = np.flatnonzero(np.diff(removed_mask)).reshape(-1, 2).tolist()
        results[doc_id] = (
            spans,
            np.frombuffer(text, np.uint8)[~removed_mask[1:-1]].tobytes(),
        )
    return results


def assert_matches_brute_force(result_df, rows, length, keep_first):
    expected = brute_force_remove_repeats(rows, length, keep_first)
    actual = result_df.collect()
    assert len(actual) == len(rows)
    for row in actual:
        spans, kept_bytes = expected[row.doc_id]
        assert ([list(span) for span in row.removed], bytes(row.kept_bytes)) == (
            spans,
            kept_bytes,
        ), row.doc_id
        assert row.n_bytes - row.n_removed == len(kept_bytes)


@given(st.text("ab\0", min_size=1, max_size=40), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, depth):
    padded = text.encode() + b"\xff" * depth
    suffix_array, lcp = sort_suffixes(
        np.frombuffer(padded, np.uint8), np.arange(len(text)), depth
    )
    for start, actual in zip(suffix_array, longest_previous_factors(suffix_array, lcp)):
        match_lengths = [
            n
            for n in range(depth + 1)
            for i in range(start)
            if padded[i : i + n] == padded[start:][:n]
        ]
        assert actual == max(match_lengths, default=0)


@pytest.mark.parametrize("keep_first", [True, False])
def test_injected_repeats_and_edge_cases_match_brute_force(spark, keep_first):
    passage = generate_text(1, 80)
    at_threshold = generate_text(2, 60).encode().hex()[:200]
    below_threshold = generate_text(3, 60).encode().hex()[:199]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(10 + n, n)} {passage} {generate_text(50 + n, 30)}"
            for n in range(30)
        ),
        *(
            f"{prefix}{body}{suffix}"
            for body in (at_threshold, below_threshold)
            for prefix, suffix in ("<>", "[]")
        ),
        *[generate_text(4, 200)] * 5,
        f"{generate_text(5, 50)} {generate_text(6, 9)} {generate_text(5, 50)}",
        "xyz" * 300,
        generate_text(7, 20_000) + passage[:300],
        generate_text(8, 20)[:120],
        generate_text(8, 40)[120:240],
        generate_text(8, 40),
    ]
    rows = [*enumerate(texts), (900, generate_text(9, 90)), (900, generate_text(9, 90))]
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (None, generate_text(9, 90))]), "n_removed", "windows"
    )
    assert_matches_brute_force(
        remove_repeated_substrings(docs_df, 200, keep_first, max_bucket=3),
        rows,
        200,
        keep_first,
    )


@pytest.mark.parametrize(("length", "keep_first"), [(9, True), (14, False)])
def test_dense_overlapping_matches_in_oversized_buckets(
    spark, as_if_large, length, keep_first
):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("abé"[: 2 + keep_first], k=rng.randrange(120))))
        for n in range(120)
    ]
    result_df = remove_repeated_substrings(
        documents(spark, rows, 5), length, keep_first, max_bucket=4
    )
    assert_matches_brute_force(result_df, rows, length, keep_first)


def test_distinct_texts_with_same_id_are_processed_separately(spark):
    passage = generate_text(1, 60)
    result_df = remove_repeated_substrings(
        documents(
            spark, [(1, f"<{passage}>"), (1, generate_text(2, 90)), (2, passage)]
        ),
        keep_first=False,
    )
    assert sorted(bytes(row.kept_bytes) for row in result_df.collect()) == sorted(
        [b"", b"<>", generate_text(2, 90).encode()]
    )


def test_empty_input(spark):
    assert (
        remove_repeated_substrings(documents(spark, [])).select("n_removed").collect()
        == []
    )


def test_removal_report_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = [
        tuple(row)
        for row in read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    ]
    report = collect_by_doc_id(repeated_passage_removal(spark, sample_dir))
    for doc_id, (spans, kept_bytes) in brute_force_remove_repeats(
        rows, 200, keep_first=False
    ).items():
        row = report[doc_id]
        assert (row.n_spans, row.n_bytes - row.n_removed) == (
            len(spans),
            len(kept_bytes),
        )
        assert row.kept_sha256 == hashlib.sha256(kept_bytes).hexdigest()


def test_long_periodic_text_yields_few_fragments_and_one_removed_span(spark):
    texts = ["<" + " " * 2_500_000 + ">", "(" + "abc" * 400_000 + ")"]
    ids = pa.record_batch({"doc_id": [0, 1], "variant": [0, 0]})
    fragments = fragment_texts(
        ids, TextBatch.of([text.encode() for text in texts]), 200
    )
    assert fragments.num_rows < 40 and sum(fragments["windows"].to_pylist()) == sum(
        len(text) - 199 for text in texts
    )
    deduped = collect_by_doc_id(
        remove_repeated_substrings(documents(spark, enumerate(texts))).drop("text")
    )
    assert [
        (bytes(deduped[n].kept_bytes), len(deduped[n].removed)) for n in (0, 1)
    ] == [(b"< >", 1), (b"(abc)", 1)]


@pytest.mark.parametrize("copies", [500, 8000])
def test_salting_common_footer_bounds_batch_size_and_leaves_two_fragments_unsalted(
    copies,
):
    footer = generate_text(1, 60).encode()[:200]
    ids = pa.record_batch(
        {
            "doc_id": np.random.default_rng(0).permutation(copies),
            "variant": np.zeros(copies, int),
        }
    )
    batches = fragment_texts(ids, TextBatch.of([footer] * copies), 200).to_batches(100)
    salted_batches = list(salt_fragments(batches))
    fragments = pa.concat_tables(salted_batches).to_pydict()
    assert max(map(len, salted_batches)) <= 100 and sorted(fragments["doc_id"]) == list(
        range(copies)
    )
    assert (
        Counter(fragments["lane"])[0] == 2
        and all(fragments["copied"])
        and not any(fragments["varied"])
    )
    assert [
        doc_id
        for doc_id, is_repeat in zip(fragments["doc_id"], fragments["later"])
        if not is_repeat
    ] == [0]


@pytest.mark.parametrize("keep_first", [True, False])
def test_finds_all_repeats_when_buckets_span_multiple_batches(spark, keep_first):
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(40))))
        for n in rng.sample(range(500), 80)
    ]
    rows += [
        *rows[:9],
        *((500 + n, f"{'xyz'[: n % 4]} the same footer") for n in range(40)),
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_brute_force(
            remove_repeated_substrings(documents(spark, rows), 12, keep_first),
            rows,
            12,
            keep_first,
        )
