"""Test source mix targets against exact fractions, and check that the schedule interleaves sources evenly."""

from collections import Counter
from fractions import Fraction

import pytest

from lakeward.frames import create_local_df
from lakeward.llm.mixing import plan_source_mix, apply_source_mix
from lakeward.llm.queries import source_mix
from lakeward.sources.tables import read_table
from tests.comparing import rows_of
from tests.llm.corpora import add_conflicting_columns, words

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[n % 3] for n, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(sizes.values()) - sum(
            capped_targets.values()
        )
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source in allocations if allocations[source] > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | allocations
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_every_source_meets_its_target(spark, corpus_dir):
    docs = {
        row.doc_id: row for row in read_table(spark, corpus_dir, "documents").collect()
    }
    sizes, sampled_words = Counter(), Counter()
    for row in docs.values():
        sizes[row.source] += len(words(row.text))
    expected = targets(sizes)
    report = source_mix(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(docs)
    for row in report:
        assert (row.size, row.source_size) == (
            len(words(docs[row.doc_id].text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(float(expected[row.source]))
        assert row.size * (row.target >= row.source_size) <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5
        for source, target in expected.items()
    )


def test_mix_is_deterministic_and_every_prefix_approximates_weights(spark):
    rows = [
        (n, "w " * (1 + n % 37), ("hot", "hot", "b", "c", None)[n % 5])
        for n in range(1500)
    ]
    weights = {"hot": 5.0, "b": 2.0, None: 1.0, "absent": 9.0}
    weights_df = create_local_df(spark, weights.items(), "source string, weight double")
    docs = add_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), "weight", "source_key"
    )
    mixes = [
        plan_source_mix(docs.repartition(n), weights_df, 0.8, 2, block_words=16)
        for n in (2, 5)
    ]
    first_run_df, second_run_df = (mix.pieces.drop("row") for mix in mixes)
    pieces = first_run_df.orderBy("slot", "offset").collect()
    assert sorted(map(tuple, pieces)) == sorted(map(tuple, second_run_df.collect()))

    sampled_words = Counter()
    slot_sizes = Counter()
    shares = {"hot": 5 / 8, "b": 2 / 8, "c": 0, None: 1 / 8}
    for piece in pieces:
        assert piece.offset == slot_sizes[piece.slot]
        slot_sizes[piece.slot] += piece.words
        sampled_words[rows[piece.doc_id][2]] += piece.words
        assert all(
            abs(sampled_words[source] - share * sampled_words.total()) < 4 * 16
            for source, share in shares.items()
        )
    assert sum(size != 16 for size in slot_sizes.values()) <= 3


def test_apply_mix_repeats_upsampled_documents(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, None, "x"),
        (None, "no id", "x"),
        (3, "c", None),
    ]
    docs = add_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA), "epochs", "document", "col"
    )
    mixed_df = apply_source_mix(docs, plan_source_mix(docs, [1], share=9, max_uses=2))
    assert (mixed_df.columns, rows_of(mixed_df.select("doc_id"))) == (
        docs.columns,
        [(1,)] * 4 + [(3,)] * 2,
    )


def test_empty_input(spark):
    assert (
        plan_source_mix(create_local_df(spark, [], DOCUMENTS_SCHEMA), [1])
        .usage()
        .collect()
        == []
    )


def compute_reference_schedule(block_counts: dict[str, int]) -> dict[str, list[int]]:
    """Map each source to the slots whose van der Corput point falls in its cumulative weight interval."""
    block_sources = [
        source for source, count in sorted(block_counts.items()) for _ in range(count)
    ]
    bits = len(block_sources).bit_length()
    slots = {source: [] for source in block_counts}
    for slot in range(2**bits):
        if (point := int(f"{slot:0{bits}b}"[::-1], 2)) < len(block_sources):
            slots[block_sources[point]].append(slot)
    return slots


def test_slots_and_document_order_match_reference_schedule(spark):
    """Each document fills one block, so the mix samples 30, 10 and 20 blocks from the three sources."""
    docs = create_local_df(
        spark, [(n, "w w w w", "abc"[n % 3]) for n in range(60)], DOCUMENTS_SCHEMA
    )
    mix = plan_source_mix(docs, [3, 1, 2], share=1, max_uses=2, block_words=4)
    assignments = sorted(
        (slot, row.source, row.doc_id)
        for row in mix.usage().collect()
        for slot in row.slots
    )
    actual = {
        source: [slot for slot, slot_source, _ in assignments if slot_source == source]
        for source in "abc"
    }
    assert actual == compute_reference_schedule({"a": 30, "b": 10, "c": 20})
    assert [row.doc_id for row in apply_source_mix(docs, mix).collect()] == [
        doc_id for _, _, doc_id in assignments
    ]
