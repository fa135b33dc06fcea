"""Tests that sequence packing round-trips exactly to the tokenizer's token IDs."""

import itertools
import os
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeward.llm.packing import (
    DEFAULT_TOKENIZER,
    hilbert_keys,
    pack_documents,
    assemble_sequences,
)
from lakeward.llm.queries import packed_pieces
from lakeward.llm.texts import TextBatch
from lakeward.llm.tokens import CachingTokenizer
from lakeward.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)

FRAGMENTS = [
    *" \t\n\r  　\x85\x1c.,!'’_09aZé東🙂",
    "  ",
    "'s",
    "'ll",
    " the",
    "ing",
    "<|endoftext|>",
]
TOPIC_VOCABULARIES = [
    "river boat fish net harbour sail tide shore wave anchor",
    "court judge law trial witness jury appeal verdict oath case",
    "oven flour bread salt butter dough sugar egg pan crust",
]


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Tokenizer.from_str(tokenizer_json), CachingTokenizer(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def assert_densely_packed(pieces, sequence_length):
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(position, sequence_length)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_tokenization_matches_full_text_tokenization(tokenizers, texts):
    reference, caching = tokenizers
    actual = caching.encode(TextBatch.of([text.encode() for text in texts]))
    assert [ids.tolist() for ids in actual] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packing_round_trips_edge_case_rows(spark, as_if_large, ids_of):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                generate_text(1, 5000),
                *(generate_text(n, n) for n in range(40)),
            ]
        )
    ]
    rows += [(99, "the same row twice")] * 2
    docs_df = add_conflicting_columns(
        documents(spark, [*rows, (None, "no id")]), "offset", "ids"
    )
    packed_df = pack_documents(docs_df, sequence_tokens=100)
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )
    assert_densely_packed(pieces, 100)

    reconstructed = []
    for piece in pieces:
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
    assert sorted(reconstructed) == sorted(
        (doc_id, len(ids_of(text)), ids_of(text)) for doc_id, text in rows
    )

    sequences = assemble_sequences(packed_df, 100).orderBy("sequence_id").collect()
    assert b"".join(row.ids[: 4 * row.n_tokens] for row in sequences) == b"".join(
        piece.ids for piece in pieces
    )


@pytest.mark.parametrize(
    ("text", "ids"), [("a a a", [64, 257, 257, 1]), ("a a", [64, 257, 1, 9, 9, 9])]
)
def test_short_sequence_is_padded_unless_length_is_power_of_two(spark, text, ids):
    (sequence,) = assemble_sequences(
        pack_documents(documents(spark, [(1, text)]), sequence_tokens=6), 6, 9
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == ids


def test_packing_clusters_documents_by_topic(spark):
    vocabularies = [text.split() for text in TOPIC_VOCABULARIES]
    rng = np.random.default_rng(0)
    rows = [(n, " ".join(rng.choice(vocabularies[n % 3], 60))) for n in range(150)]
    first_pieces = (
        pack_documents(documents(spark, rows))
        .filter("start = 0")
        .orderBy("sequence_id", "offset")
        .collect()
    )
    topic_changes = sum(
        prev.doc_id % 3 != curr.doc_id % 3
        for prev, curr in itertools.pairwise(first_pieces)
    )
    assert topic_changes < 25


def test_empty_input(spark):
    assert pack_documents(documents(spark, [])).collect() == []


def test_packing_report_matches_tokenizer_on_sample_data(spark, sample_dir, ids_of):
    pieces = packed_pieces(spark, sample_dir).collect()
    pieces_by_doc_id = defaultdict(list)
    assert_densely_packed(pieces, 2048)
    for piece in pieces:
        pieces_by_doc_id[piece.doc_id].append(piece)
    for row in read_table(spark, sample_dir, "documents").collect():
        ids, start = np.array(ids_of(row.text), "<u4"), 0
        for piece in sorted(pieces_by_doc_id[row.doc_id]):
            expected = (start, len(ids), zlib.crc32(ids[start : start + piece.length]))
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == expected
            start += piece.length
        assert start == len(ids)


def test_duplicate_documents_are_packed_into_different_sequences(spark):
    packed_df = pack_documents(
        documents(spark, [(n, generate_text(n, 10)) for n in range(60)] * 2),
        sequence_tokens=256,
    )
    assert packed_df.filter("start = 0").count() == 120
    assert (
        packed_df.groupBy("sequence_id", "doc_id").count().filter("count > 1").isEmpty()
    )
