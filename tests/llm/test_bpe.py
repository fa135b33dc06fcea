"""Test BPE encoding and decoding against the ``tokenizers`` library. All texts and small vocabularies are synthetic."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import ifnull, lit
from tokenizers import Tokenizer

from lakeward.frames import create_local_df
from lakeward.llm import bpe_model
from lakeward.llm.bpe import (
    DEFAULT_TOKENIZER,
    BpeCodec,
    load_codec,
    with_decoded_text,
    with_token_ids,
)
from lakeward.llm.bpe_model import TokenBatch
from lakeward.llm.pretokens import find_safe_split_points, split_words
from lakeward.llm.queries import token_round_trip
from lakeward.llm.texts import TextBatch
from lakeward.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
LIBRARY = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_TOKENIZER))
CODEC = load_codec()

TEXT_FRAGMENTS = [
    *" \n\t\r'sdtma1.!\x00\x1c\x85\xa0 　é東🙂²",
    "  ",
    "re",
    "ve",
    "ll",
    "'S",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS = st.one_of(
    st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)


def make_texts(texts) -> TextBatch:
    return TextBatch.of([text.encode() for text in texts])


def encode_to_token_ids(texts, codec: BpeCodec = CODEC) -> list[list[int]]:
    tokens = codec.encode(make_texts(texts))
    return [ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])]


def expected(texts, tokenizer: Tokenizer = LIBRARY) -> list[list[int]]:
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@settings(max_examples=600, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_reference_and_round_trips(texts):
    assert encode_to_token_ids(texts) == expected(texts)
    assert [
        text.decode() for text in CODEC.decode(CODEC.encode(make_texts(texts)))
    ] == texts


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 20))
def test_chunked_encoding_matches_reference_and_round_trips(texts, chunk_size):
    tokens = CODEC.encode(make_texts(texts), chunk_size)
    assert [
        ids.tolist() for ids in np.split(tokens.ids, tokens.offsets[1:-1])
    ] == expected(texts)
    assert [text.decode() for text in CODEC.decode(tokens, chunk_size)] == texts


@pytest.mark.parametrize("unit", ["a ", "Zm9v+", "東京。"])
def test_long_texts_of_short_words_split_evenly_with_or_without_whitespace(unit):
    data = make_texts([unit * 5000]).data
    assert np.diff([0, *find_safe_split_points(data, 1000), len(data)]).max() < 1020


def test_character_classes_match_reference_pre_tokenizer():
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!" for code_point in code_points
    )
    pretokens = LIBRARY.pre_tokenizer.pre_tokenize_str(text)
    assert split_words(make_texts([text])).lengths.tolist() == [
        len(pretoken) for pretoken, _ in pretokens
    ]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 50_300))))
def test_decoding_arbitrary_ids_matches_reference(ids):
    (text,) = CODEC.decode(TokenBatch(np.array(ids, np.int32), np.array([0, len(ids)])))
    assert text.decode() == LIBRARY.decode(ids, skip_special_tokens=False)


def test_speculation_rejects_exactly_the_words_where_longest_match_is_wrong():
    words = sorted(
        {f" {word}" for word in generate_text(1, 4000).split()} | {"x", " the"}
    )
    candidates, failed_indices = CODEC.model.speculate(make_texts(words))
    candidate_ids = [
        ids.tolist() for ids in np.split(candidates.ids, candidates.offsets[1:-1])
    ]
    assert failed_indices.tolist() == [
        i
        for i, expected_ids in enumerate(expected(words))
        if candidate_ids[i] != expected_ids
    ]
    assert 0 < len(failed_indices) < len(words)


@pytest.mark.parametrize("seed", range(40))
def test_handles_unreachable_tokens_and_out_of_order_merges(seed, monkeypatch):
    monkeypatch.setattr(bpe_model, "LONG_WORD_BLOCK", 37)
    rng = random.Random(seed)
    config = json.loads((TOKENIZER_DIR / DEFAULT_TOKENIZER).read_text(encoding="utf-8"))
    vocabulary = dict(list(config["model"]["vocab"].items())[:256])
    tokens = ["a", "b"]
    merges = []
    for _ in range(30):
        merges.append(
            rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        )
        tokens.append("".join(merges[-1]))
        vocabulary.setdefault(tokens[-1], len(vocabulary))
    if seed % 2:
        rng.shuffle(merges)
    config |= {
        "added_tokens": [],
        "model": config["model"] | {"vocab": vocabulary, "merges": merges},
    }
    texts = [
        *tokens,
        "a" * 301,
        *("".join(rng.choices("ab", k=size)) for size in [*range(40)] * 4 + [500] * 5),
    ]
    assert encode_to_token_ids(texts, BpeCodec.of(config)) == expected(
        texts, Tokenizer.from_str(json.dumps(config))
    )


def test_encodes_words_longer_than_block_size():
    letters = "".join(random.Random(1).choices("etaoinshr東", k=150_000))
    texts = [
        letters,
        " " + "a" * 300_001,
        "=" * 200_003,
        " " * 70_000 + "x",
        "0123456789" * 9000,
    ]
    assert encode_to_token_ids(texts) == expected(texts)


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="no normalizer"):
        load_codec(str(TOKENIZER_DIR / "word_bpe_49k.json"))


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_packed_and_unpacked(spark, packed):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a<|endoftext|> b"]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(
        documents(spark, rows), "ids", "n_tokens", "decoded_text"
    )
    decoded_rows = with_decoded_text(
        with_token_ids(docs, CODEC, packed), CODEC
    ).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        ids = np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids
        assert [ids] == expected([row.text or ""])
        assert (row.n_tokens, row.decoded_text, row["a.b"]) == (
            len(ids),
            row.text or "",
            "unrelated",
        )
    assert with_decoded_text(
        with_token_ids(documents(spark, []), CODEC, packed), CODEC
    ).isEmpty()


def test_skips_null_and_unknown_ids_and_replaces_invalid_utf8(spark):
    tokens_df = create_local_df(
        spark,
        [(0, None), (1, []), (2, [64, None, -5, 10**6, 65])],
        "doc_id long, tokens array<int>",
    )
    decoded = collect_by_doc_id(with_decoded_text(tokens_df, CODEC, "tokens"))
    assert [decoded[doc_id].decoded_text for doc_id in range(3)] == ["", "", "ab"]
    corrupted_df = spark.range(1).select(
        lit(b"a\xff\xe2\x82").cast("string").alias("text")
    )
    assert [with_token_ids(corrupted_df, CODEC).select("ids").first().ids] == expected(
        ["a��"]
    )


def test_report_checksums_match_reference(spark, corpus_dir):
    report = collect_by_doc_id(token_round_trip(spark, corpus_dir))
    texts = dict(
        read_table(spark, corpus_dir, "documents")
        .select("doc_id", ifnull("text", lit("")))
        .collect()
    )
    assert report.keys() == texts.keys()
    for doc_id, ids in zip(texts, expected(texts.values())):
        payloads = (
            np.array(ids, "<u4").tobytes(),
            LIBRARY.decode(ids, skip_special_tokens=False).encode(),
        )
        assert report[doc_id] == (
            doc_id,
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )
