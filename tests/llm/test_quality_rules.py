"""Tests for base quality counts against reference SQL, and for compression bands on synthetic low-quality text."""

import base64
import random
from collections import Counter

from pyspark.sql.functions import col

from lakeward.llm.quality_rules import with_quality_rules
from lakeward.llm.queries import quality_verdicts
from lakeward.llm.queries_sql import WORD_AND_REPETITION_COUNTS
from lakeward.sources.tables import read_table
from tests.comparing import assert_matches_sql, rows_of
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
    words,
)


def generate_base64_text(num_bytes: int) -> str:
    return base64.encodebytes(random.Random(num_bytes).randbytes(num_bytes)).decode()


def test_counts_match_reference_sql(spark, corpus_dir):
    report_df = quality_verdicts(spark, corpus_dir)
    assert_matches_sql(
        report_df,
        WORD_AND_REPETITION_COUNTS,
        corpus_dir,
        ignoring=["kept", "compression_ratio", "band"],
    )


def test_compression_bands_reject_low_quality_text_missed_by_base_rules(spark):
    repetitive_text = "\n".join(
        f"consult illustrated catalogue number {n}" for n in range(300)
    )
    expected = {
        generate_text(1, 12): "within",
        generate_text(2, 400): "within",
        generate_text(3, 200_000): "within",
        repetitive_text: "repetitive",
        generate_base64_text(3000): "incompressible",
        f"{repetitive_text[:6000]}\n{generate_base64_text(4500)}": "bad_chunks",
    }
    actual = collect_by_doc_id(
        with_quality_rules(
            add_conflicting_columns(documents(spark, enumerate(expected)), "band")
        )
    )
    assert not any(row.base_failed for row in actual.values())
    assert [(actual[n].band, actual[n].kept) for n in sorted(actual)] == [
        (b, b == "within") for b in expected.values()
    ]


def test_quality_rules_handle_null_empty_and_duplicate_input(spark):
    result_df = with_quality_rules(documents(spark, [(None, None), (1, ""), (1, "")]))
    assert (
        rows_of(result_df.select("n_words", "compression_ratio", "kept"))
        == [(0, 1.0, False)] * 3
    )
    assert with_quality_rules(documents(spark, [])).collect() == []


def test_compression_bands_keep_documents_labelled_high_quality(spark, sample_dir):
    labels_df = read_table(spark, sample_dir, "labels")
    high_quality_df = (
        quality_verdicts(spark, sample_dir)
        .join(labels_df, "doc_id")
        .filter("quality = 1")
    )
    assert high_quality_df.filter(~col("base_failed") & ~col("kept")).isEmpty()


def test_counts_match_python_reference(spark, corpus_dir):
    for row in with_quality_rules(read_table(spark, corpus_dir, "documents")).collect():
        tokens, lines = words(row.text), [
            line for line in (row.text or "").split("\n") if words(line)
        ]
        ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
        ngram_counts = Counter(ngrams)
        repeated = {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (
            len(tokens),
            sum(map(len, tokens)),
            len(repeated),
        )
        assert row.n_symbols == sum(char in "#*$%&|<>" for char in row.text or "")
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.base_failed == (
            len(tokens) < 10 or 100 * len(repeated) > 20 * len(tokens)
        )
