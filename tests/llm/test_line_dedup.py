"""Test line deduplication against reference SQL, with and without broadcasting the index."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import sha2

from lakeward.llm.line_dedup import build_line_index, dedup_lines
from lakeward.llm.perfect_hash import PerfectHash
from lakeward.llm.queries import shared_line_removal
from lakeward.llm.queries_sql import TEXTS_WITHOUT_SHARED_LINES
from lakeward.sources.tables import read_table
from tests.comparing import assert_matches_sql, rows_of
from tests.llm.corpora import ascii_lower, documents, add_conflicting_columns

LINE = "a line that is long enough to count"


@pytest.mark.parametrize("count", [1, 63, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    high, low = np.random.default_rng(count).integers(-(2**63), 2**63, (2, count))
    high[: count // 2] = high[0]
    perfect_hash = PerfectHash.of(high, low)
    assert sorted(perfect_hash.numbers(high, low)) == list(range(count))
    assert perfect_hash.numbers(low, high).max() < count
    assert 8 * perfect_hash.bits.nbytes <= 4 * count + 512


def test_report_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        shared_line_removal(spark, corpus_dir), TEXTS_WITHOUT_SHARED_LINES, corpus_dir
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_sharded_index_gives_same_rows_with_and_without_broadcast(
    spark, odd_corpus_dir, max_broadcast_bytes
):
    docs = add_conflicting_columns(
        read_table(spark, odd_corpus_dir, "documents"),
        "n_lines",
        "shard",
        "fingerprint",
    )
    index = build_line_index(docs, shard_lines=1)
    assert index.n_shards > 2
    deduped_df = dedup_lines(docs, index, max_broadcast_bytes, probes_per_task=100)
    report = deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )
    assert_matches_sql(report, TEXTS_WITHOUT_SHARED_LINES, odd_corpus_dir)
    assert deduped_df.columns == [*docs.columns, "n_dropped", "kept_text"]


def test_counts_duplicate_rows_and_keeps_line_in_all_rows_with_max_doc_id(spark):
    docs = documents(spark, [(1, LINE), (2, LINE), (2, LINE), (None, LINE)])
    deduped_df = dedup_lines(docs, build_line_index(docs))
    assert rows_of(deduped_df.select("doc_id", "kept_text")) == [
        (1, ""),
        (2, LINE),
        (2, LINE),
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert dedup_lines(docs, build_line_index(docs)).select("n_dropped").collect() == []


def test_deduplicated_texts_match_python_reference(spark, corpus_dir):
    def normalize_line(line: str) -> str:
        return ascii_lower(line.strip(" \t\n\v\f\r"))

    docs = read_table(spark, corpus_dir, "documents")
    doc_ids_by_line = defaultdict(set)
    rows = dedup_lines(docs, build_line_index(docs)).collect()
    for row in rows:
        for line in (row.text or "").split("\n"):
            doc_ids_by_line[normalize_line(line)].add(row.doc_id)
    max_id_by_line = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    assert max_id_by_line and len(rows) == docs.count()
    for row in rows:
        expected_lines = [
            line
            for line in (row.text or "").split("\n")
            if max_id_by_line.get(normalize_line(line), row.doc_id) == row.doc_id
        ]
        assert (row.kept_text, row.n_lines - row.n_dropped) == (
            "\n".join(expected_lines),
            len(expected_lines),
        )
