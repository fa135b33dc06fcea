"""Tests for each pipeline stage on a corpus containing edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from lakeward.sources.tables import read_table
from lakeward.workspace import materialize
from tests.llm.corpora import generate_text, add_conflicting_columns, words


def test_each_stage_applies_its_transformation(spark, odd_corpus_dir):
    docs_df = read_table(spark, odd_corpus_dir, "documents")
    stage_outputs = []
    input_rows = docs_df.collect()
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, odd_corpus_dir))
        assert name == "packing" or docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
        stage_outputs.append(docs_df.collect())
    filtered, line_deduped, near_deduped, mixed, pieces = stage_outputs

    assert {row.doc_id for row in input_rows if len(row.text or "") > 100} <= {
        row.doc_id for row in filtered
    }
    assert all(row.text for row in filtered)

    assert {row.doc_id for row in line_deduped} == {row.doc_id for row in filtered}
    assert sum(generate_text(90, 60) in row.text for row in line_deduped) == 1
    assert all((row.n_chars or 0) == len(row.text) for row in line_deduped)

    text_counts = Counter(row.text for row in line_deduped if row.text.strip())
    assert max(text_counts.values()) > 1
    assert sorted(row.text for row in near_deduped if row.text.strip()) == sorted(
        text_counts
    )

    doc_counts = Counter(row.doc_id for row in mixed)
    assert set(mixed) <= set(near_deduped) and max(doc_counts.values()) == 2
    assert Counter(piece.doc_id for piece in pieces if piece.start == 0) == doc_counts


def test_empty_input(spark, odd_corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, odd_corpus_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_null_text_duplicate_rows_and_conflicting_columns(
    spark, odd_corpus_dir, name
):
    source_df = read_table(spark, odd_corpus_dir, "documents")
    docs_df = add_conflicting_columns(
        source_df.union(source_df.filter("doc_id % 4 = 0")),
        "place",
        "document",
        "turn",
        "one",
    )
    rows = docs_df.collect()
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus_dir)
    input_counts = Counter(row.doc_id for row in rows)
    nonblank_ids = {row.doc_id for row in rows if words(row.text)}
    if name == "packing":
        assert (
            Counter(row.doc_id for row in result_df.filter("start = 0").collect())
            == input_counts
        )
        return
    output_counts = Counter(row.doc_id for row in result_df.collect())
    assert result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS and output_counts
    assert {
        "quality_classifier": output_counts.items() <= input_counts.items(),
        "line_dedup": output_counts == input_counts,
        "near_dedup": set(output_counts.values()) == {1}
        and input_counts.keys() - nonblank_ids <= output_counts.keys(),
        "source_mix": output_counts.keys() <= nonblank_ids
        and output_counts <= input_counts + input_counts,
    }[name]
