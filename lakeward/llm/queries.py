"""Report queries that run each operator with production settings on the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from lakeward.llm.bpe import load_codec, with_decoded_text, with_token_ids
from lakeward.llm.lexical_search import build_lexical_index, search_index
from lakeward.llm.line_dedup import build_line_index, dedup_lines
from lakeward.llm.mixing import plan_source_mix
from lakeward.llm.near_duplicates import find_near_duplicate_groups
from lakeward.llm.packing import pack_documents
from lakeward.llm.periodic_runs import strongest_run, with_periodic_runs
from lakeward.llm.quality_classifier import train_quality_model, with_quality_score
from lakeward.llm.quality_rules import with_quality_rules
from lakeward.llm.repeats import remove_repeated_substrings
from lakeward.llm.secret_scan import (
    SECRET_KINDS,
    NOVEL_KIND,
    SECRET_PATTERNS,
    with_secret_findings,
)
from lakeward.llm.toxicity import (
    tune_language_thresholds,
    train_toxicity_model,
    with_toxicity_flag,
    with_toxicity_score,
)
from lakeward.llm.training import is_held_out, get_training_labels
from lakeward.llm.vector_search import build_index, nearest_neighbours
from lakeward.sources.tables import read_table
from lakeward.workspace import materialize

MIN_QUALITY_SCORE = 0.3
MIN_TOXIC_SCORE = 0.5
MIX_PARAMS = {"weights": (3, 1, 2), "share": 1.5, "max_uses": 2}


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _prediction_columns(min_score: float) -> list[Column]:
    predicted = (col("score") >= min_score).cast("int").alias("predicted")
    return [
        col("doc_id"),
        is_held_out(col("doc_id")).alias("held_out"),
        col("score"),
        predicted,
    ]


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's findings as 'kind:start:end', with counts and a hash of the known-pattern findings.

    A span covers the full match, so an assignment's span starts at the variable name.
    """

    def to_sortable_span(finding: Column) -> Column:
        span = concat_ws(":", finding.kind, finding.match_start, finding.end)
        return struct(
            finding.match_start,
            array_position(array(*map(lit, SECRET_KINDS)), finding.kind),
            span.alias("span"),
        )

    def format_spans(findings: Column) -> Column:
        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return with_secret_findings(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, SECRET_PATTERNS),
        sha2(
            format_spans(
                F.filter("secrets", lambda finding: finding.kind != NOVEL_KIND)
            ),
            256,
        ).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        count_findings(NOVEL_KIND),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    return plan_source_mix(_read_documents(spark, data_dir), **MIX_PARAMS).usage()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the labels of the 20% holdout set."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(
        docs, get_training_labels(read_table(spark, data_dir, "labels"), "quality")
    )
    return with_quality_score(docs, model).select(
        *_prediction_columns(MIN_QUALITY_SCORE)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rules and compression bands."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics_df = with_quality_rules(_read_documents(spark, data_dir))
    return metrics_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "compression_ratio", "band"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores, classified at 0.5 (``predicted``) and at the per-language threshold (``flagged``)."""
    docs = _read_documents(spark, data_dir)
    labels = get_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    model = train_toxicity_model(docs, labels)
    scored_df = materialize(
        with_toxicity_score(docs, model).select("doc_id", "lang", "score")
    )
    flagged_df = with_toxicity_flag(
        scored_df, tune_language_thresholds(scored_df, labels)
    )
    return flagged_df.select(
        *_prediction_columns(MIN_TOXIC_SCORE), "threshold", "flagged"
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of lines deduplication drops from each document and a hash of the remaining text."""
    docs = _read_documents(spark, data_dir)
    deduped_df = dedup_lines(docs, build_line_index(docs))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's retained document."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all copies of repeated 200-byte substrings and return per-document counts and a hash of the remainder."""
    deduped_df = remove_repeated_substrings(
        _read_documents(spark, data_dir), min_bytes=200, keep_first=False
    )
    n_spans = size("removed").cast("long").alias("n_spans")
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences and a checksum of its token ids."""
    pieces = pack_documents(_read_documents(spark, data_dir))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's run count and strongest run, with hashes of all runs and of the collapsed text."""
    formatted_runs = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    normalized_text = trim(
        regexp_replace("collapsed_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    runs_df = with_periodic_runs(docs).withColumn(
        "strongest", strongest_run(col("runs"))
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        sha2(array_join(formatted_runs, ""), 256).alias("runs_sha256"),
        sha2(normalized_text, 256).alias("collapsed_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of the token ids and of the decoded text."""
    codec = load_codec()
    decoded_df = with_decoded_text(
        with_token_ids(_read_documents(spark, data_dir), codec, packed=True), codec
    )
    hash_columns = sha2("ids", 256).alias("ids_sha256"), sha2(
        "decoded_text", 256
    ).alias("decoded_sha256")
    return decoded_df.select("doc_id", "n_tokens", *hash_columns)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 lexical search results for each benchmark item."""
    index = build_lexical_index(_read_documents(spark, data_dir))
    return search_index(index, read_table(spark, data_dir, "benchmark"), k=50)
