"""Exact substring deduplication using longest previous factors over a bucketed suffix array.

Building a single suffix array would shuffle many times the corpus size. However, only matches of at
least ``min_bytes`` matter, and suffixes with such a match land in the same bucket (see ``fragments``),
so each bucket can be sorted independently. Most buckets need no sorting:

1. Digests are shuffled first. A bucket with a single fragment has no match, and among identical
   fragments only the first needs sorting, since the rest are full duplicates of it.
2. The bytes of the remaining fragments are fetched. An oversized bucket, such as the boundary of a
   passage shared by many different documents, is split until each bucket is small or holds one window.
3. Each bucket's suffixes are sorted. A suffix duplicates an earlier one if its longest previous factor
   is at least ``min_bytes``.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, struct

from lakeward.frames import union_all
from lakeward.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    with_memory_release,
    row_sums,
    run_offsets,
    run_start_mask,
    rebatch_by_key,
)
from lakeward.llm.fragments import (
    FRAGMENT_SCHEMA,
    POSITION_COLUMNS,
    fragment_texts,
    extract_byte_ranges,
    split_fragments,
    salt_fragments,
)
from lakeward.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from lakeward.llm.texts import (
    SLICE_BYTES,
    TextBatch,
    select_docs_with_id,
    map_texts,
    with_text_results,
)
from lakeward.operators.skew import lookup_join
from lakeward.workspace import materialize, scratch_tables

MAX_BUCKET_FRAGMENTS = 512

_SPLIT_WIDTHS = (32, 4, 1)
_SUFFIXES_PER_SORT = 50_000
_UNRESOLVED_SCHEMA = "bucket long, doc_id long, variant int, start int, windows int, lead int, text binary"
_MARK_SCHEMA = "doc_id long, variant int, start int, windows int"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"


def _variant() -> Column:
    return F.hash(col("text").cast("binary"))


def _repartition_by_bucket(fragments: DataFrame, *extra_keys: str) -> DataFrame:
    return fragments.repartition("bucket", *extra_keys).sortWithinPartitions("bucket")


def _find_candidate_fragments(
    df: DataFrame,
    fragment_fn: Callable[[pa.RecordBatch, TextBatch], pa.Table],
    schema: str,
) -> DataFrame:
    """Split rows into fragments and return those that are duplicated or share a bucket with a different fragment.

    Fragments are compared twice: map-side and again after the shuffle. Spark sorts them by bucket for both passes.
    """

    def build_fragment_columns(
        batch: pa.RecordBatch, texts: TextBatch
    ) -> dict[str, np.ndarray]:
        fragments = fragment_fn(batch, texts)
        return {name: fragments[name].to_numpy() for name in fragments.column_names}

    def salt_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fragments in salt_fragments(batches):
            yield from fragments.to_batches()

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fragments in salt_fragments(batches):
            yield from fragments.filter(
                pc.field("copied") | pc.field("varied")
            ).to_batches()

    map_side_df = map_texts(df, build_fragment_columns, schema).sortWithinPartitions(
        "bucket"
    )
    return _repartition_by_bucket(
        map_side_df.mapInArrow(with_memory_release(salt_batches), schema), "lane"
    ).mapInArrow(filter_candidates, schema)


def _with_fragment_bytes(
    fragments: DataFrame, texts: DataFrame, min_bytes: int
) -> DataFrame:
    """Fetch each fragment's bytes, processing each text once regardless of its fragment count."""

    def extract_bytes(
        batch: pa.RecordBatch, text_batch: TextBatch
    ) -> dict[str, pa.Array]:
        flat_fragments = batch["wanted"].flatten()
        row_indices = pc.list_parent_indices(batch["wanted"]).to_numpy()
        fields = {
            field.name: flat_fragments.field(field.name)
            for field in flat_fragments.type
        }
        starts = text_batch.offsets[row_indices] + fields["start"].to_numpy()
        lengths = fields["windows"].to_numpy() + min_bytes - 1
        doc_keys = {
            name: batch[name].take(row_indices) for name in ("doc_id", "variant")
        }
        return {
            **fields,
            **doc_keys,
            "text": extract_byte_ranges(text_batch, starts, lengths),
        }

    fragment_list = collect_list(struct("bucket", "start", "windows", "lead")).alias(
        "wanted"
    )
    fragments_by_text = fragments.groupBy("doc_id", "variant").agg(fragment_list)
    return map_texts(
        texts.join(fragments_by_text, ["doc_id", "variant"]),
        extract_bytes,
        _UNRESOLVED_SCHEMA,
    )


def _find_repeated_windows(
    fragments: pa.Table, min_bytes: int, keep_first: bool
) -> pa.RecordBatch:
    """Use a suffix array to find the runs of windows that are repeated among the fragments."""
    fragments = fragments.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
    fragments = fragments.filter(
        run_start_mask(*(fragments[name].to_numpy() for name in POSITION_COLUMNS))
    )
    texts = TextBatch.of(fragments["text"])
    window_counts = fragments["windows"].to_numpy()
    positions, lcp = sort_suffixes(
        texts.data, concat_ranges(texts.offsets[:-1], window_counts), min_bytes
    )
    match_lengths = longest_previous_factors(positions, lcp, min_bytes)
    if not keep_first:
        match_lengths = np.maximum(
            match_lengths, longest_previous_factors(-positions, lcp, min_bytes)
        )
    is_repeated = np.zeros(len(positions), bool)
    is_repeated[positions] = match_lengths > 0

    fragment_indices = offsets_to_row_indices(lengths_to_offsets(window_counts))
    run_bounds = run_offsets(fragment_indices, is_repeated)
    is_repeated_run = is_repeated[run_bounds[:-1]]
    run_starts = run_bounds[:-1][is_repeated_run]
    key_columns = [
        fragments[name].to_numpy()[fragment_indices[run_starts]]
        for name in ("doc_id", "variant")
    ]
    starts = concat_ranges(fragments["start"].to_numpy(), window_counts)[
        run_starts
    ].astype(np.int32)
    return pa.record_batch(
        [*key_columns, starts, np.diff(run_bounds)[is_repeated_run].astype(np.int32)],
        [*POSITION_COLUMNS, "windows"],
    )


def _match_within_buckets(
    fragments: DataFrame, min_bytes: int, keep_first: bool
) -> DataFrame:
    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "bucket"):
            bucket_offsets = run_offsets(table["bucket"].to_numpy())
            for chunk in slice_by_size(
                row_sums(table["windows"].to_numpy(), bucket_offsets, np.int64),
                _SUFFIXES_PER_SORT,
            ):
                yield _find_repeated_windows(
                    table[bucket_offsets[chunk.start] : bucket_offsets[chunk.stop]],
                    min_bytes,
                    keep_first,
                )

    return _repartition_by_bucket(
        fragments.select("bucket", *POSITION_COLUMNS, "windows", "text")
    ).mapInArrow(match_partition, _MARK_SCHEMA)


def _mark_repeats(
    docs: DataFrame, min_bytes: int, keep_first: bool, max_bucket: int
) -> DataFrame:
    """Return a materialized DataFrame of the window runs to remove."""
    texts = select_docs_with_id(docs).withColumn("variant", _variant())
    is_repeat = col("later" if keep_first else "copied")
    is_unresolved = col("varied") & ~col("later")
    with scratch_tables(docs.sparkSession) as store:
        candidates = store(
            _find_candidate_fragments(
                texts,
                lambda batch, text_batch: fragment_texts(batch, text_batch, min_bytes),
                FRAGMENT_SCHEMA,
            ).drop("digest")
        )
        mark_dfs = [candidates.filter(is_repeat)]
        fragments = store(
            _with_fragment_bytes(candidates.filter(is_unresolved), texts, min_bytes)
        )
        for width in _SPLIT_WIDTHS:
            oversized_buckets = store(
                fragments.groupBy("bucket").count().filter(col("count") > max_bucket)
            )
            if oversized_buckets.isEmpty():
                break
            joined_df = lookup_join(fragments, oversized_buckets, ["bucket"])
            mark_dfs.append(
                _match_within_buckets(
                    joined_df.filter(col("count").isNull()), min_bytes, keep_first
                )
            )

            def split_batch(
                batch: pa.RecordBatch,
                text_batch: TextBatch,
                width: int = min(width, min_bytes),
            ) -> pa.Table:
                return split_fragments(batch, text_batch, min_bytes, width)

            candidates = store(
                _find_candidate_fragments(
                    joined_df.filter(col("count").isNotNull()),
                    split_batch,
                    f"{FRAGMENT_SCHEMA}, text binary",
                )
            )
            mark_dfs.append(candidates.filter(is_repeat))
            fragments = candidates.filter(is_unresolved)
        mark_dfs.append(_match_within_buckets(fragments, min_bytes, keep_first))
        return materialize(
            union_all([df.select(*POSITION_COLUMNS, "windows") for df in mark_dfs])
        )


def _remove_marked_spans(
    texts: TextBatch, marks: pa.Array, min_bytes: int
) -> dict[str, object]:
    """Merge each text's overlapping or adjacent marks into spans and remove the bytes they cover."""
    flat_marks = marks.flatten()
    row_indices = pc.list_parent_indices(marks).to_numpy()
    starts = texts.offsets[row_indices] + flat_marks.field("start").to_numpy()
    order = np.argsort(starts)
    starts = starts[order]
    row_indices = row_indices[order]
    running_max_end = np.maximum.accumulate(
        starts + flat_marks.field("windows").to_numpy()[order] + min_bytes - 1
    )
    is_span_start = run_start_mask(row_indices) | (starts > np.roll(running_max_end, 1))
    starts = starts[is_span_start]
    ends = running_max_end[np.roll(is_span_start, -1)]
    row_indices = row_indices[is_span_start]

    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(texts.data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    span_offsets = lengths_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    n_removed = row_sums(ends - starts, span_offsets, np.int64)
    spans = pa.StructArray.from_arrays(
        [starts - texts.offsets[row_indices], ends - texts.offsets[row_indices]],
        ["start", "end"],
    )
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "kept_bytes": TextBatch(
            texts.data[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
        ).to_arrow(),
    }


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    max_bucket: int = MAX_BUCKET_FRAGMENTS,
) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``removed`` (spans of UTF-8 bytes) and ``kept_bytes``.

    A byte is removed if it is in a substring of length ``min_bytes`` that also occurs earlier (by id, then
    position), or anywhere else when ``keep_first`` is false. Matches may overlap and may occur within one
    text, but never cross text boundaries. A span can split a multi-byte character, so ``kept_bytes`` is
    binary; use ``make_valid_utf8`` to convert it to text.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with the same
    id and text count as one document and get identical results. Rows with a null id are dropped.
    """
    marks_col = f"marks_{uuid.uuid4().hex}"
    marks = _mark_repeats(docs, min_bytes, keep_first, max_bucket).groupBy(
        "doc_id", "variant"
    )
    marks = marks.agg(collect_list(struct("start", "windows"))).toDF(
        f"{marks_col}_id", f"{marks_col}_variant", marks_col
    )
    join_condition = (col("doc_id").cast("long") == col(f"{marks_col}_id")) & (
        _variant() == col(f"{marks_col}_variant")
    )
    marked_df = docs.filter(col("doc_id").isNotNull()).join(
        marks, join_condition, "left"
    )
    deduped_df = with_text_results(
        marked_df,
        lambda texts, batch_marks: _remove_marked_spans(texts, batch_marks, min_bytes),
        _RESULT_SCHEMA,
        col(marks_col),
    )
    return deduped_df.drop(*marks.columns)
