"""Split texts into fragments so that identical byte windows land in the same bucket regardless of position.

A window's anchor is its minimizer: the short n-gram with the smallest hash, which depends only on the window's
content. Consecutive windows usually share an anchor and form a fragment, bucketed by that n-gram. Fragment
tables have these columns:

- ``bucket``, and ``digest``: the hash of the fragment's bytes;
- ``doc_id``, ``variant`` and ``start``: its position. ``variant`` distinguishes texts with the same id;
- ``windows``: the number of windows that start in it, and ``lead``: the offset from its start to the anchor;
- flags accumulated so far: ``later`` if it duplicates an earlier fragment, ``copied`` if it has a duplicate
  anywhere, and ``varied`` if its bucket contains distinct fragments that may share some windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash

from lakeward.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    run_start_mask,
    mix64,
)
from lakeward.llm.texts import TextBatch

POSITION_COLUMNS = ["doc_id", "variant", "start"]
FLAG_COLUMNS = ["later", "copied", "varied"]
FRAGMENT_SCHEMA = (
    "bucket long, digest long, doc_id long, variant int, start int, windows int, lead int, "
    "later boolean, copied boolean, varied boolean, lane int"
)

_CHUNK_WINDOWS = 2**15
_SEGMENT_WINDOWS = 2**20
_POSITION_BITS = np.uint64(24)


def _find_anchor_runs(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window offsets at which the anchor changes, with each new anchor's position and hash."""
    ngram_size = 1 << max(0, (window_size // 3).bit_length() - 1)
    ngrams_per_window = window_size - ngram_size + 1
    runs = []
    for chunk_start in range(0, len(data) - window_size + 1, _CHUNK_WINDOWS):
        ngrams = data[
            chunk_start : chunk_start + _CHUNK_WINDOWS + window_size - 1
        ].astype(np.uint64)
        span = 1
        while span < ngram_size:
            ngrams = (
                ngrams[:-span] * np.uint64(pow(int(GOLDEN_RATIO_64), span, 2**64))
                + ngrams[span:]
            )
            span *= 2
        ngrams = mix64(ngrams)
        minimizers = (ngrams << _POSITION_BITS) | np.arange(
            len(ngrams), dtype=np.uint64
        )
        span = 1
        while span < ngrams_per_window:
            step = min(span, ngrams_per_window - span)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            span = span + step
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        anchors = (minimizers[run_starts] & np.uint64(2**_POSITION_BITS - 1)).view(
            np.int64
        )
        runs.append(
            (
                chunk_start + run_starts,
                chunk_start + anchors,
                ngrams[anchors].view(np.int64),
            )
        )
    starts, anchors, hashes = map(
        np.concatenate, zip((np.empty(0, np.int64),) * 3, *runs)
    )
    is_run_start = run_start_mask(anchors)
    return starts[is_run_start], anchors[is_run_start], hashes[is_run_start]


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    view = memoryview(data)
    byte_ranges = map(
        view.__getitem__, map(slice, starts.tolist(), (starts + lengths).tolist())
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_ranges), np.uint64, len(starts)
    ).view(np.int64)


def _build_fragment_table(
    batch: pa.RecordBatch, row_idx: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    defaults = {
        **dict.fromkeys(FLAG_COLUMNS, np.zeros(len(row_idx), bool)),
        "lane": np.zeros(len(row_idx), np.int32),
    }
    return pa.table(
        {
            "doc_id": batch["doc_id"].take(row_idx),
            "variant": batch["variant"].take(row_idx),
            **columns,
            **defaults,
        }
    )


def _fragment_segment(
    batch: pa.RecordBatch, texts: TextBatch, window_size: int, segment_start: int
) -> pa.Table:
    data = texts.data[
        segment_start : segment_start + _SEGMENT_WINDOWS + window_size - 1
    ]
    offsets = np.clip(texts.offsets - segment_start, 0, len(data))
    run_starts, anchors, hashes = _find_anchor_runs(data, window_size)
    text_ends = np.maximum(offsets[1:] - window_size + 1, 0)
    boundaries = np.sort(np.concatenate([run_starts, offsets, text_ends]))
    boundaries = boundaries[run_start_mask(boundaries)]
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < text_ends[text_idx]
    starts = boundaries[:-1][in_bounds]
    windows = np.diff(boundaries)[in_bounds]
    text_idx = text_idx[in_bounds]
    digests = _hash_byte_ranges(data, starts, windows + window_size - 1)

    is_run_start = run_start_mask(text_idx, digests)
    keep_idx = np.flatnonzero(is_run_start | np.roll(is_run_start, 1))
    starts = starts[keep_idx]
    text_idx = text_idx[keep_idx]
    run_idx = np.searchsorted(run_starts, starts, "right") - 1
    return _build_fragment_table(
        batch,
        text_idx,
        bucket=hashes[run_idx],
        digest=digests[keep_idx],
        start=segment_start + starts - texts.offsets[text_idx],
        windows=np.add.reduceat(windows, keep_idx),
        lead=anchors[run_idx] - starts,
    )


def fragment_texts(
    batch: pa.RecordBatch, texts: TextBatch, window_size: int
) -> pa.Table:
    """Split full texts into fragments, one size-bounded segment at a time. Windows never cross text boundaries.

    Text with a short period produces runs of identical fragments. All but the first in a run are duplicates whose
    bytes are never read, so they are collapsed into a single row that covers all their windows.
    """
    segment_starts = range(0, max(len(texts.data), 1), _SEGMENT_WINDOWS)
    return pa.concat_tables(
        [
            _fragment_segment(batch, texts, window_size, start)
            for start in segment_starts
        ]
    )


def extract_byte_ranges(
    texts: TextBatch, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the given byte ranges of the text buffer as a binary array."""
    view = memoryview(texts.data)
    return pa.array(
        [
            bytes(view[start:end])
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ],
        pa.binary(),
    )


def split_fragments(
    batch: pa.RecordBatch, texts: TextBatch, window_size: int, band_width: int
) -> pa.Table:
    """Split fragments, whose bytes are in ``texts``, into sub-fragments with finer buckets and their own ``text``.

    Identical windows are the same distance from their anchors. Each sub-fragment holds the windows whose
    distance falls in one band of ``band_width``, and is bucketed by the bytes common to every window in that
    band. With a band width of 1, that is the entire window.
    """
    start, windows, lead = (
        batch[name].to_numpy().astype(np.int64) for name in ("start", "windows", "lead")
    )
    min_lead = lead - windows + 1
    band_counts = lead // band_width - min_lead // band_width + 1
    row_idx = offsets_to_row_indices(lengths_to_offsets(band_counts))
    band_start = concat_ranges(min_lead // band_width, band_counts) * band_width
    max_lead = np.minimum(lead[row_idx], band_start + band_width - 1)
    start_offset = lead[row_idx] - max_lead
    window_counts = max_lead - np.maximum(min_lead[row_idx], band_start) + 1
    byte_starts = texts.offsets[row_idx] + start_offset
    return _build_fragment_table(
        batch,
        row_idx,
        bucket=_hash_byte_ranges(
            texts.data,
            texts.offsets[row_idx] + lead[row_idx] - band_start,
            window_size - band_width + 1,
        )
        ^ band_start,
        digest=_hash_byte_ranges(
            texts.data, byte_starts, window_counts + window_size - 1
        ),
        start=start[row_idx] + start_offset,
        windows=window_counts,
        lead=max_lead,
        text=extract_byte_ranges(texts, byte_starts, window_counts + window_size - 1),
    )


def _replace_columns(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table({**dict(zip(table.column_names, table.columns)), **columns})


def flag_duplicate_fragments(fragments: pa.Table) -> pa.Table:
    """Sort and deduplicate fragments by bucket, digest and position, then update their flags without clearing any."""
    sort_keys = ["bucket", "digest", *POSITION_COLUMNS]
    fragments = fragments.sort_by([(name, "ascending") for name in sort_keys])
    fragments = fragments.filter(
        run_start_mask(*(fragments[name].to_numpy() for name in sort_keys))
    )
    bucket = fragments["bucket"].to_numpy()
    digest = fragments["digest"].to_numpy()
    copy_counts = np.diff(run_offsets(bucket, digest))
    bucket_offsets = run_offsets(bucket)
    new_flags = {
        "later": ~run_start_mask(bucket, digest),
        "copied": np.repeat(copy_counts > 1, copy_counts),
        "varied": np.repeat(
            digest[bucket_offsets[:-1]] != digest[bucket_offsets[1:] - 1],
            np.diff(bucket_offsets),
        ),
    }
    return _replace_columns(
        fragments,
        **{name: flag | fragments[name].to_numpy() for name, flag in new_flags.items()},
    )


def salt_fragments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Flag duplicates within a partition sorted by bucket, and salt the fragments that need no further comparison.

    The first and last fragment of each bucket keep ``lane`` (the salt) 0, so they can be compared across tasks
    to detect varied buckets and copies. The rest already have the flags that comparison would give them and get
    pseudorandom lanes. This avoids skew: even if a bucket has a fragment from every document, each task sends
    only two rows to the same shuffle key. For the same reason, only those two rows are carried over when a
    bucket continues into the next batch.
    """
    carryover = []
    for batch in filter(len, batches):
        fragments = flag_duplicate_fragments(
            pa.concat_tables([*carryover, pa.table(batch)]).combine_chunks()
        )
        bucket = fragments["bucket"].to_numpy()
        start = fragments["start"].to_numpy().astype(np.uint64)
        is_first = run_start_mask(bucket)
        position_hashes = mix64(mix64(fragments["doc_id"].to_numpy()) + start)
        is_boundary = is_first | np.roll(is_first, -1)
        fragments = _replace_columns(
            fragments,
            lane=np.where(is_boundary, 0, position_hashes.astype(np.int32) | 1),
        )
        is_carryover = is_boundary & (bucket == bucket[-1])
        carryover = [fragments.filter(is_carryover)]
        yield fragments.filter(~is_carryover)
    yield from carryover
