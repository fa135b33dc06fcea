"""Pack documents into training sequences in Hilbert curve order.

Each document's token set is randomly projected to a low-dimensional point, and the points are sorted along a
Hilbert curve, which largely preserves locality. Documents are concatenated in that order and split at every
multiple of the sequence length, so each sequence holds related texts and only the last one can be partial.

Texts are tokenized once. Only ids and lengths are range-sorted to compute each document's position.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    rpad,
    when,
)

from lakeward.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    with_memory_release,
    run_start_mask,
    mix64,
)
from lakeward.llm.texts import (
    SLICE_BYTES,
    TextBatch,
    select_docs_with_id,
    iter_text_slices,
)
from lakeward.llm.tokens import CachingTokenizer
from lakeward.operators.ordering import with_running_total
from lakeward.workspace import materialize

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
HILBERT_DIMENSIONS = 4
HILBERT_BITS = 15

_TOKENIZED_SCHEMA = (
    "doc_id long, curve_key long, ids_hash long, doc_tokens long, packed_ids binary"
)
_PIECE_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each point on a grid with ``2 ** bits`` cells per side.

    Follows Skilling, "Programming the Hilbert curve", 2004: undo the rotations and reflections level by
    level, then Gray-decode the interleaved coordinate bits.
    """
    axes = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_bits = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_bits)
            axis ^= swap_bits
    keys = np.zeros(len(points), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | ((axis >> level ^ keys) & 1)
    return keys


def _build_random_projection(vocabulary_size: int) -> np.ndarray:
    """Return a deterministic pseudorandom vector for each token."""
    hashes = mix64(np.arange(vocabulary_size * HILBERT_DIMENSIONS)).view(np.int64)
    return (hashes / 2.0**63).reshape(-1, HILBERT_DIMENSIONS)


def _compute_curve_keys(
    documents: list[np.ndarray], projection: np.ndarray
) -> np.ndarray:
    """Return Hilbert keys from distinct tokens, L2-normalized so neither stop words nor document length dominate."""
    sorted_ids = map(np.sort, documents)
    points = np.array(
        [
            projection.take(ids[run_start_mask(ids)], axis=0).sum(axis=0)
            for ids in sorted_ids
        ]
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    return hilbert_keys(
        np.round((points + 1) / 2 * (2**HILBERT_BITS - 1)), HILBERT_BITS
    )


def _tokenize_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = CachingTokenizer(tokenizer_json)
        compressor = zstandard.ZstdCompressor(1)
        vocabulary_size = max(len(tokenizer.token_bytes), end_id + 1)
        end_token = np.array([end_id], np.uint32)
        projection = _build_random_projection(vocabulary_size)
        id_dtype = "<u2" if vocabulary_size <= 2**16 else "<u4"
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"], 4 * SLICE_BYTES):
                documents = [
                    np.concatenate([ids, end_token]) for ids in tokenizer.encode(texts)
                ]
                columns = {
                    "doc_id": batch["doc_id"][rows],
                    "curve_key": _compute_curve_keys(documents, projection),
                    "ids_hash": np.array(
                        list(map(xxhash.xxh3_64_intdigest, documents)), np.uint64
                    ).view(np.int64),
                    "doc_tokens": list(map(len, documents)),
                    "packed_ids": [
                        compressor.compress(ids.astype(id_dtype)) for ids in documents
                    ],
                }
                yield pa.record_batch(columns)

    utf8_docs = docs.select(
        "doc_id", make_valid_utf8(col("text").cast("string")).alias("text")
    )
    return select_docs_with_id(utf8_docs).mapInArrow(
        with_memory_release(tokenize), _TOKENIZED_SCHEMA
    )


def _split_at_sequence_boundaries(
    batch: pa.RecordBatch, sequence_tokens: int
) -> pa.RecordBatch:
    sizes = batch["doc_tokens"].to_numpy()
    positions = batch["total_before"].to_numpy()
    buffers = map(
        zstandard.ZstdDecompressor().decompress, TextBatch.of(batch["packed_ids"])
    )
    ids = np.concatenate(
        [np.frombuffer(data, f"<u{len(data) // n}") for data, n in zip(buffers, sizes)],
        dtype="<u4",
    )

    first_sequence = positions // sequence_tokens
    counts = (positions + sizes - 1) // sequence_tokens - first_sequence + 1
    row_idx = offsets_to_row_indices(lengths_to_offsets(counts))
    sequence_ids = concat_ranges(first_sequence, counts)
    starts = np.maximum(positions[row_idx], sequence_ids * sequence_tokens)
    lengths = (
        np.minimum((positions + sizes)[row_idx], (sequence_ids + 1) * sequence_tokens)
        - starts
    )
    columns = {
        "doc_id": batch["doc_id"].take(row_idx),
        "start": starts - positions[row_idx],
        "length": lengths,
        "ids": TextBatch(ids.view(np.uint8), 4 * lengths_to_offsets(lengths))
        .to_arrow()
        .cast(pa.binary()),
        "doc_tokens": sizes[row_idx],
        "sequence_id": sequence_ids,
        "offset": starts % sequence_tokens,
    }
    return pa.record_batch(columns)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, and split them into pieces at sequence boundaries.

    Each piece has ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its ``ids``
    as little-endian unsigned 32-bit integers, and its ``offset`` in sequence ``sequence_id``. Only the
    driver reads the tokenizer file, which by default is in ``$TOKENIZER_DIR``.

    A null or empty text yields only ``end_id``, and a long text spans as many sequences as needed. Ties on the
    curve are broken by id. Rows that share an id are all packed, the n-th one in the n-th pass along the curve,
    so that copies of a document upsampled by a data mix are kept apart. Rows with a null id are dropped.
    """
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenized = _tokenize_documents(docs, path.read_text(encoding="utf-8"), end_id)
    tokenized = materialize(tokenized.withColumn("row", monotonically_increasing_id()))
    keys = tokenized.drop("packed_ids").withColumn("one", lit(1))
    keys = with_running_total(
        keys, ["doc_id"], ["ids_hash", "row"], "one"
    ).withColumnRenamed("total_before", "turn")
    sort_columns = ["turn", "curve_key", "doc_id"]
    positions = with_running_total(
        keys.select(*sort_columns, "row", "doc_tokens"), [], sort_columns, "doc_tokens"
    )
    positioned_docs = tokenized.drop("curve_key", "ids_hash").join(
        positions.select("row", "total_before"), "row"
    )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_size(batch["doc_tokens"].to_numpy(), SLICE_BYTES):
                yield _split_at_sequence_boundaries(batch[rows], sequence_tokens)

    return positioned_docs.mapInArrow(with_memory_release(split_batches), _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate each sequence's pieces in order into ``sequence_id``, ``n_tokens`` and ``ids`` for a data loader.

    A short sequence is padded to full length, unless its own length is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    padded = rpad("ids", 4 * sequence_tokens, lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )
