"""Text batches stored as flat UTF-8 buffers, and Arrow helpers for processing them with NumPy in Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, regexp_count, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema

from lakeward.frames import to_struct_type, with_column_evaluated_once
from lakeward.llm.arrays import (
    GOLDEN_RATIO_64,
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    release_memory,
    with_memory_release,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = b" \t\n\v\f\r"
IS_WORD_BYTE = ~np.isin(np.arange(256), list(WHITESPACE))

# Approximate amount of text a task processes at a time. Bounds memory usage and keeps arrays in the CPU cache.
SLICE_BYTES = 2**20


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one contiguous buffer, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(values: pa.Array | pa.ChunkedArray | Iterable[bytes | None]) -> TextBatch:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        array = (
            values
            if isinstance(values, pa.Array)
            else pa.array(values, pa.large_binary())
        )
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        return TextBatch(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return iter(self.to_arrow().to_numpy(zero_copy_only=False))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_strings(self) -> pa.Array:
        """Convert to an Arrow string array. As in Spark, the strings may contain invalid UTF-8."""
        return self.to_arrow().cast(pa.binary()).view(pa.string())

    def take(self, indices: np.ndarray) -> TextBatch:
        return TextBatch.of(self.to_arrow().take(indices))

    def repaired(self) -> TextBatch:
        """Return the batch with each invalid UTF-8 sequence replaced by U+FFFD."""
        try:
            self.to_arrow().view(pa.large_string()).validate(full=True)
        except pa.ArrowInvalid:
            return TextBatch.of(
                [text.decode(errors="replace").encode() for text in self]
            )
        return self

    def hashes(self) -> np.ndarray:
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))

    def lowered(self) -> TextBatch:
        """Return the batch with ASCII letters lowercased. Non-ASCII letters are unchanged."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def distinct(self) -> tuple[TextBatch, np.ndarray]:
        """Dictionary-encode the batch, returning the distinct texts and each text's index into them."""
        encoded = pc.dictionary_encode(self.to_arrow())
        return TextBatch.of(encoded.dictionary), encoded.indices.to_numpy()

    def _marked(self, is_word_byte: np.ndarray) -> np.ndarray:
        return np.frombuffer(
            self.data.tobytes().translate(is_word_byte.tobytes()), bool
        )

    def word_spans(
        self, is_word_byte: np.ndarray = IS_WORD_BYTE
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets in ``data`` of each maximal run of word bytes within a text."""
        in_word = self._marked(is_word_byte)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        return (
            np.flatnonzero(in_word & ~continues_word[:-1]),
            np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        )

    def words(self, is_word_byte: np.ndarray = IS_WORD_BYTE) -> WordBatch:
        """Split each text into words, defined as maximal runs of word bytes."""
        starts, ends = self.word_spans(is_word_byte)
        vocabulary, ids = TextBatch(
            self.data[self._marked(is_word_byte)], lengths_to_offsets(ends - starts)
        ).distinct()
        return WordBatch(vocabulary, ids, np.searchsorted(starts, self.offsets), ends)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words, where ``ids[offsets[i]:offsets[i + 1]]`` are the vocabulary indices for text ``i``.

    ``ends`` holds each word's exclusive end offset in the original text buffer.
    """

    vocabulary: TextBatch
    ids: np.ndarray
    offsets: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """For each word, return the number of words remaining in its text, including itself."""
        return self.offsets[1:][offsets_to_row_indices(self.offsets)] - np.arange(
            len(self.ids)
        )

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
        hashes = self.vocabulary.hashes()[self.ids]
        remaining = self.remaining()
        ngram_hashes = hashes.copy()
        for shift in range(1, width):
            ngram_hashes *= GOLDEN_RATIO_64
            ngram_hashes[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
        return mix64(ngram_hashes)


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[slice, TextBatch]]:
    """Yield consecutive row slices of a binary column, about ``limit`` bytes each, without splitting any text."""
    for row_slice in slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy(), limit
    ):
        yield row_slice, TextBatch.of(texts[row_slice])


def text_bytes() -> Column:
    return col("text").cast("binary").alias("text")


def word_count(text: Column) -> Column:
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` (cast to binary) from the rows with a non-null id."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_bytes()
    )


def with_text_results(
    docs: DataFrame,
    func: Callable[..., Mapping[str, Iterable]],
    schema: str,
    *extra_cols: Column,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to each slice of texts.

    ``func`` also receives the matching rows of any ``extra_cols``, and returns a mapping of column
    name to values. No other columns are sent to the Python worker.
    """
    result_type = to_struct_type(schema)
    arrow_schema = to_arrow_schema(result_type)

    @arrow_udf(result_type)
    def text_results(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        results = (
            func(batch, *(array[rows] for array in extra_arrays))
            for rows, batch in iter_text_slices(texts, limit)
        )
        structs = pa.concat_arrays(
            [
                pa.record_batch(dict(result), arrow_schema).to_struct_array()
                for result in results
            ]
        )
        release_memory()
        return structs

    temp_col = f"results_{uuid.uuid4().hex}"
    result_df = with_column_evaluated_once(
        docs, temp_col, text_results(text_bytes(), *extra_cols)
    )
    return result_df.withColumns(
        {field: col(temp_col)[field] for field in result_type.names}
    ).drop(temp_col)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, TextBatch], Mapping[str, Iterable]],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of a DataFrame with a binary ``text`` column, returning rows of ``schema``."""
    arrow_schema = to_arrow_schema(to_struct_type(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, texts in iter_text_slices(batch["text"], limit):
                yield pa.record_batch(dict(func(batch[row_slice], texts)), arrow_schema)

    return df.mapInArrow(with_memory_release(process_batches), schema)
