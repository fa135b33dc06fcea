"""Heuristic quality filters based on symbol counts, repetition and compression ratio.

Boilerplate, repeated words and generated lists compress far better than prose, and encoded or random
data far worse. Short texts compress poorly regardless of content, so the thresholds depend on length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeward.llm.arrays import (
    range_coverage_mask,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    mix64,
)
from lakeward.llm.texts import WHITESPACE, TextBatch, WordBatch, with_text_results

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_NON_WORD_CHAR_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_FRAME_OVERHEAD_BYTES = 9
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "compression_ratio double, n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long, "
    "band string"
)


@dataclass(frozen=True)
class CompressionBands:
    """Bounds on the compression ratio (compressed / original size), interpolated between the listed byte lengths.

    A text also fails if the fraction of its full chunks outside the band for their length exceeds
    ``max_bad_chunks``. This catches junk sections whose effect on the overall ratio is diluted or cancelled out.
    """

    lengths: tuple[int, ...] = (64, 128, 256, 512, 1024, 4096, 16_384, 131_072)
    lowest: tuple[float, ...] = (0.50, 0.42, 0.36, 0.33, 0.30, 0.24, 0.19, 0.14)
    highest: tuple[float, ...] = (1.00, 1.00, 0.95, 0.84, 0.75, 0.68, 0.64, 0.60)
    chunk_bytes: int = 1024
    max_bad_chunks: float = 0.3
    level: int = 3

    def limits(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        log_lengths = np.log(np.maximum(lengths, 1))
        knots = np.log(self.lengths)
        return np.interp(log_lengths, knots, self.lowest), np.interp(
            log_lengths, knots, self.highest
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_windows(words: WordBatch) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= WINDOW_WORDS)
    keys = (
        words.window_hashes(WINDOW_WORDS) + mix64(offsets_to_row_indices(words.offsets))
    )[starts]
    order = np.argsort(keys)
    key_counts = np.diff(run_offsets(keys[order]))
    repeat_starts = starts[order[np.repeat(key_counts > 1, key_counts)]]
    return row_sums(
        range_coverage_mask(
            repeat_starts, repeat_starts + WINDOW_WORDS, len(words.ids)
        ),
        words.offsets,
        np.int64,
    )


def _compute_compression_metrics(
    texts: list[bytes], bands: CompressionBands
) -> dict[str, np.ndarray]:
    compressor = zstandard.ZstdCompressor(bands.level, write_content_size=False)
    chunk_size = bands.chunk_bytes

    def compute_ratio(data: bytes) -> float:
        return (
            min(
                1.0,
                (len(compressor.compress(data)) - _FRAME_OVERHEAD_BYTES) / len(data),
            )
            if data
            else 1.0
        )

    lengths = np.array([len(text) for text in texts])
    text_ratios = np.array([compute_ratio(text) for text in texts])
    chunk_ratios = np.array(
        [
            compute_ratio(text[end - chunk_size : end])
            for text in texts
            for end in range(chunk_size, len(text) + 1, chunk_size)
        ]
    )
    n_chunks = lengths // chunk_size
    chunk_to_text = np.repeat(np.arange(len(texts)), n_chunks)
    (min_ratios, max_ratios), (min_chunk_ratio, max_chunk_ratio) = bands.limits(
        lengths
    ), bands.limits(chunk_size)
    n_repetitive = np.bincount(
        chunk_to_text[chunk_ratios < min_chunk_ratio], minlength=len(texts)
    )
    n_incompressible = np.bincount(
        chunk_to_text[chunk_ratios > max_chunk_ratio], minlength=len(texts)
    )
    band_conditions = {
        "repetitive": text_ratios < min_ratios,
        "incompressible": text_ratios > max_ratios,
        "bad_chunks": n_repetitive + n_incompressible > bands.max_bad_chunks * n_chunks,
    }
    return {
        "compression_ratio": text_ratios,
        "n_chunks": n_chunks,
        "n_repetitive_chunks": n_repetitive,
        "n_incompressible_chunks": n_incompressible,
        "band": np.select(
            list(band_conditions.values()), list(band_conditions), "within"
        ).tolist(),
    }


def with_quality_rules(
    docs: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add quality metrics and the ``base_failed``, ``band`` and ``kept`` columns.

    A text fails the base rules if it has fewer than 10 words, or if more than 20% of its words are in
    five-word windows that repeat within it. ``band`` is 'within', 'repetitive', 'incompressible' or
    'bad_chunks'. A text is kept if it passes the base rules and is within the bands (bounds are inclusive).
    Null and empty texts have zero counts and a ratio of 1, and fail the base rules. Rows are evaluated
    independently, with no shuffle.
    """

    def compute_metrics(texts: TextBatch) -> dict[str, object]:
        words, raw_texts = texts.words(), list(texts)
        return {
            "n_words": words.counts,
            "word_chars": [
                len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in raw_texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts
            ],
            "n_dup_lines": [_count_duplicate_lines(text) for text in raw_texts],
            "n_repeat_words": _count_words_in_repeated_windows(words),
            **_compute_compression_metrics(raw_texts, bands),
        }

    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & (col("band") == "within"),
    }
    return with_text_results(docs, compute_metrics, _METRICS_SCHEMA).withColumns(
        flag_columns
    )
