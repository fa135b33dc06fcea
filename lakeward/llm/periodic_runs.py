"""Detect periodic runs (tandem repeats) of words, as produced by looping generators and broken templates.

A run repeats its period several times, so each of its words occurs at least that often within it. A word that is
rarer in its segment cannot be part of a run, so the segment is split there. Recounting within the subsegments makes
more words rare, and a few rounds eliminate ordinary prose. The remaining segments are scanned at every lag.

Each text is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, reduce, when

from lakeward.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from lakeward.llm.texts import TextBatch, with_text_results

RUN_FIELDS = ("start", "length", "period")
RESULT_SCHEMA = "n_words long, runs array<struct<start long, length long, period long>>, collapsed_text string"

# Adversarial texts lose only a few words per round. After this many rounds they are scanned as is, which stays exact.
MAX_SPLIT_ROUNDS = 64

_PRIME = 2**31 - 1
_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class RunThresholds:
    """A run must have at least ``min_words`` words and repeat its period at least ``min_repeats`` times."""

    min_words: int = 24
    min_repeats: int = 3

    def __post_init__(self):
        if self.min_repeats < 2:
            raise ValueError("A run repeats its period at least twice")

    def least_length(self, period: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_words, self.min_repeats * period)


def _is_frequent(keys: np.ndarray, min_count: int) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return (np.bincount(codes) >= min_count)[codes]


def find_candidate_segments(
    ids: np.ndarray, offsets: np.ndarray, rule: RunThresholds
) -> tuple[np.ndarray, np.ndarray]:
    """Split the texts at rare words and return the starts (ascending) and lengths of segments covering every run."""
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    converged = []
    for _ in range(MAX_SPLIT_ROUNDS):
        long_enough = lengths >= rule.least_length(1)
        starts = starts[long_enough]
        lengths = lengths[long_enough]
        if not len(starts):
            break
        bounds = lengths_to_offsets(lengths)
        keys = offsets_to_row_indices(bounds)
        keys <<= 32
        keys |= ids[concat_ranges(starts, lengths)]
        frequent = _is_frequent(keys, rule.min_repeats)
        joins_prev = np.zeros(len(keys) + 1, bool)
        joins_prev[1:-1] = frequent[1:] & frequent[:-1]
        joins_prev[bounds] = False
        first_idx = np.flatnonzero(frequent & ~joins_prev[:-1])
        last_idx = np.flatnonzero(frequent & ~joins_prev[1:])
        parent = np.searchsorted(bounds, first_idx, "right") - 1
        subsegments = np.stack(
            [starts[parent] + first_idx - bounds[parent], last_idx + 1 - first_idx]
        )
        is_unchanged = subsegments[1] == lengths[parent]
        converged.append(subsegments[:, is_unchanged])
        starts, lengths = subsegments[:, ~is_unchanged]
    segments = np.hstack([*converged, [starts, lengths]])
    return tuple(segments[:, np.argsort(segments[0])])


class _RollingHash:
    """Polynomial hash that compares word ranges in constant time, with rare false positives and no false negatives."""

    def __init__(self, ids: np.ndarray, seed: int):
        base = int(np.random.default_rng(seed).integers(2, _PRIME))
        n_computed = 1
        powers = np.ones(len(ids), np.int64)
        while n_computed < len(ids):
            step = min(n_computed, len(ids) - n_computed)
            powers[n_computed : n_computed + step] = (
                powers[:step] * pow(base, n_computed, _PRIME) % _PRIME
            )
            n_computed += step
        self.powers = powers.astype(np.int32)
        powers *= ids
        powers %= _PRIME
        self.sums = lengths_to_offsets(powers)

    def repeats(
        self, starts: np.ndarray, lengths: np.ndarray, lags: np.ndarray
    ) -> np.ndarray:
        """Return whether each range occurs again ``lags`` words later."""
        hashes, lagged_hashes = (
            self.sums[start + lengths] - self.sums[start]
            for start in (starts, starts + lags)
        )
        return (hashes % _PRIME * self.powers[lags] - lagged_hashes) % _PRIME == 0

    def reach(
        self,
        positions: np.ndarray,
        lags: np.ndarray,
        max_lengths: np.ndarray,
        backwards: bool,
    ) -> np.ndarray:
        """Binary search for how many words the repetition extends from each position, up to ``max_lengths``."""
        low = np.zeros_like(max_lengths)
        high = max_lengths.copy()
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active] + 1) // 2
            is_match = self.repeats(
                positions[active] - mid * backwards, mid, lags[active]
            )
            low[active[is_match]], high[active[~is_match]] = (
                mid[is_match],
                mid[~is_match] - 1,
            )
        return low


def _find_periodic_intervals(
    hasher: _RollingHash,
    starts: np.ndarray,
    ends: np.ndarray,
    lags: np.ndarray,
    rule: RunThresholds,
) -> np.ndarray:
    """For each (segment, lag) pair, return the start, end and lag of the long maximal intervals with that period.

    Such an interval has a minimum number of consecutive words equal to the word one lag later, and they must cover
    a full block of half that size. Only blocks are compared, which takes O(n log n) for all lags of n words.
    """
    sizes = (rule.least_length(lags) - lags + 1) // 2
    n_blocks = (ends - starts - lags) // sizes
    pair_idx = offsets_to_row_indices(lengths_to_offsets(n_blocks))
    block_starts = (
        starts[pair_idx]
        + concat_ranges(np.zeros_like(n_blocks), n_blocks) * sizes[pair_idx]
    )
    matched = np.flatnonzero(
        hasher.repeats(block_starts, sizes[pair_idx], lags[pair_idx])
    )
    is_first = run_start_mask(matched - np.arange(len(matched)), pair_idx[matched])
    left = block_starts[matched[is_first]]
    right = block_starts[matched[np.roll(is_first, -1)]]
    pair_idx = pair_idx[matched[is_first]]
    lags, sizes = lags[pair_idx], sizes[pair_idx]
    left -= hasher.reach(
        left, lags, np.minimum(sizes, left - starts[pair_idx]), backwards=True
    )
    right += sizes
    right += (
        hasher.reach(
            right,
            lags,
            np.minimum(sizes, ends[pair_idx] - lags - right),
            backwards=False,
        )
        + lags
    )
    return np.stack([left, right, lags])[:, right - left >= rule.least_length(lags)]


def _keep_smallest_period(intervals: np.ndarray) -> np.ndarray:
    """Deduplicate intervals, since multiples of a run's period yield the same one (Fine and Wilf's theorem)."""
    ordered = intervals[:, np.lexsort(intervals[::-1])]
    return ordered[:, run_start_mask(ordered[0], ordered[1])]


def _scan_lags(
    hasher: _RollingHash, bounds: np.ndarray, rule: RunThresholds
) -> np.ndarray:
    """Scan lags in ascending bands, stopping early for any segment that a single run fully covers."""
    runs = np.empty((3, 0), np.int64)
    max_lags = np.diff(bounds) // rule.min_repeats
    lag = 1
    while len(segments := np.flatnonzero(max_lags >= lag)):
        band_size = min(lag, _BATCH_SIZE)
        n_lags = np.minimum(max_lags[segments] - lag + 1, band_size)
        segment_idx = np.repeat(segments, n_lags)
        lags = concat_ranges(np.full(len(segments), lag), n_lags)
        starts = bounds[segment_idx]
        ends = bounds[segment_idx + 1]
        for batch in slice_by_size((ends - starts) // lags, _BATCH_SIZE):
            intervals = _find_periodic_intervals(
                hasher, starts[batch], ends[batch], lags[batch], rule
            )
            runs = _keep_smallest_period(np.hstack([runs, intervals]))
        run_segments = np.searchsorted(bounds, runs[0], "right") - 1
        max_lags[run_segments[runs[1] - runs[0] == np.diff(bounds)[run_segments]]] = 0
        lag += band_size
    return runs


def _verify_runs(ids: np.ndarray, runs: np.ndarray) -> bool:
    return all(
        np.array_equal(ids[start : end - lag], ids[start + lag : end])
        for start, end, lag in runs.T.tolist()
    )


def find_runs(ids: np.ndarray, offsets: np.ndarray, rule: RunThresholds) -> np.ndarray:
    """Return the runs in concatenated texts of word ids as rows of start, length and period, by start and period.

    A hash collision can only make a run too long. Runs are therefore verified word by word, and the
    search is retried with a new seed if any of them fails.
    """
    starts, lengths = find_candidate_segments(ids, offsets, rule)
    words = ids[concat_ranges(starts, lengths)]
    bounds = lengths_to_offsets(lengths)
    attempts = (_scan_lags(_RollingHash(words, seed), bounds, rule) for seed in count())
    start, end, period = next(runs for runs in attempts if _verify_runs(words, runs))
    segment = np.searchsorted(bounds, start, "right") - 1
    return np.stack([starts[segment] + start - bounds[segment], end - start, period])[
        :, np.lexsort((period, start))
    ]


def _collapse_runs(
    texts: TextBatch, word_ends: np.ndarray, runs: np.ndarray
) -> pa.Array:
    """Remove the words after each run's first period, along with the whitespace preceding each of them."""
    starts, lengths, periods = runs
    keep_mask = np.ones(len(texts.data), bool)
    for start, end in zip(
        word_ends[starts + periods - 1].tolist(),
        word_ends[starts + lengths - 1].tolist(),
    ):
        keep_mask[start:end] = False
    sizes = [
        np.count_nonzero(text_mask)
        for text_mask in np.split(keep_mask, texts.offsets[1:-1])
    ]
    return TextBatch(texts.data[keep_mask], lengths_to_offsets(sizes)).to_strings()


def _analyze_runs(texts: TextBatch, rule: RunThresholds) -> dict:
    words = texts.words()
    runs = find_runs(words.ids, words.offsets, rule)
    run_offsets = np.searchsorted(runs[0], words.offsets)
    fields = [
        runs[0] - words.offsets[offsets_to_row_indices(run_offsets)],
        runs[1].copy(),
        runs[2].copy(),
    ]
    return {
        "n_words": words.counts,
        "runs": pa.ListArray.from_arrays(
            run_offsets.astype(np.int32), pa.StructArray.from_arrays(fields, RUN_FIELDS)
        ),
        "collapsed_text": _collapse_runs(texts, words.ends, runs),
    }


def with_periodic_runs(
    docs: DataFrame, rule: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start and period) and ``collapsed_text`` columns.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal range of
    ``length`` words from ``start`` whose smallest period is ``period`` and which meets the thresholds in
    ``rule``. Runs may overlap or be nested. Collapsing removes every word that lies in a run after its
    first period, and leaves the rest of the text unchanged.

    A null or empty text has no words and no runs, and collapses to the empty string. Texts of any length are
    searched in full and for every period. Duplicate rows get identical results.
    """
    return with_text_results(docs, partial(_analyze_runs, rule=rule), RESULT_SCHEMA)


def strongest_run(runs: Column) -> Column:
    """Return the run with the most repetitions, compared exactly, or null if there are none. Ties go to the first."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(run.length * best.period > best.length * run.period, run).otherwise(
            best
        )

    return reduce(runs, get(runs, 0), max_by_repeats)
