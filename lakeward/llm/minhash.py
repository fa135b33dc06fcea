"""Shingling, MinHash signatures and candidate pair generation with an LSH forest.

Each tree in the forest sorts the documents by a label made of a few signature values. Two sets with
Jaccard similarity J agree on each value with probability J, so similar documents share a long label
prefix and sort close together (Bawa, Condie and Ganesan, "LSH Forest", 2005).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import concat, explode, lit, sequence, substring, transform

from lakeward.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_start_mask,
    mix64,
)
from lakeward.llm.texts import TextBatch

# A region is an LSH bucket: all labels sharing their first four 16-bit values. It is searched to a depth of eight.
REGION_DEPTH = 4
MAX_DEPTH = 8

NEIGHBOUR_SCHEMA = "source long, target long, region long, depth int"

PARITY_WORDS = 8


def compute_parity_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 512-bit sketch per set, where a bit is 1 if an odd number of shingles hash to it.

    Shared shingles cancel out, so the Hamming distance between two sketches is a lower bound on the size
    of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """
    words = np.zeros((len(offsets) - 1, PARITY_WORDS), np.uint64)
    indices = offsets_to_row_indices(offsets), (hashes % PARITY_WORDS).astype(np.int64)
    np.bitwise_xor.at(words, indices, np.uint64(1) << (hashes >> np.uint64(58)))
    return words.view(np.int64)


@dataclass(frozen=True)
class LshForest:
    """Near-duplicate criteria and LSH forest parameters.

    The probability that a near-duplicate pair shares no region in any tree is at most
    ``(1 - (min_percent / 100) ** 4) ** trees``, or five in a million with the defaults.
    """

    shingle_words: int = 5
    min_percent: int = 75
    trees: int = 32
    leaf_size: int = 4

    def shingle_sets(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
        words = texts.lowered().words()
        text_idx = offsets_to_row_indices(words.offsets)
        is_shingle = (words.remaining() >= self.shingle_words) | run_start_mask(
            text_idx
        )
        hashes = words.window_hashes(self.shingle_words)[is_shingle]
        text_idx = text_idx[is_shingle]
        for text_hashes in np.split(
            hashes, np.flatnonzero(run_start_mask(text_idx))[1:]
        ):
            text_hashes.sort()
        distinct_mask = run_start_mask(text_idx, hashes)
        return hashes[distinct_mask], lengths_to_offsets(
            np.bincount(text_idx[distinct_mask], minlength=len(texts))
        )

    def sketches(self, texts: TextBatch) -> dict[str, object]:
        """Return each text's ``n_shingles``, 128-bit shingle set digest (in two halves) and MinHash ``signature``."""
        hashes, offsets = self.shingle_sets(texts)
        non_empty = np.flatnonzero(np.diff(offsets))
        hashes32 = hashes.astype(np.uint32)
        permuted = np.empty(len(hashes), np.uint32)
        signatures = np.zeros((len(texts), self.trees * REGION_DEPTH), np.uint16)
        for i, multiplier in enumerate(
            mix64(np.arange(signatures.shape[1])).astype(np.uint32) | 1
        ):
            signatures[non_empty, i] = np.minimum.reduceat(
                np.multiply(hashes32, multiplier, permuted), offsets[non_empty]
            )
        return {
            "n_shingles": np.diff(offsets),
            "set_hash": row_sums(hashes, offsets, np.uint64).view(np.int64),
            "set_check": row_sums(mix64(hashes), offsets, np.uint64).view(np.int64),
            "signature": [signature.tobytes() for signature in signatures],
        }

    def are_linked(self, left: TextBatch, right: TextBatch) -> np.ndarray:
        """Return whether each pair of texts meets the Jaccard threshold, computed on their full shingle sets."""
        sets = [
            np.split(hashes, offsets[1:-1])
            for hashes, offsets in map(self.shingle_sets, (left, right))
        ]
        sizes = np.array(
            [
                (len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                for a, b in zip(*sets)
            ]
        )
        intersection = sizes[:, 0]
        union = sizes[:, 1] - sizes[:, 0]
        return (intersection > 0) & (100 * intersection >= self.min_percent * union)

    def labels(self, signature: Column) -> Column:
        """Explode a signature into one row per tree, holding the document's label in that tree.

        Each tree uses its own values for the region prefix and reuses the next tree's for deeper levels. Regions
        from different trees only coincide on a 64-bit collision, so a single sort by label covers all trees.
        """
        wrapped = concat(signature, signature)
        starts = sequence(
            lit(1), lit(2 * REGION_DEPTH * self.trees), lit(2 * REGION_DEPTH)
        )
        return explode(
            transform(
                starts, lambda start: substring(wrapped, start, lit(2 * MAX_DEPTH))
            )
        )

    def neighbours(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Generate candidate pairs from a sorted partition of ``label``, ``doc_id`` and ``n_shingles``.

        Each document's prefix is extended until at most ``leaf_size`` documents share it. It is paired with
        those, and with the next row if that is in the same region. If this may miss pairs in a region,
        because it is oversized or may continue in another partition, its members also get a row with the
        ``region`` set and a null ``target``. Every row includes the prefix ``depth`` that was required.
        """
        overlap = None
        for batch in batches:
            rows = batch if overlap is None else pa.concat_batches([overlap, batch])
            yield from self._neighbours_in(rows, 0 if overlap is None else None)
            overlap = rows[-self.leaf_size :]
        if overlap is not None:
            yield from self._neighbours_in(overlap, -1)

    def _neighbours_in(
        self, rows: pa.RecordBatch, boundary_idx: int | None
    ) -> Iterator[pa.RecordBatch]:
        labels = TextBatch.of(rows["label"]).data.view(np.uint16).reshape(-1, MAX_DEPTH)
        ids = rows["doc_id"].to_numpy()
        sizes = rows["n_shingles"].to_numpy()
        regions = labels[:, :REGION_DEPTH].copy().view(np.int64).ravel()
        # lcp[n][i] is the length of the longest common prefix of rows i and i + n + 1.
        lcp = [np.cumprod(labels[1:] == labels[:-1], axis=1).sum(axis=1)]
        for _ in range(1, self.leaf_size):
            lcp.append(np.minimum(lcp[-1][:-1], lcp[-1][1:]))
        depth = np.full(len(ids), REGION_DEPTH)
        for shift in range(self.leaf_size + 1):
            depth_view = depth[shift : shift + len(lcp[-1])]
            np.maximum(depth_view, lcp[-1] + 1, out=depth_view)

        def make_batch(source: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
            types = {"target": pa.int64(), "region": pa.int64(), "depth": pa.int32()}
            arrays = {
                n: pa.array(columns[n], t) if n in columns else pa.nulls(len(source), t)
                for n, t in types.items()
            }
            return pa.record_batch({"source": source, **arrays})

        for distance, prefix_lengths in enumerate(lcp, 1):
            left_idx = np.flatnonzero(
                prefix_lengths
                >= (REGION_DEPTH if distance == 1 else depth[: len(prefix_lengths)])
            )
            pair_sizes, pair_ids = (
                np.sort([values[left_idx], values[left_idx + distance]], 0)
                for values in (sizes, ids)
            )
            is_candidate = (100 * pair_sizes[0] >= self.min_percent * pair_sizes[1]) & (
                pair_ids[0] != pair_ids[1]
            )
            yield make_batch(
                pair_ids[1, is_candidate],
                target=pair_ids[0, is_candidate],
                depth=depth[left_idx[is_candidate]],
            )
        is_incomplete = (depth > REGION_DEPTH) | (
            boundary_idx is not None and regions == regions[boundary_idx]
        )
        yield make_batch(
            ids[is_incomplete],
            region=regions[is_incomplete],
            depth=depth[is_incomplete],
        )
