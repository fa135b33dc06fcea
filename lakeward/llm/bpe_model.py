"""Vectorized byte-pair encoding using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if each adjacent pair is the encoding of that
pair's bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so a candidate tokenization can
be verified pair by pair. Candidates come from greedy longest-match tokenization, and only words that fail
verification fall back to iterative merging.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd

from lakeward.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
)
from lakeward.llm.texts import SLICE_BYTES, TextBatch

NO_TOKEN = -1
NO_MERGE = 2**31 - 1

# The vectorized path advances all words one byte or merge per step, which is inefficient for the few longer than this.
LONG_WORD_BYTES = 256
LONG_WORD_BLOCK = 2**16


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


@dataclass(frozen=True)
class TokenBatch:
    """A ragged array of token ids, where row ``i`` is ``ids[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def gathered(
        rows: Sequence[np.ndarray], ids: Sequence[np.ndarray], count: int
    ) -> TokenBatch:
        """Build a batch from parallel chunks of row indices and token ids, preserving token order within each row."""
        row_idx = np.concatenate([np.empty(0, np.int64), *rows])
        sorted_ids = np.concatenate([np.empty(0, np.int32), *ids])[
            np.argsort(row_idx, kind="stable")
        ]
        return TokenBatch(
            sorted_ids, lengths_to_offsets(np.bincount(row_idx, minlength=count))
        )

    @staticmethod
    def joined(parts: Sequence[TokenBatch]) -> TokenBatch:
        """Concatenate the rows of the given batches in order."""
        counts = np.concatenate(
            [np.empty(0, np.int64), *(np.diff(part.offsets) for part in parts)]
        )
        return TokenBatch(
            np.concatenate([np.empty(0, np.int32), *(part.ids for part in parts)]),
            lengths_to_offsets(counts),
        )

    def take(self, rows: np.ndarray) -> TokenBatch:
        selected = TextBatch(self.ids.view(np.uint8), 4 * self.offsets).take(rows)
        return TokenBatch(selected.data.view(np.int32), selected.offsets // 4)


class Trie:
    """A byte trie over the vocabulary, with edges stored in a hash index for vectorized traversal."""

    def __init__(self, vocab: Mapping[int, bytes]):
        edges, node_to_token = {}, {}
        for token_id, token_bytes in vocab.items():
            node = 0
            for byte in token_bytes:
                node = edges.setdefault(node << 8 | byte, len(edges) + 1)
            node_to_token[node] = token_id
        self.edges = pd.Index(np.fromiter(edges, np.int64))
        self.tokens = np.full(len(edges) + 1, NO_TOKEN, np.int32)
        self.tokens[list(node_to_token)] = list(node_to_token.values())

    def longest_matches(self, words: TextBatch) -> TokenBatch:
        """Tokenize each word left to right by greedy longest match. Every single byte must be a token."""
        rows, ids = [], []
        word_idx = np.flatnonzero(words.lengths)
        pos, end = words.offsets[word_idx], words.offsets[word_idx + 1]
        while len(word_idx):
            longest = np.empty(len(word_idx), np.int32)
            active = np.arange(len(word_idx))
            node = np.zeros(len(word_idx), np.int64)
            cursor = pos.copy()
            while len(active):
                node = self.edges.get_indexer(node << 8 | words.data[cursor]) + 1
                cursor += 1
                is_token = self.tokens[node] != NO_TOKEN
                longest[active[is_token]], pos[active[is_token]] = (
                    self.tokens[node[is_token]],
                    cursor[is_token],
                )
                can_advance = (node > 0) & (cursor < end[active])
                active = active[can_advance]
                node = node[can_advance]
                cursor = cursor[can_advance]
            rows.append(word_idx)
            ids.append(longest)
            word_idx, pos, end = (arr[pos < end] for arr in (word_idx, pos, end))
        return TokenBatch.gathered(rows, ids, len(words))


class BpeModel:
    """A BPE model. ``vocab`` maps token ids to bytes, and ``merges`` lists the pairs to merge in priority order."""

    def __init__(
        self, vocab: Mapping[int, bytes], merges: Sequence[tuple[bytes, bytes]]
    ):
        ids = {token_bytes: token_id for token_id, token_bytes in vocab.items()}
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        # Deduplicate merges, keeping the last occurrence.
        rules = [
            (ids[left], ids[right], ids[left + right])
            for left, right in reversed(dict.fromkeys(merges[::-1]))
        ]
        left, right, self.results = np.array(rules, np.int32).reshape(-1, 3).T.copy()
        self.pairs = pd.Index(_pair_keys(left, right))

        # Per token: the rank of the first merge that produces it, and its left and right children; -1 for single bytes.
        self.made_at, self.left, self.right = np.full((3, max(vocab) + 1), -1, np.int32)
        merged_ids, first_rank = np.unique(self.results, return_index=True)
        self.made_at[merged_ids], self.left[merged_ids], self.right[merged_ids] = (
            first_rank,
            left[first_rank],
            right[first_rank],
        )
        self.trie = Trie(
            {
                token_id: vocab[token_id]
                for token_id in self._own_encodings(merged_ids).tolist()
            }
        )

    def _own_encodings(self, merged_ids: np.ndarray) -> np.ndarray:
        """Return the tokens whose bytes encode to the token itself via its children. Only these can be candidates."""
        left = self.left[merged_ids]
        right = self.right[merged_ids]
        rank = self.made_at[merged_ids]
        in_rank_order = np.maximum(self.made_at[left], self.made_at[right]) < rank
        is_valid = in_rank_order & self._stay_apart(left, right, rank)
        reachable = np.zeros(len(self.made_at), bool)
        count = 0
        reachable[self.byte_ids] = True
        while count < (count := reachable.sum()):
            reachable[merged_ids] = is_valid & reachable[left] & reachable[right]
        return np.flatnonzero(reachable)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_idx = self.pairs.get_indexer(_pair_keys(left, right))
        return np.where(pair_idx < 0, NO_MERGE, pair_idx)

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Check that no merge ranked below ``limit`` joins each pair, and none crosses its boundary as the tokens form.

        The merges that produced the two tokens are undone in reverse order. At each step, the two tokens adjacent
        to the boundary must not have a merge that takes priority over the undone one. Ties go to the leftmost merge.
        """
        is_separate = np.ones(len(left), bool)
        active = np.arange(len(left))
        while len(active):
            is_separate[active] = self.ranks(left, right) >= limit
            left_rank = self.made_at[left]
            right_rank = self.made_at[right]
            is_pending = is_separate[active] & (np.maximum(left_rank, right_rank) >= 0)
            undo_left = left_rank > right_rank
            limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self.right[left], left)
            right = np.where(undo_left, right, self.left[right])
            active = active[is_pending]
            left = left[is_pending]
            right = right[is_pending]
            limit = limit[is_pending]
        return is_separate

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each pair of trie tokens is the BPE encoding of its concatenated bytes."""
        inverse, pairs = pd.factorize(_pair_keys(left, right))
        return self._stay_apart(
            pairs >> 32, pairs & 0xFFFFFFFF, np.full(len(pairs), NO_MERGE)
        )[inverse]

    def merged(self, words: TextBatch) -> TokenBatch:
        """Run exact BPE. Each iteration merges the leftmost lowest-ranked pair in every word."""
        rows, ids = [], []
        word_idx = offsets_to_row_indices(words.offsets)
        symbols = self.byte_ids[words.data]
        ranks = np.empty(len(word_idx), np.int64)
        stale = np.arange(len(word_idx))
        while len(word_idx):
            ranks[stale] = self.ranks(
                symbols[stale], symbols.take(stale + 1, mode="clip")
            )
            bounds = run_offsets(word_idx)
            ranks[bounds[1:] - 1] = NO_MERGE
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(word_idx)), bounds[:-1]
            )
            can_merge = best >> 32 != NO_MERGE
            keep_mask = np.repeat(can_merge, np.diff(bounds))
            pos = best[can_merge] & 0xFFFFFFFF
            rows.append(word_idx[~keep_mask])
            ids.append(symbols[~keep_mask])
            symbols[pos], keep_mask[pos + 1] = self.results[ranks[pos]], False
            ranks[pos] = ranks[np.maximum(pos - 1, 0)] = -1
            word_idx = word_idx[keep_mask]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            stale = np.flatnonzero(ranks < 0)
        return TokenBatch.gathered(rows, ids, len(words))

    def speculate(self, words: TextBatch) -> tuple[TokenBatch, np.ndarray]:
        """Return each word's longest-match tokens and the indices of the words that fail verification."""
        candidates = self.trie.longest_matches(words)
        word_idx = offsets_to_row_indices(candidates.offsets)
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        return candidates, np.unique(
            word_idx[
                pair_idx[
                    ~self.compatible(
                        candidates.ids[pair_idx], candidates.ids[pair_idx + 1]
                    )
                ]
            ]
        )

    def encode(self, words: TextBatch) -> TokenBatch:
        """Encode each word, processing a bounded number of bytes at a time."""
        rows = np.arange(len(words))
        batches = slice_by_size(words.lengths, SLICE_BYTES)
        return TokenBatch.joined(
            [self._encode(words.take(rows[batch])) for batch in batches]
        )

    def _encode(self, words: TextBatch) -> TokenBatch:
        """Encode one batch. Very long words skip speculation because they would almost always fail verification."""
        short_idx = np.flatnonzero(words.lengths <= LONG_WORD_BYTES)
        long_idx = np.flatnonzero(words.lengths > LONG_WORD_BYTES)
        candidates, failed = self.speculate(words.take(short_idx))
        exact = self.merged(words.take(short_idx[failed]))
        long_tokens = (
            list(map(_LongWordEncoder(self).encode, words.take(long_idx)))
            if len(long_idx)
            else []
        )
        counts = np.hstack(
            [
                np.diff(candidates.offsets),
                np.diff(exact.offsets),
                *map(len, long_tokens),
            ]
        )
        result_idx = np.empty(len(words), np.int64)
        result_idx[short_idx] = np.arange(len(short_idx))
        result_idx[np.concatenate([short_idx[failed], long_idx])] = np.arange(
            len(short_idx), len(counts)
        )
        return TokenBatch(
            np.concatenate([candidates.ids, exact.ids, *long_tokens]),
            lengths_to_offsets(counts),
        ).take(result_idx)


class _LongWordEncoder:
    """Exact heap-based BPE for a single word, processed in blocks to bound memory use."""

    def __init__(self, model: BpeModel):
        self.byte_ids = model.byte_ids.tolist()
        self.results = model.results.tolist()
        self.ranks = dict(zip(model.pairs.tolist(), range(len(self.results))))
        # Cache results because a word made of one repeated character produces identical blocks.
        self.merged = lru_cache(8)(self._merged)

    def _merged(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids for ``data`` and the start offset of each token."""
        symbols = [*(self.byte_ids[byte] for byte in data), NO_TOKEN]
        prev_pos = list(range(-1, len(data)))
        next_pos = list(range(1, len(data) + 2))
        heap = []

        def get_rank(pos: int) -> int | None:
            return self.ranks.get(symbols[pos] << 32 | symbols[next_pos[pos]])

        def push_pair(pos: int) -> None:
            if pos >= 0 and (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        for pos in range(len(data)):
            push_pair(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_rank(pos) == rank:
                symbols[pos], symbols[next_pos[pos]] = self.results[rank], NO_TOKEN
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        tokens = np.array(symbols, np.int32)
        return tokens[tokens != NO_TOKEN], np.flatnonzero(tokens != NO_TOKEN)

    def encode(self, word: bytes) -> np.ndarray:
        """Encode a word in blocks that overlap by a few tokens, growing the overlap until the boundary pair verifies."""
        ids = np.empty(len(word), np.int32)
        starts = np.zeros(len(word) + 1, np.int32)
        count = 0
        for end in [*range(LONG_WORD_BLOCK, len(word), LONG_WORD_BLOCK), len(word)]:
            overlap = 4
            while True:
                boundary = max(count - overlap, 0)
                tokens, offsets = self.merged(word[starts[boundary] : end])
                pair_bytes = word[
                    starts[boundary - 1] : (
                        starts[boundary] + offsets[1] if len(offsets) > 1 else end
                    )
                ]
                if not boundary or self.merged(pair_bytes)[0].tolist() == [
                    ids[boundary - 1],
                    tokens[0],
                ]:
                    break
                overlap *= 4
            count = boundary + len(tokens)
            ids[boundary:count], starts[boundary:count] = (
                tokens,
                starts[boundary] + offsets,
            )
        return ids[:count].copy()
