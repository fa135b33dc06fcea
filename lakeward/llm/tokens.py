"""Batch tokenization with a chunk cache, for tokenizers in the ``tokenizers`` library format.

Most words in a corpus are repeats. Byte-level BPE never merges across certain boundaries, so texts are
split into chunks at those boundaries and only chunks missing from the task's cache are tokenized. The
token ids are identical to those from encoding the whole text. Other tokenizer types encode whole texts.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from lakeward.llm.arrays import lengths_to_offsets, concat_ranges
from lakeward.llm.texts import TextBatch

MAX_CACHED_CHUNKS = 2_000_000

_BYTES = np.arange(256)
_IS_LETTER = ((_BYTES | 0x20) >= ord("a")) & ((_BYTES | 0x20) <= ord("z"))
_IS_OTHER_ASCII = (_BYTES < 0x80) & ~_IS_LETTER
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_IS_NON_SPACE_START_BYTE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_CHUNKS_PER_CALL = 256


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
    )


class CachingTokenizer:
    """A tokenizer that caches token ids by chunk. Use one instance per task. Texts must be valid UTF-8."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.can_be_cut = _supports_chunking(self.tokenizer)
        self.added = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._forget()

    def _forget(self) -> None:
        """Reset the cache. Entries are sorted by hash; entry ``n`` has ``counts[n]`` ids at offset ``starts[n]``."""
        self.hashes, self.ids = np.empty(0, np.uint64), np.empty(0, np.uint32)
        self.starts, self.counts = np.empty(0, np.int64), np.empty(0, np.int64)

    def _ids(self, text: str | list[str]) -> np.ndarray:
        encoded = self.tokenizer.encode_batch_fast(
            [text], isinstance(text, list), add_special_tokens=False
        )
        return np.array(encoded[0].ids, np.uint32)

    def _chunks(self, texts: TextBatch) -> TextBatch:
        """Split after an ASCII letter followed by an ASCII non-letter, and before a space that starts a word."""
        data = texts.data
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = _IS_LETTER.take(data[:-1]) & _IS_OTHER_ASCII.take(data[1:])
        starts_word = (data[:-1] == ord(" ")) & _IS_NON_SPACE_START_BYTE.take(data[1:])
        starts_word[
            texts.offsets[(texts.offsets > 0) & (texts.offsets < len(data))] - 1
        ] = False
        is_boundary[:-2] |= starts_word
        is_boundary[texts.offsets] = True
        return TextBatch(data, np.flatnonzero(is_boundary))

    def _learn(self, chunks: TextBatch, hashes: np.ndarray) -> None:
        """Tokenize and cache new chunks. Space-prefixed words keep their token boundaries when concatenated."""
        second_bytes = chunks.data.take(chunks.offsets[:-1] + 1, mode="clip")
        can_concat = (
            (chunks.data[chunks.offsets[:-1]] == ord(" "))
            & (chunks.lengths > 1)
            & _IS_NON_SPACE_START_BYTE[second_bytes]
        )
        strings = chunks.to_arrow().cast("large_string").to_numpy(zero_copy_only=False)
        inputs = []
        for group, combine in (
            (strings[can_concat], "".join),
            (strings[~can_concat], list),
        ):
            inputs += [
                combine(group[i : i + _CHUNKS_PER_CALL])
                for i in range(0, len(group), _CHUNKS_PER_CALL)
            ]
        ids = np.concatenate(list(map(self._ids, inputs)))
        order = np.argsort(~can_concat, kind="stable")
        offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[ids]),
            lengths_to_offsets(chunks.lengths[order]),
        )

        hashes = np.concatenate([self.hashes, hashes[order]])
        hash_order = np.argsort(hashes, kind="stable")
        self.starts = np.concatenate([self.starts, len(self.ids) + offsets[:-1]])[
            hash_order
        ]
        self.counts = np.concatenate([self.counts, np.diff(offsets)])[hash_order]
        self.hashes, self.ids = hashes[hash_order], np.concatenate([self.ids, ids])

    def _encode_in_chunks(self, texts: TextBatch) -> list[np.ndarray]:
        if len(self.hashes) > MAX_CACHED_CHUNKS:
            self._forget()
        chunks = self._chunks(texts)
        unique_chunks, inverse = chunks.distinct()
        hashes = unique_chunks.hashes()
        hash_order = np.argsort(hashes)
        hashes = hashes[hash_order]
        is_cache_miss = np.searchsorted(self.hashes, hashes) == np.searchsorted(
            self.hashes, hashes, "right"
        )
        if is_cache_miss.any():
            self._learn(
                TextBatch.of(unique_chunks.to_arrow().take(hash_order[is_cache_miss])),
                hashes[is_cache_miss],
            )
        cache_indices = np.empty(len(hashes), np.int64)
        cache_indices[hash_order] = np.searchsorted(self.hashes, hashes)
        starts = self.starts[cache_indices].take(inverse)
        counts = self.counts[cache_indices].take(inverse)
        text_starts = lengths_to_offsets(counts)[
            np.searchsorted(chunks.offsets, texts.offsets[1:-1])
        ]
        return np.split(self.ids.take(concat_ranges(starts, counts)), text_starts)

    def encode(self, texts: TextBatch) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        array, bypass_cache = texts.to_arrow(), np.full(len(texts), not self.can_be_cut)
        for token in self.added:
            bypass_cache |= pc.match_substring(array, token).to_numpy(
                zero_copy_only=False
            )
        cached_ids = iter(
            ()
            if bypass_cache.all()
            else self._encode_in_chunks(TextBatch.of(array.filter(~bypass_cache)))
        )
        return [
            self._ids(array[i].as_py().decode()) if bypass else next(cached_ids)
            for i, bypass in enumerate(bypass_cache)
        ]
