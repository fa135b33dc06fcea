"""Encode and decode text with a byte-level BPE tokenizer stored in the ``tokenizers`` library's file format.

The output matches that library, but executors need neither the library nor the tokenizer file. Each task splits
a few megabytes of text into words and encodes each distinct word once. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from lakeward.frames import column, with_column_evaluated_once
from lakeward.llm.arrays import slice_by_size, lengths_to_offsets, release_memory
from lakeward.llm.bpe_model import BpeModel, TokenBatch
from lakeward.llm.pretokens import find_safe_split_points, split_words
from lakeward.llm.texts import SLICE_BYTES, TextBatch, with_text_results

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Larger batches have a higher share of duplicate words, which are encoded only once.
ENCODE_BATCH_BYTES = 4 * SLICE_BYTES
DECODE_BATCH_TOKENS = 2**21

# In the tokenizer file, these bytes map to their own code points; the rest map, in order, to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(code_point): byte
    for code_point, byte in enumerate(
        sorted({*range(256)} - {*_PRINTABLE_BYTES}), start=256
    )
}


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _validate_tokenizer(config: Mapping[str, Any]) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    requirements = {
        "a plain BPE model": model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options)),
        "a token for each byte": all(
            char in model.get("vocab", ()) for char in _CHAR_TO_BYTE
        ),
        "no normalizer": config["normalizer"] is None,
        "the byte-level pre-tokenizer": pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        "no added prefix space": not pre_tokenizer.get("add_prefix_space"),
        "the byte-level decoder": (config["decoder"] or {}).get("type") == "ByteLevel",
        "added tokens that match literally": not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The tokenizer must have {', '.join(unmet)}")


@dataclass(frozen=True)
class BpeCodec:
    """Byte-level BPE encoder and decoder.

    ``spellings`` holds the bytes of each token id. ``added`` maps added tokens, which are matched before any
    merges are applied, to their ids.
    """

    model: BpeModel
    spellings: TextBatch
    added: Mapping[bytes, int]

    @staticmethod
    def of(config: Mapping[str, Any]) -> BpeCodec:
        """Build a codec from a parsed tokenizer file. Raise ``ValueError`` if the tokenizer is unsupported."""
        _validate_tokenizer(config)
        token_bytes = {
            token: _token_to_bytes(token) for token in config["model"]["vocab"]
        }
        vocab = {
            token_id: token_bytes[token]
            for token, token_id in config["model"]["vocab"].items()
        }
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        model = BpeModel(
            vocab,
            [(token_bytes[left], token_bytes[right]) for left, right in merge_pairs],
        )
        vocab |= {
            token["id"]: _token_to_bytes(token["content"])
            for token in config["added_tokens"]
        }
        # Append an empty sentinel entry that unknown ids decode to.
        decode_table = TextBatch.of(
            [vocab.get(token_id, b"") for token_id in range(max(vocab) + 2)]
        )
        return BpeCodec(
            model,
            decode_table,
            {
                token["content"].encode(): token["id"]
                for token in config["added_tokens"]
            },
        )

    def _added_tokens(self, texts: TextBatch) -> np.ndarray:
        """Return the start, end and id of each added token as a 3 x N array, using leftmost-longest matching."""
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))
        )
        matches = []
        for start, end in (
            zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
            if self.added
            else ()
        ):
            for match in pattern.finditer(texts.data.data, start, end):
                matches.append((*match.span(), self.added[bytes(match[0])]))
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _encode_plain(self, segments: TextBatch) -> TokenBatch:
        words = split_words(segments)
        distinct_words, inverse = words.distinct()
        tokens = self.model.encode(distinct_words).take(inverse)
        return TokenBatch(
            tokens.ids, tokens.offsets[np.searchsorted(words.offsets, segments.offsets)]
        )

    def encode(
        self, texts: TextBatch, batch_bytes: int = ENCODE_BATCH_BYTES
    ) -> TokenBatch:
        """Encode valid UTF-8 texts to token ids, about ``batch_bytes`` at a time regardless of text length."""
        starts, ends, added_ids = self._added_tokens(texts)
        split_points = find_safe_split_points(texts.data, batch_bytes)
        outside_added = np.searchsorted(
            starts, split_points, "right"
        ) == np.searchsorted(ends, split_points, "right")
        boundaries = np.unique(
            np.concatenate([texts.offsets, starts, ends, split_points[outside_added]])
        )
        segments = TextBatch(texts.data, boundaries)
        is_plain = ~np.isin(boundaries[:-1], starts)
        plain_idx = np.flatnonzero(is_plain)
        batches = slice_by_size(segments.lengths[plain_idx], batch_bytes)
        tokens = TokenBatch.joined(
            [self._encode_plain(segments.take(plain_idx[batch])) for batch in batches]
        )
        # Number of regular (non-added) tokens before each boundary.
        token_offsets = tokens.offsets[lengths_to_offsets(is_plain)]
        ids = np.insert(
            tokens.ids, token_offsets[np.searchsorted(boundaries, starts)], added_ids
        )
        return TokenBatch(
            ids,
            token_offsets[np.searchsorted(boundaries, texts.offsets)]
            + np.searchsorted(starts, texts.offsets),
        )

    def decode(
        self, tokens: TokenBatch, batch_tokens: int = DECODE_BATCH_TOKENS
    ) -> TextBatch:
        """Decode token ids to texts, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        unknown_id = len(self.spellings) - 1
        chunks = [np.empty(0, np.uint8)]
        offsets = np.zeros(len(tokens.offsets), np.int64)
        for start in range(0, len(tokens.ids), batch_tokens):
            ids = tokens.ids[start : start + batch_tokens]
            decoded = self.spellings.take(
                np.where(ids < 0, unknown_id, np.minimum(ids, unknown_id))
            )
            chunks.append(decoded.data)
            offsets += decoded.offsets[np.clip(tokens.offsets - start, 0, len(ids))]
        return TextBatch(np.concatenate(chunks), offsets).repaired()


def load_codec(tokenizer_path: str | None = None) -> BpeCodec:
    """Load a codec from a tokenizer file, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    path = (
        Path(tokenizer_path)
        if tokenizer_path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return BpeCodec.of(json.loads(path.read_text(encoding="utf-8")))


def with_token_ids(docs: DataFrame, codec: BpeCodec, packed: bool = False) -> DataFrame:
    """Add ``n_tokens`` and ``ids`` columns. ``ids`` is an array, or little-endian uint32 binary if ``packed``.

    Special tokens are not inserted, but any that appear literally in the text are encoded to their ids. Null or
    empty text produces no ids, and long text is never truncated. Invalid UTF-8 is treated as U+FFFD. Duplicate
    rows get identical ids.
    """

    def encode(texts: TextBatch) -> dict:
        tokens = codec.encode(texts.repaired())
        if packed:
            ids = (
                TextBatch(tokens.ids.astype("<u4").view(np.uint8), 4 * tokens.offsets)
                .to_arrow()
                .cast(pa.binary())
            )
        else:
            ids = pa.ListArray.from_arrays(tokens.offsets.astype(np.int32), tokens.ids)
        return {"n_tokens": np.diff(tokens.offsets), "ids": ids}

    schema = f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return with_text_results(docs, encode, schema, limit=ENCODE_BATCH_BYTES)


def _unpack_token_ids(ids: pa.Array) -> TokenBatch:
    if pa.types.is_list(ids.type):
        return TokenBatch(
            ids.flatten().fill_null(-1).to_numpy(),
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0)),
        )
    packed = TextBatch.of(ids)
    if (packed.offsets % 4).any():
        raise ValueError("Packed ids take four bytes each")
    return TokenBatch(packed.data.view("<u4"), packed.offsets // 4)


def _decode_token_ids(ids: Column, codec: BpeCodec) -> Column:
    @arrow_udf("string")
    def decode(batch: pa.Array) -> pa.Array:
        tokens, texts = _unpack_token_ids(batch), []
        for row_slice in slice_by_size(np.diff(tokens.offsets), SLICE_BYTES):
            offsets = tokens.offsets[row_slice.start : row_slice.stop + 1]
            texts.append(
                codec.decode(
                    TokenBatch(
                        tokens.ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                    )
                ).to_strings()
            )
        release_memory()
        return pa.concat_arrays(texts)

    return decode(ids)


def with_decoded_text(
    df: DataFrame, codec: BpeCodec, ids_col: str = "ids"
) -> DataFrame:
    """Add ``decoded_text`` by decoding ``ids_col``, which may be in either format from :func:`with_token_ids`.

    Special tokens are included in the output. Null and unknown ids are skipped, and a null or empty value
    decodes to an empty string. A truncated multi-byte character decodes to U+FFFD.
    """
    return with_column_evaluated_once(
        df, "decoded_text", _decode_token_ids(column(ids_col), codec)
    )
