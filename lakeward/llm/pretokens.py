r"""Vectorized pre-tokenization: split UTF-8 bytes into the words within which a byte-level BPE applies merges.

The words are the matches of the standard pattern for these tokenizers:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc

from lakeward.llm.texts import TextBatch

OTHER, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_SPLIT_SEARCH_BYTES = 2**16


def _classify_characters(characters: TextBatch) -> np.ndarray:
    strings = characters.to_strings()
    masks = (
        pc.utf8_is_alpha(strings),
        pc.utf8_is_numeric(strings),
        pc.match_substring_regex(strings, r"[\t-\r\x85\pZ]"),
    )
    conditions = [mask.to_numpy(zero_copy_only=False) for mask in masks]
    return np.select(conditions, [LETTER, NUMBER, SPACE], OTHER).astype(np.uint8)


_ASCII_CLASSES = (
    _classify_characters(TextBatch(np.arange(128, dtype=np.uint8), np.arange(129)))
    .tobytes()
    .ljust(256, b"\0")
)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    is_non_ascii = data >= 0x80
    non_ascii = data[is_non_ascii]
    characters = TextBatch(
        non_ascii, np.append(np.flatnonzero(non_ascii >= 0xC0), len(non_ascii))
    )
    distinct, inverse = characters.distinct()
    classes[is_non_ascii] = np.repeat(
        _classify_characters(distinct)[inverse], characters.lengths
    )
    return classes


def _split_contractions(
    data: np.ndarray, is_word_boundary: np.ndarray, is_text_boundary: np.ndarray
) -> None:
    """Update ``is_word_boundary`` in place so a word-initial apostrophe and its contraction suffix form one word."""
    apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_boundary[matches + 1], is_word_boundary[matches + 1 + len(suffix)] = (
            False,
            True,
        )


def split_words(texts: TextBatch) -> TextBatch:
    """Return the same bytes split into words. Texts must be valid UTF-8, and no word crosses a text boundary."""
    data = texts.data
    classes = _classify_bytes(texts.data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[texts.offsets] = True
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word: a space prefixes that word, any other becomes its own word.
    after_space = (
        np.flatnonzero(
            (classes == SPACE) & is_word_boundary[1:] & ~is_text_boundary[1:]
        )
        + 1
    )
    last_char_start = after_space - 1
    for _ in range(2):
        last_char_start -= data[last_char_start] & 0xC0 == 0x80
    is_word_boundary[last_char_start] = True
    is_word_boundary[after_space[data[last_char_start] == ord(" ")]] = False
    _split_contractions(data, is_word_boundary, is_text_boundary)
    return TextBatch(data, np.flatnonzero(is_word_boundary))


def find_safe_split_points(data: np.ndarray, spacing: int) -> np.ndarray:
    """Return offsets, about ``spacing`` bytes apart, where valid UTF-8 can be split without changing its words.

    The end of a run of letters or digits is safe: the word ends there too, and neither side depends on the other.
    A range with no such offset is left unsplit.
    """
    split_points = []
    for offset in range(spacing, len(data), spacing):
        starts = offset + np.flatnonzero(
            data[offset : offset + min(spacing, _SPLIT_SEARCH_BYTES)] & 0xC0 != 0x80
        )
        if len(starts) > 1:
            classes = _classify_bytes(data[starts[0] : starts[-1]])
            ends = np.flatnonzero(
                np.isin(classes[:-1], (LETTER, NUMBER)) & (classes[1:] != classes[:-1])
            )
            split_points.extend(starts[0] + ends[:1] + 1)
    return np.array(split_points, np.int64)
