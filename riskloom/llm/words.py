"""Word utilities for column expressions and executor-side code. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    md5,
    regexp_count,
    regexp_replace,
    translate,
    trim,
    unhex,
)

from riskloom.llm.batches import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_PHRASE_BATCH_SIZE = 1 << 16


def word_count(text: str | Column) -> Column:
    """Count the words in a text; returns 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_whitespace(text: str | Column) -> Column:
    """Collapse whitespace runs to a single space and trim; null becomes an empty string."""
    return trim(regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]+", " "))


def ascii_lower(text: str | Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def encode_utf8(text: str | Column) -> Column:
    """Encode a text as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def text_digest(text: str | Column) -> Column:
    """Return the 16-byte MD5 digest of a text, treating null as empty."""
    return unhex(md5(encode_utf8(text)))


class Words:
    """The words in a batch of UTF-8 texts, indexed from 0 across the whole batch.

    Text ``t`` has ``counts[t]`` words, starting at index ``first[t]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
        is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
        word_bounds = np.flatnonzero(np.diff(is_whitespace, prepend=True))
        self._starts = word_bounds[::2]
        ends = word_bounds[1::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        text_bounds = np.searchsorted(self._starts, self._text_starts)
        self.first = text_bounds[:-1]
        self.counts = np.diff(text_bounds)

        keep_mask = ~is_whitespace
        keep_mask[ends] = True
        self._spaced = np.where(is_whitespace, np.uint8(0x20), data)[
            keep_mask
        ].tobytes()
        self._spaced_starts = lengths_to_offsets(ends - self._starts + 1)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def byte_offset(self, text_idx: int, word_idx: int) -> int:
        """Return a word's byte offset in its text, or the text's length if there is no such word.

        ``word_idx`` is relative to the text, not the batch.
        """
        if word_idx >= self.counts[text_idx]:
            return self._text_starts[text_idx + 1] - self._text_starts[text_idx] - 1
        return (
            self._starts[self.first[text_idx] + word_idx] - self._text_starts[text_idx]
        )

    def phrases(self, starts: np.ndarray, lengths: np.ndarray | int) -> Iterator[bytes]:
        """Yield the phrase of ``lengths`` words at each start index, joined by single spaces."""
        normalized = self._spaced
        begins = self._spaced_starts[starts]
        ends = self._spaced_starts[starts + lengths] - 1
        for i in range(0, len(starts), _PHRASE_BATCH_SIZE):
            batch_slice = slice(i, i + _PHRASE_BATCH_SIZE)
            for begin, end in zip(
                begins[batch_slice].tolist(), ends[batch_slice].tolist()
            ):
                yield normalized[begin:end]
