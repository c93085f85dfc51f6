"""Tokenizers as tasks use them. Their files are read where the job starts, so executors need no copy."""

from __future__ import annotations

import os
import re
import struct
from base64 import b64decode
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from riskloom.llm.batches import lengths_to_offsets

# Token ids are stored as little-endian unsigned 32-bit numbers.
ID_TYPE = np.dtype("<u4")

# How byte-level BPE vocabularies of the GPT-2 kind split a text before merging. Taking white space 256 characters at
# a time changes no match, and keeps very long runs of it from overflowing the matcher's stack.
BYTE_BPE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"

# A worker remembers the ids of this many words, none longer than this.
MAX_CACHED_WORDS = 600_000
MAX_CACHED_LENGTH = 40

# Most words are Latin, Greek or Cyrillic letters, which end here, and at most some of these marks after them.
_MAX_LETTER_CODE_POINT = 0x4FF
_PUNCTUATION = ".,;:!?%&*#$"

_EMPTY_BINARY = pa.scalar(b"", pa.large_binary())

# A tokenizer that keeps white space, or looks across it, encodes this differently from its words one by one.
_SPACING_PROBE = " It 's  New York's\t1 2\n\nΟΔΟΣ e ́a . . -\r\n'll\x0b日本 語\x0cend "


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class IdEncoder:
    """Token ids by a ``tokenizers`` definition, with no special tokens added and nothing cut or padded.

    Two shortcuts are taken if the tokenizer proves on test texts to allow them. If it splits at white space and drops
    it (``by_word``), each distinct word is encoded once and remembered. If it also normalises plain words letter by
    letter (``by_letter``), those go straight to its model, past the regular expressions that take most of its time.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        self._known: dict[str, bytes] = {}
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        alone = b"".join(map(self._whole, _SPACING_PROBE.split()))
        self.by_word = self._whole(_SPACING_PROBE) == alone and not any(
            re.search(r"\s", token) for token in added
        )

        self._spelling = self._spell_letters() if self.by_word else {}
        self._letters = frozenset(map(chr, self._spelling))
        self._plain_word = f"^[{''.join(sorted(self._letters))}]*[{_PUNCTUATION}]*$"
        self._folds_case = self._spelling.get(ord("A")) == self._spelling.get(ord("a"))
        self.by_letter = bool(self._letters) and not any(
            re.match(self._plain_word, token) for token in added
        )
        probes = [
            word
            for letter in self._letters
            for word in (f"{letter}{_PUNCTUATION}", f"a{letter}Ts{letter}")
        ]
        if self.by_letter and self._words(pa.array(probes)).to_pylist() != list(
            map(self._whole, probes)
        ):
            self.by_letter = False
        self._known.clear()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The packed ids of each text; none may be null."""
        if not self.by_word:
            return list(map(self._whole, texts.to_pylist()))
        words = pc.ascii_split_whitespace(texts)
        distinct = words.values.dictionary_encode()
        per_text = pa.ListArray.from_arrays(
            words.offsets, self._words(distinct.dictionary).take(distinct.indices)
        )
        return pc.binary_join(per_text, _EMPTY_BINARY).to_pylist()

    def _words(self, words: pa.Array) -> pa.Array:
        """A plain word is looked up as its letters and its marks, which leaves far fewer different ones."""
        if not self.by_letter:
            return self._look_up(words)
        plain = pc.match_substring_regex(words, self._plain_word)
        letters = pc.ascii_rtrim(words, _PUNCTUATION)
        heads = pc.if_else(
            plain, pc.ascii_lower(letters) if self._folds_case else letters, words
        )
        tails = pc.if_else(plain, pc.utf8_ltrim(words, "".join(self._letters)), "")
        return pc.binary_join_element_wise(
            self._look_up(heads), self._look_up(tails), _EMPTY_BINARY
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Frequent words are met first, so the newest are the ones to forget.
        while len(self._known) > MAX_CACHED_WORDS:
            self._known.popitem()
        distinct = words.dictionary_encode()
        words = distinct.dictionary.to_pandas(deduplicate_objects=False).tolist()
        ids = [
            known or self._new_word(word)
            for word, known in zip(words, list(map(self._known.get, words)))
        ]
        return pa.array(ids, pa.large_binary()).take(distinct.indices)

    def _new_word(self, word: str) -> bytes:
        if self.by_letter and self._letters.issuperset(word):
            ids = _pack_ids(
                [token.id for token in self._merge(word.translate(self._spelling))]
            )
        else:
            ids = self._whole(word)
        if len(word) <= MAX_CACHED_LENGTH:
            self._known[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _spell_letters(self) -> dict[int, str]:
        """What the model is given for each letter that stays in one piece."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        spelling = {}
        for letter in filter(
            str.isalpha,
            map(chr, range(_MAX_LETTER_CODE_POINT + 1) if splitter is not None else ()),
        ):
            pieces = splitter.pre_tokenize_str(
                letter if normalizer is None else normalizer.normalize_str(letter)
            )
            if len(pieces) == 1:
                spelling[ord(letter)] = pieces[0][0]
        return spelling


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class SpanEncoder:
    """The character spans of tokens, by a byte-level BPE vocabulary in ``tiktoken``'s rank format."""

    def __init__(self, rank_file: bytes, split: str):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=split, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = [len(token) for token in ranks]

    def spans(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode each text whole. Returns every token's first and last character, counted through all the texts.

        Tokens tile the bytes of their text, so two that split a character both have it in their span.
        """
        tokens = np.concatenate(
            [
                self._encoding.encode_to_numpy(text, disallowed_special=())
                for text in texts
            ]
        )
        edges = lengths_to_offsets(self._sizes[tokens])
        data = np.frombuffer("".join(texts).encode(), np.uint8)
        character = np.cumsum(data & 0xC0 != 0x80) - 1
        return character[edges[:-1]], character[edges[1:] - 1]
