"""Batched SentencePiece normalisation that tracks the source offset of every output byte.

Texts are concatenated into one byte array, each terminated by ``END_BYTE``. That byte never occurs in valid UTF-8, so
no rule can match across it, and its source offset marks the end of its text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import NormalizerSpec

from riskloom.llm.batches import concat_ranges

END_BYTE = 0xFF

# Most vocabularies escape spaces as this character, so their models treat a literal occurrence as a space.
SPACE_MARK = "▁"

_SPACE_BYTE = 0x20


class CharacterMap:
    """A model's precompiled normalisation rules: the byte length of a double-array trie, the trie, and replacements.

    Each trie unit stores its incoming byte label, an end-of-rule flag, and the offset of its children. Where a rule
    ends, the child for byte 0 stores the offset of the rule's null-terminated replacement.
    """

    def __init__(self, charsmap: bytes):
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4 : 4 + trie_size], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 != 0
        self._values = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self.replacements = np.frombuffer(charsmap[4 + trie_size :], np.uint8)
        self._terminators = np.flatnonzero(self.replacements == 0)

    def longest_rules(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the longest match length (0 if none), replacement offset and replacement size for each start."""
        matches = np.zeros((3, len(starts)), np.int64)
        active = np.arange(len(starts) if len(self._labels) else 0)
        nodes = self._children[:1].repeat(len(active))
        depth = 0
        while len(active):
            next_bytes = data[starts[active] + depth]
            depth = depth + 1
            units = nodes ^ next_bytes
            has_edge = (self._labels[units] == next_bytes) & (next_bytes != END_BYTE)
            active = active[has_edge]
            nodes = self._children[units[has_edge]]
            is_match = self._ends_rule[units[has_edge]]
            values = self._values[nodes[is_match]]
            matches[0, active[is_match]] = depth
            matches[1:, active[is_match]] = (
                values,
                self._terminators[self._terminators.searchsorted(values)] - values,
            )
        return matches


class Normalizer:
    """Applies a model's character map and whitespace rules. ``verbatim`` symbols are never rewritten.

    The model's dummy space is added as a prefix, or as a suffix if its pieces use trailing spaces (``space_last``).
    """

    def __init__(
        self,
        spec: NormalizerSpec,
        verbatim: Sequence[str] = (),
        space_last: bool = False,
    ):
        self._map = CharacterMap(spec.precompiled_charsmap)
        self._squeezes = spec.remove_extra_whitespaces
        self._marks_spaces = spec.escape_whitespaces
        self._adds_prefix = spec.add_dummy_prefix and not space_last
        self._adds_suffix = spec.add_dummy_prefix and space_last
        pattern = b"|".join(
            re.escape(symbol.encode())
            for symbol in sorted(verbatim, key=len, reverse=True)
        )
        self._verbatim = re.compile(b"(?=(%b))" % pattern) if verbatim else None

    def normalize(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised bytes and, for each, the ``source`` offset of its original character or rule match."""
        data, offsets, is_space = self._rewrite(source)
        ends = np.flatnonzero(source == END_BYTE)
        starts = np.append(0, ends + 1)[:-1]
        if self._squeezes:
            non_spaces = np.flatnonzero(~is_space)
            starts = non_spaces[non_spaces.searchsorted(starts)]
            keep_mask = ~_find_extra_spaces(data, offsets)
            data = data[keep_mask]
            offsets = offsets[keep_mask]
        if self._adds_prefix:
            prefix_idx = np.append(0, np.flatnonzero(data == END_BYTE) + 1)[:-1][
                starts < ends
            ]
            data = np.insert(data, prefix_idx, _SPACE_BYTE)
            offsets = np.insert(offsets, prefix_idx, starts[starts < ends])
        if self._marks_spaces:
            data, offsets = _replace_space_marks(data, offsets)
        if self._squeezes:
            data, offsets = _strip_trailing_spaces(data, offsets)
        if self._adds_suffix:
            suffix_idx = np.flatnonzero(data == END_BYTE)[starts < ends]
            data = np.insert(data, suffix_idx, _SPACE_BYTE)
            offsets = np.insert(offsets, suffix_idx, offsets[suffix_idx])
        return data, offsets

    def _matches(self, source: np.ndarray, char_starts: np.ndarray) -> np.ndarray:
        """Return the start, length, replacement offset and replacement size of each greedy left-to-right match.

        Replacement offsets index into the character map's replacements concatenated with ``source``.
        """
        rules = self._map.longest_rules(source, char_starts)
        for symbol in (
            self._verbatim.finditer(source.tobytes()) if self._verbatim else ()
        ):
            start, size = symbol.start(), len(symbol[1])
            rules[:, char_starts.searchsorted(start)] = (
                size,
                len(self._map.replacements) + start,
                size,
            )
        matched = np.flatnonzero(rules[0])
        starts = char_starts[matched]
        ends = char_starts[matched] + rules[0, matched]
        # Only overlapping matches need a sequential pass, as they depend on whether the earlier match was selected.
        selected = starts >= np.maximum.accumulate(np.append(0, ends))[:-1]
        last_end = 0
        for i in np.flatnonzero(~selected):
            last_end = ends[i - 1] if selected[i - 1] else last_end
            selected[i] = starts[i] >= last_end
        return np.vstack([starts[selected], rules[:, matched[selected]]])

    def _rewrite(self, source: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rewritten bytes, their source offsets, and a mask of source bytes that map to a single space."""
        is_char_start = source & 0xC0 != 0x80
        offsets = np.maximum.accumulate(
            np.arange(len(source), dtype=np.int32) * is_char_start
        )
        is_space = source == _SPACE_BYTE
        starts, lengths, replacements, sizes = self._matches(
            source, np.flatnonzero(is_char_start)
        )
        if not len(starts):
            return source, offsets, is_space
        buffer = np.append(self._map.replacements, source)
        matched_idx = concat_ranges(starts, lengths)
        is_space[matched_idx] = np.repeat(
            (sizes == 1) & (buffer[replacements] == _SPACE_BYTE), lengths
        )
        buffer_idx = np.arange(len(self._map.replacements), len(buffer))
        counts = np.ones(len(source), np.int64)
        counts[matched_idx] = 0
        buffer_idx[starts], counts[starts] = replacements, sizes
        return (
            buffer[concat_ranges(buffer_idx, counts)],
            np.repeat(offsets, counts),
            is_space,
        )


def _find_extra_spaces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of leading spaces and of spaces that follow a space from a different character or match."""
    is_space = data == _SPACE_BYTE
    run_starts = np.maximum.accumulate(
        np.arange(len(data)) * (is_space & ~np.roll(is_space, 1))
    )
    return is_space & (
        (data[run_starts - 1] == END_BYTE) | (offsets != offsets[run_starts])
    )


def _replace_space_marks(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    mark_starts = np.array(
        [match.start() for match in re.finditer(SPACE_MARK.encode(), data.tobytes())],
        np.int64,
    )
    if not len(mark_starts):
        return data, offsets
    data, continuation_idx = data.copy(), np.append(mark_starts + 1, mark_starts + 2)
    data[mark_starts] = _SPACE_BYTE
    return np.delete(data, continuation_idx), np.delete(offsets, continuation_idx)


def _strip_trailing_spaces(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip each text's trailing spaces. Its terminator takes the source offset of the first removed space."""
    non_spaces = np.append(-1, np.flatnonzero(data != _SPACE_BYTE))
    ends = np.flatnonzero(data == END_BYTE)
    run_starts = non_spaces[non_spaces.searchsorted(ends) - 1] + 1
    trailing_idx = concat_ranges(run_starts, ends - run_starts)
    return np.delete(data, trailing_idx), np.delete(offsets, trailing_idx + 1)
