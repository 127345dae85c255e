"""The pre-tokens of a byte-level BPE tokenizer, found for many texts at once.

A pre-token is an English contraction, or a run of letters, of digits or of other signs with at most one space in
front, or a run of white space. Merges never cross from one pre-token to the next.
"""

import re
from collections.abc import Collection, Iterator

import numpy as np
from tokenizers import pre_tokenizers

from tallyfit.llm.arrays import code_points

UNKNOWN, LETTER, DIGIT, BLANK, SIGN = range(5)

# Contraction suffixes that form their own pre-token together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class PreTokenizer:
    """Splits texts at the same boundaries as the ``tokenizers`` library. Special tokens are never split."""

    def __init__(self, special_tokens: Collection[bytes]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )
        self._library = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._kinds = np.full(0x110000, UNKNOWN, np.uint8)
        self._learn(np.arange(128))

    def cut(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pre-token boundaries in ``data``, a buffer of concatenated UTF-8 texts."""
        special_spans = np.array(
            list(self._find_special(data, text_offsets)), np.int64
        ).reshape(-1, 2)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans.ravel()] = True

        char_classes = self._kind_of_each_byte(data)
        is_start = is_hard_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        _split_trailing_whitespace(
            is_start, data, char_classes == BLANK, is_hard_boundary
        )
        _join_contractions(is_start, data, is_hard_boundary)
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        return np.flatnonzero(is_start)

    def _find_special(
        self, data: np.ndarray, text_offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._special and self._special.search(data.data):
            for start, stop in zip(text_offsets, text_offsets[1:]):
                yield from (
                    match.span()
                    for match in self._special.finditer(data.data, start, stop)
                )

    def _kind_of_each_byte(self, data: np.ndarray) -> np.ndarray:
        char_classes = np.frombuffer(
            bytearray(data.data).translate(self._kinds[:256].tobytes()), np.uint8
        )
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        codepoints = code_points(data[non_ascii_idx].tobytes().decode())
        self._learn(np.unique(codepoints[self._kinds[codepoints] == UNKNOWN]))
        char_classes[non_ascii_idx] = np.repeat(
            self._kinds[codepoints], 2 + (codepoints >= 0x800) + (codepoints >= 0x10000)
        )
        return char_classes

    def _learn(self, codepoints: np.ndarray) -> None:
        """Cache character classes by probing ``tokenizers``, whose Unicode version may differ from Python's."""
        for codepoint in codepoints.tolist():
            probes = ((LETTER, "a"), (DIGIT, "1"), (BLANK, "\n"))
            matches = (
                char_class
                for char_class, probe in probes
                if len(self._library.pre_tokenize_str(probe + chr(codepoint))) == 1
            )
            self._kinds[codepoint] = next(matches, SIGN)


def _split_trailing_whitespace(
    is_start: np.ndarray,
    data: np.ndarray,
    is_whitespace: np.ndarray,
    is_hard_boundary: np.ndarray,
) -> None:
    """Split off the last whitespace character before other text, attaching it to that text if it is an ASCII space."""
    run_ends = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:-1]
    )
    is_space = data[run_ends] == ord(" ")
    space_idx = run_ends[is_space]
    other_idx = run_ends[~is_space]
    is_start[space_idx], is_start[space_idx + 1] = True, False
    while (is_continuation := data[other_idx] & 0xC0 == 0x80).any():
        other_idx -= is_continuation
    is_start[other_idx] = True


def _join_contractions(
    is_start: np.ndarray, data: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_hard_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_start[matches + 1], is_start[matches + 1 + len(suffix)] = False, True
