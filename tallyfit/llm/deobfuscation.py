"""Noisy-channel deobfuscation: restore words obfuscated by leetspeak, spacing or character repetition.

Each run of identical characters has several candidate decodings, each with a channel cost for how unlikely it is.
The candidates form a lattice, and Viterbi decoding finds the path that minimizes the sum of the channel costs and
the character language model costs. Text with no sign of obfuscation has a single path, so only spans that look
obfuscated are decoded.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Sequence
from itertools import groupby

import numpy as np

from tallyfit.llm.arrays import code_points
from tallyfit.llm.character_model import (
    WORD_BOUNDARY,
    CONTEXT_MASK,
    N_LATIN_LETTERS,
    SYMBOL_BITS,
    CharacterModel,
    join_texts,
    encode_symbols,
)

# Maps each leetspeak digit or symbol to the letters it can represent.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
}
# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = {
    "а": "a",
    "е": "e",
    "і": "i",
    "о": "o",
    "р": "p",
    "с": "c",
    "ѕ": "s",
    "у": "y",
    "х": "x",
    "α": "a",
    "ι": "i",
    "ν": "v",
    "ο": "o",
}
# Characters inserted between letters to split a word, and the letters that an asterisk may mask instead.
SEPARATORS = ".-_*~\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
MASKED_LETTERS = "aeiou"

# Channel costs in nats. For comparison, the language model cost of an average letter is about 2.
SUBSTITUTION_COST = 0.5
MASK_COST = 1.0
DOUBLING_COST = 3.0
SEPARATOR_AS_BREAK_COST = 2.5
SYMBOL_IN_WORD_COST = 7.0
SYMBOL_AT_BOUNDARY_COST = 3.0

MAX_CACHED_SPANS = 100_000
MAX_CACHED_SPAN_LENGTH = 64

_OTHER, _SPACE, _SEPARATOR, _LEET, _HOMOGLYPH, _FOREIGN, _LATIN = range(7)

Decoding = tuple[str, list[int], float]


def _build_char_class_table() -> np.ndarray:
    symbols = encode_symbols(np.arange(0x10000))
    classes = np.select(
        [symbols == WORD_BOUNDARY, symbols <= N_LATIN_LETTERS],
        [_OTHER, _LATIN],
        _FOREIGN,
    ).astype(np.uint8)
    for chars, char_class in (
        (" ", _SPACE),
        (SEPARATORS, _SEPARATOR),
        (LEETSPEAK, _LEET),
        (HOMOGLYPHS, _HOMOGLYPH),
    ):
        classes[code_points("".join(chars))] = char_class
    return classes


_CHAR_CLASSES = _build_char_class_table()


class Deobfuscator:
    """Deobfuscates text using a character language model."""

    def __init__(self, model: CharacterModel):
        self.model = model
        self._decoded: dict[str, str] = {}
        self._lattice_steps: dict[tuple[str, bool], list[Decoding]] = {}

    def restore(self, texts: Sequence[str]) -> list[str]:
        """NFKC-normalize and lowercase the texts, and replace each obfuscated span with its most likely decoding."""
        texts = [unicodedata.normalize("NFKC", text).lower() for text in texts]
        codepoints, offsets = join_texts(texts)
        spans = _find_obfuscated_spans(codepoints)
        text_indices = np.searchsorted(offsets, spans[:, 0], side="right") - 1

        bounds_by_text = defaultdict(list)
        for text_idx, bounds in zip(
            text_indices.tolist(), (spans - offsets[text_indices, None]).tolist()
        ):
            bounds_by_text[text_idx] += bounds
        for text_idx, bounds in bounds_by_text.items():
            parts = [
                texts[text_idx][start:stop]
                for start, stop in zip([0, *bounds], [*bounds, None])
            ]
            parts[1::2] = map(self._decode_once, parts[1::2])
            texts[text_idx] = "".join(parts)
        return texts

    def decode(self, span: str) -> str:
        """Return the lowest-cost decoding of a span. The Viterbi state is the last three symbols of a path."""
        lm_costs = self.model.costs.data
        best_paths = {WORD_BOUNDARY: (0.0, None)}
        for candidates in self.lattice(span):
            prev_paths, best_paths = best_paths, {}
            for prev_state, (path_cost, path) in prev_paths.items():
                for text, symbols, cost in candidates:
                    state, cost = prev_state, cost + path_cost
                    for symbol in symbols:
                        ngram = state << SYMBOL_BITS | symbol
                        cost += lm_costs[ngram] if ngram else 0
                        state = symbol and ngram & CONTEXT_MASK
                    if state not in best_paths or cost < best_paths[state][0]:
                        best_paths[state] = (cost, (path, text))
        path, backtrace = best_paths[WORD_BOUNDARY][1], []
        while path:
            path, text = path
            backtrace.append(text)
        return "".join(reversed(backtrace))

    def lattice(self, span: str) -> list[list[Decoding]]:
        """Return the (text, symbols, cost) candidates for each character run and for the final word boundary."""
        runs = ["".join(run) for _, run in groupby(span)]
        steps = [(run, 0 < i < len(runs) - 1) for i, run in enumerate(runs)]
        for step in steps:
            if step not in self._lattice_steps:
                candidates = _candidate_decodings(*step).items()
                self._lattice_steps[step] = [
                    (text, encode_symbols(code_points(text)).tolist(), c)
                    for text, c in candidates
                ]
        return [*map(self._lattice_steps.get, steps), [("", [WORD_BOUNDARY], 0.0)]]

    def __reduce__(self) -> tuple:
        return type(self), (self.model,)

    def _decode_once(self, span: str) -> str:
        if span in self._decoded:
            return self._decoded[span]
        decoded = self._decoded[span] = self.decode(span)
        if len(self._decoded) > MAX_CACHED_SPANS:
            self._decoded, self._lattice_steps = {}, {}
        elif len(span) > MAX_CACHED_SPAN_LENGTH:
            del self._decoded[span]
        return decoded


def _candidate_decodings(run: str, is_interior: bool) -> dict[str, float]:
    """Map each candidate decoding of a run of identical characters to its channel cost."""
    char = run[0]
    if char == " " or char in SEPARATORS:
        masked = MASKED_LETTERS if run == "*" else ""
        return {"": 0.0, run: SEPARATOR_AS_BREAK_COST} | dict.fromkeys(
            masked, MASK_COST
        )

    length_costs = {1: {1: 0.0}, 2: {2: 0.0, 1: DOUBLING_COST}}.get(
        len(run), {1: 0.0, 2: 0.0}
    )
    substitutes = LEETSPEAK.get(char) or HOMOGLYPHS.get(char, "")
    candidates = {
        letter * n: SUBSTITUTION_COST + cost
        for letter in substitutes
        for n, cost in length_costs.items()
    }
    if char in LEETSPEAK:
        is_punctuation = not is_interior and (char in "!(" or len(run) > 2)
        return candidates | {
            run: (
                0.0
                if is_punctuation
                else SYMBOL_IN_WORD_COST if is_interior else SYMBOL_AT_BOUNDARY_COST
            )
        }
    verbatim = {run: 0.0} if len(run) <= 3 else {}
    return candidates | {char * n: cost for n, cost in length_costs.items()} | verbatim


def _find_obfuscated_spans(codepoints: np.ndarray) -> np.ndarray:
    """Return the start and end offsets of each word or run of spaced letters that looks obfuscated."""

    def lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, offset)

    def lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
        return np.roll(values, -offset)

    classes = _CHAR_CLASSES.take(codepoints, mode="clip")
    is_word_char = classes >= _LEET
    is_latin = classes == _LATIN
    is_separator = classes == _SEPARATOR
    is_isolated = is_word_char & ~lag(is_word_char) & ~lead(is_word_char)
    is_gap = (classes == _SPACE) & lag(is_isolated) & lead(is_isolated)
    is_connector = is_gap & (lag(is_gap, 2) | lead(is_gap, 2)) | is_separator & lag(
        is_word_char
    ) & lead(is_word_char)

    follows_letter = lag(is_latin) & (
        (codepoints != ord("!")) | lead(is_word_char & (codepoints != ord("!")))
    )
    is_substitute = (is_connector | (classes == _LEET) | (classes == _HOMOGLYPH)) & (
        follows_letter | lead(is_latin)
    )
    is_repeated = codepoints == lag(codepoints)
    suspect_indices = np.flatnonzero(
        is_substitute | is_latin & is_repeated & lead(is_repeated)
    )

    # Every text ends in a newline, so span boundaries always come in (start, end) pairs.
    in_span = is_word_char | is_connector
    bounds = np.flatnonzero(in_span != lag(in_span))
    return bounds.reshape(-1, 2)[
        np.unique(np.searchsorted(bounds, suspect_indices, side="right") // 2)
    ]
