"""Line splitting and line-level feature extraction for text quality scoring."""

import unicodedata
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    combine_hashes,
    code_points,
    segment_ids,
    segment_positions,
    split_words,
    run_start_mask,
)

# Symbols that are rare in ordinary prose, and punctuation that can end a sentence.
SYMBOLS = "#*$%&|<>"
SENTENCE_TERMINATORS = ".?\"'”’»…。？"

# Phrases found in legal notices and website boilerplate. They are matched only in short lines.
NOTICE_PATTERN = (
    r"all rights reserved|copyright|©|licen[cs]e|cookies|privacy policy|terms of (use|service)"
    r"|\b(sign|log) (in|up|out)\b|subscribe|click here|read more|skip to|powered by"
)
MAX_NOTICE_WORDS = 30

_N_CHAR_CLASSES = 7
_OTHER, _LOWER, _UPPER, _DIGIT, _SYMBOL, _EXCLAMATION, _SENTENCE_END = range(
    _N_CHAR_CLASSES
)


def _classify_char(character: str) -> int:
    for chars, char_class in (
        (SYMBOLS, _SYMBOL),
        ("!", _EXCLAMATION),
        (SENTENCE_TERMINATORS, _SENTENCE_END),
    ):
        if character in chars:
            return char_class
    if character.isupper():
        return _UPPER
    return {"L": _LOWER, "M": _LOWER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _OTHER
    )


_CHAR_CLASSES = np.array(
    [_classify_char(chr(point)) for point in range(0x10000)], np.uint8
)


class LineBatch:
    """A flattened batch of the lines of several texts. Splits on line feeds only and drops lines with no words."""

    def __init__(self, texts: pa.Array):
        lines = pc.split_pattern(texts, "\n")
        self._words = split_words(lines.flatten())
        line_starts = np.flatnonzero(run_start_mask(self._words.owners))
        nonblank_indices = self._words.owners[line_starts]

        self.text = lines.flatten().take(nonblank_indices)
        self.owners = segment_ids(pc.list_value_length(lines).to_numpy())[
            nonblank_indices
        ]
        self.per_text = np.bincount(self.owners, minlength=len(texts))
        self.places = segment_positions(self.per_text)
        self.n_words = np.diff(line_starts, append=len(self._words.codes))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        sums = np.bincount(self.owners, values, len(self.per_text))
        return sums.astype(np.float64 if values.dtype.kind == "f" else np.int64)

    @cached_property
    def n_chars(self) -> np.ndarray:
        """The number of code points in each line's words."""
        return self._kind_counts.sum(axis=1)

    @property
    def n_symbols(self) -> np.ndarray:
        return self._kind_counts[:, _SYMBOL]

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        codes = self.text.dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(codes), bool)
        is_duplicate[
            np.unique(self.owners.astype(np.int64) << 32 | codes, return_index=True)[1]
        ] = False
        return is_duplicate

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words per line that belong to a word trigram occurring more than once in the same text."""
        text_ids = np.repeat(self.owners, self.n_words)
        codes = self._words.codes.astype(np.uint64)
        starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
        prefixes = combine_hashes(
            np.uint64(1),
            text_ids[starts].astype(np.uint64) << np.uint64(32) | codes[starts],
        )
        trigrams = combine_hashes(
            prefixes, codes[starts + 1] << np.uint64(32) | codes[starts + 2]
        )
        order = np.argsort(trigrams)
        repeat_indices = np.flatnonzero(~run_start_mask(trigrams[order]))
        is_repeated = np.zeros(len(codes), bool)
        is_repeated[
            starts[order[np.concatenate([repeat_indices - 1, repeat_indices])]][:, None]
            + np.arange(3)
        ] = True
        return self._sum_per_line(is_repeated)

    @cached_property
    def traits(self) -> dict[str, np.ndarray]:
        """Per-line features by name, with values mostly between 0 and 1."""
        class_counts = self._kind_counts
        codes = self._words.codes
        word_classes, last_char_classes = self._vocabulary_kinds
        is_adjacent_repeat = ~run_start_mask(codes) & ~run_start_mask(
            self._words.owners
        )
        line_end_class = last_char_classes[codes[np.cumsum(self.n_words) - 1]]
        return {
            "log_words": np.log(self.n_words) / 4,
            "log_word_length": np.log(self.n_chars / self.n_words) / 2,
            "capitals": class_counts[:, _UPPER] / self.n_chars,
            "digits": class_counts[:, _DIGIT] / self.n_chars,
            "symbols": np.minimum(class_counts[:, _SYMBOL] / self.n_words, 1),
            "exclamations": np.minimum(class_counts[:, _EXCLAMATION] / self.n_words, 1),
            "letterless_words": self._sum_per_line(
                ~word_classes[:, [_LOWER, _UPPER]].any(axis=1)[codes]
            )
            / self.n_words,
            "stutter": self._sum_per_line(is_adjacent_repeat) / self.n_words,
            "repeat_words": self.n_repeat_words / self.n_words,
            "duplicate": self.is_duplicate,
            "sentence_end": (line_end_class == _SENTENCE_END)
            | (line_end_class == _EXCLAMATION),
            "notice": self._is_notice(),
            "first": self.places == 0,
            "last": np.roll(self.places, -1) == 0,
        }

    def features(self) -> np.ndarray:
        """Return each line's features plus those of the previous and next lines, zero-padded at text boundaries.

        A square root transform is applied because the first signs of noise in a line are the most informative.
        """
        current = np.sqrt(
            np.stack(
                list(self.traits.values()), axis=1, dtype=np.float32, casting="unsafe"
            )
        )
        previous = np.roll(current, 1, axis=0) * ~self.traits["first"][:, None]
        following = np.roll(current, -1, axis=0) * ~self.traits["last"][:, None]
        return np.hstack([current, previous, following])

    def _is_notice(self) -> np.ndarray:
        is_notice = self.n_words <= MAX_NOTICE_WORDS
        matches = pc.match_substring_regex(
            self.text.filter(is_notice), NOTICE_PATTERN, ignore_case=True
        )
        is_notice[is_notice] = matches.to_numpy(zero_copy_only=False)
        return is_notice

    @cached_property
    def _vocabulary_kinds(self) -> tuple[np.ndarray, np.ndarray]:
        """The character class counts of each distinct word, and the class of its last character."""
        vocabulary = self._words.vocabulary
        lengths = pc.utf8_length(vocabulary).to_numpy()
        classes = _CHAR_CLASSES.take(
            code_points(flatten_bytes(vocabulary)[0].tobytes().decode()), mode="clip"
        )
        counts = np.bincount(
            segment_ids(lengths) * _N_CHAR_CLASSES + classes,
            minlength=len(lengths) * _N_CHAR_CLASSES,
        )
        return (
            counts.astype(np.int32).reshape(-1, _N_CHAR_CLASSES),
            np.append(classes, _OTHER)[np.cumsum(lengths) - 1],
        )

    @cached_property
    def _kind_counts(self) -> np.ndarray:
        return self._sum_per_line(
            self._vocabulary_kinds[0].take(self._words.codes, axis=0)
        )

    def _sum_per_line(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            word_values, lengths_to_offsets(self.n_words)[:-1], dtype=np.int32
        )
