"""A character n-gram language model over a reduced alphabet, fitted on a full corpus."""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfit.llm.arrays import lengths_to_offsets, code_points
from tallyfit.llm.documents import valid_utf8_text, iter_text_slices
from tallyfit.operators.blocks import Batches

ORDER = 4
SYMBOL_BITS = 5
N_SYMBOLS = 1 << SYMBOL_BITS
CONTEXT_MASK = N_SYMBOLS ** (ORDER - 1) - 1

# Any run of non-letter characters counts as a single word boundary.
WORD_BOUNDARY = 0
N_LATIN_LETTERS = 26

# Smoothing pseudocount added to each context, distributed according to the next lower-order model.
PRIOR_COUNT = 8.0


def _char_to_symbol(char: str) -> int:
    """Map Latin letters to 1-26 (ignoring accents), other letters to a few shared symbols, and non-letters to 0."""
    if unicodedata.category(char)[0] not in "LM":
        return WORD_BOUNDARY
    base = unicodedata.normalize("NFKD", char.lower())[0]
    if "a" <= base <= "z":
        return 1 + ord(base) - ord("a")
    return 1 + N_LATIN_LETTERS + ord(base) % (N_SYMBOLS - 1 - N_LATIN_LETTERS)


_SYMBOLS = np.array(
    [_char_to_symbol(chr(codepoint)) for codepoint in range(0x10000)], np.uint8
)


def encode_symbols(codepoints: np.ndarray) -> np.ndarray:
    return _SYMBOLS.take(codepoints, mode="clip")


def join_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by a newline, and return the code points and the text offsets."""
    return code_points("".join(f"{text}\n" for text in texts)), lengths_to_offsets(
        [len(text) + 1 for text in texts]
    )


@dataclass(frozen=True)
class CharacterModel:
    """``costs[context << SYMBOL_BITS | symbol]`` is a symbol's negative log-probability given the previous three."""

    costs: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit the model on character 4-gram counts. The table has about a million entries for any corpus size."""
        partial_counts = docs.select(valid_utf8_text()).mapInArrow(
            _count_ngrams, "ngram bigint, count bigint"
        )
        observed = (
            partial_counts.groupBy("ngram").agg(F.sum("count").alias("count")).toArrow()
        )
        counts = np.zeros(N_SYMBOLS**ORDER)
        counts[observed.column("ngram").to_numpy()] = observed.column(
            "count"
        ).to_numpy()

        counts_by_order = [counts.reshape((N_SYMBOLS,) * ORDER)]
        while counts_by_order[0].ndim > 1:
            counts_by_order.insert(0, counts_by_order[0].sum(axis=0))
        probabilities = 1 / N_SYMBOLS
        for table in counts_by_order:
            probabilities = (table + PRIOR_COUNT * probabilities) / (
                table.sum(axis=-1, keepdims=True) + PRIOR_COUNT
            )
        return cls(-np.log(probabilities).astype(np.float32).ravel())


def _count_ngrams(batches: Batches) -> Batches:
    """Count character n-grams within words. The context resets to boundary symbols at the start of each word."""
    counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
    for batch in iter_text_slices(batches):
        symbols = encode_symbols(join_texts(batch.column("text").to_pylist())[0])
        follows_letter = np.roll(symbols, 1) != WORD_BOUNDARY
        ngrams = symbols.astype(np.int32)
        for _ in range(ORDER - 1):
            ngrams = (np.roll(ngrams, 1) << SYMBOL_BITS) * follows_letter | symbols
        counts += np.bincount(ngrams, minlength=len(counts))
    observed = 1 + np.flatnonzero(counts[1:])
    yield pa.record_batch({"ngram": observed, "count": counts[observed]})
