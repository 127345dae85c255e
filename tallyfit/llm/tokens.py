"""Token counting with a whole-token lookup fast path.

Before any text is read, ``load_verified_vocabulary`` applies the tokenizer's BPE merges to each vocabulary entry
and keeps those that encode to a single token. Pre-tokens that match one of these entries are resolved by lookup.
Only the remaining pre-tokens go through BPE merging, and they are deduplicated within each slice of text first.
"""

import json
import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyfit.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    flatten_bytes,
    to_binary_array,
)
from tallyfit.llm.documents import compute_text_metrics
from tallyfit.llm.pretokens import PreTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger slices contain more repeated pre-tokens, which makes deduplication more effective.
ENCODING_SLICE_BYTES = 4 << 20


class _EncodedTexts(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    ``codes[bounds[i]:bounds[i + 1]]`` holds the pre-tokens of text ``i`` as indices into ``ids`` and ``is_whole``.
    """

    codes: np.ndarray
    bounds: np.ndarray
    ids: pa.Array
    is_whole: np.ndarray

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])

    def tokens_per_text(self) -> np.ndarray:
        return self.sum_per_text(pc.list_value_length(self.ids).to_numpy())


@dataclass
class Vocabulary:
    """Token ids for special tokens and for byte strings verified to encode to a single token.

    BPE cannot produce any other vocabulary entry in any context, because the merges that build an entry in context
    would also build it in isolation. These entries, ranked by id, therefore fully define the tokenizer.
    """

    whole_tokens: dict[bytes, int]
    special_tokens: dict[bytes, int]

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the total token count and the fast-path token count for each text."""
        encoded = self._encode_distinct(texts)
        return encoded.tokens_per_text(), encoded.sum_per_text(encoded.is_whole)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count for each text."""
        encoded = self._encode_distinct(texts)
        return (
            encoded.ids.take(encoded.codes).flatten().to_numpy(),
            encoded.tokens_per_text(),
        )

    def __getstate__(self) -> dict:
        return {
            "whole_tokens": self.whole_tokens,
            "special_tokens": self.special_tokens,
        }

    def _encode_distinct(self, texts: pa.Array) -> _EncodedTexts:
        data, text_offsets = flatten_bytes(texts)
        split_offsets = self._pre_tokenizer.cut(data, text_offsets)
        pre_tokens = to_binary_array(data, split_offsets).dictionary_encode()
        distinct = pre_tokens.dictionary

        lookup_tokens, lookup_ids = self._shortcuts
        lookup_indices = pc.index_in(distinct, lookup_tokens).fill_null(-1).to_numpy()
        is_whole = lookup_indices >= 0
        has_newline = pc.match_substring(distinct, "\n").to_numpy(zero_copy_only=False)
        index_groups = [
            np.flatnonzero(mask)
            for mask in (is_whole, ~is_whole & ~has_newline, ~is_whole & has_newline)
        ]
        whole_indices, inline_indices, newline_indices = index_groups
        ids = pa.concat_arrays(
            [
                pa.LargeListArray.from_arrays(
                    np.arange(len(whole_indices) + 1),
                    lookup_ids[lookup_indices[whole_indices]],
                ),
                self._merge(distinct.take(inline_indices), separator="\n"),
                self._merge(distinct.take(newline_indices), separator="x"),
            ]
        )
        ordered_ids = ids.take(np.argsort(np.concatenate(index_groups), kind="stable"))
        return _EncodedTexts(
            pre_tokens.indices.to_numpy(),
            np.searchsorted(split_offsets, text_offsets),
            ordered_ids,
            is_whole,
        )

    def _merge(self, pre_tokens: pa.Array, separator: str) -> pa.Array:
        """Apply BPE merges and return the token ids for each pre-token.

        The pre-tokens are joined with ``separator`` and encoded in one call, so none may contain that character.
        """
        if not len(pre_tokens):
            return pa.array([], pa.large_list(pa.uint32()))
        if separator not in self._mergers:
            self._mergers[separator] = tiktoken.Encoding(
                "merger",
                pat_str=f"[^{separator}]+",
                mergeable_ranks=self.whole_tokens,
                special_tokens={},
            )
        data, offsets = flatten_bytes(pre_tokens)
        joined = np.insert(data, offsets[1:-1], ord(separator)).tobytes().decode()
        ids = self._mergers[separator].encode_to_numpy(joined, disallowed_special=())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    @cached_property
    def _mergers(self) -> dict[str, tiktoken.Encoding]:
        return {}

    @cached_property
    def _pre_tokenizer(self) -> PreTokenizer:
        return PreTokenizer(self.special_tokens)

    @cached_property
    def _shortcuts(self) -> tuple[pa.Array, np.ndarray]:
        token_to_id = self.whole_tokens | self.special_tokens
        return pa.array(list(token_to_id), pa.binary()), np.array(
            list(token_to_id.values()), np.uint32
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        lengths = np.zeros(max(self.whole_tokens.values()) + 1, np.int32)
        lengths[list(self.whole_tokens.values())] = [
            len(token) for token in self.whole_tokens
        ]
        return lengths


def load_verified_vocabulary(tokenizer_file: str | None = None) -> Vocabulary:
    """Find the strings that a byte-level BPE tokenizer, saved by ``tokenizers``, encodes alone as one token.

    The file defaults to ``byte_bpe_50k.json`` in the folder ``$TOKENIZER_DIR``; executors do not need it.
    A tokenizer of another kind raises ``ValueError``.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    config = json.loads(tokenizer_json)
    _require_byte_level_bpe(config)
    tokenize = Tokenizer.from_str(tokenizer_json).model.tokenize
    char_to_byte = _byte_alphabet()
    whole_tokens = {
        bytes(map(char_to_byte.get, token_text)): token_id
        for token_text, token_id in config["model"]["vocab"].items()
        if [token.id for token in tokenize(token_text)] == [token_id]
    }
    return Vocabulary(
        whole_tokens,
        {token["content"].encode(): token["id"] for token in config["added_tokens"]},
    )


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``n_shortcut_tokens`` (fast-path hits) for each row.

    Texts are encoded as is, with no added tokens or truncation. A special token in the text counts as one token,
    and null or empty texts have zero tokens. Rows are processed independently, in one pass without a shuffle.
    """
    return compute_text_metrics(
        docs,
        lambda texts: (byte_lengths(texts), *vocabulary.count(texts)),
        "n_bytes bigint, n_tokens bigint, n_shortcut_tokens bigint",
        ENCODING_SLICE_BYTES,
    )


def _byte_alphabet() -> dict[str, int]:
    """Return the character-to-byte mapping used by vocabulary files.

    Visible Latin-1 bytes represent themselves. All other bytes are assigned code points starting at 256.
    """
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }


def _require_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or any(model.get(option) for option in model_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
        or not _byte_alphabet().keys() <= model["vocab"].keys()
    ):
        raise ValueError(
            "the whole-token shortcut needs a plain byte-level BPE tokenizer"
        )
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if any(prev_id >= next_id for prev_id, next_id in pairwise(merged_ids)):
        raise ValueError(
            "the whole-token shortcut needs token ids that follow the order of the merges"
        )
