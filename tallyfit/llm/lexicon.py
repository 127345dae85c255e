"""A toxicity lexicon of words and word stems, learned from labelled texts."""

import heapq
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyfit.llm.arrays import (
    TokenizedTexts,
    lengths_to_offsets,
    split_words,
    run_start_mask,
)
from tallyfit.llm.character_model import WORD_BOUNDARY, join_texts, encode_symbols

# A stem matches any longer word with that prefix, so inflected forms of a toxic word are also detected.
STEM_LENGTHS = (4, 5, 6, 7)
STEM_MARK = "*"

# A toxic text already matched by this many selected terms gets half weight when scoring further terms.
WEIGHT_HALVING_TERMS = 2
MIN_TERM_FREQUENCY = 3


def normalize_letters(texts: Sequence[str]) -> pa.Array:
    """Replace non-letters with spaces and collapse runs of the same character."""
    points, bounds = join_texts(texts)
    points = np.where(
        encode_symbols(points) == WORD_BOUNDARY, np.uint32(ord(" ")), points
    )
    keep_mask = run_start_mask(points)
    points[bounds[1:] - 1], keep_mask[bounds[1:] - 1] = ord("\n"), True
    return pa.array(
        points[keep_mask].tobytes().decode("utf-32-le").split("\n")[:-1], pa.string()
    )


@dataclass(frozen=True)
class Lexicon:
    """Maps terms (whole words, or stems followed by ``*``) to weights between 0 and 1."""

    weights: dict[str, float]

    def weigh(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the highest matching term weight for each word, or 0 if no term matches."""
        terms = pa.array(list(self.weights), pa.string())
        weights = np.array([*self.weights.values(), 0.0])
        result = np.zeros(len(vocabulary))
        # Few words share a prefix with any term, so generate stems only for those.
        prefixes = (
            pc.utf8_slice_codeunits(strings, 0, min(STEM_LENGTHS))
            for strings in (vocabulary, terms)
        )
        candidates = np.flatnonzero(pc.is_in(*prefixes).to_numpy(zero_copy_only=False))
        for indices, word_terms in _iter_terms(vocabulary.take(candidates)):
            np.maximum.at(
                result,
                candidates[indices],
                weights[pc.index_in(word_terms, terms).fill_null(-1).to_numpy()],
            )
        return result


def count_term_frequencies(
    slices: Iterable[pa.Array],
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each text's distinct words and their counts, holding only one slice of texts in memory at a time."""
    parts, n_texts, n_words = [], 0, 0
    for texts in slices:
        codes, text_ids, vocabulary = split_words(texts)
        pairs, counts = np.unique(
            codes.astype(np.int64) << 32 | text_ids, return_counts=True
        )
        columns = np.stack(
            [n_words + (pairs >> 32), n_texts + (pairs & 0xFFFFFFFF), counts],
            dtype=np.int32,
        )
        parts.append((columns, vocabulary))
        n_texts = n_texts + len(texts)
        n_words = n_words + len(vocabulary)
    codes, text_ids, counts = np.concatenate([columns for columns, _ in parts], axis=1)
    merged_vocabulary = pa.concat_arrays(
        [vocabulary for _, vocabulary in parts]
    ).dictionary_encode()
    return (
        TokenizedTexts(
            merged_vocabulary.indices.to_numpy()[codes],
            text_ids,
            merged_vocabulary.dictionary,
        ),
        counts,
    )


class LexiconLearner:
    """Learns lexicons from subsets of a labelled sample tokenized by ``count_term_frequencies``."""

    def __init__(self, postings: TokenizedTexts, is_toxic: np.ndarray):
        self._uses, self._is_toxic = postings, is_toxic
        toxic_counts = self._uses_per_word(is_toxic)
        entries = []
        for word_ids, terms in _iter_terms(postings.vocabulary):
            codes = terms.dictionary_encode().indices.to_numpy()
            is_frequent = (
                np.bincount(codes, toxic_counts[word_ids]) >= MIN_TERM_FREQUENCY
            )[codes]
            entries.append(
                (word_ids[is_frequent].astype(np.int32), terms.filter(is_frequent))
            )
        encoded = pa.concat_arrays([terms for _, terms in entries]).dictionary_encode()
        self._terms = encoded.dictionary
        self._term_of_entry = encoded.indices.to_numpy()
        self._word_of_entry = np.concatenate([word_ids for word_ids, _ in entries])

    def learn(self, train_mask: np.ndarray) -> Lexicon:
        """Greedily select the terms most associated with toxic texts, ranked by log-likelihood ratio.

        A *posting* is a distinct (word, text) pair. A term is scored only on words that no earlier term covers.
        Toxic texts are down-weighted as more selected terms match them, so neutral words are not selected just for
        co-occurring with toxic ones. A term's weight is the toxic fraction of its postings, discounted for low counts.
        """
        is_toxic = train_mask & self._is_toxic
        min_score = math.log(2 + is_toxic.sum()) + 1
        base_rate = is_toxic.sum() / (train_mask.sum() + 1)
        n_matched_terms = np.zeros(len(train_mask))
        is_covered = np.zeros(len(self._uses.vocabulary), bool)
        min_support = max(MIN_TERM_FREQUENCY, min_score / -math.log(base_rate or 0.5))
        candidates = dict(
            self._candidates(is_toxic, train_mask & ~is_toxic, min_support)
        )

        def get_uncovered_text_ids(term: int) -> np.ndarray:
            word_ids, text_ids = candidates[term]
            return text_ids[~is_covered[word_ids]]

        def score_term(term: int) -> float:
            text_ids = get_uncovered_text_ids(term)
            support = (
                is_toxic[text_ids]
                / (1 + n_matched_terms[text_ids] / WEIGHT_HALVING_TERMS)
            ).sum()
            return _log_likelihood_ratio(
                support, np.count_nonzero(~is_toxic[text_ids]), base_rate
            )

        queue = sorted((-score_term(term), term) for term in candidates)
        weights: dict[str, float] = {}
        while queue and -queue[0][0] >= min_score:
            old_priority, term = heapq.heappop(queue)
            if (new_priority := -score_term(term)) > old_priority:
                heapq.heappush(queue, (new_priority, term))
                continue
            text_ids = get_uncovered_text_ids(term)
            weights[self._terms[term].as_py()] = float(
                is_toxic[text_ids].sum() / (len(text_ids) + 1)
            )
            n_matched_terms[text_ids] += 1
            is_covered[candidates[term][0]] = True
        return Lexicon(weights)

    def _candidates(
        self, is_toxic: np.ndarray, is_clean: np.ndarray, min_support: float
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Return each frequent, mostly toxic term with its postings as a two-row array of word ids and text ids."""
        n_toxic, n_clean = (
            np.bincount(
                self._term_of_entry, self._uses_per_word(text_mask)[self._word_of_entry]
            )
            for text_mask in (is_toxic, is_clean)
        )
        is_candidate = ((n_toxic >= min_support) & (n_toxic >= 3 * n_clean))[
            self._term_of_entry
        ]
        terms = pa.table(
            {
                "word": self._word_of_entry[is_candidate],
                "term": self._term_of_entry[is_candidate],
            }
        )
        word_ids, text_ids, _ = self._uses
        mask = (
            np.isin(word_ids, self._word_of_entry[is_candidate], kind="table")
            & (is_toxic | is_clean)[text_ids]
        )
        postings = pa.table({"word": word_ids[mask], "text": text_ids[mask]})

        pairs = postings.join(
            terms, "word", join_type="inner", use_threads=False
        ).sort_by("term")
        term_ids, n_postings = np.unique(
            pairs.column("term").to_numpy(), return_counts=True
        )
        rows = np.stack(
            [pairs.column("word").to_numpy(), pairs.column("text").to_numpy()]
        )
        return zip(
            term_ids.tolist(),
            np.split(rows, lengths_to_offsets(n_postings)[1:-1], axis=1),
        )

    def _uses_per_word(self, text_mask: np.ndarray) -> np.ndarray:
        word_ids, text_ids, vocabulary = self._uses
        return np.bincount(word_ids[text_mask[text_ids]], minlength=len(vocabulary))


def _iter_terms(vocabulary: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield aligned arrays of word ids and terms: first the whole words, then the stems of each length."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    yield np.arange(len(vocabulary)), vocabulary
    for length in STEM_LENGTHS:
        word_ids = np.flatnonzero(lengths > length)
        stems = pc.utf8_slice_codeunits(vocabulary.take(word_ids), 0, length)
        yield word_ids, pc.binary_join_element_wise(stems, STEM_MARK, "")


def _log_likelihood_ratio(n_toxic: int, n_clean: int, base_rate: float) -> float:
    """Return the log-likelihood ratio of a term's toxic rate against the sample's base rate, or 0 if not higher."""
    rate = n_toxic / max(1, n_toxic + n_clean)
    if rate <= base_rate:
        return 0.0
    return n_toxic * math.log(rate / base_rate) + (
        n_clean and n_clean * math.log((1 - rate) / (1 - base_rate))
    )
