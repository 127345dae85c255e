"""Toxicity scoring that is robust to obfuscated spelling.

Each text is first deobfuscated by noisy-channel decoding with a character model of the corpus. Its words are then
weighted using a learned lexicon, and logistic regression maps the lexicon features and text length to a score.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.llm.arrays import TokenizedTexts, split_words
from tallyfit.llm.character_model import CharacterModel
from tallyfit.llm.deobfuscation import Deobfuscator
from tallyfit.llm.documents import filter_texts, compute_text_metrics
from tallyfit.llm.lexicon import (
    Lexicon,
    LexiconLearner,
    count_term_frequencies,
    normalize_letters,
)
from tallyfit.llm.optimize import minimize, sigmoid
from tallyfit.llm.samples import (
    LabelledSample,
    SampleLimits,
    sample_labelled,
    split_sample,
)

THRESHOLD = 0.3

# Logistic regression is trained on out-of-fold features: each text uses a lexicon learned from the other folds.
N_FOLDS = 8

# The coefficients (an intercept and one weight per feature) are regularized towards this prior,
# which dominates when there are few labels.
PRIOR = np.array([-4.0, 3.0, 1.0, -3.0])
PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts between 0 (clean) and 1 (toxic)."""

    deobfuscator: Deobfuscator
    lexicon: Lexicon
    parameters: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
    ) -> "ToxicityModel":
        """Fit the character model on all ``docs``, and the lexicon and classifier on a bounded labelled sample.

        A ``label`` of 1 is toxic and 0 is clean. Without labels the lexicon is empty and all texts count as clean.
        """
        deobfuscator = Deobfuscator(CharacterModel.fit(docs))
        lexicon, parameters = _fit_scorer(
            sample_labelled(
                docs, labels, limits, partial(_deobfuscate_texts, deobfuscator)
            )
        )
        pa.default_memory_pool().release_unused()
        return cls(deobfuscator, lexicon, parameters)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row, in one pass without a shuffle.

        Null and empty texts get the same score as any other text with no lexicon matches.
        """
        return compute_text_metrics(
            docs, lambda texts: [self.score_texts(texts)], "score double"
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to the rows that score below ``threshold``."""
        return filter_texts(docs, lambda texts: self.score_texts(texts) < threshold)

    def restore(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``restored``, the deobfuscated text used for scoring, for each row."""
        return compute_text_metrics(
            docs,
            lambda texts: [self.deobfuscator.restore(texts.to_pylist())],
            "restored string",
        )

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        words = split_words(_deobfuscate_texts(self.deobfuscator, texts))
        features = _extract_features(
            self.lexicon, words, np.ones(len(words.codes), np.uint8), len(texts)
        )
        return sigmoid((features * self.parameters).sum(axis=1))


def _deobfuscate_texts(deobfuscator: Deobfuscator, texts: pa.Array) -> pa.Array:
    return normalize_letters(deobfuscator.restore(texts.to_pylist()))


def _fit_scorer(sample: LabelledSample) -> tuple[Lexicon, np.ndarray]:
    """Fit the lexicon and the logistic regression coefficients on a sample of deobfuscated texts."""
    terms, counts = count_term_frequencies(split_sample(sample.texts))
    learner = LexiconLearner(terms, sample.labels)
    folds = np.arange(len(sample.labels)) % N_FOLDS
    features = np.zeros((len(folds), len(PRIOR)))
    for fold in range(N_FOLDS):
        features[folds == fold] = _extract_features(
            learner.learn(folds != fold), terms, counts, len(folds)
        )[folds == fold]

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ parameters
        deviation = parameters - PRIOR
        log_loss = sample.weights @ (
            np.logaddexp(0, log_odds) - sample.labels * log_odds
        )
        gradient = (sample.weights * (sigmoid(log_odds) - sample.labels)) @ features
        return (
            log_loss + PRIOR_STRENGTH * deviation @ deviation / 2,
            gradient + PRIOR_STRENGTH * deviation,
        )

    return learner.learn(folds >= 0), minimize(loss, PRIOR)


def _extract_features(
    lexicon: Lexicon, words: TokenizedTexts, counts: np.ndarray, n_texts: int
) -> np.ndarray:
    """Build the feature matrix, with one row per text.

    The columns are the intercept, the total and maximum term weights (both log-transformed), and a
    length-dependent measure of how likely the highest-weighted term is to occur by chance.
    """
    word_weights = lexicon.weigh(words.vocabulary)
    matches = np.flatnonzero((word_weights > 0)[words.codes])
    weights = word_weights[words.codes[matches]]
    text_indices = words.owners[matches]
    max_weight = np.zeros(n_texts)
    np.maximum.at(max_weight, text_indices, weights)
    log_total_weight = np.log1p(
        np.bincount(text_indices, weights * counts[matches], n_texts)
    )
    chance_score = (
        (max_weight > 0)
        * (1 - max_weight)
        * np.log1p(np.bincount(words.owners, counts, n_texts) / 100)
    )
    return np.stack(
        [np.ones(n_texts), log_total_weight, -np.log1p(-max_weight), chance_score],
        axis=1,
    )
