"""Rule-based quality filtering on word counts, repetition and the fraction of non-boilerplate content.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate using Viterbi decoding.
Training is weakly supervised and needs no labelled data. Strict heuristics label the unambiguous lines, from which the
CRF learns to weigh a line's features against its neighbours' to classify headings, menu entries and fragments.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyfit.llm.arrays import lengths_to_offsets
from tallyfit.llm.crf import FALSE, TRUE, UNLABELLED, ChainCrf
from tallyfit.llm.documents import filter_texts, compute_text_metrics
from tallyfit.llm.lines import LineBatch
from tallyfit.llm.samples import SampleLimits, sample_texts, split_sample

LINE_SAMPLE = SampleLimits(max_texts=4000, max_bytes=12 << 20)

_REPORT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "base_failed boolean, kept boolean, n_lines bigint, n_content_lines bigint, content_share double"
)


@dataclass(frozen=True)
class QualityRules:
    """Filters documents by minimum word count, maximum repetition and minimum content fraction."""

    labeller: ChainCrf
    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5

    def report(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, quality metrics, ``base_failed`` (count-based rules only) and ``kept`` for each row.

        Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
        ``n_repeat_words`` counts words in trigrams that occur more than once in the text, and ``content_share`` is
        the fraction of ``word_chars`` in content lines. Texts with no words have all-zero metrics and are rejected.
        Rows are evaluated independently, in one pass without a shuffle.
        """
        return compute_text_metrics(
            docs, lambda texts: self._assess(texts).values(), _REPORT_SCHEMA
        )

    def keep_passing(self, docs: DataFrame) -> DataFrame:
        """Filter ``docs`` to rows that ``report`` marks as ``kept``."""
        return filter_texts(docs, lambda texts: self._assess(texts)["kept"])

    def extract_content(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``content``, the text with boilerplate and blank lines removed."""

        def strip_boilerplate(texts: pa.Array) -> list:
            lines = LineBatch(texts)
            is_content = self.labeller.viterbi(lines.features(), lines.places)
            offsets = lengths_to_offsets(lines.sum_per_text(is_content))
            return [
                pc.binary_join(
                    pa.ListArray.from_arrays(offsets, lines.text.filter(is_content)),
                    "\n",
                )
            ]

        return compute_text_metrics(docs, strip_boilerplate, "content string")

    def _assess(self, texts: pa.Array) -> dict[str, np.ndarray]:
        lines = LineBatch(texts)
        is_content = self.labeller.viterbi(lines.features(), lines.places)
        n_words = lines.sum_per_text(lines.n_words)
        word_chars = lines.sum_per_text(lines.n_chars)
        n_repeat_words = lines.sum_per_text(lines.n_repeat_words)
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        content_share = lines.sum_per_text(
            lines.n_chars * is_content
        ) / word_chars.clip(1)
        return {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": lines.sum_per_text(lines.n_symbols),
            "n_dup_lines": lines.sum_per_text(lines.is_duplicate),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (content_share >= self.min_content_share),
            "n_lines": lines.per_text,
            "n_content_lines": lines.sum_per_text(is_content),
            "content_share": content_share,
        }


def fit_line_labeller(docs: DataFrame, limits: SampleLimits = LINE_SAMPLE) -> ChainCrf:
    """Fit the CRF on a bounded sample of ``docs``. If the sample is empty, the model labels every line as content."""
    training_batches = [
        _build_training_data(LineBatch(texts))
        for texts in split_sample(sample_texts(docs, limits))
    ]
    return ChainCrf.fit(*map(np.concatenate, zip(*training_batches)))


def _build_training_data(lines: LineBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return line features, positions and weak labels. Only clear boilerplate and clear prose are labelled."""
    features = lines.traits
    noise = np.max(
        [
            features[name]
            for name in (
                "symbols",
                "exclamations",
                "capitals",
                "stutter",
                "letterless_words",
            )
        ],
        0,
    )
    is_boilerplate = (
        features["notice"]
        | features["duplicate"]
        | (noise >= 0.4) & (lines.n_words >= 4)
    )
    is_prose = features["sentence_end"] & (lines.n_words >= 15) & (noise <= 0.15)
    return (
        lines.features(),
        lines.places,
        np.select([is_boilerplate, is_prose], [FALSE, TRUE], UNLABELLED),
    )
