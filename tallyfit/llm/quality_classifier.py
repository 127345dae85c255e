"""Document quality classifier based on line-level scores.

A linear-chain conditional random field (CRF) labels each line good or bad from its own features and those of its
neighbours. The document score is the length-weighted mean of the lines' forward-backward marginals, i.e. the
expected fraction of characters in good lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyfit.llm.arrays import lengths_to_offsets
from tallyfit.llm.crf import FALSE, TRUE, UNLABELLED, ChainCrf
from tallyfit.llm.documents import (
    doc_id,
    filter_texts,
    map_slices,
    compute_text_metrics,
    valid_utf8_text,
)
from tallyfit.llm.lines import LineBatch
from tallyfit.llm.samples import SampleLimits, sample_labelled, split_sample

QUALITY_SAMPLE = SampleLimits(max_texts=4000, max_bytes=12 << 20)
THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityClassifier:
    """Scores texts between 0 (bad) and 1 (good)."""

    field: ChainCrf

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, limits: SampleLimits = QUALITY_SAMPLE
    ) -> "QualityClassifier":
        """Fit on a bounded sample of the documents in ``labels``, where a ``label`` of 1 is good and 0 is bad.

        A label describes a document's main content, so only lines at least as long as the document's mean inherit
        it. The CRF infers the rest, so a bad document can still have a good heading. With no labels, all lines score 0.5.
        """
        sample = sample_labelled(docs, labels, limits)
        slices = split_sample(sample.texts)
        slice_labels = np.split(
            sample.labels, lengths_to_offsets([len(texts) for texts in slices])[1:-1]
        )
        training_batches = [
            _build_training_data(LineBatch(texts), is_good)
            for texts, is_good in zip(slices, slice_labels)
        ]
        return cls(ChainCrf.fit(*map(np.concatenate, zip(*training_batches))))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score`` for each row, in one pass without a shuffle. Texts with no words score 0."""
        return compute_text_metrics(
            docs, lambda texts: [self._scores(texts)], "score double"
        )

    def score_lines(self, docs: DataFrame) -> DataFrame:
        """Score each non-blank line, returning ``doc_id``, ``place`` (index among those lines), ``line`` and ``score``."""

        def score_batch(batch: pa.RecordBatch) -> list:
            lines = LineBatch(batch.column("text"))
            marginals = self.field.marginals(lines.features(), lines.places)
            return [
                batch.column("doc_id").take(lines.owners),
                lines.places,
                lines.text,
                marginals,
            ]

        schema = "doc_id bigint, place int, line string, score double"
        return map_slices(docs.select(doc_id(), valid_utf8_text()), score_batch, schema)

    def keep_good(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``."""
        return filter_texts(docs, lambda texts: self._scores(texts) >= threshold)

    def _scores(self, texts: pa.Array) -> np.ndarray:
        lines = LineBatch(texts)
        expected_good_chars = lines.n_chars * self.field.marginals(
            lines.features(), lines.places
        )
        return lines.sum_per_text(expected_good_chars) / lines.sum_per_text(
            lines.n_chars
        ).clip(1)


def _build_training_data(
    lines: LineBatch, is_good: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    is_long_line = (
        lines.n_chars * lines.per_text[lines.owners]
        >= lines.sum_per_text(lines.n_chars)[lines.owners]
    )
    return (
        lines.features(),
        lines.places,
        np.where(
            is_long_line, np.where(is_good[lines.owners], TRUE, FALSE), UNLABELLED
        ),
    )
