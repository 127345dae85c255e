"""A page classification model bundled with its fitted feature encoder."""

import json
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnotnull, lit, struct

from tallyfit.frames import create_local_df
from tallyfit.operators.encoding import PageEncoder
from tallyfit.operators.logistic import LogisticModel
from tallyfit.operators.trees import NODE_DTYPE, Tree
from tallyfit.sources.output_tables import SnapshotTable

# The names of classes 0 and 1.
CLASS_NAMES = ("ephemeral", "evergreen")

_SCALER_FIELDS = ("n_categories", "n_pages", "means", "stds")


def class_name(prediction: Column) -> Column:
    return get(lit(list(CLASS_NAMES)), prediction)


@dataclass(frozen=True)
class PageClassifier:
    """Bundles category encoding, scaling and the model so that inference uses the same encoding as training."""

    encoder: PageEncoder
    scaled: bool
    model: LogisticModel | Tree

    def classify(self, pages: DataFrame, strict: bool = False) -> DataFrame:
        """Return ``line_id, url, probability, prediction, class_name`` for each page in a batch or streaming DataFrame.

        With ``strict``, an unknown category in a batch DataFrame raises ``UnknownCategoryError``.
        """
        scored_df = self.model.score(self.encoder.examples(pages, self.scaled, strict))
        class_name_col = class_name(col("prediction")).alias("class_name")
        return scored_df.select(
            "line_id", "url", "probability", "prediction", class_name_col
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier as a new version of the snapshot table at ``path``.

        Each row holds the JSON ``header``, one ``category`` of the dictionary, or one ``part`` of the model.
        """
        header = {
            "scaled": self.scaled,
            **{name: getattr(self.encoder, name) for name in _SCALER_FIELDS},
        }
        if isinstance(self.model, Tree):
            model_table = self.model.as_table()
        else:
            *margins, unknown_margin = self.model.category_margins
            header |= {
                "n_updates": self.model.n_updates,
                "unknown_margin": unknown_margin,
            }
            weights = np.array(self.model.weights)
            margins = np.pad(np.array(margins), (0, len(weights) - len(margins)))
            model_table = pa.table(
                {
                    "slot": np.arange(len(weights)),
                    "weight": weights,
                    "category_margin": margins,
                }
            )
        snapshot_df = create_local_df(spark, [(json.dumps(header),)], "header string")
        for name, df in (
            ("category", self.encoder.dictionary),
            ("part", spark.createDataFrame(model_table)),
        ):
            snapshot_df = snapshot_df.unionByName(
                df.select(struct("*").alias(name)), allowMissingColumns=True
            )
        SnapshotTable(spark, path).replace(snapshot_df.hint("rebalance"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest classifier saved at ``path``."""
        df = SnapshotTable(spark, path).read()
        header = json.loads(df.filter(isnotnull("header")).first().header)
        dictionary_df, model_df = (
            df.filter(isnotnull(name)).select(f"{name}.*")
            for name in ("category", "part")
        )
        encoder = PageEncoder(dictionary_df, *(header[name] for name in _SCALER_FIELDS))

        columns = [
            column.to_numpy()
            for column in model_df.toArrow().sort_by(model_df.columns[0]).columns
        ]
        if "n_updates" not in header:
            return cls(
                encoder,
                header["scaled"],
                Tree(
                    np.rec.fromarrays(columns, dtype=NODE_DTYPE), encoder.n_categories
                ),
            )
        _, weights, margins = (column.tolist() for column in columns)
        margins = [*margins[: encoder.n_categories], header["unknown_margin"]]
        return cls(
            encoder,
            header["scaled"],
            LogisticModel(weights, header["n_updates"], margins),
        )
