"""Streaming inference and evaluation with fitted models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, sqrt, try_divide
from pyspark.sql.streaming import DataStreamWriter

from tallyfit.functions.intervals import utc_day
from tallyfit.operators.factor_model import FactorModel
from tallyfit.operators.page_classifier import PageClassifier
from tallyfit.operators.ratings import filter_valid_ratings
from tallyfit.sources import quarantine
from tallyfit.sources.output_tables import BatchTable, SnapshotTable
from tallyfit.sources.pages import N_NUMERICS, parse_pages
from tallyfit.streaming.job import RETAINED_SNAPSHOTS, StreamJob


class ClassifyPages(StreamJob):
    """Classifies a stream of numbered page lines with a pretrained classifier.

    Predictions are appended to the table ``predictions`` and malformed lines to the table ``rejects``.
    """

    def __init__(self, spark: SparkSession, folder: str, classifier: PageClassifier):
        super().__init__(spark, folder)
        self.classifier = classifier
        self.rejects = BatchTable(spark, f"{folder}/rejects", quarantine.SCHEMA)
        self.predictions = BatchTable(
            spark,
            f"{folder}/predictions",
            "line_id bigint, url string, prediction int, class_name string",
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_pages = parse_pages(
            stream_df,
            labelled=False,
            n_numerics=self.classifier.encoder.n_numerics or N_NUMERICS,
        )
        predictions_df = self.classifier.classify(parsed_pages.records()).drop(
            "probability"
        )
        return {
            "predictions": predictions_df.writeStream.foreachBatch(
                self.predictions.append
            ),
            "rejects": parsed_pages.rejects().writeStream.foreachBatch(
                self.rejects.append
            ),
        }

    def result(self) -> DataFrame:
        return self.predictions.read().drop("batch_id")


class RatingErrorMonitor(StreamJob):
    """Tracks a model's error on incoming ratings per UTC day in the snapshot table ``days``.

    Each batch adds its sums to the previous snapshot, so a rating updates its own day however late it arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, model: FactorModel):
        super().__init__(spark, folder)
        self.model = model
        schema = "day date, n_ratings bigint, n_matched bigint, squared_error double, rmse double"
        self.days = SnapshotTable(spark, f"{folder}/days", schema, RETAINED_SNAPSHOTS)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        ratings_df = (
            filter_valid_ratings(stream_df)
            .filter(isnotnull("rated_at"))
            .withColumn("day", utc_day(col("rated_at")))
        )
        return {"days": ratings_df.writeStream.foreachBatch(self._add)}

    def result(self) -> DataFrame:
        return self.days.read().drop("squared_error")

    def _add(self, ratings_df: DataFrame, batch_id: int) -> None:
        sum_columns = ("n_ratings", "n_matched", "squared_error")
        previous_df = self.days.read(before=batch_id).select("day", *sum_columns)
        daily_totals_df = (
            previous_df.unionByName(
                self.model.errors(ratings_df, "day").select("day", *sum_columns)
            )
            .groupBy("day")
            .agg(*(F.sum(column).alias(column) for column in sum_columns))
        )
        self.days.replace(
            daily_totals_df.withColumn(
                "rmse", sqrt(try_divide("squared_error", "n_matched"))
            ),
            batch_id,
        )
