"""Queries for preparing and profiling web page features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from tallyfit.frames import union_all
from tallyfit.operators import metrics
from tallyfit.operators.encoding import (
    PageEncoder,
    find_unseen_categories,
    index_categories,
)
from tallyfit.operators.profiling import estimate_bin_thresholds, profile_missing_values
from tallyfit.operators.splits import TRAIN, filter_splits, split_by_key
from tallyfit.plans.inputs import (
    labelled_page_lines,
    labelled_pages,
    new_pages,
    unlabelled_page_lines,
)
from tallyfit.sources.pages import N_NUMERICS, with_missing_flags


def split_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the labelled pages approximately 80/10/10 into train, validation and test sets."""
    return split_by_key(
        labelled_pages(spark, tables_dir).select("line_id", "url", "label"), "line_id"
    )


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each category in the labelled pages to its one-hot index."""
    return index_categories(labelled_pages(spark, tables_dir))


def unseen_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the categories that occur only in unlabelled pages and are therefore unseen during training."""
    return find_unseen_categories(
        new_pages(spark, tables_dir), labelled_pages(spark, tables_dir)
    )


def page_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each labelled page as a feature vector: its one-hot category followed by its numeric features."""
    pages = labelled_pages(spark, tables_dir)
    return PageEncoder.fit(pages).encode(pages).select("line_id", "label", "features")


def unlabelled_page_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each unlabelled page as a feature vector, using the encoder fitted on the labelled pages."""
    encoder = PageEncoder.fit(labelled_pages(spark, tables_dir))
    return encoder.encode(new_pages(spark, tables_dir)).select(
        "line_id", "url", "known_category", "features"
    )


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of each encoded feature of the labelled pages."""
    return PageEncoder.fit(labelled_pages(spark, tables_dir)).slot_stats()


def scaled_page_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the labelled pages' feature vectors, standardized to zero mean and unit variance."""
    pages = labelled_pages(spark, tables_dir)
    return (
        PageEncoder.fit(pages)
        .encode(pages, scaled=True)
        .select("line_id", "label", "features")
    )


def scaled_unlabelled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standardize the unlabelled pages' feature vectors using the labelled pages' means and standard deviations."""
    encoder = PageEncoder.fit(labelled_pages(spark, tables_dir))
    return encoder.encode(new_pages(spark, tables_dir), scaled=True).select(
        "line_id", "url", "features"
    )


def train_fitted_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return standardized feature vectors for all splits, fitting encoding and scaling on the train split only."""
    pages = split_by_key(labelled_pages(spark, tables_dir), "line_id")
    encoder = PageEncoder.fit(filter_splits(pages, TRAIN))
    return encoder.encode(pages, scaled=True).select(
        "line_id", "label", "split", "features"
    )


def missing_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return missing counts and means before and after zero imputation, per numeric feature and page source."""
    sources = {"labelled": labelled_page_lines, "unlabelled": unlabelled_page_lines}
    pages = union_all(
        with_missing_flags(read_lines(spark, tables_dir))
        .records()
        .drop("label")
        .withColumn("source", lit(name))
        for name, read_lines in sources.items()
    )
    return profile_missing_values(pages, "source")


def approx_feature_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate decile bin thresholds for each numeric feature. Duplicates indicate that a tree needs fewer bins."""
    return estimate_bin_thresholds(labelled_pages(spark, tables_dir), n_bins=10)


def feature_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each numeric feature as a univariate predictor of the label."""
    scored = labelled_pages(spark, tables_dir).select(
        "label", posexplode("numerics").alias("feature", "score")
    )
    return metrics.area_under_roc(scored, "feature")


def approx_feature_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the ROC AUC of each numeric feature per category, to within 0.005, without sorting the pages."""
    return metrics.estimate_feature_auc(
        labelled_pages(spark, tables_dir), "category", N_NUMERICS, max_error=0.005
    )


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the full ROC curve of the first numeric feature (a confidence score), for threshold selection."""
    scored = labelled_pages(spark, tables_dir).select(
        "label", col("numerics")[0].alias("score")
    )
    return metrics.roc_curve(scored)
