"""Predefined queries that run each corpus operator on a full table from a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from tallyfit.frames import repartition_if_small
from tallyfit.llm import quality_classifier, toxicity
from tallyfit.llm.backoff import score_with_backoff
from tallyfit.llm.curriculum import schedule_round_robin, plan_mix
from tallyfit.llm.documents import doc_key, text_or_empty
from tallyfit.llm.exact_dedup import find_exact_duplicates, without_whitespace
from tallyfit.llm.near_dedup import find_near_duplicates
from tallyfit.llm.packing import SEQUENCE_LENGTH, tokenize_and_split, pack_pieces
from tallyfit.llm.quality_rules import QualityRules, fit_line_labeller
from tallyfit.llm.tokens import count_tokens, load_verified_vocabulary
from tallyfit.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

URL_RULES = (
    Rule(BLOCK, "net"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)

# Sources get mean weights of 5, 2 and 1, round-robin. High weights decay during training; low ones ramp up from zero.
CURRICULUM = schedule_round_robin((6.0, 5.0, 4.0), (2.0,), (0.0, 1.0, 2.0))


def read_corpus_table(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def training_labels(spark: SparkSession, tables_dir: str, label_col: str) -> DataFrame:
    """Return the ``quality`` or ``toxic`` column as ``label``, excluding documents in the holdout set."""
    labels = read_corpus_table(spark, tables_dir, "labels")
    return labels.filter(~_is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability after normalizing obfuscated spelling."""
    docs = _documents(spark, tables_dir)
    model = toxicity.ToxicityModel.fit(
        docs, training_labels(spark, tables_dir, "toxic")
    )
    return _with_predictions(model.score(docs), toxicity.THRESHOLD)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the sequence length."""
    counts = count_tokens(_documents(spark, tables_dir), load_verified_vocabulary())
    over_limit = (col("n_tokens") > SEQUENCE_LENGTH).alias("over_limit")
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_shortcut_tokens"
    )


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's counts, content fraction and whether it passes the quality rules."""
    labeller = fit_line_labeller(read_corpus_table(spark, tables_dir, "documents"))
    return QualityRules(labeller).report(_documents(spark, tables_dir))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words the data mix takes from each document and its positions in the training order."""
    plan = plan_mix(read_corpus_table(spark, tables_dir, "documents"), CURRICULUM)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on four-word shingles."""
    groups = find_near_duplicates(_documents(spark, tables_dir), shingle_words=4)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and add a SHA-256 digest for matching across datasets."""
    docs = _documents(spark, tables_dir)
    digests = docs.select(
        doc_key(), sha2(without_whitespace(text_or_empty()), 256).alias("text_sha256")
    ).distinct()
    groups = find_exact_duplicates(docs, without_whitespace).join(digests, "doc_key")
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the URL rules, falling back to the host link graph."""
    return classify_urls(read_corpus_table(spark, tables_dir, "pages"), URL_RULES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's training sequence and offset, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(
        _documents(spark, tables_dir), load_verified_vocabulary()
    )
    piece_metadata = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    # Rows are small without token ids. Rebalance and sort them to get large packing batches in a deterministic order.
    return pack_pieces(
        piece_metadata.hint("rebalance", "doc_id").sortWithinPartitions(
            *piece_metadata.columns
        )
    )


def backoff_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return score_with_backoff(_documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document by the expected fraction of its characters in good lines."""
    labels = training_labels(spark, tables_dir, "quality")
    model = quality_classifier.QualityClassifier.fit(
        read_corpus_table(spark, tables_dir, "documents"), labels
    )
    return _with_predictions(
        model.score(_documents(spark, tables_dir)), quality_classifier.THRESHOLD
    )


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, tables_dir, "documents"), "doc_id"
    )


def _is_held_out() -> Column:
    """Flag the 25% holdout set, selected by hashing ``doc_id``. Its labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)
