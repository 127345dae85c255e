"""Pipeline that turns raw documents into packed training sequences using the ``tallyfit.llm`` operators.

Each stage takes the Spark session, the previous stage's output, and the directory of input tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyfit.frames import repartition_if_small
from tallyfit.llm.curriculum import apply_mix_plan, plan_mix
from tallyfit.llm.exact_dedup import drop_exact_duplicates, without_whitespace
from tallyfit.llm.near_dedup import drop_near_duplicates
from tallyfit.llm.packing import pack_documents
from tallyfit.llm.queries import CURRICULUM, read_corpus_table, training_labels
from tallyfit.llm.tokens import load_verified_vocabulary
from tallyfit.llm.toxicity import ToxicityModel
from tallyfit.llm.workspace import workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the ``labels`` table. Keeps all rows if there are no labels."""
    docs = repartition_if_small(docs, "doc_id")
    return ToxicityModel.fit(docs, training_labels(spark, sf_dir, "toxic")).keep_clean(
        docs
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null and blank texts are duplicates of each other."""
    return drop_exact_duplicates(docs, without_whitespace)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% five-word shingle overlap), plus all blank texts."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit each document up to three times, in curriculum order. Documents with no words are dropped."""
    return apply_mix_plan(docs, plan_mix(docs, CURRICULUM), position_column=None)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and sequence position. Null text is treated as empty.

    Sequence IDs increase in the order the documents were written, which is curriculum order.
    """
    return pack_documents(docs, load_verified_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, staging each output as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as corpus_workspace:
        for _, stage in upstream_stages:
            docs = corpus_workspace.stage(stage(spark, docs, sf_dir))
        return corpus_workspace.keep(final_stage(spark, docs, sf_dir))
