"""Exact deduplication using composable polynomial fingerprints with chunk-level verification.

Texts are split into chunks, and the chunk hashes are summed into one fingerprint per document. Documents that share
a fingerprint are then compared chunk by chunk with their group's canonical document, so hash collisions cannot affect
the result. Other texts are shuffled only if they are very long, or once if the candidate list is too big to broadcast.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    length,
    lit,
    min_by,
    octet_length,
    regexp_replace,
    sequence,
    struct,
    substring,
    transform,
)

from tallyfit.frames import union_all, with_columns_evaluated_once
from tallyfit.llm.documents import (
    DOC_KEY_TYPE,
    doc_id_sort_key,
    doc_key,
    select_kept_documents,
    text_or_empty,
)
from tallyfit.llm.fingerprints import MAX_CHUNK_BYTES, POLYNOMIALS, Polynomial
from tallyfit.llm.groups import salted_group_join
from tallyfit.llm.workspace import Workspace, workspace
from tallyfit.operators.blocks import Batches
from tallyfit.operators.joins import lookup_join

CHUNK_BYTES = 64 << 10

Normalizer = Callable[[Column], Column]


def unchanged(text: Column) -> Column:
    return text


def without_whitespace(text: Column) -> Column:
    """Remove ASCII whitespace: spaces and the control characters from tab to carriage return."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = unchanged,
    chunk_bytes: int = CHUNK_BYTES,
    polynomials: Sequence[Polynomial] = POLYNOMIALS,
) -> DataFrame:
    """Group documents whose texts are equal after ``normalize`` and select one canonical document per group.

    The document with the most code points in its original text is kept, with ties broken by smallest id (nulls
    last). Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``doc_key`` and
    ``n_rows``. Rows with the same id and text form one document with ``n_rows`` above 1, and all count toward
    ``group_size``. Null and empty texts are treated as equal.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {MAX_CHUNK_BYTES}")
    texts = docs.select(doc_key(), text_or_empty())

    def chunk_texts(texts_df: DataFrame) -> DataFrame:
        return _split_into_chunks(texts_df, normalize, chunk_bytes)

    with workspace(docs.sparkSession, "exact-dedup") as work:
        is_long = octet_length("text") > chunk_bytes
        long_chunks = chunk_texts(texts.filter(is_long)).repartition(
            "doc_key", "offset"
        )
        pending = work.stage(
            _fingerprint(
                chunk_texts(texts.filter(~is_long)).unionByName(long_chunks),
                polynomials,
            )
        )

        # Additional iterations are needed only for fingerprint collisions.
        verified = []
        while True:
            assignments = work.stage(_select_canonical_candidates(pending, work))
            candidates = assignments.filter("group_size > n_rows").select(
                "doc_key", "keep_key", "group_size"
            )
            collisions = work.stage(
                _find_hash_collisions(
                    work.stage(chunk_texts(lookup_join(texts, candidates, ["doc_key"])))
                )
            )
            if collisions.isEmpty():
                return work.keep(union_all([*verified, assignments]).drop("keep_key"))
            verified.append(
                _select_canonical_candidates(
                    pending.join(collisions, "doc_key", "anti"), work
                )
            )
            pending = pending.join(collisions, "doc_key", "semi")


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = unchanged
) -> DataFrame:
    """Return one row of ``docs`` per distinct normalized text; see ``find_exact_duplicates``."""
    return select_kept_documents(docs, find_exact_duplicates(docs, normalize))


def _split_into_chunks(
    texts: DataFrame, normalize: Normalizer, chunk_bytes: int
) -> DataFrame:
    """Replace ``text`` with ``n_chars`` and the normalized text's ``n_bytes``, ``offset`` and ``chunk``."""
    normalized = with_columns_evaluated_once(
        texts, n_chars=length("text"), content=normalize(col("text")).cast("binary")
    )
    n_bytes = octet_length("content")
    chunks = transform(
        sequence(lit(0), greatest(n_bytes - 1, lit(0)), lit(chunk_bytes)),
        lambda offset: struct(
            offset.alias("offset"),
            substring("content", offset + 1, chunk_bytes).alias("chunk"),
        ),
    )
    return (
        normalized.withColumn("n_bytes", n_bytes)
        .select("*", inline(chunks))
        .drop("text", "content")
    )


def _fingerprint(chunks: DataFrame, polynomials: Sequence[Polynomial]) -> DataFrame:
    """Compute ``n_chars``, ``n_rows`` and ``fingerprint`` (which includes the byte length) per ``doc_key``."""
    metadata_cols = ["doc_key", "n_chars", "n_bytes", "offset"]
    terms = [f"term{n}" for n in range(len(polynomials))]

    def hash_chunks(batches: Batches) -> Batches:
        for batch in batches:
            content, offsets = batch.column("chunk"), batch.column("offset").to_numpy()
            hashes = [
                polynomial.shifted_hashes(content, offsets)
                for polynomial in polynomials
            ]
            yield pa.record_batch(
                [*batch.select(metadata_cols).columns, *hashes],
                names=metadata_cols + terms,
            )

    schema = (
        f"doc_key {DOC_KEY_TYPE}, n_chars int, n_bytes int, offset int, "
        + ", ".join(f"{t} bigint" for t in terms)
    )
    hashed = chunks.select(*metadata_cols, "chunk").mapInArrow(hash_chunks, schema)

    # Each duplicate row contributes the same terms again, so divide the sums by the row count.
    n_rows = count_if(col("offset") == 0)
    sums = (
        call_function("div", F.sum(col(term).cast("decimal(28)")), n_rows)
        for term in terms
    )
    residues = (
        (total % polynomial.modulus).alias(term)
        for total, polynomial, term in zip(sums, polynomials, terms)
    )
    documents = hashed.groupBy("doc_key", "n_chars", "n_bytes")
    return documents.agg(
        n_rows.alias("n_rows"), struct("n_bytes", *residues).alias("fingerprint")
    ).drop("n_bytes")


def _select_canonical_candidates(documents: DataFrame, work: Workspace) -> DataFrame:
    """Build the deduplication result plus the canonical document's ``keep_key``, assuming no hash collisions."""
    sort_key = struct((-col("n_chars")).alias("brevity"), doc_id_sort_key().alias("id"))
    groups = documents.groupBy("fingerprint").agg(
        min_by("doc_key", sort_key).alias("best_key"), F.sum("n_rows").alias("size")
    )
    duplicate_groups = work.stage(groups.filter("size > 1"))
    joined = salted_group_join(
        documents, duplicate_groups, ["fingerprint"], "size", "doc_key", "left"
    )
    keep_key = coalesce("best_key", "doc_key")
    return joined.select(
        col("doc_key.doc_id").alias("doc_id"),
        keep_key["doc_id"].alias("keep_id"),
        coalesce("size", "n_rows").alias("group_size"),
        (col("doc_key") == keep_key).alias("kept"),
        "doc_key",
        "n_rows",
        keep_key.alias("keep_key"),
    )


def _find_hash_collisions(chunks: DataFrame) -> DataFrame:
    """Return the ``doc_key`` of each document that differs from its canonical candidate in any chunk."""
    is_canonical = col("doc_key") == col("keep_key")
    join_keys = ["keep_key", "offset"]
    canonical_chunks = chunks.filter(is_canonical).select(
        *join_keys, "group_size", col("chunk").alias("original")
    )
    salt_key = struct("doc_key", "_metadata.row_index").alias("copy")
    candidate_chunks = chunks.filter(~is_canonical).select(
        *join_keys, "doc_key", "chunk", salt_key
    )
    joined = salted_group_join(
        candidate_chunks,
        canonical_chunks.dropDuplicates(join_keys),
        join_keys,
        "group_size",
        "copy",
    )
    return joined.filter(col("chunk") != col("original")).select("doc_key").distinct()
