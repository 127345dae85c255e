import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tallyfit.frames import create_local_df
from tallyfit.llm import queries, queries_sql
from tallyfit.llm.arrays import to_binary_array
from tallyfit.llm.components import EDGE_SCHEMA, connected_components
from tallyfit.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    without_whitespace,
)
from tallyfit.llm.fingerprints import POLYNOMIALS, Polynomial
from tallyfit.llm.hyperminhash import (
    CandidateFilter,
    estimate_jaccard,
    expected_collisions,
    sketch,
)
from tallyfit.llm.near_dedup import find_near_duplicates
from tallyfit.llm.workspace import workspace
from tallyfit.operators.joins import BROADCAST_LIMIT_SETTING
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TextGenerator,
    make_documents_df,
    sort_nulls_first,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, collect_sorted_rows


def count_document_copies(rows):
    return Counter((doc_id, text or "") for doc_id, text in rows)


def smallest_id(document):
    return document[0] is None, document[0]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def make_sketches(hash_sets):
    return sketch(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]),
        np.array(list(map(len, hash_sets))),
    )


def random_hashes(seed, *shape):
    return np.random.default_rng(seed).integers(0, 2**64, shape, np.uint64)


@pytest.mark.parametrize("polynomial", POLYNOMIALS)
def test_chunk_hashes_sum_to_fingerprint_regardless_of_chunk_boundaries(polynomial):
    data = np.random.default_rng(0).integers(0, 256, 3000, np.uint8)
    expected = sum(
        int(byte) * pow(polynomial.base, n, polynomial.modulus)
        for n, byte in enumerate(data)
    )
    for offsets in map(np.array, ([0, 3000], [0, 1, 1, 64, 2999, 3000])):
        chunk_hashes = polynomial.shifted_hashes(
            to_binary_array(data, offsets), offsets[:-1]
        )
        assert chunk_hashes.sum() % polynomial.modulus == expected % polynomial.modulus


@pytest.mark.parametrize(
    "polynomials",
    [POLYNOMIALS, [Polynomial(1, 251)]],
    ids=["strong", "anagrams collide"],
)
def test_exact_duplicate_groups_match_reference(spark, polynomials):
    prefix = "é" * 700
    texts = [
        "ab c",
        "a  bc",
        "abc  ",
        "cab",
        "c ab",
        "bca",
        f"{prefix}ab",
        f"{prefix} ab",
        f"{prefix}ba",
        f"{prefix}ab",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts, start=100),
        (107, f"{prefix} ab"),
        *((n, "hot") for n in range(200, 500)),
    ]
    copy_counts = count_document_copies(rows)
    groups = defaultdict(list)
    for document in copy_counts:
        groups["".join(split_on_whitespace(document[1]))].append(document)
    expected = []
    for group in groups.values():
        canonical = min(
            group, key=lambda document: (-len(document[1]), smallest_id(document))
        )
        expected += [
            (
                doc[0],
                canonical[0],
                sum(map(copy_counts.get, group)),
                doc == canonical,
                copy_counts[doc],
            )
            for doc in group
        ]

    result_df = find_exact_duplicates(
        make_documents_df(spark, rows), without_whitespace, 333, polynomials
    )

    assert collect_sorted_rows(result_df.drop("doc_key")) == sort_nulls_first(expected)


def test_drop_exact_duplicates_keeps_one_unchanged_row_per_text_without_broadcast(
    spark, configure
):
    configure(BROADCAST_LIMIT_SETTING, 0)
    docs_df = make_documents_df(
        spark, [(2, "a"), (2, "a"), (3, "a"), (3, "b"), (None, "c"), (4, None), (5, "")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        make_documents_df(spark, [(2, "a"), (3, "b"), (None, "c"), (4, None)])
    )


@pytest.mark.parametrize("size", [10, 200, 5000])
def test_pairs_at_threshold_share_lsh_band_and_pass_candidate_filter(size):
    unions = random_hashes(size, 300, size)
    candidate_filter = CandidateFilter(0.8)
    n_dropped = size // 10
    left = make_sketches(unions[:, n_dropped:])
    right = make_sketches(unions[:, :-n_dropped])
    sizes = np.array([size - n_dropped])

    assert (
        (candidate_filter.band_keys(left) == candidate_filter.band_keys(right))
        .any(axis=1)
        .all()
    )
    assert not np.isin(
        candidate_filter.band_keys(left[:150]), candidate_filter.band_keys(left[150:])
    ).any()
    assert all(
        len(candidate_filter.may_link(a, sizes[0], b[None], sizes))
        for a, b in zip(left, right)
    )
    estimates = [
        estimate_jaccard(a, sizes[0], b[None], sizes) for a, b in zip(left, right)
    ]
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.006)


def test_expected_collisions_match_observed_for_disjoint_sets():
    left = make_sketches(random_hashes(0, 400, 2000))
    right = make_sketches(random_hashes(1, 400, 500))
    observed = (left[:, None] == right) & (right > 0)
    assert observed.sum(axis=2).mean() == pytest.approx(
        expected_collisions(2000, np.array([500]))[0], rel=0.06
    )


@pytest.mark.parametrize(
    "links_per_task",
    [1, 50, 10_000],
    ids=["in rounds", "partly contracted", "contracted"],
)
def test_connected_components_on_path_and_star_graphs(spark, links_per_task):
    nodes = random.Random(0).sample(range(-(2**40), 2**40), 330)
    edges = [
        *zip(nodes[:9], nodes[1:10]),
        *((node, nodes[10]) for node in nodes[11:]),
        (nodes[0], nodes[0]),
    ] * 2
    with workspace(spark, "test") as ws:
        actual = collect_sorted_rows(
            connected_components(
                create_local_df(spark, edges, EDGE_SCHEMA), ws, links_per_task
            )
        )
    assert actual == sorted(
        (n, min(component))
        for n, component in reference_connected_components(nodes, edges).items()
        if n != min(component)
    )


@pytest.mark.parametrize(
    ("shingle_words", "nodes_per_side"),
    [(5, 512), (4, 7)],
    ids=["large tiles", "small tiles"],
)
def test_near_duplicate_groups_match_brute_force(spark, shingle_words, nodes_per_side):
    generator = TextGenerator()
    template = generator.words(120)
    shared_prefix = generator.words(100)
    numbers = list(map(str, range(99 + shingle_words)))
    revisions = [generator.words(150)]
    for _ in range(12):
        revisions.append(generator.edited(revisions[-1], 2))
    texts = [
        *revisions,
        *(
            generator.edited(template, generator.random.randint(0, 5))
            for _ in range(150)
        ),
        *(
            shared_prefix + generator.words(generator.random.randint(5, 30))
            for _ in range(60)
        ),
        *(numbers[: len(numbers) - n_dropped] for n_dropped in (0, 20)),
        numbers[21:],
        *(["Short", "ÉTÉ"], ["short", "ÉtÉ"], ["short", "été"]),
    ]
    generator.random.shuffle(texts)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, " ".join(words)) for n, words in enumerate(texts, start=100)),
    ]

    copy_counts = count_document_copies(rows)
    shingles = {}
    for document in copy_counts:
        words = split_on_whitespace(document[1].encode().lower().decode())
        starts = range(max(len(words) - shingle_words + 1, bool(words)))
        shingles[document] = {tuple(words[n : n + shingle_words]) for n in starts}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 5 * n >= 4 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    canonical_by_doc = {
        doc: min(group, key=smallest_id)
        for doc, group in reference_connected_components(shingles, edges).items()
    }

    result_df = find_near_duplicates(
        make_documents_df(spark, rows), shingle_words, nodes_per_side=nodes_per_side
    )

    expected = [
        (doc[0], len(shingles[doc]), canonical[0], doc == canonical, copy_counts[doc])
        for doc, canonical in canonical_by_doc.items()
    ]
    assert collect_sorted_rows(result_df.drop("doc_key")) == sort_nulls_first(expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATE_GROUPS),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["exact", "near"],
)
def test_duplicate_queries_match_reference_sql(spark, small_tables, query, sql):
    assert_matches_sql(query(spark, small_tables), sql, small_tables)
