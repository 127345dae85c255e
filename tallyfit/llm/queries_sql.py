"""Simple DuckDB SQL reference implementations of the corpus queries."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_A_TO_Z = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS.format(_LOWER_A_TO_Z.format("text"))} AS words FROM documents),
shingles AS (
    SELECT DISTINCT * FROM (
        SELECT doc_id, unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))])
        FROM texts WHERE len(words) > 0
    ) AS t (doc_id, shingle)
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BACKOFF_SCORES = f"""
WITH texts AS (SELECT doc_id, {_WORDS.format("lower(text)")} AS words FROM documents),
placed AS (SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts),
ngrams AS (
    SELECT *, lag(word) OVER text AS previous, lag(word, 2) OVER text AS earliest
    FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
           count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS all_words,
           count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY word, doc_id) AS unigrams,
           count(*) OVER (PARTITION BY word, previous) - count(*) OVER (PARTITION BY word, previous, doc_id) AS bigrams,
           count(*) OVER (PARTITION BY word, previous, earliest)
               - count(*) OVER (PARTITION BY word, previous, earliest, doc_id) AS trigrams
    FROM ngrams
),
scored AS (
    SELECT doc_id, unigrams, CASE
        WHEN place >= 2 AND trigrams > 0 THEN trigrams / lag(bigrams) OVER text
        WHEN place >= 1 AND bigrams > 0 THEN pow(0.4, least(place, 2) - 1) * bigrams / lag(unigrams) OVER text
        ELSE pow(0.4, least(place, 2)) * (unigrams + 1) / (all_words + 1)
    END AS score
    FROM elsewhere WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (unigrams = 0) AS n_unknown_words,
       coalesce(sum(log10(score)), 0) AS log10_score, pow(10, -avg(log10(score))) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id) GROUP BY doc_id
"""
