"""DuckDB reference SQL for the results of the queries in ``words``."""


def tokenize_sql(relation: str) -> str:
    """Build a subquery that explodes ``relation`` to one row per word occurrence, adding ``position`` and ``word``."""
    return f"""(
        SELECT *, unnest(pieces) AS word, generate_subscripts(pieces, 1) - 1 AS position
        FROM (
            SELECT *, string_split(regexp_replace(line, ' +$', ''), ' ') AS pieces
            FROM {relation} WHERE NOT regexp_full_match(line, ' +')
        )
    )"""


DOCUMENT_LINES = r"""
    SELECT doc_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM (
        SELECT doc_id, regexp_split_to_array(regexp_replace(text, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
        FROM documents WHERE text <> ''
    )
"""

WORD_OCCURRENCES = f"SELECT line_id, position::INTEGER AS position, word FROM {tokenize_sql('text_lines')}"

WORD_COUNTS = (
    f"SELECT word, count(*) AS count FROM {tokenize_sql('text_lines')} GROUP BY word"
)

DOCUMENT_WORD_COUNTS = f"SELECT word, count(*) AS count FROM {tokenize_sql(f'({DOCUMENT_LINES})')} GROUP BY word"

TOP_WORDS_PER_FILE = f"""
    SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY count(*) DESC, word)::INTEGER AS rank,
           word, count(*) AS count
    FROM {tokenize_sql("text_lines")} GROUP BY file_name, word QUALIFY rank <= 10
"""

MERGED_WORD_COUNTS = f"""
    WITH lines AS (SELECT true AS saved, line FROM text_lines UNION ALL SELECT false, line FROM feed_lines)
    SELECT word, count(*) FILTER (saved) AS saved_count, count(*) FILTER (NOT saved) AS added_count, count(*) AS count
    FROM {tokenize_sql("lines")} GROUP BY word
"""
