"""DuckDB reference SQL for the queries in ``loading``."""


def _is_integer(expr: str) -> str:
    return f"(regexp_full_match({expr}, '[+-]?[0-9]+') AND try_cast({expr} AS BIGINT) IS NOT NULL)"


def _is_number(expr: str) -> str:
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(regexp_full_match({expr}, '{pattern}') AND coalesce(isfinite(try_cast({expr} AS DOUBLE)), false))"


def _validated_lines_sql(
    table: str, separator: str, checks: str, paged: bool = False
) -> str:
    """Build a subquery with the table's columns, each line's fields as the list ``f`` and its validation ``status``."""
    fields = f"string_split(rtrim(line, {separator}), {separator})"
    if paged:
        fields = f"""[replace(field, '"', '') FOR field IN {fields}]"""
    return f"""(
        SELECT *, '{table}' AS source,
            CASE WHEN {paged} AND line_no = 1 THEN 'header'
                 WHEN coalesce(line, '') = '' THEN 'blank'
                 {checks}
                 ELSE 'record' END AS status
        FROM (SELECT *, {fields} AS f FROM {table})
    )"""


_BAD_NUMERIC = f"len([x FOR x IN f[5:26] IF x <> '?' AND NOT {_is_number('x')}]) > 0"
_NUMERICS = "[CASE WHEN x = '?' THEN 0 ELSE try_cast(x AS DOUBLE) END FOR x IN f[5:26]]"

VALIDATED_RATING_LINES = _validated_lines_sql(
    "rating_lines",
    "chr(9)",
    f"""WHEN len(f) < 3 THEN 'field_count'
        WHEN NOT ({_is_integer("f[1]")} AND {_is_integer("f[2]")}) THEN 'bad_id'
        WHEN NOT {_is_number("f[3]")} THEN 'bad_number'""",
)
VALIDATED_TITLE_LINES = _validated_lines_sql(
    "title_lines",
    "'|'",
    f"WHEN len(f) < 2 THEN 'field_count' WHEN NOT {_is_integer('f[1]')} THEN 'bad_id'",
)
VALIDATED_LABELLED_LINES = _validated_lines_sql(
    "labelled_page_lines",
    "chr(9)",
    f"""WHEN len(f) <> 27 THEN 'field_count'
        WHEN {_BAD_NUMERIC} THEN 'bad_number'
        WHEN f[27] NOT IN ('0', '1') THEN 'bad_label'""",
    paged=True,
)
VALIDATED_UNLABELLED_LINES = _validated_lines_sql(
    "unlabelled_page_lines",
    "chr(9)",
    f"WHEN len(f) <> 26 THEN 'field_count' WHEN {_BAD_NUMERIC} THEN 'bad_number'",
    paged=True,
)
_ALL_VALIDATED_LINES = f"""(
    {VALIDATED_RATING_LINES} UNION ALL {VALIDATED_TITLE_LINES}
    UNION ALL {VALIDATED_LABELLED_LINES} UNION ALL {VALIDATED_UNLABELLED_LINES}
)"""

RATINGS = f"""
    SELECT line_id, try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS movie_id,
           try_cast(f[3] AS DOUBLE) AS rating
    FROM {VALIDATED_RATING_LINES} WHERE status = 'record'
"""

TITLES = f"""
    SELECT try_cast(f[1] AS BIGINT) AS movie_id, arg_max(f[2], line_id) AS title
    FROM {VALIDATED_TITLE_LINES} WHERE status = 'record' GROUP BY ALL
"""

LABELLED_PAGES = f"""
    SELECT line_id, f[1] AS url, f[4] AS category, {_NUMERICS} AS numerics, try_cast(f[27] AS INTEGER) AS label
    FROM {VALIDATED_LABELLED_LINES} WHERE status = 'record'
"""

NEW_PAGES = f"""
    SELECT line_id, f[1] AS url, f[4] AS category, {_NUMERICS} AS numerics
    FROM {VALIDATED_UNLABELLED_LINES} WHERE status = 'record'
"""

REJECTED_LINES = f"""
    SELECT source, line_id, file_name, line_no, line, status AS reason
    FROM {_ALL_VALIDATED_LINES} WHERE status NOT IN ('record', 'header')
"""

FILE_COUNTS = f"""
    SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (status = 'header') AS n_headers,
           count(*) FILTER (status = 'record') AS n_records, n_lines - n_headers - n_records AS n_rejected
    FROM {_ALL_VALIDATED_LINES} GROUP BY source, file_name
"""

FIRST_PAGES = f"""
    SELECT row_number() OVER (ORDER BY line_id)::INTEGER AS position, line_id, url, category
    FROM ({NEW_PAGES}) QUALIFY position <= 20
"""
