"""Column expressions for splitting text into lines and words."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    left,
    length,
    regexp_replace,
    rtrim,
    split,
    when,
)


def lines_of(text: Column) -> Column:
    """Split text into lines on CRLF, CR or LF.

    A trailing line terminator does not add an empty line, and an empty string yields no lines.
    """
    normalized = when(
        text.contains("\r"), regexp_replace(text, "\r\n?", "\n")
    ).otherwise(text)
    has_trailing_newline = text.endswith("\n") | text.endswith("\r")
    trimmed = when(
        has_trailing_newline, left(normalized, length(normalized) - 1)
    ).otherwise(normalized)
    return when(text == "", array()).otherwise(split(trimmed, "\n"))


def words_of(line: Column) -> Column:
    """Split a line into words on single spaces, dropping trailing empty tokens.

    Leading and repeated spaces produce empty tokens. An empty line yields one empty token, and a line of
    only spaces yields none. Case, punctuation and all other whitespace are preserved.
    """
    trimmed = rtrim(line)
    return when((trimmed == "") & (line != ""), array()).otherwise(split(trimmed, " "))
