"""Parser for web page files: one header line per file, then tab-separated, optionally double-quoted fields.

The fields are the URL, two ignored fields, the category, the numeric features and, in labelled files, a
label of 0 or 1. Labelled and unlabelled pages share the same preprocessing to avoid
training/serving skew.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    forall,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tallyfit.frames import with_columns_evaluated_once
from tallyfit.functions.fields import (
    MISSING,
    NUMERIC_CHAR_PATTERN,
    drop_trailing_fields,
    is_finite,
    split_fields,
    strip_quotes,
    to_number,
    zero_if_missing,
)
from tallyfit.sources.parsed import HEADER, RECORD, ParsedLines, is_blank
from tallyfit.sources.text_files import read_numbered_lines

SEPARATOR = "\t"

# Record layout, with zero-based field indexes.
URL_FIELD = 0
CATEGORY_FIELD = 3
FIRST_NUMERIC_FIELD = 4
N_NUMERICS = 22


def parse_pages(
    lines_df: DataFrame, labelled: bool, n_numerics: int = N_NUMERICS
) -> ParsedLines:
    """Parse numbered lines into ``url, category, numerics`` and, if ``labelled``, ``label``.

    All quotes are stripped and missing numeric values are imputed with 0. ``lines_df`` may be a streaming DataFrame.
    """
    line = col("line")
    fields = col("fields")
    numerics = col("numerics")
    label_index = FIRST_NUMERIC_FIELD + n_numerics
    label = get(fields, label_index)
    raw_numerics = F.slice(fields, FIRST_NUMERIC_FIELD + 1, n_numerics)

    # One regex match per line is much cheaper than one per field.
    numeric_fields_pattern = rf"\A(?:[^\t]*+\t){{{FIRST_NUMERIC_FIELD}}}+(?:{NUMERIC_CHAR_PATTERN}*+(?:\t|\z)){{{n_numerics}}}+"
    unquoted_line = col("bare_line")
    looks_numeric = col("looks_numeric")
    unquoted_df = lines_df.withColumn(
        "bare_line", strip_quotes(drop_trailing_fields(line, SEPARATOR))
    )
    split_df = with_columns_evaluated_once(
        unquoted_df,
        fields=split_fields(unquoted_line, SEPARATOR),
        looks_numeric=unquoted_line.rlike(numeric_fields_pattern),
    )
    typed_df = with_columns_evaluated_once(
        split_df, numerics=when(looks_numeric, transform(raw_numerics, zero_if_missing))
    )
    all_finite = (
        looks_numeric & is_finite(array_min(numerics)) & is_finite(array_max(numerics))
    )
    status = (
        when(col("line_no") == 1, HEADER)
        .when(is_blank(line), "blank")
        .when(size(fields) != label_index + int(labelled), "field_count")
        .when(~all_finite, "bad_number")
        .when(lit(labelled) & ~label.isin("0", "1"), "bad_label")
        .otherwise(RECORD)
    )
    pages_df = typed_df.withColumns(
        {
            "status": status,
            "url": get(fields, URL_FIELD),
            "category": get(fields, CATEGORY_FIELD),
            "missing": transform(raw_numerics, lambda x: x == MISSING),
            "label": (label == "1").cast("int"),
        }
    )
    if labelled:
        return ParsedLines(
            "labelled_page_lines", pages_df, ("url", "category", "numerics", "label")
        )
    return ParsedLines(
        "unlabelled_page_lines", pages_df, ("url", "category", "numerics")
    )


def measure_widths(lines_df: DataFrame, labelled: bool) -> DataFrame:
    """Return ``file_name, category, width`` for each non-header line, without assuming a field count.

    ``width`` is the number of numeric fields in the line, or null if the line would be malformed at any width.
    """
    fields = col("fields")
    unquoted_line = strip_quotes(drop_trailing_fields(col("line"), SEPARATOR))
    split_df = with_columns_evaluated_once(
        lines_df.filter(col("line_no") != 1),
        fields=split_fields(unquoted_line, SEPARATOR),
    )
    width = size(fields) - FIRST_NUMERIC_FIELD - int(labelled)
    raw_numerics = F.slice(fields, FIRST_NUMERIC_FIELD + 1, greatest(width, lit(0)))
    has_valid_label = (
        try_element_at(fields, lit(-1)).isin("0", "1") if labelled else lit(True)
    )
    is_valid = (
        (width >= 0)
        & has_valid_label
        & forall(raw_numerics, lambda x: (x == MISSING) | is_finite(to_number(x)))
    )
    widths_df = with_columns_evaluated_once(split_df, width=when(is_valid, width))
    return widths_df.select(
        "file_name", get(fields, CATEGORY_FIELD).alias("category"), "width"
    )


def most_common_width(widths_df: DataFrame) -> int | None:
    """Return the most frequent width, preferring the largest on ties, or None if no line is valid."""
    counts_df = widths_df.filter(isnotnull("width")).groupBy("width").count()
    return counts_df.agg(F.max(struct("count", "width"))["width"]).first()[0]


def with_missing_flags(pages: ParsedLines) -> ParsedLines:
    """Add the ``missing`` field, which flags the numeric values that were imputed with 0."""
    return replace(pages, fields=(*pages.fields, "missing"))


def read_page_files(
    spark: SparkSession,
    path: str,
    labelled: bool,
    quarantine_path: str | None = None,
    strict: bool = False,
    n_numerics: int | None = None,
) -> DataFrame:
    """Read pages from a file or directory. See ``ParsedLines.load`` for ``quarantine_path`` and ``strict``.

    By default, ``n_numerics`` is inferred as the most common number of numeric fields per line.
    """
    lines_df = read_numbered_lines(spark, path)
    if n_numerics is None:
        n_numerics = most_common_width(measure_widths(lines_df, labelled)) or 0
    return parse_pages(lines_df, labelled, n_numerics).load(quarantine_path, strict)
