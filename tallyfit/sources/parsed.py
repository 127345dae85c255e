"""Shared parsing support for delimited formats: each line is a record, a header or rejected with a reason."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from tallyfit.sources.quarantine import add_to_quarantine
from tallyfit.storage import staged, temporary_folder

RECORD = "record"
HEADER = "header"


class MalformedLineError(ValueError):
    """Raised when a strict load finds a line that is neither a record nor a header."""


@dataclass(frozen=True)
class ParsedLines:
    """Numbered lines with their typed ``fields`` and a parse ``status``.

    The status is ``record``, ``header`` or a rejection reason: ``blank``,
    ``field_count``, ``bad_id``, ``bad_number`` or ``bad_label``.
    """

    source: str
    lines: DataFrame
    fields: tuple[str, ...]

    def records(self) -> DataFrame:
        """Return ``line_id`` and the parsed fields of each valid record."""
        return self.lines.filter(col("status") == RECORD).select(
            "line_id", *self.fields
        )

    def rejects(self) -> DataFrame:
        """Return each malformed line unchanged, with its ``source`` and rejection ``reason``."""
        return self.lines.filter(_is_rejected()).select(
            lit(self.source).alias("source"),
            "line_id",
            "file_name",
            "line_no",
            "line",
            col("status").alias("reason"),
        )

    def file_counts(self) -> DataFrame:
        """Count the total lines, headers, records and rejected lines in each file."""
        return self.lines.groupBy(lit(self.source).alias("source"), "file_name").agg(
            count("*").alias("n_lines"),
            count_if(col("status") == HEADER).alias("n_headers"),
            count_if(col("status") == RECORD).alias("n_records"),
            count_if(_is_rejected()).alias("n_rejected"),
        )

    def load(
        self, quarantine_path: str | None = None, strict: bool = False
    ) -> DataFrame:
        """Handle malformed lines eagerly and return the valid records, which are re-parsed on every action.

        If ``quarantine_path`` is given, malformed lines are appended to the table at that path. With ``strict``,
        the first malformed line raises ``MalformedLineError``.
        """
        if quarantine_path is not None:
            add_to_quarantine(self.rejects(), quarantine_path)
        if strict and (first_reject := self.rejects().orderBy("line_id").first()):
            raise MalformedLineError(
                f"{first_reject.file_name}, line {first_reject.line_no}: {first_reject.reason}"
            )
        return self.records()

    @contextmanager
    def parsed_once(
        self, quarantine_path: str | None = None, strict: bool = False
    ) -> Iterator[DataFrame]:
        """Like ``load``, but stage the records in Parquet for multi-pass jobs. The files are deleted on exit."""
        reject_cols = (
            when(_is_rejected(), col(name)).alias(name)
            for name in ("file_name", "line_no", "line")
        )
        with temporary_folder(self.lines.sparkSession, "parsed") as temp_dir:
            staged_df = staged(
                self.lines.select("line_id", "status", *reject_cols, *self.fields),
                temp_dir,
            )
            yield replace(self, lines=staged_df).load(quarantine_path, strict)


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or null (could not be decoded)."""
    return line.isNull() | (line == "")


def _is_rejected() -> Column:
    return ~col("status").isin(RECORD, HEADER)
