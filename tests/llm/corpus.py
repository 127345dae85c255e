"""Small test corpora. All texts are synthetic, including the toxic and garbled ones."""

import random
import re
import string
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tallyfit.frames import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words\n",
    "a b c a b c a b\n\na b c a b c a b\n \nlast",
    "no\N{NO-BREAK SPACE}break \x1c\x85\N{LINE SEPARATOR} \x00 ÉCOLE école e\N{COMBINING ACUTE ACCENT} 漢字 😀",
    "it's <|endoftext|> 100% <b>#1</b> | $5 & *",
    " ".join(f"w{n % 9973}" + "\n" * (n % 500 == 0) for n in range(60_000)),
    "x" * 100_000,
]

# The edge-case texts as rows, plus a duplicate row, an ID shared by two texts, and null IDs.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (3, "one"),
    (4, "another text"),
    (None, "one"),
    (None, None),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc_key",
    "row",
    "score",
    "kept",
    "size",
    "node",
    "position",
    "chunk",
    "n_rows",
    "_part",
    "a.b",
]


def make_documents_df(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions in operators."""
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return create_local_df(spark, rows, schema).select("*", *extra_columns)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_nulls_first(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def texts_by_id(tables_dir):
    table = pq.read_table(f"{tables_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def holdout_predictions_and_labels(predictions_df, tables_dir, label_column):
    """Return the predictions and true labels for the labelled holdout documents."""
    table = pq.read_table(f"{tables_dir}/labels.parquet")
    labels = dict(zip(table["doc_id"].to_pylist(), table[label_column].to_pylist()))
    rows = predictions_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts_by_id(tables_dir))
    assert all(
        0 <= row.score <= 1
        and row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2)
        for row in rows
    )
    return np.array(
        [
            (row.predicted, labels[row.doc_id])
            for row in rows
            if row.held_out and row.doc_id in labels
        ]
    ).T


class TextGenerator:
    """Generates synthetic text from a fixed vocabulary."""

    def __init__(self, seed=0):
        self.random = random.Random(seed)
        syllables = [
            consonant + vowel for consonant in "bdfghklmnprstvw" for vowel in "aeiou"
        ]
        self.vocabulary = [
            "".join(self.random.choices(syllables, k=self.random.randint(1, 3)))
            for _ in range(400)
        ]

    def words(self, count):
        return self.random.choices(self.vocabulary, k=count)

    def line(self, n_words=30):
        return " ".join(self.words(n_words)).capitalize() + "."

    def text(self, n_lines=3):
        return "\n".join(self.line(self.random.randint(20, 40)) for _ in range(n_lines))

    def junk(self, n_words=30):
        return " ".join(
            word.upper() + self.random.choice(["!!", "$$$", " |"])
            for word in self.words(n_words)
        )

    def edited(self, words, n_edits):
        words = list(words)
        for index in self.random.sample(range(len(words)), n_edits):
            words[index] = "".join(self.random.choices(string.ascii_lowercase, k=8))
        return words
