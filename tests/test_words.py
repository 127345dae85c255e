from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyfit.frames import create_local_df
from tallyfit.functions.text import lines_of, words_of
from tallyfit.jobs.word_count import count_text_files, merge_batch_counts
from tallyfit.plans import words, words_sql
from tallyfit.sources.saved_counts import read_counts, write_counts
from tests.support import parametrize_tables, collect_sorted_rows, run_sql


def apply_to_each(spark, column_func, texts):
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_func(col("text"))).collect())


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_words_of_drops_only_trailing_empty_tokens(spark):
    expected = {
        "a b": ["a", "b"],
        "a  b": ["a", "", "b"],
        " a": ["", "a"],
        "a  ": ["a"],
        "": [""],
        "   ": [],
        "a\tb\t": ["a\tb\t"],
        None: None,
    }
    assert apply_to_each(spark, words_of, expected) == expected


def test_lines_of_splits_on_crlf_cr_and_lf(spark):
    expected = {
        "a\r\nb\rc\nd": ["a", "b", "c", "d"],
        "a\r\n": ["a"],
        "a\n\r": ["a", ""],
        "\n": [""],
        "": [],
        "a\x0bb\N{LINE SEPARATOR}": ["a\x0bb\N{LINE SEPARATOR}"],
    }
    assert apply_to_each(spark, lines_of, expected) == expected


def test_count_text_files_writes_one_tuple_line_per_word(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.txt").write_bytes(b"a (b,1)\r\n\r\na")
    # The \xe9 byte is deliberately invalid UTF-8.
    (tmp_path / "in" / "two.txt").write_bytes(b'a "q" caf\xe9\n')

    counts_df = count_text_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))

    expected = {"a": 3, "(b,1)": 1, "": 1, '"q"': 1, "caf\N{REPLACEMENT CHARACTER}": 1}
    output_lines = [
        line
        for part in (tmp_path / "out").glob("part-*")
        for line in part.read_text("utf-8").splitlines()
    ]
    assert dict(counts_df.collect()) == expected
    assert sorted(output_lines) == sorted(
        f"({word},{count})" for word, count in expected.items()
    )


def test_count_text_files_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "in.txt").write_text("a")
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / "earlier").write_text("keep me")
    original_contents = read_folder_contents(tmp_path)

    with pytest.raises(FileExistsError, match="already exists"):
        count_text_files(spark, str(tmp_path / "in.txt"), str(tmp_path / "out"))
    assert read_folder_contents(tmp_path) == original_contents


def test_count_text_files_propagates_other_write_errors(spark, tmp_path):
    (tmp_path / "in.txt").write_text("a")
    with pytest.raises(Exception, match="Mkdirs failed|not a directory") as exc_info:
        count_text_files(
            spark, str(tmp_path / "in.txt"), str(tmp_path / "in.txt" / "out")
        )
    assert not isinstance(exc_info.value, FileExistsError)


def test_read_counts_raises_on_malformed_line(spark, tmp_path):
    # The second line is deliberately missing its count.
    (tmp_path / "part-0").write_text("(a,1)\n(b)\n")
    with pytest.raises(Exception, match=r"not a \(word,count\) line"):
        read_counts(spark, str(tmp_path)).collect()


def test_merge_batch_counts_is_idempotent(spark, tmp_path):
    base_path, merged_path, replay_path, next_path = (
        str(tmp_path / name) for name in ("saved", "merged", "again", "later")
    )
    write_counts(
        create_local_df(spark, [("a", 2), ("x,1)", 1)], "word string, count bigint"),
        base_path,
    )
    original_contents = read_folder_contents(tmp_path / "saved")
    batch_df = create_local_df(spark, [("a b",), ("b",)], "line string")

    expected = [("a", 2, 1, 3), ("b", 0, 2, 2), ("x,1)", 1, 0, 1)]
    assert (
        collect_sorted_rows(merge_batch_counts(batch_df, base_path, merged_path))
        == expected
    )
    assert (
        collect_sorted_rows(
            merge_batch_counts(batch_df.repartition(2), base_path, merged_path)
        )
        == expected
    )
    assert collect_sorted_rows(
        merge_batch_counts(batch_df, merged_path, replay_path)
    ) == [("a", 3, 0, 3), ("b", 2, 0, 2), ("x,1)", 1, 0, 1)]
    assert collect_sorted_rows(
        merge_batch_counts(batch_df, replay_path, next_path, name="2024/03 b")
    )[0] == ("a", 3, 1, 4)
    assert read_folder_contents(tmp_path / "saved") == original_contents
    with pytest.raises(FileExistsError):
        merge_batch_counts(batch_df, base_path, merged_path, name="another")


@parametrize_tables("small", "awkward")
def test_approx_vocabulary_is_within_tolerance(spark, tables):
    occurrences = collect_sorted_rows(
        run_sql(
            f"SELECT file_name, word FROM {words_sql.tokenize_sql('text_lines')}",
            tables,
        )
    )
    files = collect_sorted_rows(
        run_sql("SELECT DISTINCT file_name FROM text_lines", tables)
    )

    estimates = collect_sorted_rows(words.approx_vocabulary(spark, tables))

    assert [row[:1] for row in estimates] == files
    for file_name, n_words, file_vocab_size, corpus_vocab_size in estimates:
        file_words = [word for name, word in occurrences if name == file_name]
        assert n_words == len(file_words)
        assert file_vocab_size == pytest.approx(len(set(file_words)), rel=0.05)
        assert corpus_vocab_size == pytest.approx(
            len({word for _, word in occurrences}), rel=0.05
        )


@pytest.mark.usefixtures("any_merge_tree")
@parametrize_tables("large", "awkward")
def test_approx_frequent_words_includes_all_frequent_and_excludes_rare(spark, tables):
    exact_counts = Counter(
        dict(collect_sorted_rows(run_sql(words_sql.WORD_COUNTS, tables)))
    )
    total = exact_counts.total()

    estimates = collect_sorted_rows(words.approx_frequent_words(spark, tables))

    assert {word for word, count in exact_counts.items() if count >= 0.001 * total} <= {
        row[0] for row in estimates
    }
    for word, estimate, n_words in estimates:
        assert n_words == total
        assert exact_counts[word] >= 0.0005 * total
        assert abs(estimate - exact_counts[word]) <= 0.00025 * total
