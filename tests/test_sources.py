"""Tests for file readers and output tables. All file contents, including malformed lines, are synthetic."""

import pytest

from tallyfit.frames import create_local_df
from tallyfit.operators.joins import BROADCAST_LIMIT_SETTING
from tallyfit.sources.output_tables import BatchTable, SnapshotTable, publish_snapshot
from tallyfit.sources.pages import read_page_files
from tallyfit.sources.parsed import MalformedLineError
from tallyfit.sources.quarantine import read_quarantine
from tallyfit.sources.ratings import parse_ratings, read_rating_files
from tallyfit.sources.tables import LINES_SCHEMA
from tallyfit.sources.text_files import read_numbered_lines
from tallyfit.sources.titles import read_title_files
from tests.support import make_line_rows, collect_sorted_rows, write_files


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, configure, tmp_path, broadcast_bytes
):
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.openCostInBytes", 1)
    configure(BROADCAST_LIMIT_SETTING, broadcast_bytes)
    files = {
        name: [f"{name} {n}" for n in range(1, n_lines + 1)]
        for name, n_lines in (("a", 700), ("b", 1), ("c", 300))
    }
    input_dir = write_files(
        tmp_path,
        {name: "\r\n".join(lines) for name, lines in files.items()} | {"empty": ""},
    )

    lines = collect_sorted_rows(read_numbered_lines(spark, input_dir))

    assert [line for *_, line in lines] == [
        line for file_lines in files.values() for line in file_lines
    ]
    assert [line_id for line_id, *_ in lines] == list(range(1, 1002))
    assert all(
        line == f"{file_name[-1]} {line_no}" for _, file_name, line_no, line in lines
    )


def test_malformed_ratings_get_first_matching_reject_reason(spark):
    expected_reasons = {
        "": "blank",
        "x\ty": "field_count",
        "1\t2\t\t": "field_count",
        "x\t2\ty": "bad_id",
        "1\t2\t1e999": "bad_number",
    }
    parsed = parse_ratings(
        create_local_df(
            spark,
            make_line_rows([*expected_reasons, "+1\t02\t.5\tlater"]),
            LINES_SCHEMA,
        )
    )
    assert dict(parsed.rejects().select("line", "reason").collect()) == expected_reasons
    assert collect_sorted_rows(parsed.records()) == [(6, 1, 2, 0.5)]


def test_rejected_lines_are_quarantined_once(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"b.tsv": b"1\t2\t3\nbad\nbad\n\xff\n"})
    quarantine_dir = str(tmp_path / "quarantine")

    assert collect_sorted_rows(read_rating_files(spark, input_dir, quarantine_dir)) == [
        (1, 1, 2, 3.0)
    ]
    write_files(tmp_path / "in", {"a.tsv": "4\t5\tsix"})
    read_rating_files(spark, input_dir, quarantine_dir)

    assert collect_sorted_rows(
        read_quarantine(spark, quarantine_dir).select(
            "source", "line_no", "line", "reason"
        )
    ) == [
        ("rating_lines", 1, "4\t5\tsix", "bad_number"),
        ("rating_lines", 2, "bad", "field_count"),
        ("rating_lines", 3, "bad", "field_count"),
        ("rating_lines", 4, None, "blank"),
    ]


def test_strict_mode_raises_only_on_malformed_lines(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"a.tsv": "1\t2\t3"})
    quarantine_dir = str(tmp_path / "quarantine")
    assert read_rating_files(spark, input_dir, quarantine_dir, strict=True).count() == 1
    assert read_quarantine(spark, quarantine_dir).count() == 0

    write_files(tmp_path / "in", {"b.tsv": "1\t2\t3\n1\t2\tNaN"})
    with pytest.raises(MalformedLineError, match=r"b\.tsv, line 2: bad_number"):
        read_rating_files(spark, input_dir, strict=True)


def test_keeps_latest_title_that_is_valid_in_given_encoding(spark, tmp_path):
    title = "Caf\N{LATIN SMALL LETTER E WITH ACUTE}"
    input_dir = write_files(
        tmp_path, {"1.txt": "1|Zed\n2|Two|x", "2.txt": f"1|{title}".encode("latin-1")}
    )
    assert collect_sorted_rows(
        read_title_files(spark, input_dir, encoding="ISO-8859-1")
    ) == [(1, title), (2, "Two")]
    assert collect_sorted_rows(read_title_files(spark, input_dir)) == [
        (1, "Zed"),
        (2, "Two"),
    ]


def test_first_line_of_each_page_file_is_always_skipped_as_header(spark, tmp_path):
    line = '"u"\t1\t{}\t"news"\t"0.5"\t"?"\t"1"'
    input_dir = write_files(
        tmp_path, {"a.tsv": f"{line}\n{line}", "b.tsv": f"header\n{line}\t\t"}
    )
    pages_df = read_page_files(
        spark, input_dir, labelled=True, strict=True, n_numerics=2
    )
    assert collect_sorted_rows(pages_df) == [
        (2, "u", "news", [0.5, 0.0], 1),
        (4, "u", "news", [0.5, 0.0], 1),
    ]
    assert read_page_files(
        spark, input_dir, labelled=False, n_numerics=3
    ).first().numerics == [0.5, 0.0, 1.0]


def test_republishing_snapshot_leaves_no_stale_rows(spark, tmp_path):
    publish_snapshot(spark.range(5), str(tmp_path))
    assert collect_sorted_rows(publish_snapshot(spark.range(3, 4), str(tmp_path))) == [
        (3,)
    ]
    assert collect_sorted_rows(SnapshotTable(spark, str(tmp_path)).read()) == [(3,)]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="on purpose"):
        table.append(
            spark.range(0, 4, 1, 4).selectExpr(
                "if(id = 3, raise_error('on purpose'), id) AS id"
            ),
            0,
        )
    assert collect_sorted_rows(table.read()) == []

    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]


def test_snapshot_retention_deletes_only_versions_written_by_same_instance(
    spark, tmp_path
):
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path), keep=2)
    for _ in range(4):
        table.replace(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v00000000",
        "v00000003",
        "v00000004",
    ]
