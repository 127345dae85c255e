"""Helpers for building small test inputs and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyfit.frames import create_local_df
from tallyfit.sources.tables import SCHEMAS


def parametrize_tables(*names):
    """Parametrize a test over the named table directories through the ``tables`` fixture."""
    return pytest.mark.parametrize("tables", names, indirect=True)


def timestamp_at(seconds):
    """Return the UTC timestamp ``seconds`` after a fixed, minute-aligned base time."""
    return datetime(2024, 3, 1, 12, tzinfo=UTC) + timedelta(seconds=seconds)


def make_line_rows(*files):
    """Build line table rows from files, each given as a list of lines."""
    lines = [
        (f"file{n}", line_no, line)
        for n, file in enumerate(files)
        for line_no, line in enumerate(file, start=1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines, start=1)]


def make_examples_df(spark, vectors, labels):
    rows = [
        (n, int(label), [float(x) for x in vector])
        for n, (vector, label) in enumerate(zip(vectors, labels))
    ]
    return create_local_df(
        spark, rows, "line_id bigint, label int, features array<double>"
    )


def write_files(directory, contents):
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        (directory / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(directory)


def write_parquet(path, rows, schema):
    struct = StructType.fromDDL(schema)
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(struct)), path)


def write_tables(directory, tables):
    for name, rows in tables.items():
        write_parquet(directory / f"{name}.parquet", rows, SCHEMAS[name])
    return str(directory)


def run_sql(sql, tables_dir):
    """Run a DuckDB query over the Parquet tables in ``tables_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(tables_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result):
    """Collect a DataFrame or Arrow table as sorted tuples, with all timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result_df, sql, tables_dir):
    expected = run_sql(sql, tables_dir)
    assert result_df.schema.names == expected.schema.names
    assert_close_rows(collect_sorted_rows(result_df), collect_sorted_rows(expected))


def assert_close_rows(actual, expected):
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert _is_close(got, wanted), f"{got} != {wanted}"


def _is_close(got, wanted):
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-8, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
