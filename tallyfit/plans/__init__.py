"""Predefined queries over a directory of Parquet tables.

Every query takes ``(spark, tables_dir)`` and returns a DataFrame. If the query can be expressed in
SQL, the corresponding ``*_sql`` module holds a DuckDB reference query that the tests compare it
against.
"""
