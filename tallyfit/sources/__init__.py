"""Readers and writers for tables, text files, delimited records and job output."""
