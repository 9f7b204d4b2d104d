"""Readers and writers: Parquet tables, point text files, JSON-lines result folders."""
