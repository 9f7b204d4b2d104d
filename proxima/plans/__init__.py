"""End-to-end jobs. Each ``job(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (one ``<name>.parquet`` per table) and returns a lazy DataFrame.
Module-level ``*_SQL`` constants state the same results as brute-force DuckDB SQL
over views named after the tables; the test suite compares the two."""
