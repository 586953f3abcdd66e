"""Predefined queries over a directory of Parquet tables. Each query is a function taking ``(spark, data_dir)``.

The input directory is never modified. Jobs write to a new store under the session's checkpoint directory and read
their results back from it. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests
use as a reference.
"""
