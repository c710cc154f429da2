"""Predefined jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

They run the library's operators and plans with default settings. Output is written to a new folder
under the session's shared folder; call the plans directly to choose a permanent location.

Most modules have a companion ``*_sql`` module that computes the same results in plain DuckDB SQL.
That SQL documents the definitions and is the reference the Spark jobs are tested against.
"""
