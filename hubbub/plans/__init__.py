"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

A plan only passes tables to library functions. Plans that write output use a fresh scratch directory and
return the data read back from it. A ``*_SQL`` constant next to a plan holds the equivalent DuckDB query, and
the tests compare their results.
"""
