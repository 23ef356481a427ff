"""One package per workload.

Each contains DataFrame transformations plus three standard modules: `jobs` has the file-to-file
entry points, `queries` runs the transformations on a directory of Parquet tables, and `sql` has
equivalent DuckDB queries that the tests use as a reference.
"""
